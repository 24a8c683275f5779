"""Broker ledger exports: JSON payloads to typed ledger records.

Each export row holds one account's whole history as JSON
``{"status", "exported", "transactions"}``, where ``transactions`` is either an
object keyed by id or an array of records.  An export is parsed once, into a
column that is then exploded, and every field is read with ``try_variant_get``, so
a number given as text or a bad value never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from kopilka.functions import parsing as P

LEDGER_COLUMNS = ["account_id", "id", "transaction_code", "asset", "assetname", "date", "price", "ticker",
                  "quantity", "fee", "nkd", "nominal", "note", "currency", "type", "operation"]
# Fields typed from text or numbers, and so able to fail.
TYPED_FIELDS = ["id", "date", "price", "quantity", "fee", "nkd", "nominal"]
NUMERIC_FIELDS = ["price", "quantity", "fee", "nkd", "nominal"]
TEXT_FIELDS = ["transaction_code", "assetname", "currency", "type", "operation"]
# Fields whose value may end in an exchange suffix such as ':MOEX'.
EXCHANGE_FIELDS = ["ticker", "asset"]
# Record fields compared between exports.
RECORD_FIELDS = [c for c in LEDGER_COLUMNS if c not in ("account_id", "id")]

MONEY = "MONEY"


def _text(rec: Column, field: str) -> Column:
    return F.try_variant_get(rec, f"$.{field}", "string")


def records(exports: DataFrame, with_broken: bool = False) -> DataFrame:
    """One row per record of every export, untyped.

    Columns: export_id, account_id, exported_at, pos (position in the export), rec (variant).
    ``transactions`` read as a map gives NULL for an array and the other way
    round, so one of the two always lists the members.  With ``with_broken``, an export
    that isn't valid JSON, or repeats a member name, is one row with its whole
    payload as text and no pos.  Works on batch and streaming frames alike.
    """
    parsed = exports.select("export_id", "account_id", "exported_at", F.try_parse_json("payload").alias("doc"),
                            *([F.col("payload")] if with_broken else []))
    members = F.coalesce(F.map_values(F.try_variant_get("doc", "$.transactions", "map<string,variant>")),
                         F.try_variant_get("doc", "$.transactions", "array<variant>"))
    if with_broken:
        whole = F.array(F.col("payload").cast("variant"))
        members = F.when(F.col("doc").isNotNull(), members).when(F.col("payload").isNotNull(), whole)
    listed = parsed.select("export_id", "account_id", "exported_at", F.col("doc").isNull().alias("broken"),
                           members.alias("members"))
    # explode would add a filter on the members below it, and with it a second parse
    rows = (listed.select("export_id", "account_id", "exported_at", "broken",
                          F.posexplode_outer("members").alias("pos", "rec")).where(F.col("rec").isNotNull()))
    return rows.withColumn("pos", F.when(~F.col("broken"), F.col("pos"))).drop("broken")


def typed_fields(rec: Column) -> dict[str, Column]:
    out = {"id": P.strict_int(_text(rec, "id"), "bigint")}
    for f in TEXT_FIELDS:
        out[f] = P.blank_to_null(_text(rec, f))
    for f in EXCHANGE_FIELDS:
        out[f] = P.blank_to_null(F.substring_index(_text(rec, f), ":", 1))
    out["date"] = F.to_date(P.iso_local_timestamp_ntz(_text(rec, "date")))
    for f in NUMERIC_FIELDS:
        # JSON true and false would otherwise count as 1 and 0
        out[f] = F.when(~_text(rec, f).isin("true", "false"), F.try_variant_get(rec, f"$.{f}", "decimal(18,6)"))
    out["note"] = F.coalesce(P.blank_to_null(_text(rec, "note")), F.lit("-"))
    return out


def typed_records(exports: DataFrame, with_rejects: bool = False) -> DataFrame:
    """Every record of every export, typed; keeps export_id, exported_at and pos.

    With ``with_rejects``, records without a usable integer id keep their text in
    ``record``, and so do exports that can't be read.
    """
    recs = records(exports, with_broken=with_rejects)
    fields = typed_fields(F.col("rec"))
    text = [F.when(fields["id"].isNull(), F.col("rec").cast("string")).alias("record")] if with_rejects else []
    return recs.select("export_id", "exported_at", "pos", "account_id",
                       *[fields[c].alias(c) for c in LEDGER_COLUMNS if c != "account_id"], *text)


def rejected_records(typed: DataFrame) -> DataFrame:
    """Records without a usable id and unreadable exports (without a pos), from ``typed_records`` with rejects."""
    return typed.where(F.col("id").isNull()).select("export_id", "pos", "record")


def latest_ledger(typed: DataFrame) -> DataFrame:
    """One row per id: the record from the latest export (exported_at, then export_id).

    ``max_by`` is a partial aggregate, so each id is reduced map-side before
    the shuffle.  Within one export the last occurrence of an id wins.
    """
    order = F.struct("exported_at", "export_id", "pos")
    body = F.struct(*[c for c in LEDGER_COLUMNS if c != "id"])
    return (typed.where(F.col("id").isNotNull())
            .groupBy("id").agg(F.max_by(body, order).alias("r"))
            .select("r.account_id", "id", *[f"r.{c}" for c in LEDGER_COLUMNS if c not in ("account_id", "id")]))


def latest_records(typed: DataFrame) -> DataFrame:
    """``latest_ledger`` with the export and position that each row comes from, so that later exports can be added."""
    every = F.struct("exported_at", "export_id", "pos", *LEDGER_COLUMNS)
    return (typed.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.max_by(every, F.struct("exported_at", "export_id", "pos")).alias("r")).select("r.*"))


def record_versions(typed: DataFrame) -> DataFrame:
    """Every version of each record with the time from which, and until which, it was the known one.

    Exports of the same moment take effect together, the larger export_id winning.  A record that is
    repeated unchanged starts no version, and one that an export lacks stays as it is.
    """
    body = F.struct(*[c for c in LEDGER_COLUMNS if c != "id"])
    known = (typed.where(F.col("id").isNotNull()).groupBy("id", "exported_at")
             .agg(F.max_by(body, F.struct("export_id", "pos")).alias("r")))
    in_time = Window.partitionBy("id").orderBy("exported_at")
    changed = known.withColumn("before", F.lag("r").over(in_time)).where(~F.col("r").eqNullSafe(F.col("before")))
    return changed.select("r.account_id", "id", *[f"r.{c}" for c in LEDGER_COLUMNS if c not in ("account_id", "id")],
                          F.col("exported_at").alias("valid_from"), F.lead("exported_at").over(in_time).alias("valid_to"))


def known_at(versions: DataFrame, moment) -> DataFrame:
    """The ledger as it was known at ``moment``, from ``record_versions``."""
    moment = F.lit(moment).cast("timestamp")
    return versions.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))) \
        .select(*LEDGER_COLUMNS)


def ledger(exports: DataFrame) -> DataFrame:
    return latest_ledger(typed_records(exports))


def parse_issues(exports: DataFrame) -> DataFrame:
    """Present, non-empty JSON values of typed fields whose typed value is NULL.

    Columns: export_id, id, field, raw_value.
    """
    recs = records(exports)
    fields = typed_fields(F.col("rec"))
    entries = [F.struct(F.lit(f).alias("field"), _text(F.col("rec"), f).alias("raw_value"),
                        fields[f].isNull().alias("failed")) for f in TYPED_FIELDS]
    return (recs.select("export_id", fields["id"].alias("id"), F.explode(F.array(*entries)).alias("e"))
            .where(F.col("e.raw_value").isNotNull() & (F.col("e.raw_value") != "") & F.col("e.failed"))
            .select("export_id", "id", "e.field", "e.raw_value"))


def export_sequence(exports: DataFrame) -> DataFrame:
    """Each export with the account's previous export (by exported_at, then export_id)."""
    w = Window.partitionBy("account_id").orderBy("exported_at", "export_id")
    return exports.select("export_id", "account_id", "exported_at",
                          F.lag("export_id").over(w).alias("previous_export_id"),
                          F.lag("exported_at").over(w).alias("previous_exported_at"))


def corrections(exports: DataFrame) -> DataFrame:
    """Records that changed, or were added back-dated, since the account's previous export."""
    seq = export_sequence(exports).where(F.col("previous_export_id").isNotNull())
    typed = typed_records(exports).where(F.col("id").isNotNull())
    w = Window.partitionBy("export_id", "id").orderBy(F.col("pos").desc())
    per_export = typed.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n", "pos", "exported_at")
    cur = per_export.join(seq.select("export_id", "previous_export_id", "previous_exported_at"), "export_id")
    prev = per_export.select(F.col("export_id").alias("previous_export_id"), "id",
                             F.struct(*RECORD_FIELDS).alias("p"))
    both = cur.join(prev, ["previous_export_id", "id"], "left")
    diffs = F.array_sort(F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"p.{c}")), F.lit(c)) for c in RECORD_FIELDS]),
        lambda x: x.isNotNull()))
    prev_day = P.utc_date("previous_exported_at")
    kind = (F.when(F.col("p").isNotNull() & (F.size(diffs) > 0), "changed")
            .when(F.col("p").isNull() & (F.col("date") <= prev_day), "backdated"))
    return (both.select("account_id", "export_id", "previous_export_id", "id", kind.alias("kind"),
                        F.when(F.col("p").isNotNull(), diffs)
                        .otherwise(F.array().cast("array<string>")).alias("changed_fields"))
            .where(F.col("kind").isNotNull()))


def key_problems(exports: DataFrame) -> DataFrame:
    """Missing ids per export, ids repeated inside an export, ids shared by accounts."""
    typed = typed_records(exports).select("export_id", "account_id", "id")
    missing = (typed.where(F.col("id").isNull()).groupBy("export_id")
               .agg(F.count(F.lit(1)).alias("records"))
               .select(F.lit("missing").alias("problem"), "export_id", F.lit(None).cast("bigint").alias("id"),
                       "records"))
    repeated = (typed.where(F.col("id").isNotNull()).groupBy("export_id", "id")
                .agg(F.count(F.lit(1)).alias("records")).where("records > 1")
                .select(F.lit("repeated").alias("problem"), "export_id", "id", "records"))
    shared = (typed.where(F.col("id").isNotNull()).select("id", "account_id").distinct()
              .groupBy("id").agg(F.count(F.lit(1)).alias("records")).where("records > 1")
              .select(F.lit("other_account").alias("problem"), F.lit(None).cast("bigint").alias("export_id"),
                      "id", "records"))
    return missing.unionByName(repeated).unionByName(shared)
