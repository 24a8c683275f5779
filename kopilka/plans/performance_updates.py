"""The stored daily performance table, brought up to date from the earliest day that new exports change.

The table is stored month by month.  A version is a list of parts, each with the folder that
holds it, and readers switch to a new list as a whole.  An update writes only the months
in which a row changed and takes over the folders of all others.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from kopilka.operators import fx as FX
from kopilka.operators import portfolio as PF
from kopilka.plans.common import DEFAULT_AS_OF, landed, materialize, materialize_many, store_for
from kopilka.sinks.store import TableStore
from kopilka.sources import bond_pages as BP
from kopilka.sources import candles as C
from kopilka.sources import ledger as L

TABLE = "daily_performance_parts"
DEFAULT_STORED_AT = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
_RELATIVE = 1e-9
_FLOATS = [m for m in PF.MEASURES if m != "quantity"]


def _write(store: TableStore, df: DataFrame, name: str) -> str:
    path = f"{store.root}/{TABLE}-data/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def _write_months(store: TableStore, daily: DataFrame) -> dict[str, str]:
    """Writes the rows month by month; returns each month's folder."""
    path = f"{store.root}/{TABLE}-data/months-{uuid.uuid4().hex}"
    rows = daily.withColumn("month", F.trunc("date", "month").cast("string"))
    rows.repartition("month", "account_id").write.mode("errorifexists").partitionBy("month").parquet(path)
    written = store.spark.read.schema(rows.schema).parquet(path)
    return {r.month: f"{path}/month={r.month}" for r in written.select("month").distinct().collect()}


def _publish(store: TableStore, parts: dict[str, str]) -> None:
    rows = sorted(parts.items())
    store.publish(store.spark.createDataFrame(rows, "part string, value string").coalesce(1), TABLE, key=["part"])


def _parts(store: TableStore) -> dict[str, str]:
    return {r.part: r.value for r in store.read(TABLE).collect()}


def _read_months(spark: SparkSession, parts: dict[str, str], since: str = "") -> DataFrame:
    """The stored rows of all months from ``since`` on."""
    paths = [value for part, value in sorted(parts.items()) if part[:1].isdigit() and part >= since]
    schema = spark.read.parquet(parts["rowless"]).schema
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def stored_performance(store: TableStore) -> DataFrame:
    """The daily performance table as last stored."""
    return _read_months(store.spark, _parts(store))


def store_performance(store: TableStore, exports: DataFrame, prices: DataFrame, coupons: DataFrame, as_of: dt.date) -> None:
    """Stores the daily performance of ``exports`` through ``as_of``, with what a later update needs."""
    records = _write(store, L.latest_records(L.typed_records(exports)), "records")
    ledger = store.spark.read.parquet(records).select(*L.LEDGER_COLUMNS)
    factors = FX.fx_daily_factors(FX.fx_rates(prices), as_of)
    daily = PF.daily_performance(ledger, prices, coupons, factors, as_of)
    _publish(store, {**_write_months(store, daily), "rowless": _write(store, daily.limit(0), "rowless"), "records": records,
                     "exports": _write(store, exports.select("export_id"), "exports"), "as_of": str(as_of)})


def _first_days(old: DataFrame, new: DataFrame, touched: DataFrame, stored_to: dt.date, as_of: dt.date,
                stored_series: DataFrame) -> DataFrame:
    """Every series of either ledger with the first day that may differ (``since``) and the account's ``start``.

    Accounts that no new record touches only gain the days after ``stored_to``.  In the others, a series
    changes from the first day whose sums differ, or wholly when it is new or the account starts on another day.
    A series that is gone has no start.
    """
    next_day = F.lit(min(stored_to, as_of) + dt.timedelta(days=1))
    before, after = (ledger.join(touched, "account_id", "left_semi") for ledger in (old, new))
    sums = ["dq", "dspent", "dfees", "dgot", "ddivs"]
    key = ["account_id", "instrument", "date"]
    was, now = (PF.daily_flows(ledger).select(*key, F.struct(*sums).alias(name))
                for ledger, name in ((before, "was"), (after, "now")))
    changed = (was.join(now, key, "full").where(~F.col("was").eqNullSafe(F.col("now")))
               .groupBy("account_id", F.col("instrument").alias("ticker")).agg(F.min("date").alias("changed")))

    def starts(ledger: DataFrame, name: str) -> DataFrame:
        return ledger.where("date is not null").groupBy("account_id").agg(F.min("date").alias(name))

    moved = starts(before, "was").join(starts(after, "now"), "account_id", "full") \
        .where(~F.col("was").eqNullSafe(F.col("now"))).select("account_id", F.least("was", "now").alias("moved"))
    series = PF.reporting_series(new).join(starts(new, "start"), "account_id")
    known = stored_series.select(*[F.col(c).alias(f"_{c}") for c in PF.SERIES_KEY], F.lit(True).alias("known"))
    both = series.join(known, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PF.SERIES_KEY], "full")
    named = both.select(*[F.when(F.col("start").isNull(), F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in PF.SERIES_KEY],
                        "ticker_full", "start", "known")
    whole = F.when(F.col("known").isNull(), F.col("start")).when(F.col("start").isNull(), F.lit("0001-01-01").cast("date"))
    return (named.join(changed, ["account_id", "ticker"], "left").join(moved, "account_id", "left")
            .select(*PF.SERIES_KEY, "ticker_full", "start", F.least(next_day, "changed", "moved", whole).alias("since")))


def _differs(column: str) -> Column:
    a, b = F.col(f"old.{column}"), F.col(f"new.{column}")
    if column not in _FLOATS:
        return ~a.eqNullSafe(b)
    return (a.isNull() != b.isNull()) | F.coalesce(F.abs(a - b) > _RELATIVE * F.greatest(F.abs(a), F.abs(b)), F.lit(False))


def update_performance(store: TableStore, exports: DataFrame, prices: DataFrame, coupons: DataFrame, as_of: dt.date) -> DataFrame:
    """Takes the exports that the stored table lacks into it, and brings it to ``as_of``.

    Each series resumes from its stored row of the day before its first change.  Returns one row for each series of the
    old or the new table: the series key, change_day (NULL if nothing changed), and its rows kept, added and removed.
    Without new exports and days the stored table stays as it is.
    """
    spark, parts = store.spark, _parts(store)
    stored_to = dt.date.fromisoformat(parts["as_of"])
    fresh = exports.join(spark.read.parquet(parts["exports"]), "export_id", "left_anti")
    counts = _read_months(spark, parts).groupBy(*PF.SERIES_KEY).agg(F.count("*").alias("stored"))
    if stored_to == as_of and fresh.isEmpty():
        none = F.lit(0).cast("bigint")
        return counts.select(*PF.SERIES_KEY, F.lit(None).cast("date").alias("change_day"), F.col("stored").alias("kept"),
                             none.alias("added"), none.alias("removed"))

    old = spark.read.parquet(parts["records"])
    typed = materialize(L.typed_records(fresh).where("id is not null"))
    records = _write(store, L.latest_records(old.unionByName(typed.select(*old.columns))), "records")
    new = spark.read.parquet(records).select(*L.LEDGER_COLUMNS)
    # a record may have moved to another account, which changes both
    touched = (typed.select("account_id").union(old.join(typed.select("id").distinct(), "id", "left_semi").select("account_id"))
               .distinct())
    at_end = _read_months(spark, parts, str(stored_to.replace(day=1))).where(F.col("date") == F.lit(stored_to))
    series = materialize(_first_days(old, new, touched, stored_to, as_of, at_end))

    named = series.select(*[F.col(c).alias(f"_{c}") for c in PF.SERIES_KEY], F.col("since").alias("_since"))
    mine = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PF.SERIES_KEY]
    earliest = series.agg(F.min("since")).first()[0]
    from_month = str((max(earliest, dt.date(1, 1, 2)) - dt.timedelta(days=1)).replace(day=1)) if earliest else "9"
    stored = _read_months(spark, parts, from_month).join(named, mine)
    before = stored.where(F.col("date") == F.date_sub("_since", 1)).select(*PF.DAILY_COLUMNS)
    factors = FX.fx_daily_factors(FX.fx_rates(prices), as_of)
    live = series.where("start is not null")
    spans = PF.resumed_spans(live, PF.daily_flows(new), before, factors, as_of)
    rows = materialize(PF.value_spans(spans, prices, coupons, new, factors, as_of).select(*PF.DAILY_COLUMNS))

    measured = [c for c in PF.DAILY_COLUMNS if c not in (*PF.SERIES_KEY, "date")]
    sides = [df.select(F.struct(*PF.SERIES_KEY).alias("series"), "date", F.struct(*measured).alias(name))
             for df, name in ((stored.where("date >= _since"), "old"), (rows, "new"))]
    differs = F.col("old").isNull() | F.col("new").isNull()
    for column in measured:
        differs = differs | _differs(column)
    compared = materialize(sides[0].join(sides[1], ["series", "date"], "full")
                           .select("series", "date", F.col("old").isNotNull().alias("was"), F.col("new").isNotNull().alias("now"),
                                   differs.alias("differs")))
    days = compared.groupBy("series").agg(F.min(F.when(F.col("differs"), F.col("date"))).alias("change_day"))
    moved = (compared.join(days, "series").where("date >= change_day").groupBy("series")
             .agg(F.first("change_day").alias("change_day"), F.count(F.when(F.col("now"), 1)).alias("added"),
                  F.count(F.when(F.col("was"), 1)).alias("removed")))
    held = counts.select(F.struct(*PF.SERIES_KEY).alias("series"), "stored")
    zero = F.lit(0).cast("bigint")
    report = materialize(held.join(moved, "series", "full").select(
        "series.*", "change_day", (F.coalesce("stored", zero) - F.coalesce("removed", zero)).alias("kept"),
        F.coalesce("added", zero).alias("added"), F.coalesce("removed", zero).alias("removed")))

    months = {str(r[0]) for r in compared.where("differs").select(F.trunc("date", "month")).distinct().collect()}
    of_month = F.trunc("date", "month").cast("string").isin(*months)
    kept = _read_months(spark, {p: v for p, v in parts.items() if p in months or p == "rowless"}).join(named, mine).where("date < _since")
    written = _write_months(store, kept.select(*PF.DAILY_COLUMNS).unionByName(rows.where(of_month))) if months else {}
    same = {p: v for p, v in parts.items() if p not in months}
    _publish(store, {**same, **written, "records": records, "as_of": str(as_of),
                     "exports": _write(store, exports.select("export_id"), "exports")})
    return report


def performance_by_change_day(spark: SparkSession, data_dir: str, stored_at: dt.datetime = DEFAULT_STORED_AT,
                              as_of: dt.date = DEFAULT_AS_OF, store: TableStore | None = None) -> DataFrame:
    """Store the daily table as of ``stored_at``, take in all later exports, and report what changed in each series."""
    store = store_for(spark, data_dir, store)
    exports = landed(spark, data_dir, "ledger_exports")
    prices, coupons = materialize_many(C.prices(landed(spark, data_dir, "candle_responses")),
                                       BP.coupons(landed(spark, data_dir, "bond_pages")))
    store_performance(store, exports.where(F.col("exported_at") <= F.lit(stored_at)), prices, coupons, stored_at.date())
    return update_performance(store, exports, prices, coupons, as_of)
