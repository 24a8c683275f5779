"""Alerts on low broker cash while ledger exports keep arriving.

After each batch of exports, the alerts of the accounts that it touches are worked
out anew and compared with those raised so far.  Only the differences are
written: an alert raised (``change`` 1) or withdrawn (-1).  A listener can follow
these changes, and their sum is the list of standing alerts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from kopilka.operators.cash import low_balances
from kopilka.plans.common import DEFAULT_AS_OF, landed, materialize, prepare, store_for
from kopilka.sinks.store import TableStore
from kopilka.sources.ledger import ledger as typed_ledger
from kopilka.streaming.jobs import _paths, ledger_stream_upsert
from kopilka.streaming.sink import BatchSink

ALERT = "account_id bigint, currency string, below_since date, alert_date date, back_on date, lowest decimal(38,6)"
ALERT_COLUMNS = [column.split()[0] for column in ALERT.split(", ")]
PROGRESS = "ledger_batch bigint, settings string"


class AlertLog:
    """Alerts raised and withdrawn, one batch for each refresh.

    A refresh counts once its progress record is written.  One that stopped before is
    ignored and done again under a new number, so no alert is lost or repeated.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.changes, self.progress = BatchSink(spark, f"{root}/changes"), BatchSink(spark, f"{root}/progress")

    def finished(self) -> list[int]:
        return [number for number, _ in self.progress.batches()]

    def last(self):
        """What the last refresh had seen, or None."""
        finished = self.finished()
        return self.progress.read(PROGRESS, {finished[-1]}).first() if finished else None

    def events(self) -> DataFrame:
        """Every change so far, with its refresh in ``_batch``."""
        return self.changes.read(f"{ALERT}, change bigint", set(self.finished()))

    def standing(self) -> DataFrame:
        return self.events().groupBy(*ALERT_COLUMNS).agg(F.sum("change").alias("change")).where("change > 0").select(*ALERT_COLUMNS)

    def write(self, changes: DataFrame, seen: tuple[int, str]) -> None:
        number = max([n for n, _ in self.changes.batches()] + self.finished(), default=0) + 1
        self.changes.write(changes, number)
        self.progress.write(changes.sparkSession.createDataFrame([seen], PROGRESS), number)


def balance_alert_stream(spark: SparkSession, data_dir: str, limit: float = 0, days: int = 3, as_of: dt.date = DEFAULT_AS_OF,
                         store: TableStore | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Standing alerts on broker cash that stayed below ``limit`` for at least ``days`` days, through ``as_of``.

    Late and corrected records change or withdraw alerts.  A later ``as_of`` raises those that time alone brings.
    """
    prepare(spark)
    store = store_for(spark, data_dir, store)
    log = AlertLog(spark, f"{store.root}/_streams/balance_alert_stream")
    records = BatchSink(spark, _paths(store, "ledger_stream_upsert")[0])
    schema = typed_ledger(landed(spark, data_dir, "ledger_exports").limit(0)).schema
    settings = f"below {limit} for {days} days as of {as_of}"

    def refresh() -> None:
        top = max((number for number, _ in records.batches()), default=-1)
        last = log.last()
        anew = last is None or last.settings != settings
        if top < 0 or not (anew or top > last.ledger_batch):
            return
        ledger, before = records.latest(schema, ["id"]), log.standing()
        if not anew:
            # an operation may have moved, so the accounts that its earlier versions named count too
            versions = records.read(schema)
            changed = versions.where(F.col("_batch") > last.ledger_batch).select("id").distinct()
            accounts = materialize(versions.join(changed, "id", "left_semi").select("account_id").distinct())
            ledger, before = (rows.join(accounts, "account_id", "left_semi") for rows in (ledger, before))
        now = low_balances(ledger, as_of, limit, days)
        changes = (now.withColumn("change", F.lit(1)).unionByName(before.withColumn("change", F.lit(-1)))
                   .groupBy(*ALERT_COLUMNS).agg(F.sum("change").alias("change")).where("change <> 0"))
        log.write(changes, (top, settings))

    ledger_stream_upsert(spark, data_dir, store, max_files_per_trigger, after_batch=refresh)
    refresh()  # for other settings than last time, or exports that another job has loaded
    return log.standing()
