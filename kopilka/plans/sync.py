"""The whole sync as one job: statements, ledger, prices, coupons, groceries, the refresh, the reports.

Every step publishes complete table versions (see ``TableStore``) and then
records itself in the run log ``<store>/_sync/<run>/<step>``.  A restart
resumes the latest unfinished run: steps already recorded are skipped, the
others run again from the landed inputs.  Steps are pure functions of those
inputs, so every published table ends as after one uninterrupted run.  The
performance refresh reads the ledger, prices and coupons that the earlier
steps of the same run published, and the current and weekly reports read the
stored daily table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from kopilka.operators import fx as FX
from kopilka.operators import portfolio as PF
from kopilka.plans import bank, grocery, portfolio
from kopilka.plans.common import DEFAULT_AS_OF, landed, prepare, store_for
from kopilka.sinks.store import TableStore

STEPS = ["statements", "ledger", "prices", "coupons", "grocery", "performance", "reports"]
# When the runs of ``successive_sync_runs`` take place.
RUN_TIMES = tuple(dt.datetime(y, m, 1, tzinfo=dt.timezone.utc) for y, m in ((2024, 10), (2024, 12), (2025, 2)))
_LOG_SCHEMA = "run string, step string, tables string, finished_at timestamp"


def _refresh(store: TableStore, ledger: DataFrame, prices: DataFrame, coupons: DataFrame, as_of) -> DataFrame:
    factors = FX.fx_daily_factors(FX.fx_rates(prices), as_of)
    daily = PF.daily_performance(ledger, prices, coupons, factors, as_of).withColumn("month", F.trunc("date", "month"))
    return store.publish_and_read(daily.repartition("month", "account_id"), "daily_performance", partition_by=["month"])


def _step(spark, data_dir, store, step, as_of) -> list[str]:
    if step == "statements":
        bank.statement_load(spark, data_dir, store)
        return ["transactions", "category_map"]
    if step == "ledger":
        portfolio.ledger_load(spark, data_dir, store)
        return ["ledger", "ledger_rejects"]
    if step == "prices":
        portfolio.price_load(spark, data_dir, store)
        return ["prices", "price_rejects"]
    if step == "coupons":
        portfolio.coupon_load(spark, data_dir, store)
        return ["coupons", "bond_page_rejects"]
    if step == "grocery":
        grocery.grocery_receipt_sync(spark, data_dir, store)
        return ["order_lines", "grocery_rejects", "product_map"]
    if step == "performance":
        _refresh(store, store.read("ledger"), store.read("prices"), store.read("coupons"), as_of)
        return ["daily_performance"]
    if step == "reports":
        daily = store.read("daily_performance").drop("month")
        current = PF.current_performance(daily).withColumn("date", F.lit(as_of).cast("date"))
        store.publish(PF.report_order(current, "current").drop("date"), "current_performance")
        store.publish(PF.report_order(PF.weekly_performance(daily), "weekly"), "weekly_performance")
        return ["current_performance", "weekly_performance"]
    raise ValueError(step)


class RunLog:
    def __init__(self, spark: SparkSession, store: TableStore):
        self.spark, self.root = spark, f"{store.root}/_sync"

    def _fs(self, path):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm

    def entries(self) -> list[tuple[str, str]]:
        """(run, step) of every recorded step."""
        fs, root, jvm = self._fs(self.root)
        if not fs.exists(root):
            return []
        out = []
        for run in fs.listStatus(root):
            for step in fs.listStatus(run.getPath()):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(step.getPath(), "_SUCCESS")):
                    out.append((run.getPath().getName(), step.getPath().getName()))
        return out

    def record(self, run: str, step: str, tables: list[str]) -> None:
        row = [(run, step, ",".join(tables), dt.datetime.now(dt.timezone.utc))]
        self.spark.createDataFrame(row, _LOG_SCHEMA).coalesce(1).write.mode("errorifexists") \
            .parquet(f"{self.root}/{run}/{step}")

    def read(self, run: str) -> DataFrame:
        return self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.root}/{run}/*")


def _execute(spark, data_dir, store, run, done, as_of, stop_after) -> DataFrame:
    log = RunLog(spark, store)
    for step in STEPS:
        if step in done:
            continue
        tables = _step(spark, data_dir, store, step, as_of)
        log.record(run, step, tables)
        if stop_after == step:
            break
    summary = log.read(run)
    return summary.select("run", "step", F.explode(F.split("tables", ",")).alias("table"), "finished_at")


def full_sync_run(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                  store: TableStore | None = None, stop_after: str | None = None) -> DataFrame:
    """Run every step in order as a new run; returns (run, step, table, finished_at) per published table.

    ``stop_after`` ends the run after that step, as an interruption would.
    """
    prepare(spark)
    store = store_for(spark, data_dir, store)
    run = dt.datetime.now(dt.timezone.utc).strftime("run-%Y%m%dT%H%M%S%f-") + uuid.uuid4().hex[:6]
    return _execute(spark, data_dir, store, run, set(), as_of, stop_after)


def full_sync_restart(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                      store: TableStore | None = None) -> DataFrame:
    """Finish the latest unfinished run, skipping its recorded steps; start a new run if none is unfinished."""
    prepare(spark)
    store = store_for(spark, data_dir, store)
    entries = RunLog(spark, store).entries()
    runs: dict[str, set[str]] = {}
    for run, step in entries:
        runs.setdefault(run, set()).add(step)
    unfinished = sorted(r for r, steps in runs.items() if not set(STEPS) <= steps)
    if not unfinished:
        return full_sync_run(spark, data_dir, as_of, store)
    run = unfinished[-1]
    return _execute(spark, data_dir, store, run, runs[run], as_of, None)


def successive_sync_runs(spark: SparkSession, data_dir: str, times=RUN_TIMES,
                         store: TableStore | None = None) -> DataFrame:
    """Sync once at each of ``times`` with what had landed by then; returns the rows of every table per run.

    Order lines and label maps carry on from the version that the run before
    published (the first run takes the landed ones), so orders are loaded once and
    labels stay.  All other tables are made afresh.  ``added`` counts the rows new
    in a carried table.
    """
    store = store_for(spark, data_dir, store)
    carried = {name: landed(spark, data_dir, name) for name in ("order_lines", "category_map", "product_map")}
    sizes = {name: table.count() for name, table in carried.items()}
    summary = []
    for run, time in enumerate(times, 1):
        def arrived(name: str, column: str) -> DataFrame:
            return landed(spark, data_dir, name).where(F.col(column) <= F.lit(time.isoformat()).cast("timestamp"))

        fresh = {"ledger": portfolio.publish_ledger(store, arrived("ledger_exports", "exported_at")),
                 "prices": portfolio.publish_prices(store, landed(spark, data_dir, "candle_responses")),
                 "coupons": portfolio.publish_coupons(store, arrived("bond_pages", "fetched_at"))}
        fresh["performance"] = _refresh(store, *fresh.values(), time.date())
        fresh["transactions"], carried["category_map"] = bank.publish_statements(
            store, arrived("statement_files", "modification_time"), carried["category_map"])
        carried["order_lines"], carried["product_map"] = grocery.publish_groceries(
            store, landed(spark, data_dir, "order_list_pages"), arrived("order_pages", "fetched_at"),
            landed(spark, data_dir, "receipt_pages"), carried["order_lines"], carried["product_map"])
        summary += [(run, name, table.count(), None) for name, table in fresh.items()]
        for name, table in carried.items():
            rows = table.count()
            summary.append((run, name, rows, rows - sizes[name]))
            sizes[name] = rows
    return spark.createDataFrame(summary, "run int, table_name string, rows bigint, added bigint")
