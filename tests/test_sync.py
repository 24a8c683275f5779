"""The full sync stopped part-way and restarted publishes the same tables as one uninterrupted run."""

import os
import tempfile

from kopilka.plans import sync
from kopilka.sinks.store import TableStore

TABLES = ["transactions", "category_map", "ledger", "prices", "coupons", "order_lines", "product_map",
          "daily_performance", "current_performance", "weekly_performance"]


def _rows(store, name):
    return sorted(map(repr, store.read(name).collect()))


def test_restart_equals_one_run(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    stopped = TableStore(spark, tempfile.mkdtemp(prefix="kopilka-sync-"))
    first = sync.full_sync_run(spark, data_dir, store=stopped, stop_after="prices")
    assert {r["step"] for r in first.collect()} == {"statements", "ledger", "prices"}
    assert not stopped.exists("daily_performance")
    resumed = sync.full_sync_restart(spark, data_dir, store=stopped)
    assert {r["step"] for r in resumed.collect()} == set(sync.STEPS)
    assert len({r["run"] for r in resumed.collect()}) == 1
    whole = TableStore(spark, tempfile.mkdtemp(prefix="kopilka-sync-"))
    sync.full_sync_run(spark, data_dir, store=whole)
    for name in TABLES:
        assert _rows(stopped, name) == _rows(whole, name), name
    # A restart with nothing unfinished starts a new complete run.
    again = sync.full_sync_restart(spark, data_dir, store=stopped)
    assert {r["step"] for r in again.collect()} == set(sync.STEPS)
