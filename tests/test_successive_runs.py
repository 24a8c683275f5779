"""Runs that build on each other, and reports in display order."""

import datetime as dt
import glob
import os
import tempfile

import pyarrow.parquet as pq

from kopilka.plans import portfolio, sync
from kopilka.sinks.store import TableStore


def test_runs_carry_their_tables_on(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    store = TableStore(spark, tempfile.mkdtemp(prefix="kopilka-runs-"))
    all_landed = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)  # the last statements land in 2025
    times = [sync.RUN_TIMES[0], all_landed, all_landed]
    rows = {(r.run, r.table_name): (r["rows"], r.added) for r in sync.successive_sync_runs(spark, data_dir, times, store).collect()}
    assert len(rows) == 24
    whole = TableStore(spark, tempfile.mkdtemp(prefix="kopilka-run-"))
    sync.full_sync_run(spark, data_dir, store=whole, stop_after="grocery")
    for name in ("order_lines", "category_map", "product_map"):
        assert rows[2, name][0] - rows[1, name][0] == rows[2, name][1] and rows[3, name] == (rows[2, name][0], 0)
        assert sorted(map(repr, store.read(name).collect())) == sorted(map(repr, whole.read(name).collect()))
    assert rows[2, "category_map"][1] > 0 and rows[1, "transactions"][0] < rows[2, "transactions"][0]
    assert len(store.versions("order_lines")) == 3


def _key(report, r):
    """Python sort key of the display order within an account."""
    day = -r["date"].toordinal()
    if report == "current":
        return day, r["share"] is not None, -(r["share"] or 0)
    text = r["ticker"] if report == "daily" else r["ticker_full"]
    return day, text is None, (text or "").encode()


def test_reports_in_display_order(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    store = TableStore(spark, tempfile.mkdtemp(prefix="kopilka-reports-"))
    found = portfolio.ordered_reports(spark, data_dir, store=store).collect()
    total = 0
    for report in ("daily", "current", "weekly"):
        folder = store.current_path(f"{report}_report").removeprefix("file:")
        rows = [r for f in sorted(glob.glob(f"{folder}/part-*")) for r in pq.read_table(f).to_pylist()]
        accounts, lists = {}, {}
        for r in rows:
            accounts.setdefault(r["account_id"], []).append(_key(report, r))
            lists.setdefault((r["account_id"], r["currency"]), []).append((_key(report, r), r["position"]))
        assert all(keys == sorted(keys) for keys in accounts.values())
        for keys in lists.values():
            first = {}
            for n, (key, _) in enumerate(keys, 1):
                first.setdefault(key, n)
            assert all(position == first[key] for key, position in keys)
        total += len(rows)
    assert len(found) == total > 0
