"""The updated daily table against a full recompute, and the reported change days against a plain comparison."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kopilka.operators.portfolio import DAILY_COLUMNS
from kopilka.plans import performance_updates as updates, portfolio
from kopilka.plans.common import materialize
from kopilka.sinks.store import TableStore
from kopilka.sources import bond_pages, candles

AS_OF = dt.date(2024, 12, 31)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(abs(a), abs(b))
    return a == b


def _by_series(rows):
    found = {}
    for r in rows:
        found.setdefault((r.account_id, r.ticker, r.original_currency, r.currency), {})[r["date"]] = tuple(r[c] for c in DAILY_COLUMNS)
    return found


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_update_equals_a_full_recompute(spark, data_root, tmp_path, dataset):
    data_dir = os.path.join(data_root, dataset)
    stored_at = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    exports = spark.read.parquet(f"{data_dir}/ledger_exports.parquet")
    early = str(tmp_path / "early")
    os.makedirs(early)
    exports.where(F.col("exported_at") <= F.lit(stored_at)).write.parquet(f"{early}/ledger_exports.parquet")
    for table in ("candle_responses", "bond_pages"):
        os.symlink(f"{data_dir}/{table}.parquet", f"{early}/{table}.parquet")
    old = _by_series(portfolio.daily_performance(spark, early, stored_at.date()).collect())
    new = _by_series(portfolio.daily_performance(spark, data_dir, AS_OF).collect())

    store = TableStore(spark, str(tmp_path / "tables"))
    report = updates.performance_by_change_day(spark, data_dir, stored_at, AS_OF, store).collect()
    assert _by_series(updates.stored_performance(store).collect()).keys() == new.keys()
    for series, days in _by_series(updates.stored_performance(store).collect()).items():
        assert days.keys() == new[series].keys()
        assert all(_close(a, b) for day, row in days.items() for a, b in zip(row, new[series][day]))
    assert len(report) == len(old.keys() | new.keys())
    for r in report:
        was, now = (side.get((r.account_id, r.ticker, r.original_currency, r.currency), {}) for side in (old, new))
        change = min((d for d in was.keys() | now.keys() if d not in was or d not in now
                      or not all(map(_close, was[d], now[d]))), default=None)
        assert r.change_day == change
        assert (r.kept, r.added, r.removed) == (sum(d < change for d in was), sum(d >= change for d in now), sum(d >= change for d in was))


def test_months_without_changes_keep_their_folders(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    store = TableStore(spark, str(tmp_path / "tables"))
    exports = spark.read.parquet(f"{data_dir}/ledger_exports.parquet")
    prices = materialize(candles.prices(spark.read.parquet(f"{data_dir}/candle_responses.parquet")))
    coupons = materialize(bond_pages.coupons(spark.read.parquet(f"{data_dir}/bond_pages.parquet")))
    updates.store_performance(store, exports, prices, coupons, dt.date(2024, 12, 10))
    before = updates._parts(store)
    added = updates.update_performance(store, exports, prices, coupons, AS_OF).collect()
    after = updates._parts(store)
    assert {p for p in after if p[:1].isdigit() and after[p] != before.get(p)} == {"2024-12-01"}
    assert {(r.change_day, r.added, r.removed) for r in added} == {(dt.date(2024, 12, 11), 21, 0)}
    again = updates.update_performance(store, exports, prices, coupons, AS_OF).collect()
    assert updates._parts(store) == after
    assert {(r.change_day, r.added, r.removed) for r in again} == {(None, 0, 0)}
    assert {r.kept for r in again} == {r.kept + r.added for r in added}
