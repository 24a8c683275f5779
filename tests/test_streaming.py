"""Streaming jobs: input landing in two waves with a restart in between equals the batch job."""

import tempfile

import pytest
from pyspark.sql import functions as F

from kopilka.plans import bank, grocery, portfolio
from kopilka.sinks.store import TableStore
from kopilka.streaming import jobs

COPY = ["statement_files", "ledger_exports", "candle_responses", "order_pages", "receipt_pages",
        "order_list_pages", "order_lines", "product_map", "category_map", "bond_pages"]


def _land(spark, src_dir, dst_dir, name, wave):
    """Write one wave (half) of a landed table as new Parquet files in a table folder."""
    df = spark.read.parquet(f"{src_dir}/{name}.parquet")
    key = df.columns[0]
    part = df.where((F.abs(F.hash(key)) % 2) == wave)
    part.repartition(3).write.mode("append").parquet(f"{dst_dir}/{name}.parquet")


@pytest.fixture()
def landing(spark, small_dir):
    dst = tempfile.mkdtemp(prefix="kopilka-landing-")
    return small_dir, dst


def _same(a, b):
    ra = sorted(map(repr, a.collect()))
    rb = sorted(map(repr, b.collect()))
    assert ra == rb


@pytest.mark.parametrize("job,batch,tables", [
    (jobs.statement_stream_ingest, bank.statement_load, ["statement_files", "category_map"]),
    (jobs.ledger_stream_upsert, portfolio.ledger_load, ["ledger_exports"]),
    (jobs.price_stream_ingest, portfolio.price_load, ["candle_responses"]),
    (jobs.receipt_stream_load, grocery.grocery_receipt_sync,
     ["order_pages", "receipt_pages", "order_list_pages", "order_lines", "product_map"]),
])
def test_two_waves_with_restart_equal_batch(spark, landing, job, batch, tables):
    src, dst = landing
    store = TableStore(spark, tempfile.mkdtemp(prefix="kopilka-store-"))
    static = [t for t in tables if t in ("category_map", "order_list_pages", "order_lines", "product_map")]
    streamed = [t for t in tables if t not in static]
    for t in static:
        _land(spark, src, dst, t, 0)
        _land(spark, src, dst, t, 1)
    for t in streamed:
        _land(spark, src, dst, t, 0)
    first = job(spark, dst, store=store, max_files_per_trigger=1)
    first.count()
    for t in streamed:
        _land(spark, src, dst, t, 1)
    final = job(spark, dst, store=store, max_files_per_trigger=1)
    again = job(spark, dst, store=store)
    expected = batch(spark, dst, store=TableStore(spark, tempfile.mkdtemp(prefix="kopilka-batch-")))
    _same(final, expected)
    _same(again, expected)


def test_statement_batches_are_appended_without_copies(spark, landing):
    src, dst = landing
    store = TableStore(spark, tempfile.mkdtemp(prefix="kopilka-store-"))
    _land(spark, src, dst, "statement_files", 0)
    first = set(jobs.statement_stream_ingest(spark, dst, store=store).inputFiles())
    _land(spark, src, dst, "statement_files", 1)
    both = jobs.statement_stream_ingest(spark, dst, store=store)
    assert first < set(both.inputFiles()) == set(store.read("transactions").inputFiles())
    _same(store.read("transactions"), both)


def test_performance_stream_matches_batch(spark, landing):
    src, dst = landing
    for t in ("ledger_exports", "candle_responses", "bond_pages"):
        _land(spark, src, dst, t, 0)
        if t == "bond_pages":
            _land(spark, src, dst, t, 1)
    store = TableStore(spark, tempfile.mkdtemp(prefix="kopilka-store-"))
    jobs.performance_stream_refresh(spark, dst, store=store).count()
    for t in ("ledger_exports", "candle_responses"):
        _land(spark, src, dst, t, 1)
    final = jobs.performance_stream_refresh(spark, dst, store=store)
    expected = portfolio.daily_performance(spark, dst)
    assert final.count() == expected.count()
    key = ["account_id", "ticker", "original_currency", "currency", "date"]
    diff = final.exceptAll(expected).select(*key).limit(5).collect()
    assert not diff, diff
