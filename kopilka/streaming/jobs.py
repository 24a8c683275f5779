"""Structured Streaming versions of the loading jobs.

Each job reads a landed table as a stream of arriving Parquet files, keeps
its progress in a checkpoint under the shared folder, writes every
micro-batch exactly once through ``BatchSink`` and, run with
``trigger(availableNow=True)``, returns the resulting table once all input
that has arrived is processed.  Stopping and restarting a job at any point
resumes from the checkpoint; the final table is the same as after one
uninterrupted run, and equal to the batch job over the whole input.

Merging by key uses Structured Streaming's own state store: a streaming
``groupBy(key).agg(max_by(...))`` in update mode emits, per batch, the new
current row of every key the batch touched; reading the sink keeps, per
key, the row of its latest batch, and merges batches as they add up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from kopilka.operators import grocery as G
from kopilka.plans.common import landed, prepare, store_for
from kopilka.sinks.store import TableStore
from kopilka.sources import candles as C
from kopilka.sources import grocery_pages as GP
from kopilka.sources import ledger as L
from kopilka.sources import statements as S
from kopilka.sources.tables import stream_table
from kopilka.streaming.sink import BatchSink

# Refreshes of the daily table that a reader combines before they are merged into one.
MOST_LIVE_REFRESHES = 20


def _run(stream: DataFrame, sink: BatchSink, checkpoint: str, transform=None, output_mode: str = "append",
         after_batch: Callable[[], None] | None = None) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        sink.write(transform(batch) if transform else batch, batch_id)
        if after_batch:
            after_batch()

    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _paths(store: TableStore, job: str) -> tuple[str, str]:
    base = f"{store.root}/_streams/{job}"
    return f"{base}/output", f"{base}/checkpoint"


def statement_stream_ingest(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed rows of every landed statement file, appended exactly once per file to the table ``transactions``.

    The table takes each batch's folder as it is, so a run writes only the rows of new files.
    """
    prepare(spark)
    store = store_for(spark, data_dir, store)
    out, ckpt = _paths(store, "statement_stream_ingest")
    sink = BatchSink(spark, out)
    stream = stream_table(spark, data_dir, "statement_files", max_files_per_trigger)
    _run(stream, sink, ckpt, transform=S.transactions)
    key = ["path", "line_no"]
    if batches := sink.batches():
        return store.publish_folders([path for _, path in batches], "transactions", key)
    return store.publish_and_read(S.transactions(landed(spark, data_dir, "statement_files").limit(0)), "transactions", key=key)


def ledger_stream_upsert(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                         max_files_per_trigger: int | None = None, after_batch: Callable[[], None] | None = None) -> DataFrame:
    """The ledger kept current as exports arrive: newest version of each id wins.

    ``after_batch`` is called once a batch of exports is stored, and again if a restart repeats the batch.
    """
    prepare(spark)
    store = store_for(spark, data_dir, store)
    out, ckpt = _paths(store, "ledger_stream_upsert")
    sink = BatchSink(spark, out)
    typed = L.typed_records(stream_table(spark, data_dir, "ledger_exports", max_files_per_trigger))
    order = F.struct("exported_at", "export_id", "pos")
    body = F.struct(*[c for c in L.LEDGER_COLUMNS if c != "id"])
    merged = (typed.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.max_by(body, order).alias("r"), F.max(order).alias("version")))
    flat = [F.col("r.account_id").alias("account_id"), F.col("id")] + \
        [F.col(f"r.{c}").alias(c) for c in L.LEDGER_COLUMNS if c not in ("account_id", "id")]
    _run(merged, sink, ckpt, transform=lambda b: b.select(*flat), output_mode="update", after_batch=after_batch)
    schema = L.ledger(landed(spark, data_dir, "ledger_exports").limit(0)).schema
    return sink.latest(schema, ["id"]).select(*L.LEDGER_COLUMNS)


def price_stream_ingest(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """One candle per (ticker, time) as responses arrive, the largest response_id winning."""
    prepare(spark)
    store = store_for(spark, data_dir, store)
    out, ckpt = _paths(store, "price_stream_ingest")
    sink = BatchSink(spark, out)
    typed = C.typed_candles(stream_table(spark, data_dir, "candle_responses", max_files_per_trigger))
    body = F.struct("o", "c", "h", "l", "v", "interval")
    merged = (typed.where(F.col("time").isNotNull()).groupBy("ticker", "time")
              .agg(F.max_by(body, "response_id").alias("k")))
    flat = ["ticker", "k.o", "k.c", "k.h", "k.l", "k.v", "time", "k.interval"]
    _run(merged, sink, ckpt, transform=lambda b: b.select(*flat), output_mode="update")
    schema = C.prices(landed(spark, data_dir, "candle_responses").limit(0)).schema
    return sink.latest(schema, ["ticker", "time"]).select(*C.PRICE_COLUMNS)


def receipt_stream_load(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored lines plus the lines of each new order, loaded once both of its pages have arrived.

    Order pages and receipt pages are two streams, each parsed once into a sink
    of its own.  They meet when the result is read, as do the order lists and
    the stored lines, so pages may land in any order and no stream keeps state.
    """
    prepare(spark)
    store = store_for(spark, data_dir, store)
    stored = landed(spark, data_dir, "order_lines")
    fresh = G.new_orders(GP.order_list_extract(landed(spark, data_dir, "order_list_pages")), stored) \
        .select("order_id").distinct()

    def arrived(table: str, parse) -> DataFrame:
        out, ckpt = _paths(store, f"receipt_stream_load/{table}")
        sink = BatchSink(spark, out)
        _run(stream_table(spark, data_dir, table, max_files_per_trigger), sink, ckpt, transform=parse)
        return sink.read(parse(landed(spark, data_dir, table).limit(0)).schema).drop("_batch")

    links = arrived("order_pages", GP.receipt_links)
    lines = arrived("receipt_pages", lambda pages: GP.receipt_lines(GP.receipt_rows(pages)))
    loaded = (links.join(fresh, "order_id", "left_semi")
              .join(lines.where(F.col("date").isNotNull()), "receipt_id").select(*GP.ORDER_LINE_COLUMNS))
    return stored.select(*GP.ORDER_LINE_COLUMNS).unionByName(loaded)


def performance_stream_refresh(spark: SparkSession, data_dir: str, as_of=None,
                               store: TableStore | None = None) -> DataFrame:
    """The daily performance table kept current as ledger exports and candle responses arrive.

    The ledger and price streams run first (each merges its batches by key).
    Only accounts touched since the last refresh are recomputed: accounts
    with new or corrected ledger records, also those that an operation left, and
    accounts holding an instrument with new candles (every account when the rate
    instrument, the bond pages or ``as_of`` changed).  Each
    refresh writes the recomputed accounts as one batch plus a progress
    record naming the ledger and price batches it consumed; the table keeps,
    per account, the rows of its latest refresh.  Only refreshes that still hold
    such rows are read, and when they are more than ``MOST_LIVE_REFRESHES``, their
    rows are written together as one.
    """
    from kopilka.operators import fx as FX
    from kopilka.operators import portfolio as PF
    from kopilka.plans.common import DEFAULT_AS_OF
    from kopilka.sources import bond_pages as BP

    as_of = as_of or DEFAULT_AS_OF
    prepare(spark)
    store = store_for(spark, data_dir, store)
    ledger = ledger_stream_upsert(spark, data_dir, store)
    prices = price_stream_ingest(spark, data_dir, store)
    ledger_sink = BatchSink(spark, _paths(store, "ledger_stream_upsert")[0])
    price_sink = BatchSink(spark, _paths(store, "price_stream_ingest")[0])
    base = f"{store.root}/_streams/performance_stream_refresh"
    rows_sink, progress_sink = BatchSink(spark, f"{base}/rows"), BatchSink(spark, f"{base}/progress")
    accounts_sink = BatchSink(spark, f"{base}/accounts")  # whose rows each refresh replaced, also by none
    progress_schema = "refresh bigint, ledger_batch bigint, price_batch bigint, pages string, as_of string"
    progress = progress_sink.read(spark.createDataFrame([], progress_schema).schema)
    done = {r["refresh"]: r for r in progress.collect()}
    committed = {b for b, _ in rows_sink.batches()} & set(done)
    last = done[max(committed)] if committed else None
    seen_ledger = last["ledger_batch"] if last else -1
    seen_price = last["price_batch"] if last else -1
    ledger_batches = [b for b, _ in ledger_sink.batches()]
    price_batches = [b for b, _ in price_sink.batches()]
    top_ledger = max(ledger_batches, default=-1)
    top_price = max(price_batches, default=-1)
    pages = landed(spark, data_dir, "bond_pages")
    # a sum, so that two copies of a page don't cancel out
    page_mark = "{} pages, {}".format(*pages.agg(
        F.count("*"), F.sum(F.xxhash64("bond", "fetched_at", "html").cast("decimal(38,0)"))).first())
    # another report date or other coupon schedules change the rows of every account
    all_anew = last is None or last["as_of"] != str(as_of) or last["pages"] != page_mark

    def write_refresh(rows: DataFrame, accounts: DataFrame) -> int:
        # A refresh id is never reused: rows written by a refresh that stopped
        # before its progress record are ignored, never overwritten.
        refresh = max([b for b, _ in rows_sink.batches()] + list(done), default=0) + 1
        rows_sink.write(rows, refresh)
        accounts_sink.write(accounts, refresh)
        mark = (refresh, top_ledger, top_price, page_mark, str(as_of))
        progress_sink.write(spark.createDataFrame([mark], progress_schema), refresh)
        return refresh

    if top_ledger > seen_ledger or top_price > seen_price or (all_anew and top_ledger >= 0):
        ledger_changes = ledger_sink.read(ledger.schema).where(F.col("_batch") > seen_ledger)
        price_changes = price_sink.read(prices.schema).where(F.col("_batch") > seen_price)
        tickers = price_changes.select("ticker").distinct()
        rate_changed = tickers.where(F.col("ticker").isin(list(FX.DEFAULT_PAIRS))).limit(1).count() > 0
        if rate_changed or all_anew:
            accounts = ledger_sink.read(ledger.schema).select("account_id").distinct()
        else:
            holders = (ledger.select("account_id", F.explode(F.array_distinct(F.array("ticker", "asset"))).alias("ticker"))
                       .join(tickers, "ticker", "left_semi").select("account_id"))
            # an operation may have moved, so the accounts that its earlier versions named count too
            owners = (ledger_sink.read(ledger.schema).join(ledger_changes.select("id").distinct(), "id", "left_semi")
                      .select("account_id"))
            accounts = owners.unionByName(holders).distinct()
        coupons = BP.coupons(pages)
        factors = FX.fx_daily_factors(FX.fx_rates(prices), as_of)
        affected = ledger.join(accounts, "account_id", "left_semi")
        daily = PF.daily_performance(affected, prices, coupons, factors, as_of)
        committed.add(write_refresh(daily, accounts))
    if not committed:
        return PF.daily_performance(ledger.limit(0), prices.limit(0), landed(spark, data_dir, "bond_pages").limit(0)
                                    .transform(BP.coupons), FX.fx_daily_factors(FX.fx_rates(prices.limit(0)), as_of),
                                    as_of)
    schema = spark.read.parquet(dict(rows_sink.batches())[max(committed)]).schema
    latest = (accounts_sink.read("account_id bigint", committed)
              .groupBy("account_id").agg(F.max("_batch").alias("_batch")))
    live = {r["_batch"] for r in latest.select("_batch").distinct().collect()}
    current = rows_sink.read(schema, live).join(latest, ["account_id", "_batch"]).select(*PF.DAILY_COLUMNS)
    if len(live) > MOST_LIVE_REFRESHES:
        merged = write_refresh(current, latest.select("account_id"))
        current = rows_sink.read(schema, {merged}).select(*PF.DAILY_COLUMNS)
    return current
