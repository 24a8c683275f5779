"""Point-in-time dollar conversion of bank payments against a DuckDB ASOF join."""

import datetime as dt
import os

import duckdb
import pandas as pd

from kopilka.plans import bank, duckdb_sql


def test_transactions_in_usd_matches_asof_join(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    tx = bank._transactions(spark, data_dir).select("path", "line_no", "operation_time", "payment_amount",
                                                    "payment_currency").toPandas()
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    con.sql(f"CREATE VIEW candle_responses AS SELECT * FROM read_parquet('{data_dir}/candle_responses.parquet')")
    quotes = con.sql(f"WITH prices AS ({duckdb_sql.sql('price_load')}) "
                     "SELECT CAST(time AT TIME ZONE 'UTC' AS TIMESTAMP) AS t, MAX(c) AS value FROM prices "
                     "WHERE ticker = 'USD000UTSTOM' GROUP BY 1").df()
    con.register("tx", tx)
    con.register("quotes", quotes)
    want = con.sql("""
        SELECT tx.path, tx.line_no,
               CASE WHEN payment_currency = 'USD' THEN CAST(payment_amount AS DOUBLE)
                    WHEN payment_currency = 'RUB' AND q.value <> 0 THEN CAST(payment_amount AS DOUBLE) / CAST(q.value AS DOUBLE)
               END AS usd,
               CASE WHEN payment_currency = 'RUB' THEN q.t END AS rate_time
        FROM tx ASOF LEFT JOIN quotes q ON tx.operation_time >= q.t
    """).df()
    got = bank.transactions_in_usd(spark, data_dir).toPandas()
    merged = want.merge(got, on=["path", "line_no"])
    assert len(merged) == len(tx) == len(got)
    for _, r in merged.iterrows():
        if pd.isna(r["usd"]):
            assert pd.isna(r["usd_amount"])
        else:
            assert abs(r["usd"] - r["usd_amount"]) <= 1e-9 * max(1.0, abs(r["usd"]))
        left = None if pd.isna(r["rate_time_x"]) else pd.Timestamp(r["rate_time_x"]).to_pydatetime()
        right = None if pd.isna(r["rate_time_y"]) else pd.Timestamp(r["rate_time_y"]).to_pydatetime()
        if right is not None and right.tzinfo is not None:
            right = right.astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert left == right
