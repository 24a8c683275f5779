"""kopilka: personal-finance analytics on Apache Spark.

The package turns landed raw inputs (bank statement CSV files, broker ledger
exports, daily candle responses, bond coupon pages and grocery order and
receipt pages) into typed tables, and computes categorised income and
expenses, cash balances, accrued bond interest, point-in-time currency
conversion and daily, weekly, monthly and current portfolio performance.

Layout:

* ``sources``   - readers and parsers of landed payloads (CSV bytes, JSON, HTML)
* ``functions`` - column expressions for typing raw text
* ``operators`` - DataFrame-to-DataFrame building blocks (as-of lookups,
  calendars, FX conversion, running totals, reports)
* ``plans``     - runnable jobs: each takes ``(spark, data_dir, ...)`` and
  returns a DataFrame
* ``sinks``     - versioned table publishing and key checks
* ``streaming`` - Structured Streaming variants of the loading jobs
"""

__all__ = ["session"]
