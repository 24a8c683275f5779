"""Cash effects of ledger operations and the summaries built on them.

The cash effect of one ledger row, by (operation, type), with p price,
q quantity, n nominal and f fee:

* BUY M (deposit), BUY D (dividend or coupon), SELL S (share sale): p*q - f
* BUY S (share purchase): -p*q - f
* BUY B (bond purchase, price in % of face): -p*n*q/100 - f
* SELL F (charge), SELL TAX (tax), SELL M (withdrawal): -p*q - f
* anything else, a bond sale included: no effect

A NULL factor, a NULL fee included, makes the effect NULL.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

EXACT_TYPE = "decimal(38,12)"


def _is(op: str, typ: str) -> Column:
    return (F.col("operation") == op) & (F.col("type") == typ)


def cash_effect() -> Column:
    p, q, n, f = (F.col(c) for c in ("price", "quantity", "nominal", "fee"))
    pq = p * q
    # twelve decimals hold a product of two amounts, so sums are rounded once, at their end
    return (F.when(_is("BUY", "M") | _is("BUY", "D") | _is("SELL", "S"), (pq - f).cast(EXACT_TYPE))
            .when(_is("BUY", "S"), (-pq - f).cast(EXACT_TYPE))
            .when(_is("BUY", "B"), (-(p * n * q) / 100 - f).cast(EXACT_TYPE))
            .when(_is("SELL", "F") | _is("SELL", "TAX") | _is("SELL", "M"), (-pq - f).cast(EXACT_TYPE)))


def cash_balances(ledger: DataFrame) -> DataFrame:
    """Unconverted cash per account and row currency over all dates."""
    return (ledger.groupBy("account_id", "currency")
            .agg(F.sum(cash_effect()).cast("decimal(38,6)").alias("value")))


def balance_spans(ledger: DataFrame, as_of) -> DataFrame:
    """Stretches of days (``date`` to ``until``) with one cash balance, per account and currency, through ``as_of``.

    Effects are summed per day first, then a running sum over the days that
    changed runs per (account, currency).  The spans of a currency follow one
    another without gaps from the account's first day on.  The window holds at most one row per
    calendar day, however many rows an account has.
    """
    as_of = F.lit(as_of).cast("date")
    dated = ledger.where(F.col("date").isNotNull())
    starts = dated.groupBy("account_id").agg(F.min("date").alias("start"))
    daily = (dated.where(F.col("currency").isNotNull())
             .groupBy("account_id", "currency", "date")
             .agg(F.sum(cash_effect()).alias("delta")))
    w = Window.partitionBy("account_id", "currency").orderBy("date")
    changes = (daily.where(F.col("date") <= as_of)
               .withColumn("balance", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("until", F.coalesce(F.date_sub(F.lead("date").over(w), 1), as_of)))
    currencies = daily.select("account_id", "currency").distinct()
    first_change = changes.groupBy("account_id", "currency").agg(F.min("date").alias("first"))
    before = (currencies.join(starts, "account_id").join(first_change, ["account_id", "currency"], "left")
              .select("account_id", "currency", F.col("start").alias("date"),
                      F.lit(None).cast("decimal(38,6)").alias("balance"),
                      F.least(F.date_sub(F.coalesce("first", F.date_add(as_of, 1)), 1), as_of).alias("until"))
              .where(F.col("until") >= F.col("date")))
    return changes.select("account_id", "currency", "date",
                              F.col("balance").cast("decimal(38,6)").alias("balance"), "until") \
        .unionByName(before)


def cash_balance_history(ledger: DataFrame, as_of) -> DataFrame:
    """Running cash balance per account, currency and day, through ``as_of``.

    A quiet day has the balance of the last change before it.
    """
    return balance_spans(ledger, as_of).select(
        "account_id", "currency", F.explode(F.sequence("date", "until")).alias("date"), "balance")


def low_balances(ledger: DataFrame, as_of, limit, days: int) -> DataFrame:
    """Unbroken stretches of at least ``days`` days on which a cash balance is below ``limit``.

    ``alert_date`` is the day on which a stretch gets that long, and ``back_on`` the day after
    it, NULL while it lasts.  An unknown balance is not below the limit.
    """
    in_time = Window.partitionBy("account_id", "currency").orderBy("date")
    low = F.coalesce(F.col("balance") < F.lit(limit), F.lit(False))
    spans = balance_spans(ledger, as_of).withColumn("low", low)
    stretches = (spans.withColumn("stretch", F.count(F.when(~F.col("low"), 1)).over(in_time)).where("low")
                 .groupBy("account_id", "currency", "stretch")
                 .agg(F.min("date").alias("below_since"), F.max("until").alias("until"), F.min("balance").alias("lowest"))
                 .where(F.datediff("until", "below_since") + 1 >= days))
    back_on = F.when(F.col("until") < F.lit(as_of).cast("date"), F.date_add("until", 1))
    return stretches.select("account_id", "currency", "below_since", F.date_add("below_since", days - 1).alias("alert_date"),
                            back_on.alias("back_on"), "lowest")


def dividend_income(ledger: DataFrame) -> DataFrame:
    rows = ledger.where(_is("BUY", "D") & F.col("date").isNotNull())
    return (rows.groupBy("account_id", F.year("date").alias("year"),
                         F.coalesce("asset", "ticker").alias("instrument"), "currency")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum(F.col("price") * F.col("quantity")).cast("decimal(38,6)").alias("gross"),
                 F.sum("fee").cast("decimal(38,6)").alias("fees")))


def fee_summary(ledger: DataFrame) -> DataFrame:
    pq = F.col("price") * F.col("quantity")
    zero = F.lit(0).cast("decimal(38,6)")
    return (ledger.where(F.col("date").isNotNull())
            .groupBy("account_id", F.year("date").alias("year"), "currency")
            .agg(F.sum("fee").cast("decimal(38,6)").alias("fees"),
                 F.coalesce(F.sum(F.when(_is("SELL", "F"), pq)).cast("decimal(38,6)"), zero).alias("charges"),
                 F.coalesce(F.sum(F.when(_is("SELL", "TAX"), pq)).cast("decimal(38,6)"), zero).alias("taxes")))


_PNL_SCHEMA = ("account_id bigint, ticker string, currency string, year int, sold double, "
               "proceeds double, cost_of_sold double, realized double")


def _average_cost(pdf: pd.DataFrame) -> pd.DataFrame:
    """Walk one instrument's days in order, keeping quantity and cost at average price."""
    pdf = pdf.sort_values("date").fillna({"bought_q": 0.0, "bought_cost": 0.0, "sold_q": 0.0, "proceeds": 0.0})
    qty = cost = 0.0
    out = {}
    for row in pdf.itertuples(index=False):
        if row.bought_q > 0:
            qty += row.bought_q
            cost += row.bought_cost
        if row.sold_q > 0:
            avg = cost / qty if qty > 0 else 0.0
            taken = avg * min(row.sold_q, max(qty, 0.0))
            acc = out.setdefault(row.date.year, [0.0, 0.0, 0.0])
            acc[0] += row.sold_q
            acc[1] += row.proceeds
            acc[2] += taken
            qty -= row.sold_q
            cost -= taken
            if qty <= 0:
                qty = cost = 0.0
    first = pdf.iloc[0]
    rows = [(first.account_id, first.ticker, first.currency, year, sold, proceeds, taken, proceeds - taken)
            for year, (sold, proceeds, taken) in sorted(out.items())]
    return pd.DataFrame(rows, columns=["account_id", "ticker", "currency", "year", "sold", "proceeds",
                                       "cost_of_sold", "realized"])


def realized_pnl(ledger: DataFrame) -> DataFrame:
    """Realised profit of share sales by average cost, per account, ticker, row currency and year.

    Purchases (BUY S) add price x quantity plus fee to the position's cost;
    a sale (SELL S) takes the average cost of the quantity sold, and its
    proceeds are price x quantity minus fee.  Amounts stay in the row's
    currency.  Rows with a NULL date, price, quantity or fee are left out.
    A sale beyond the held quantity takes cost only for what was held.
    Flows are summed per day first, with a day's purchases counted before its
    sales, so each group walked in order holds at most one row per day.
    """
    p, q, f = (F.col(c).cast("double") for c in ("price", "quantity", "fee"))
    is_buy = (F.col("operation") == "BUY") & (F.col("type") == "S")
    is_sell = (F.col("operation") == "SELL") & (F.col("type") == "S")
    rows = ledger.where((is_buy | is_sell) & F.col("date").isNotNull() & F.col("ticker").isNotNull()
                        & F.col("price").isNotNull() & F.col("quantity").isNotNull() & F.col("fee").isNotNull())
    days = (rows.groupBy("account_id", "ticker", "currency", "date")
            .agg(F.sum(F.when(is_buy, q)).alias("bought_q"), F.sum(F.when(is_buy, p * q + f)).alias("bought_cost"),
                 F.sum(F.when(is_sell, q)).alias("sold_q"), F.sum(F.when(is_sell, p * q - f)).alias("proceeds")))
    out = days.groupBy("account_id", "ticker", "currency").applyInPandas(_average_cost, _PNL_SCHEMA)
    return out.withColumn("sold", F.round("sold", 6).cast("decimal(38,6)"))
