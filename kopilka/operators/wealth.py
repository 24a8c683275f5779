"""What an account is worth over time: positions, cash and the money paid in."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, functions as F

from kopilka.functions.parsing import utc_date
from kopilka.operators.cash import cash_balance_history
from kopilka.operators.fx import BROADCAST_ROW_LIMIT, convert_on_day, factor_rows, with_day_factor
from kopilka.operators.portfolio import REPORT_CURRENCIES
from kopilka.operators.prices import daily_last_close
from kopilka.operators.timeseries import as_date, day_spine


def net_worth_daily(ledger: DataFrame, values: DataFrame, factors: DataFrame, as_of,
                    targets=REPORT_CURRENCIES) -> DataFrame:
    """Worth of each account per day and target currency, from its first operation through ``as_of``.

    ``values`` is the daily portfolio value (``portfolio_value_daily``).  Cash
    is converted at the day's factor, deposits and withdrawals at the factor of
    their own day.  Amounts without a factor are left out; ``unconverted`` counts
    the day's balances among them.
    """
    small = factor_rows(as_of) <= BROADCAST_ROW_LIMIT
    key = ["account_id", "target", "date"]
    each_target = F.explode(F.array(*[F.lit(t) for t in targets])).alias("target")

    def converted(amounts: DataFrame, amount: Column) -> DataFrame:
        """``amounts`` once per target currency, with ``value`` in it."""
        rows = with_day_factor(amounts.select("*", each_target), factors, "currency", "target", "date", broadcast=small)
        return rows.withColumn("value", convert_on_day(amount, F.col("currency"), F.col("target"), F.col("factor")))

    cash = (converted(cash_balance_history(ledger, as_of), F.col("balance")).groupBy(*key)
            .agg(F.sum("value").alias("cash"),
                 F.count(F.when(F.col("balance").isNotNull() & F.col("value").isNull(), 1)).alias("unconverted")))
    moves = ledger.where((F.col("type") == "M") & F.col("operation").isin("BUY", "SELL"))
    amount = F.col("price") * F.col("quantity")
    paid = (converted(moves, F.when(F.col("operation") == "BUY", amount).otherwise(-amount))
            .groupBy(*key).agg(F.sum("value").alias("moved")))
    days = (ledger.groupBy("account_id").agg(F.min("date").alias("start"))
            .select("account_id", F.explode(day_spine(F.col("start"), as_date(as_of))).alias("date"))
            .select("*", each_target))
    positions = values.select("account_id", F.col("currency").alias("target"), "date",
                              F.struct("current_value").alias("held"))
    so_far = Window.partitionBy("account_id", "target").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    none = F.lit(0.0)
    return (days.join(positions, key, "left").join(cash, key, "left").join(paid, key, "left")
            .withColumn("positions", F.when(F.col("held").isNull(), none).otherwise(F.col("held.current_value")))
            .withColumn("cash", F.coalesce("cash", none))
            .select("account_id", F.col("target").alias("currency"), "date", "positions", "cash",
                    (F.col("positions") + F.col("cash")).alias("worth"),
                    F.coalesce(F.sum("moved").over(so_far), none).alias("paid_in"),
                    F.coalesce("unconverted", F.lit(0)).cast("bigint").alias("unconverted")))


def daily_growth(worth: DataFrame) -> DataFrame:
    """How much one unit of each account's first worth has grown by each day, deposits and withdrawals aside.

    ``worth`` is ``net_worth_daily``.  A day is ``skipped``, and leaves the growth as it was, when its worth or
    the day before's is unknown, or when either is below 1.
    """
    in_time = Window.partitionBy("account_id", "currency").orderBy("date")
    before = F.lag("worth").over(in_time)
    kept = F.col("worth") - (F.col("paid_in") - F.lag("paid_in").over(in_time))
    rows = (worth.withColumn("kept", kept).withColumn("before", before).withColumn("later", F.lag("date").over(in_time).isNotNull())
            .withColumn("usable", F.coalesce((F.col("kept") >= 1) & (F.col("before") >= 1), F.lit(False))))
    step = F.when(F.col("usable"), F.col("kept") / F.col("before")).otherwise(F.lit(1.0))
    return (rows.withColumn("step", step).select(
        "account_id", "currency", "date", F.product("step").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).alias("growth"),
        (F.col("later") & ~F.col("usable")).alias("skipped")))


def monthly_returns(growth: DataFrame) -> DataFrame:
    """Return of each calendar month from ``daily_growth``, with the number of skipped days."""
    in_time = Window.partitionBy("account_id", "currency").orderBy("month")
    months = (growth.groupBy("account_id", "currency", F.trunc("date", "month").alias("month"))
              .agg(F.max_by("growth", "date").alias("growth"), F.count(F.when(F.col("skipped"), 1)).cast("int").alias("skipped")))
    before = F.coalesce(F.lag("growth").over(in_time), F.lit(1.0))
    return months.select("account_id", "currency", "month", (F.col("growth") / before - 1).alias("month_return"), "growth", "skipped")


def drawdowns(growth: DataFrame, min_depth: float) -> DataFrame:
    """Unbroken stretches of days below the highest earlier growth, of at least the given depth.

    Growth that differs by less than one part in 10^9 counts as equal.
    """
    same = 1e-9
    in_time = Window.partitionBy("account_id", "currency").orderBy("date")
    peak = F.max("growth").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    days = (growth.withColumn("peak", peak).withColumn("low", F.coalesce(F.col("growth") < F.col("peak") * (1 - same), F.lit(False)))
            .withColumn("fall", F.count(F.when(~F.col("low"), 1)).over(in_time)).withColumn("next_date", F.lead("date").over(in_time)))
    fall = Window.partitionBy("account_id", "currency", "fall")
    low = days.where("low").withColumn("lowest", F.min("growth").over(fall))
    depth = 1 - F.col("lowest") / F.col("highest")
    return (low.groupBy("account_id", "currency", "fall")
            .agg(F.date_sub(F.min("date"), 1).alias("peak_date"), F.min(F.when(F.col("growth") <= F.col("lowest") * (1 + same), F.col("date")))
                 .alias("trough_date"), F.max_by("next_date", "date").alias("recovered_on"), F.first("lowest").alias("lowest"),
                 F.max("peak").alias("highest"))
            .select("account_id", "currency", "peak_date", "trough_date", "recovered_on", depth.alias("depth"))
            .where(F.col("depth") >= min_depth))


def month_end_statements(balances: DataFrame, worth: DataFrame, spending: DataFrame, last_month, currency: str = "RUB") -> DataFrame:
    """What each account holder owns at the end of every month, with the month's income and expenses.

    ``balances`` has the counting balance of each card and month (``counting_balances``), ``worth`` the brokerage
    wealth per month (account_id, month, held.worth) in ``currency`` and ``spending`` is ``monthly_income_spend``.  A card keeps its
    last known closing balance in months without one.  Unknown brokerage wealth leaves the sum unknown.
    """
    key, last = ["account_id", "month"], as_date(last_month)
    by_card = Window.partitionBy("account_id", "card").orderBy("month")
    so_far = Window.partitionBy("account_id").orderBy("month")
    closing = F.col("b.closing")
    moved = (balances.where(closing.isNotNull()).select(*key, (closing - F.coalesce(F.lag(closing).over(by_card), F.lit(0))).alias("moved"))
             .groupBy(*key).agg(F.sum("moved").alias("moved")))
    known = balances.select(*key).unionByName(worth.select(*key)).unionByName(spending.select(*key))
    months = (known.where((F.col("month") <= last) & F.col("account_id").isNotNull()).groupBy("account_id").agg(F.min("month").alias("first"))
              .select("account_id", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month")))
    none = F.lit(0).cast("decimal(28,6)")
    rows = (months.join(moved, key, "left").join(worth, key, "left").join(spending, key, "left")
            .withColumn("cards", F.coalesce(F.sum("moved").over(so_far).cast("decimal(28,6)"), none))
            .withColumn("brokerage", F.when(F.col("held").isNull(), F.lit(0.0)).otherwise(F.col("held.worth")))
            .withColumn("wealth", F.col("cards").cast("double") + F.col("brokerage")))
    return rows.select(*key, "cards", "brokerage", "wealth", (F.col("wealth") - F.lag("wealth").over(so_far)).alias("change"),
                       F.coalesce("income", none).alias("income"), F.coalesce("expenses", none).alias("expenses"))


def value_at_risk(daily: DataFrame, prices: DataFrame, factors: DataFrame, as_of, days: int, tail: float,
                  targets=REPORT_CURRENCIES) -> DataFrame:
    """Loss of each account's present holdings that only the worst ``tail`` percent of past days exceed.

    ``daily`` has the daily performance rows of ``as_of``.  The holdings are revalued by the price moves,
    rates included, of each of the last ``days`` days with prices.  A holding without a price on a day or on
    the one before does not move.  ``expected_shortfall`` is the mean loss of those worst days.
    """
    day = utc_date("time")
    dates = [r.day for r in prices.select(day.alias("day")).where(F.col("day") <= as_date(as_of)).distinct()
             .orderBy(F.desc("day")).limit(days + 1).collect()]
    scenarios = max(len(dates) - 1, 0)
    worst = math.ceil(scenarios * Fraction(str(tail)) / 100)
    series, account = ["ticker", "original_currency", "currency"], ["account_id", "currency"]
    held = daily.where((F.col("date") == as_date(as_of)) & F.col("currency").isin(*targets) & (F.col("quantity") > 0)
                       & F.col("current_value").isNotNull())
    closes = daily_last_close(prices, as_of, only_days=dates).join(held.select(*series).distinct(), "ticker")
    priced = with_day_factor(closes, factors, "original_currency", "currency", "date", broadcast=factor_rows(as_of) <= BROADCAST_ROW_LIMIT)
    price = convert_on_day(F.col("close"), F.col("original_currency"), F.col("currency"), F.col("factor"))
    moves = (priced.withColumn("price", price)
             .withColumn("before", F.lag("price").over(Window.partitionBy(*series).orderBy("date")))
             .select(*series, "date", F.when(F.col("before") != 0, F.col("price") / F.col("before") - 1).alias("move"))
             .where(F.col("move").isNotNull()))
    gains = (held.join(moves, series).groupBy(*account, moves["date"]).agg(F.sum(F.col("current_value") * F.col("move")).alias("gain"))
             .groupBy(*account).agg(F.collect_list("gain").alias("gains")))
    known = F.coalesce("gains", F.array().cast("array<double>"))
    ranked = F.array_sort(F.concat(known, F.array_repeat(F.lit(0.0), F.lit(scenarios) - F.size(known))))
    losses = F.transform(F.slice(ranked, 1, worst), lambda gain: F.lit(0.0) - gain)
    unknown = F.lit(None).cast("double")
    mean = F.aggregate("losses", F.lit(0.0), lambda total, loss: total + loss) / F.lit(float(worst))
    return (held.groupBy(*account).agg(F.sum("current_value").alias("value")).join(gains, account, "left").withColumn("losses", losses)
            .select(*account, "value", F.lit(scenarios).alias("scenarios"),
                    (F.element_at("losses", worst) if worst else unknown).alias("value_at_risk"),
                    (mean if worst else unknown).alias("expected_shortfall")))
