"""Portfolio performance: reporting series, the daily table and its reports.

A *series* is one instrument of one account shown in one reporting currency:
``(account_id, ticker, original_currency, currency)``.

The daily table is built without re-aggregating history for every day:

1. ledger rows are keyed by each instrument they name (``ticker`` or
   ``asset``, once) and summed per account, instrument and day;
2. the day sums are joined to the account's series and converted from the
   series' original currency at that day's end-of-day factor;
3. a running sum per series runs over the days that changed (bounded by the
   calendar, never by how many rows a busy instrument has);
4. every changed day starts a span that holds through the following quiet
   days, and the days from the account's first operation to the series' first
   change are a span with NULL measures;
5. spans are cut by month and joined to the close and accrued interest of each
   (ticker, month); only then are they expanded to days, whose prices,
   converted at the day's factor, value the position.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from kopilka.operators.bonds import accruals
from kopilka.operators.cash import cash_balances
from kopilka.operators.fx import BROADCAST_ROW_LIMIT, convert_on_day, factor_rows, with_day_factor
from kopilka.operators.prices import daily_last_close, instrument_rows
from kopilka.functions.parsing import utc_date
from kopilka.operators.timeseries import as_date, day_spine, keep_days, split_spans, with_until
from kopilka.sources.ledger import MONEY

SERIES_KEY = ["account_id", "ticker", "original_currency", "currency"]
MEASURES = ["quantity", "spent", "fees", "got", "divs", "current_price", "current_value", "outcome",
            "income", "total"]
DAILY_COLUMNS = ["account_id", "date", "ticker", "original_currency", "currency", "ticker_full"] + MEASURES + ["visible"]
REPORT_CURRENCIES = ("RUB", "USD")


def reporting_series(ledger: DataFrame, targets=REPORT_CURRENCIES) -> DataFrame:
    """Each instrument in its own currency and in every target currency it is not only traded in.

    Per account and ticker: (t, min currency, min currency) over all rows, and
    for each target T, (t, min currency of rows not in T, T).  Duplicates are
    removed, so a RUB instrument has two series and a EUR one three.  One
    aggregation computes every minimum.
    """
    base = ledger.where(F.col("ticker").isNotNull() & (F.col("ticker") != MONEY)) \
        .select("account_id", "ticker", "currency")
    mins = base.groupBy("account_id", "ticker").agg(
        F.min("currency").alias("own"),
        *[F.min(F.when(F.col("currency") != t, F.col("currency"))).alias(f"not_{t}") for t in targets])
    candidates = F.array(
        F.struct(F.col("own").alias("original_currency"), F.col("own").alias("currency")),
        *[F.struct(F.col(f"not_{t}").alias("original_currency"), F.lit(t).alias("currency")) for t in targets])
    series = (mins.select("account_id", "ticker", F.inline(candidates))
              .where(F.col("currency").isNull() | F.col("original_currency").isNotNull())
              .distinct())
    return series.withColumn("ticker_full", F.concat(F.col("ticker"), F.lit(" "), F.col("currency")))


def _is(op: str, typ: str):
    return (F.col("operation") == op) & (F.col("type") == typ)


def daily_flows(ledger: DataFrame) -> DataFrame:
    """Per account, instrument and day: unconverted sums of every running measure."""
    p, q, n = F.col("price"), F.col("quantity"), F.col("nominal")
    rows = instrument_rows(ledger).where(F.col("date").isNotNull())
    return (rows.groupBy("account_id", "instrument", "date")
            .agg(F.sum(F.when(_is("BUY", "B") | _is("BUY", "S"), q).when(_is("SELL", "S"), -q)).alias("dq"),
                 F.sum(F.when(_is("BUY", "S"), (p * q).cast("double"))
                       .when(_is("BUY", "B"), p.cast("double") / 100 * n.cast("double") * q.cast("double")))
                 .alias("dspent"),
                 F.sum(F.col("fee").cast("double")).alias("dfees"),
                 F.sum(F.when(_is("SELL", "S"), (p * q).cast("double"))).alias("dgot"),
                 F.sum(F.when(_is("BUY", "D"), p.cast("double"))).alias("ddivs"),
                 F.count(F.lit(1)).alias("drows")))


def _converted(x: str) -> Column:
    """``x`` from the series' original currency into its reporting currency at the row's factor."""
    return convert_on_day(F.col(x), F.col("original_currency"), F.col("currency"), F.col("factor"))


def _converted_flows(per_series: DataFrame, factors: DataFrame, small: bool, keep: tuple[str, ...] = ()) -> DataFrame:
    """Day sums of each series in its reporting currency, converted at that day's factor."""
    per_series = with_day_factor(per_series, factors, "original_currency", "currency", "date", broadcast=small)
    return per_series.select(*SERIES_KEY, "ticker_full", *keep, "date", F.col("dq"),
                             *[_converted(c).alias(c) for c in ("dspent", "dfees", "dgot", "ddivs")], "drows")


def _carried_positions(converted: DataFrame, as_of: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Running sums over the days that changed, each with the days ``first_day`` to ``last_day`` on which it holds."""
    running = Window.partitionBy(*SERIES_KEY).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    changes = converted.select(
        *SERIES_KEY, "ticker_full", *keep, F.col("date").alias("first_day"),
        F.sum("dq").over(running).cast("decimal(38,6)").alias("quantity"),
        *[F.sum(f"d{m}").over(running).alias(m) for m in ("spent", "fees", "got", "divs")],
        F.col("drows").alias("day_rows"))
    return with_until(changes, SERIES_KEY, "first_day", as_of, "last_day")


def position_spans(ledger: DataFrame, factors: DataFrame, as_of) -> DataFrame:
    """Running position measures per series and span of days without a change, before valuation.

    Columns: the series key, ticker_full, first_day, last_day, quantity, spent, fees, got,
    divs and day_rows (ledger rows dated on the first day; NULL before the first).
    """
    small = factor_rows(as_of) <= BROADCAST_ROW_LIMIT
    as_of = as_date(as_of)
    series = reporting_series(ledger)
    starts = ledger.where(F.col("date").isNotNull()).groupBy("account_id").agg(F.min("date").alias("start"))
    flows = daily_flows(ledger).where(F.col("date") <= as_of)
    per_series = series.join(flows.withColumnRenamed("instrument", "ticker"), ["account_id", "ticker"])
    carried = _carried_positions(_converted_flows(per_series, factors, small), as_of)
    # by account and ticker, which are never NULL as a series' currencies may be
    first_change = flows.groupBy("account_id", F.col("instrument").alias("ticker")).agg(F.min("date").alias("first"))
    lead_in = (series.join(starts, "account_id").join(first_change, ["account_id", "ticker"], "left")
               .select(*SERIES_KEY, "ticker_full", F.col("start").alias("first_day"),
                       F.least(F.date_sub(F.coalesce("first", F.date_add(as_of, 1)), 1), as_of).alias("last_day"),
                       F.lit(None).cast("decimal(38,6)").alias("quantity"),
                       *[F.lit(None).cast("double").alias(m) for m in ("spent", "fees", "got", "divs")],
                       F.lit(None).cast("bigint").alias("day_rows"))
               .where(F.col("first_day") <= F.col("last_day")))
    return carried.unionByName(lead_in)


def _on_days(days: DataFrame) -> DataFrame:
    """Rows of single days of a span, with ``day_rows`` 0 on the days after a change, and ``visible``."""
    rows = F.when((F.col("date") == F.col("changed_on")) | F.col("day_rows").isNull(), F.col("day_rows")) \
        .otherwise(F.lit(0).cast("bigint"))
    return (days.withColumn("day_rows", rows).drop("changed_on")
            .withColumn("visible", (F.col("quantity") > 0) | (F.col("day_rows") > 0)))


def position_grid(ledger: DataFrame, factors: DataFrame, as_of, only_days=None) -> DataFrame:
    """``position_spans`` with one row per series and day (``date``), and whether it is ``visible``.

    ``only_days`` keeps just those days.
    """
    spans = position_spans(ledger, factors, as_of)
    others = [c for c in spans.columns if c not in ("first_day", "last_day")]
    return _on_days(spans.select(*others, F.col("first_day").alias("changed_on"), F.explode(
        keep_days(day_spine(F.col("first_day"), F.col("last_day")), only_days)).alias("date")))


def resumed_spans(series: DataFrame, flows: DataFrame, before: DataFrame, factors: DataFrame, as_of) -> DataFrame:
    """``position_spans`` from each series' own day ``since`` on, without the history before it.

    ``series`` has the series key, ticker_full, since and start (the account's first day);
    ``flows`` are day sums (``daily_flows``), and ``before`` has each series' stored row of the day
    before ``since``, whose running measures count as that day's sums.  A series without
    such a row starts with NULL measures.
    """
    small = factor_rows(as_of) <= BROADCAST_ROW_LIMIT
    per_series = (series.join(flows.withColumnRenamed("instrument", "ticker"), ["account_id", "ticker"])
                  .where(F.col("date").between(F.col("since"), as_date(as_of))))
    same = [series[c].eqNullSafe(before[c]) for c in SERIES_KEY]
    first = series.join(before, same, "left").select(
        *[series[c] for c in SERIES_KEY], series["ticker_full"], "since", "start", F.date_sub("since", 1).alias("date"),
        before["quantity"].alias("dq"), *[before[m].alias(f"d{m}") for m in ("spent", "fees", "got", "divs")],
        F.lit(0).cast("bigint").alias("drows"))
    kept = ("since", "start")
    carried = _carried_positions(_converted_flows(per_series, factors, small, kept).unionByName(first), as_date(as_of), keep=kept)
    # only the row of the day before, which has no ledger rows, can begin too early
    return (carried.withColumn("first_day", F.greatest("first_day", *kept)).drop(*kept)
            .where(F.col("first_day") <= F.col("last_day")))


def value_positions(grid: DataFrame, prices: DataFrame, coupons: DataFrame, ledger: DataFrame,
                    factors: DataFrame, as_of, only_days=None) -> DataFrame:
    """Value grid rows: converted close and accrued interest of the day, then value, outcome, income, total."""
    valuation = ticker_valuation(prices, coupons, ledger, as_of, only_days)
    return _valued(grid.join(valuation, ["ticker", "date"], "left"), factors, as_of)


def value_spans(spans: DataFrame, prices: DataFrame, coupons: DataFrame, ledger: DataFrame, factors: DataFrame, as_of) -> DataFrame:
    """``value_positions`` for every day of the spans.

    The spans meet a month of their ticker's prices at a time and are expanded
    afterwards, so that the days themselves are never shuffled.
    """
    no_price = F.lit(None).cast("double")
    month = F.sequence(F.col("period_start"), F.last_day("period_start"))
    found = F.col("found")
    by_month = (ticker_valuation(prices, coupons, ledger, as_of)
                .groupBy("ticker", F.trunc("date", "month").alias("period_start"))
                .agg(F.map_from_entries(F.collect_list(F.struct("date", F.struct("close", "nkd")))).alias("found"))
                .select("ticker", "period_start", F.transform(month, lambda d: F.struct(
                    d.alias("date"), found[d]["close"].alias("close"), found[d]["nkd"].alias("nkd"))).alias("days")))
    unpriced = F.transform(month, lambda d: F.struct(d.alias("date"), no_price.alias("close"), no_price.alias("nkd")))
    others = [c for c in spans.columns if c not in ("first_day", "last_day")]
    pieces = split_spans(spans.withColumn("changed_on", F.col("first_day")), "month").join(by_month, ["ticker", "period_start"], "left")
    days = pieces.select(*others, "changed_on", F.inline(F.slice(
        F.coalesce("days", unpriced), F.dayofmonth("first_day"), F.datediff("last_day", "first_day") + 1)))
    return _valued(_on_days(days), factors, as_of)


def _valued(valued: DataFrame, factors: DataFrame, as_of) -> DataFrame:
    small = factor_rows(as_of) <= BROADCAST_ROW_LIMIT
    valued = with_day_factor(valued, factors, "original_currency", "currency", "date", broadcast=small)
    price = _converted("close")
    nkd = _converted("nkd")
    return (valued.withColumn("current_price", price)
            .withColumn("current_value", F.col("quantity").cast("double")
                        * (F.col("current_price") + F.coalesce(nkd, F.lit(0.0))))
            .withColumn("outcome", F.col("spent") + F.col("fees"))
            .withColumn("income", F.coalesce("got", F.lit(0.0)) + F.coalesce("divs", F.lit(0.0)))
            .withColumn("total", F.col("current_value") + F.col("income") - F.col("outcome")))


def daily_performance(ledger: DataFrame, prices: DataFrame, coupons: DataFrame, factors: DataFrame,
                      as_of, only_days=None) -> DataFrame:
    """Position, cost, income, value and profit per series and day through ``as_of``.

    ``factors`` is the end-of-day FX table (``fx_daily_factors``).  Flows are
    converted at their own day's factor, the close and accrued interest at
    the valued day's factor.  ``only_days`` returns just those days: running
    totals still see the whole history, but only the wanted days are
    expanded, valued and returned (a snapshot report needs a handful of days,
    not the whole calendar).
    """
    if only_days is None:
        return value_spans(position_spans(ledger, factors, as_of), prices, coupons, ledger, factors, as_of).select(*DAILY_COLUMNS)
    grid = position_grid(ledger, factors, as_of, only_days)
    return value_positions(grid, prices, coupons, ledger, factors, as_of, only_days).select(*DAILY_COLUMNS)


def period_performance(ledger: DataFrame, prices: DataFrame, coupons: DataFrame, factors: DataFrame, as_of,
                       period: str) -> DataFrame:
    """Period-end rows of the daily table (``period`` 'week' or 'month') for series visible in the period.

    The same rows as ``weekly_performance``/``monthly_performance`` of the
    daily table, but only the period-end rows are valued: visibility needs
    no prices, and each span of unchanged days gives one row per period
    instead of one per day.
    """
    label = "wdate" if period == "week" else "month"
    pieces = split_spans(position_spans(ledger, factors, as_of).withColumn("changed_on", F.col("first_day")), period)
    changed = (F.col("changed_on") == F.col("first_day")) & (F.col("day_rows") > 0)
    rows = pieces.withColumn("visible", (F.col("quantity") > 0) | changed).withColumnRenamed("last_day", "date")
    ends = _last_rows(rows, F.col("period_start").alias(label), ["quantity", "spent", "fees", "got", "divs"])
    valued = value_positions(ends, prices, coupons, ledger, factors, as_of)
    columns = WEEKLY_COLUMNS if period == "week" else MONTHLY_COLUMNS
    return valued.select(*columns)


def _last_rows(rows: DataFrame, period: Column, measures: list[str]) -> DataFrame:
    """The last date of each series and period with its measures, if the series was visible in the period.

    Each measure is kept by itself: such numbers are aggregated in place, without sorting all rows first.
    """
    return (rows.groupBy(*SERIES_KEY, "ticker_full", period)
            .agg(F.max("date").alias("date"), *[F.max_by(m, "date").alias(m) for m in measures], F.bool_or("visible").alias("seen"))
            .where(F.col("seen")).drop("seen"))


def ticker_valuation(prices: DataFrame, coupons: DataFrame, ledger: DataFrame, as_of, only_days=None) -> DataFrame:
    """Close and accrued interest per (ticker, day), unconverted: ticker, date, close, nkd."""
    closes = daily_last_close(prices, as_of, only_days).select("ticker", "date",
                                                               F.col("close").cast("double").alias("close"))
    nkd = accruals(ledger, coupons, as_of).select(F.col("bond").alias("ticker"), "date", "nkd")
    if only_days is not None:
        nkd = nkd.where(F.col("date").isin(*[F.lit(d).cast("date") for d in only_days]))
    return closes.join(nkd, ["ticker", "date"], "full")


def snapshot_days(as_of) -> list:
    """The days a current snapshot at ``as_of`` reads: the day itself and one day, week and month before.

    The month step keeps the day of month or takes the month's last day.
    """
    import calendar
    import datetime as dt

    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    year, month = (day.year, day.month - 1) if day.month > 1 else (day.year - 1, 12)
    month_back = dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))
    return [day, day - dt.timedelta(days=1), day - dt.timedelta(days=7), month_back]


def current_performance(daily: DataFrame, targets=REPORT_CURRENCIES) -> DataFrame:
    """Latest visible positions with return on cost, share and day, week and month changes."""
    latest = daily.agg(F.max("date").alias("latest"))
    at_latest = daily.join(F.broadcast(latest), F.col("date") == F.col("latest")).drop("latest")
    totals = (at_latest.groupBy("account_id", "currency")
              .agg(F.sum("current_value").alias("currency_total")))
    lookbacks = latest.select(F.explode(F.array(
        F.struct(F.lit("1_day").alias("kind"), F.date_sub("latest", 1).alias("date")),
        F.struct(F.lit("1_week").alias("kind"), F.date_sub("latest", 7).alias("date")),
        F.struct(F.lit("1_month").alias("kind"), F.add_months("latest", -1).alias("date")))).alias("l")
    ).select("l.kind", "l.date")
    past = (daily.select(*SERIES_KEY, "date", "current_value")
            .join(F.broadcast(lookbacks), "date")
            .groupBy(*SERIES_KEY)
            .pivot("kind", ["1_day", "1_week", "1_month"])
            .agg(F.first("current_value")))
    snap = at_latest.where(F.col("visible"))
    out = snap.join(totals, ["account_id", "currency"], "left").join(past, SERIES_KEY, "left")
    cv = F.col("current_value")
    share = F.when(F.col("currency").isin(list(targets)) & (F.col("currency_total") != 0),
                   cv / F.col("currency_total"))
    total_p = F.when(F.col("outcome") > 0, F.col("total") / F.col("outcome")).otherwise(F.lit(0.0))
    cols = [*SERIES_KEY, "quantity", "current_value", "total", total_p.alias("total_p"), share.alias("share")]
    for kind in ("1_day", "1_week", "1_month"):
        p = F.col(f"`{kind}`")
        cols += [(cv - p).alias(f"diff_{kind}"), F.when(p > 0, cv / p - 1).alias(f"diff_{kind}_p")]
    return out.select(*cols)


def period_close(daily: DataFrame, period: str, label: str, columns: list[str]) -> DataFrame:
    """Last row of each series and period, kept when the series was visible on a day of it."""
    measures = [c for c in columns if c in MEASURES]
    return _last_rows(daily, F.trunc("date", period).alias(label), measures).select(*columns)


WEEKLY_COLUMNS = ["account_id", "date", "wdate", "ticker", "original_currency", "currency", "ticker_full",
                  "quantity", "spent", "fees", "got", "divs", "current_price", "current_value", "outcome",
                  "income", "total"]
MONTHLY_COLUMNS = ["account_id", "date", "month", "ticker", "original_currency", "currency", "quantity",
                   "spent", "fees", "got", "divs", "current_value", "outcome", "income", "total"]


def weekly_performance(daily: DataFrame) -> DataFrame:
    return period_close(daily, "week", "wdate", WEEKLY_COLUMNS)


def monthly_performance(daily: DataFrame) -> DataFrame:
    return period_close(daily, "month", "month", MONTHLY_COLUMNS)


def portfolio_value_daily(daily: DataFrame) -> DataFrame:
    return (daily.where(F.col("visible")).groupBy("account_id", "currency", "date")
            .agg(F.sum("current_value").alias("current_value"), F.sum("total").alias("total"),
                 F.count(F.lit(1)).alias("series")))


def currency_exposure(daily: DataFrame) -> DataFrame:
    """Share of each account's visible value by original currency, per day and reporting currency.

    value sums current_value of the visible series with that original
    currency (NULL terms skipped); share is value over the account's visible
    total in that reporting currency on that day, NULL when the total is NULL
    or 0.  The share window holds one row per original currency.
    """
    per = (daily.where(F.col("visible"))
           .groupBy("account_id", "date", "currency", "original_currency")
           .agg(F.sum("current_value").alias("value"), F.count(F.lit(1)).alias("series")))
    total = F.sum("value").over(Window.partitionBy("account_id", "date", "currency"))
    return per.withColumn("share", F.when(total != 0, F.col("value") / total)) \
        .select("account_id", "date", "currency", "original_currency", "value", "share", "series")


def negative_positions(daily: DataFrame) -> DataFrame:
    neg = F.col("quantity") < 0
    return (daily.groupBy("account_id", "ticker")
            .agg(F.min(F.when(neg, F.col("date"))).alias("first_date"),
                 F.min("quantity").alias("min_quantity"),
                 F.count_distinct(F.when(neg, F.col("date"))).alias("days_negative"))
            .where(F.col("first_date").isNotNull()))


def positions_at(ledger: DataFrame, as_of) -> DataFrame:
    """Running quantity per account and reporting instrument at ``as_of`` (as in the daily table)."""
    as_of = as_date(as_of)
    tickers = reporting_series(ledger).select("account_id", "ticker").distinct()
    q = F.col("quantity")
    rows = (instrument_rows(ledger).where(F.col("date").isNotNull() & (F.col("date") <= as_of))
            .groupBy("account_id", F.col("instrument").alias("ticker"))
            .agg(F.sum(F.when(_is("BUY", "B") | _is("BUY", "S"), q).when(_is("SELL", "S"), -q))
                 .cast("decimal(38,6)").alias("quantity")))
    starts = ledger.where(F.col("date").isNotNull()).groupBy("account_id").agg(F.min("date").alias("start"))
    return (tickers.join(rows, ["account_id", "ticker"]).join(starts, "account_id")
            .where(F.col("start") <= as_of).drop("start"))


def stale_prices(ledger: DataFrame, prices: DataFrame, as_of, max_age_days: int = 5) -> DataFrame:
    report_day, as_of = as_of, as_date(as_of)
    held = positions_at(ledger, as_of).where(F.col("quantity") > 0).select("account_id", "ticker")
    closes = (daily_last_close(prices, as_of, only_days=[report_day])
              .select("ticker", utc_date("close_time").alias("last_close_date")))
    out = held.join(closes, "ticker", "left").withColumn("age_days", F.datediff(as_of, "last_close_date"))
    return (out.where(F.col("last_close_date").isNull() | (F.col("age_days") > max_age_days))
            .select("account_id", "ticker", "last_close_date", F.col("age_days").cast("int")))


def cash_total_converted(ledger: DataFrame, factors: DataFrame, as_of, targets=REPORT_CURRENCIES) -> DataFrame:
    """Each account's cash in each target currency at ``as_of``, converting what the rates allow."""
    small = factor_rows(as_of) <= BROADCAST_ROW_LIMIT
    as_of = as_date(as_of)
    balances = cash_balances(ledger).where(F.col("value").isNotNull())
    pairs = (balances.withColumn("target", F.explode(F.array(*[F.lit(t) for t in targets])))
             .withColumn("on", as_of))
    pairs = with_day_factor(pairs, factors, "currency", "target", "on", broadcast=small)
    value = F.when(F.col("currency") == F.col("target"), F.col("value").cast("double")) \
        .otherwise(F.col("value").cast("double") * F.col("factor"))
    return (pairs.withColumn("converted", value)
            .groupBy("account_id", F.col("target").alias("currency"))
            .agg(F.sum("converted").alias("total"),
                 F.count(F.when(F.col("converted").isNull(), 1)).alias("unconverted")))


def _solve_rate(days: np.ndarray, flows: np.ndarray) -> float | None:
    """Root r > -1 of sum(flow * (1 + r) ** (-t / 365)) closest to 0, or None.

    The search runs on u = log(1 + r) outward from 0, in small blocks and on both
    sides, up to where the first or the last flow outweighs all others.  The
    nearest change of sign on each side is bisected.
    """
    t, place = np.unique(days, return_inverse=True)
    flows = np.bincount(place, weights=flows)
    t, flows = t[flows != 0] / 365.0, flows[flows != 0]
    if not (np.any(flows > 0) and np.any(flows < 0)):
        return None

    def signs(u: np.ndarray) -> np.ndarray:
        power = -np.outer(u, t)
        return np.sign(np.exp(power - power.max(axis=1, keepdims=True)) @ flows)

    def nearest(side: int) -> float | None:
        end, gap = (flows[0], t[1] - t[0]) if side > 0 else (flows[-1], t[-1] - t[-2])
        most = np.log(max(np.abs(flows).sum() / abs(end) - 1, 1.0)) / gap + 1.0
        u, sign = 0.0, signs(np.zeros(1))[0]
        while sign and abs(u) < most:
            # steps of 0.001, and of a thousandth of u from 1 on
            block = side * (abs(u) + max(0.001, abs(u) / 1000) * np.arange(1, 257))
            found = signs(block)
            changed = np.flatnonzero(found != sign)
            if len(changed):
                k = changed[0]
                low, high = (u if k == 0 else block[k - 1]), block[k]
                for _ in range(80):
                    middle = (low + high) / 2
                    low, high = (middle, high) if signs(np.array([middle]))[0] == sign else (low, middle)
                return float(high)
            u = float(block[-1])
        return None if sign else u

    with np.errstate(over="ignore"):
        rates = [float(np.expm1(u)) for u in (nearest(1), nearest(-1)) if u is not None]
    rates = [r for r in rates if np.isfinite(r) and r > -1]
    return min(rates, key=abs) if rates else None


def _irr_groups(pdf: pd.DataFrame) -> pd.DataFrame:
    acc, ccy = pdf["account_id"].iloc[0], pdf["currency"].iloc[0]
    bad = pdf["nulls"].sum() > 0 or pdf[["day", "flow"]].isna().any(axis=None)
    rate = None
    if not bad:
        days = pdf["day"].to_numpy(dtype="float64")
        flows = pdf["flow"].to_numpy(dtype="float64")
        rate = _solve_rate(days, flows)
    return pd.DataFrame({"account_id": [acc], "currency": [ccy], "annual_rate": [rate]})


def money_weighted_return(ledger: DataFrame, factors: DataFrame, daily: DataFrame, as_of,
                          targets=REPORT_CURRENCIES) -> DataFrame:
    """Annualised money-weighted return per account and target currency.

    Deposits are negative flows and withdrawals positive; the terminal flow is
    the visible portfolio value plus converted cash at ``as_of``.  Flows are
    summed per day before the solver runs, so each solver group holds at most
    one row per calendar day plus the terminal flow.  An account with a flow
    that lacks a day or can't be converted has no rate, and neither has one whose visible holdings have no value.
    """
    small = factor_rows(as_of) <= BROADCAST_ROW_LIMIT
    report_day = as_of
    as_of = as_date(as_of)
    pq = (F.col("price") * F.col("quantity")).cast("double")
    moves = (ledger.where((F.col("date").isNull() | (F.col("date") <= as_of)) & (_is("BUY", "M") | _is("SELL", "M")))
             .select("account_id", "date", "currency", F.when(_is("BUY", "M"), -pq).otherwise(pq).alias("amount"),
                     F.explode(F.array(*[F.lit(t) for t in targets])).alias("target")))
    moves = with_day_factor(moves, factors, "currency", "target", "date", broadcast=small)
    moves = moves.withColumn("flow", F.when(F.col("currency") == F.col("target"), F.col("amount"))
                             .otherwise(F.col("amount") * F.col("factor")))
    day_flows = (moves.groupBy("account_id", F.col("target").alias("currency"), "date")
                 .agg(F.sum("flow").alias("flow"), F.count(F.when(F.col("flow").isNull(), 1)).alias("nulls")))
    value = (portfolio_value_daily(daily).where(F.col("date") == as_of)
             .select("account_id", "currency", F.struct("current_value").alias("held")))
    cash = cash_total_converted(ledger, factors, report_day, targets).select("account_id", "currency",
                                                                          F.col("total").alias("cash"))
    accounts = day_flows.select("account_id", "currency").distinct()
    terminal = (accounts.join(value, ["account_id", "currency"], "left").join(cash, ["account_id", "currency"], "left")
                .select("account_id", "currency", as_of.alias("date"),
                        (F.when(F.col("held").isNull(), 0.0).otherwise(F.col("held.current_value"))
                         + F.coalesce("cash", F.lit(0.0))).alias("flow"),
                        F.lit(0).cast("bigint").alias("nulls")))
    allflows = day_flows.unionByName(terminal).withColumn("day", F.unix_date("date").cast("double"))
    return (allflows.select("account_id", "currency", "day", "flow", "nulls")
            .groupBy("account_id", "currency")
            .applyInPandas(_irr_groups, "account_id bigint, currency string, annual_rate double"))


def _display_order(report: str) -> list[Column]:
    """Order of an account's rows within a day: ``daily``, ``current`` or ``weekly``."""
    return {"daily": [F.col("ticker").asc_nulls_last()], "current": [F.col("share").desc_nulls_first()],
            "weekly": [F.col("ticker_full").asc_nulls_last()]}[report]


def report_order(df: DataFrame, report: str) -> DataFrame:
    """Presentation order of a report, account by account, newest date first.

    Within a date, ``daily`` goes by ticker, ``current`` by share (largest first,
    NULL shares before) and ``weekly`` by the series label.
    """
    return df.orderBy("account_id", F.col("date").desc(), *_display_order(report))


def with_position(df: DataFrame, report: str) -> DataFrame:
    """Adds ``position``: 1 + the rows of the same account and currency that sort before the row.

    Rows of later dates are counted per date first, so that no window holds more
    than one date of an account, or one row per date.  The counts travel as rows of
    their own, and the result is dealt out as ``report_order`` needs it: the
    report is shuffled once for both.
    """
    group = ["account_id", "currency", "date"]
    newer = Window.partitionBy("account_id", "currency").orderBy(F.col("date").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    dates = (df.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"))
             .select(*group, F.coalesce(F.sum("rows").over(newer), F.lit(0)).alias("_before")))
    both = df.unionByName(dates, allowMissingColumns=True).repartitionByRange("account_id", F.col("date").desc())
    # the count comes first, so the rows of the report rank from 2
    here = Window.partitionBy(*group).orderBy(F.col("_before").isNull(), *_display_order(report))
    position = F.first("_before").over(here) + F.rank().over(here) - 1
    return both.withColumn("position", position.cast("bigint")).where(F.col("_before").isNull()).drop("_before")
