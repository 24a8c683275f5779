"""Portfolio jobs: ledger, prices, rates, coupons and performance reports.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds the landed tables
``ledger_exports``, ``candle_responses`` and ``bond_pages``.  Date-dependent
jobs take ``as_of`` (default 2024-12-31) instead of reading the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from kopilka.operators import bonds as BO
from kopilka.operators import cash as CA
from kopilka.operators import fx as FX
from kopilka.operators import lots as LO
from kopilka.operators import portfolio as PF
from kopilka.operators import prices as PR
from kopilka.operators import wealth as WE
from kopilka.operators.statement_files import counting_balances
from kopilka.plans.bank import monthly_income_spend
from kopilka.plans.common import DEFAULT_AS_OF, landed, materialize, materialize_many, store_for
from kopilka.sinks.store import TableStore
from kopilka.sources import bond_pages as BP
from kopilka.sources import candles as C
from kopilka.sources import ledger as L


# ---- ledger -----------------------------------------------------------------

def _ledger(spark, data_dir, reuse: bool = False) -> DataFrame:
    """The typed ledger; with ``reuse`` it is written once for a job that reads it several times."""
    ledger = L.ledger(landed(spark, data_dir, "ledger_exports"))
    return materialize(ledger) if reuse else ledger


def ledger_load(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Publish the typed ledger (latest version of each id) and its rejected records."""
    return publish_ledger(store_for(spark, data_dir, store), landed(spark, data_dir, "ledger_exports"))


def publish_ledger(store: TableStore, exports: DataFrame) -> DataFrame:
    typed = materialize(L.typed_records(exports, with_rejects=True))
    store.publish(L.rejected_records(typed), "ledger_rejects")
    return store.publish_and_read(L.latest_ledger(typed), "ledger", key=["id"])


def ledger_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records changed or added back-dated between an account's successive exports."""
    return L.corrections(landed(spark, data_dir, "ledger_exports"))


def ledger_as_known_at(spark: SparkSession, data_dir: str, known_at: dt.datetime | None = None,
                       store: TableStore | None = None) -> DataFrame:
    """Publish every version of each broker record with its time of validity, and return them.

    With ``known_at``, returns the ledger as it was known at that moment instead.
    """
    store = store_for(spark, data_dir, store)
    versions = L.record_versions(L.typed_records(landed(spark, data_dir, "ledger_exports")))
    published = store.publish_and_read(versions, "ledger_history", key=["id", "valid_from"])
    return published if known_at is None else L.known_at(published, known_at)


def ledger_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ids, ids repeated inside an export and ids shared by accounts; empty means ids are a key."""
    return L.key_problems(landed(spark, data_dir, "ledger_exports"))


def ledger_parse_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present export values of typed fields that could not be typed, per record and field."""
    return L.parse_issues(landed(spark, data_dir, "ledger_exports"))


def cash_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unconverted cash per account and currency implied by all ledger operations."""
    return CA.cash_balances(_ledger(spark, data_dir))


def cash_balance_history(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Daily running cash balance per account and currency through ``as_of``."""
    return CA.cash_balance_history(_ledger(spark, data_dir, reuse=True), as_of)


def dividend_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dividends and coupons received per account, year, paying instrument and currency."""
    return CA.dividend_income(_ledger(spark, data_dir))


def fee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fees, charges and taxes per account, year and currency."""
    return CA.fee_summary(_ledger(spark, data_dir))


def realized_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised profit of share sales by average cost, per account, ticker, currency and year."""
    return CA.realized_pnl(_ledger(spark, data_dir))


def fifo_lots(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Share sales matched to the purchases they close, first in, first out, with holding time and profit."""
    return LO.fifo_lots(_ledger(spark, data_dir, reuse=True), as_of)


def reporting_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series each account reports: every instrument in its own currency and in roubles and dollars."""
    return PF.reporting_series(_ledger(spark, data_dir)).select(
        "account_id", "ticker", "original_currency", "currency", "ticker_full")


# ---- prices and rates -------------------------------------------------------

def _prices(spark, data_dir, reuse: bool = False) -> DataFrame:
    prices = C.prices(landed(spark, data_dir, "candle_responses"))
    return materialize(prices) if reuse else prices


def _factors(spark, data_dir, as_of) -> DataFrame:
    return FX.fx_daily_factors(FX.fx_rates(_prices(spark, data_dir)), as_of)


def price_load(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Publish one candle per (ticker, time), the largest response winning, and the rejects."""
    return publish_prices(store_for(spark, data_dir, store), landed(spark, data_dir, "candle_responses"))


def publish_prices(store: TableStore, responses: DataFrame) -> DataFrame:
    typed = materialize(C.typed_candles(responses))
    store.publish(C.rejected_candles(typed), "price_rejects")
    return store.publish_and_read(C.latest_candles(typed), "prices", key=["ticker", "time"])


def fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes of the rate instrument labelled with their currency pair: time, rate, value."""
    return FX.fx_rates(_prices(spark, data_dir))


def fx_daily_factors(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """End-of-day factor per day and direction of the currency pair, from 2016-01-01 through ``as_of``."""
    return _factors(spark, data_dir, as_of)


def price_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instruments whose daily prices must be fetched, with the date their history starts."""
    return PR.price_universe(_ledger(spark, data_dir))


def backfill_windows(spark: SparkSession, data_dir: str, now=PR.DEFAULT_NOW, gap_days: int = 0) -> DataFrame:
    """Price request windows of at most one year per instrument, up to ``now``."""
    return PR.backfill_windows(price_universe(spark, data_dir), now, gap_days)


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays inside each instrument's candle history that have no candle."""
    return PR.price_gaps(_prices(spark, data_dir))


def daily_last_close(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each instrument's latest close carried to every day through ``as_of``."""
    return PR.daily_last_close(_prices(spark, data_dir), as_of)


def price_outliers(spark: SparkSession, data_dir: str, factor: float = 5) -> DataFrame:
    """Daily closes that jump more than ``factor`` times as far as is usual for their instrument and year."""
    return PR.price_outliers(_prices(spark, data_dir), factor, keep=materialize)


def unpriced_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traded instruments without any candle, with how many accounts and rows use them."""
    ledger = _ledger(spark, data_dir, reuse=True)
    return PR.unpriced_instruments(PR.price_universe(ledger), _prices(spark, data_dir), ledger)


def cash_total_converted(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each account's cash in roubles and in dollars at ``as_of``."""
    return PF.cash_total_converted(_ledger(spark, data_dir), _factors(spark, data_dir, as_of), as_of)


# ---- bonds ------------------------------------------------------------------

def _coupons(spark, data_dir, reuse: bool = False) -> DataFrame:
    coupons = BP.coupons(landed(spark, data_dir, "bond_pages"))
    return materialize(coupons) if reuse else coupons


def bond_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bonds named in any ledger, which need a coupon schedule."""
    return BO.bond_universe(_ledger(spark, data_dir))


def coupon_load(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Publish the typed coupon schedule (with anchors) and the rejected pages."""
    return publish_coupons(store_for(spark, data_dir, store), landed(spark, data_dir, "bond_pages"))


def publish_coupons(store: TableStore, pages: DataFrame) -> DataFrame:
    parsed = materialize(BP.parsed_pages(pages))
    store.publish(BP.page_rejects(parsed), "bond_page_rejects")
    return store.publish_and_read(BP.schedule_rows(parsed), "coupons")


def bond_page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest bond pages that cannot give a schedule, with the reason, so they can be fetched again."""
    return BP.page_rejects(BP.parsed_pages(landed(spark, data_dir, "bond_pages")))


def bond_accruals(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Accrued coupon interest per held bond and day through ``as_of``."""
    return BO.accruals(_ledger(spark, data_dir), _coupons(spark, data_dir), as_of)


def upcoming_coupons(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Next expected coupon per account and held bond after ``as_of``, with the amount it should bring."""
    return BO.upcoming_coupons(_ledger(spark, data_dir), _coupons(spark, data_dir), as_of)


def bond_coupon_income(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Coupons each account received per bond and due date, against those its holding should have brought."""
    ledger, coupons = materialize_many(_ledger(spark, data_dir), _coupons(spark, data_dir))
    return BO.coupon_income(ledger, coupons, as_of)


# ---- performance ------------------------------------------------------------

def _inputs(spark, data_dir, as_of):
    """Typed ledger, prices and coupons, each written once (concurrently), plus the FX factors."""
    ledger, prices, coupons = materialize_many(_ledger(spark, data_dir), _prices(spark, data_dir),
                                               _coupons(spark, data_dir))
    factors = FX.fx_daily_factors(FX.fx_rates(prices), as_of)
    return ledger, prices, coupons, factors


def daily_performance(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                      only_days=None) -> DataFrame:
    """Position, cost, income, value and profit per reporting series and day."""
    ledger, prices, coupons, factors = _inputs(spark, data_dir, as_of)
    return PF.daily_performance(ledger, prices, coupons, factors, as_of, only_days)


def performance_refresh(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                        store: TableStore | None = None) -> DataFrame:
    """Recompute the daily table and publish it as a new version partitioned by month.

    Readers switch to it only once the write is complete.  Rows are spread
    by (month, account) before the write, so a month is written by many
    tasks instead of one.  Returns the stored table as read back.
    """
    store = store_for(spark, data_dir, store)
    daily = daily_performance(spark, data_dir, as_of).withColumn("month", F.trunc("date", "month"))
    path = store.publish(daily.repartition("month", "account_id"), "daily_performance", partition_by=["month"])
    return spark.read.parquet(path).select(*PF.DAILY_COLUMNS)


def current_performance(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Latest visible positions with return on cost, share of the portfolio and day, week and month changes.

    The daily table runs through ``as_of`` for every account, so its latest
    date is ``as_of``; only that day and the three lookback days are built.
    """
    days = PF.snapshot_days(as_of)
    return PF.current_performance(materialize(daily_performance(spark, data_dir, as_of, only_days=days)))


def weekly_performance(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Week-end snapshot of every series visible on some day of that week.

    Only the week-end rows are valued.
    """
    ledger, prices, coupons, factors = _inputs(spark, data_dir, as_of)
    return PF.period_performance(ledger, prices, coupons, factors, as_of, "week")


def monthly_performance(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Month-end snapshot of every series visible on some day of that month.

    Only the month-end rows are valued.
    """
    ledger, prices, coupons, factors = _inputs(spark, data_dir, as_of)
    return PF.period_performance(ledger, prices, coupons, factors, as_of, "month")


def portfolio_value_daily(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Daily value and profit of each account's visible positions per reporting currency."""
    return PF.portfolio_value_daily(daily_performance(spark, data_dir, as_of))


def net_worth_daily(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each account's positions, cash and paid-in money per day, in roubles and in dollars."""
    ledger, prices, coupons, factors = _inputs(spark, data_dir, as_of)
    factors = materialize(factors)
    values = PF.portfolio_value_daily(PF.daily_performance(ledger, prices, coupons, factors, as_of))
    return WE.net_worth_daily(ledger, values, factors, as_of)


def time_weighted_return(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Monthly return of each account's wealth, with the effect of deposits and withdrawals removed."""
    return WE.monthly_returns(WE.daily_growth(net_worth_daily(spark, data_dir, as_of)))


def drawdown_periods(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, min_depth: float = 0.05) -> DataFrame:
    """Falls of each account's wealth of at least ``min_depth`` from its peak, and when it recovered."""
    return WE.drawdowns(WE.daily_growth(net_worth_daily(spark, data_dir, as_of)), min_depth)


def month_end_wealth(spark: SparkSession, data_dir: str, last_month: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Monthly statement of each account holder in roubles: cards, brokerage, income and expenses."""
    as_of = (last_month.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    by_month = (net_worth_daily(spark, data_dir, as_of).where("currency = 'RUB'")
                .groupBy("account_id", F.trunc("date", "month").alias("month"))
                .agg(F.max_by(F.struct("worth"), "date").alias("held")))
    balances = counting_balances(landed(spark, data_dir, "card_balances"))
    return WE.month_end_statements(*materialize_many(balances, by_month, monthly_income_spend(spark, data_dir)), last_month)


def value_at_risk(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, days: int = 250, tail: float = 5) -> DataFrame:
    """What each account's present holdings may lose in one day, by the price moves of the past ``days`` price days."""
    ledger, prices, coupons, factors = _inputs(spark, data_dir, as_of)
    factors = materialize(factors)
    daily = materialize(PF.daily_performance(ledger, prices, coupons, factors, as_of, only_days=[as_of]))
    return WE.value_at_risk(daily, prices, factors, as_of, days, tail)


def ordered_reports(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                    store: TableStore | None = None) -> DataFrame:
    """Publish the daily, current and weekly reports in display order; returns each row's position in its report.

    The files of a report follow one another in that order, and its ``position``
    column keeps it for readers that take files in another one.
    """
    store = store_for(spark, data_dir, store)
    daily = materialize(daily_performance(spark, data_dir, as_of))
    reports = {"daily": daily, "weekly": PF.weekly_performance(daily),
               "current": PF.current_performance(daily).withColumn("date", F.lit(as_of).cast("date"))}
    published = [store.publish_and_read(PF.report_order(PF.with_position(rows, name), name), f"{name}_report")
                 .select(F.lit(name).alias("report"), "account_id", "date", "ticker", "original_currency", "currency", "position")
                 for name, rows in reports.items()]
    return published[0].unionByName(published[1]).unionByName(published[2])


def currency_exposure(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per account, day and reporting currency: visible value and its share by original currency."""
    return PF.currency_exposure(daily_performance(spark, data_dir, as_of))


def negative_positions(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Instruments whose running quantity goes below zero: first such day, lowest quantity, days negative."""
    ledger, _, _, factors = _inputs(spark, data_dir, as_of)
    return PF.negative_positions(PF.position_grid(ledger, factors, as_of))


def stale_prices(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                 max_age_days: int = 5) -> DataFrame:
    """Held positions whose latest close is missing or older than ``max_age_days`` at ``as_of``."""
    return PF.stale_prices(_ledger(spark, data_dir, reuse=True), _prices(spark, data_dir), as_of, max_age_days)


def money_weighted_return(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Annualised money-weighted return per account in roubles and in dollars.

    The terminal value needs the daily table on ``as_of`` only, so only that day is built.
    """
    ledger, prices, coupons, factors = _inputs(spark, data_dir, as_of)
    factors = materialize(factors)
    daily = PF.daily_performance(ledger, prices, coupons, factors, as_of, only_days=[as_of])
    return PF.money_weighted_return(ledger, factors, daily, as_of)
