"""Physical plans: no all-pairs joins, no unpartitioned windows, pruned and filtered scans."""

import os

import pytest

from kopilka.plans import bank, grocery, portfolio
from kopilka.sources import ledger

JOBS = [bank.expense_report, bank.income_report, bank.report_exclusions, bank.transactions_in_usd,
        bank.duplicate_statement_files, bank.top_merchants, bank.statement_month_coverage,
        portfolio.daily_performance, portfolio.weekly_performance, portfolio.cash_balance_history,
        portfolio.cash_total_converted, portfolio.bond_accruals, portfolio.fx_daily_factors,
        portfolio.daily_last_close, portfolio.ledger_corrections, portfolio.upcoming_coupons,
        grocery.grocery_rejects, grocery.stored_order_drift, grocery.grocery_monthly_spend]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_all_pairs_or_single_partition(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "SinglePartition" not in plan


def test_statement_scan_is_pruned_and_filtered(spark, data_root):
    plan = _plan(bank.expense_report(spark, os.path.join(data_root, "sf0.001")))
    scans = [line for line in plan.splitlines() if "statement_files" in line and "FileScan" in line]
    assert scans
    for line in scans:
        assert "ReadSchema: struct<path:string,content:binary>" in line
        assert "StringEndsWith(path,.csv)" in line


def test_top_merchants_limits_before_the_shuffle(spark, data_root):
    plan = _plan(bank.top_merchants(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("with_rejects", [False, True])
def test_an_export_is_parsed_below_the_explode(spark, data_root, with_rejects):
    exports = spark.read.parquet(os.path.join(data_root, "sf0.001", "ledger_exports.parquet"))
    plan = ledger.typed_records(exports, with_rejects=with_rejects)._jdf.queryExecution().optimizedPlan().toString()
    above, _ = plan.split("Generate posexplode", 1)
    assert "payload" not in above
