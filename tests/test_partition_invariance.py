"""Results do not depend on how the landed tables are split into files and partitions."""

import os
import tempfile

import pytest

from kopilka.plans import bank, grocery, portfolio

TABLES = ["statement_files", "category_map", "ledger_exports", "candle_responses", "bond_pages",
          "order_list_pages", "order_pages", "receipt_pages", "order_lines", "product_map"]


@pytest.fixture(scope="module")
def split_copy(spark, data_root):
    src = os.path.join(data_root, "odd")
    dst = tempfile.mkdtemp(prefix="kopilka-split-")
    for t in TABLES:
        spark.read.parquet(f"{src}/{t}.parquet").repartition(7).write.parquet(f"{dst}/{t}.parquet")
    return src, dst


def _rounded(rows):
    return sorted(tuple(f"{v:.9g}" if isinstance(v, float) else v for v in r) for r in rows)


@pytest.mark.parametrize("job", [bank.expense_report, bank.report_exclusions, bank.duplicate_statement_files,
                                 portfolio.cash_balances, portfolio.ledger_corrections, portfolio.bond_accruals,
                                 portfolio.daily_performance, grocery.grocery_rejects, grocery.receipt_lines_parse],
                         ids=lambda j: j.__name__)
def test_same_result_when_split(spark, split_copy, job):
    one_file, many_files = split_copy
    assert _rounded(job(spark, one_file).collect()) == _rounded(job(spark, many_files).collect())
