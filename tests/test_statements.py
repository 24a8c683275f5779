"""Statement parsing and file checks against plain-Python brute force over the same bytes."""

import csv
import datetime as dt
import io
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from kopilka.plans import bank
from kopilka.sources.statements import HEADER_COLUMNS

AMOUNT = re.compile(r"-?[0-9]+(,[0-9]+)?")


def _files(data_dir):
    t = pq.read_table(os.path.join(data_dir, "statement_files.parquet")).to_pylist()
    return [f for f in t if f["path"].endswith(".csv")]


def _expected(data_dir):
    out = {}
    for f in _files(data_dir):
        recs = list(csv.reader(io.StringIO(f["content"].decode("cp1251"), newline=""), delimiter=";"))
        for i, r in enumerate(recs[1:], 1):
            out[(f["path"], i)] = dict(zip(recs[0], r))
    return out


def _amount(v):
    return Decimal(v.replace(",", ".")).quantize(Decimal("0.000001")) if AMOUNT.fullmatch(v) else None


def _time(v):
    try:
        return dt.datetime.strptime(v, "%d.%m.%Y %H:%M:%S") if re.fullmatch(r"\d\d\.\d\d\.\d{4} \d\d:\d\d:\d\d", v) else None
    except ValueError:
        return None


def _date(v):
    try:
        return dt.datetime.strptime(v, "%d.%m.%Y").date() if re.fullmatch(r"\d\d\.\d\d\.\d{4}", v) else None
    except ValueError:
        return None


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_typed_rows_match_python_csv(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    want = _expected(data_dir)
    got = bank._transactions(spark, data_dir).collect()
    assert len(got) == len(want)
    text = {"card", "status", "operation_currency", "payment_currency", "description"}
    for row in got:
        cells = want[(row["path"], row["line_no"])]
        for header, col in HEADER_COLUMNS:
            raw = cells.get(header, "")
            if col in text:
                assert row[col] == (raw or None)
            elif col == "category":
                assert row[col] == (raw or "-")
            elif col == "operation_time":
                assert row[col] == (_time(raw) if raw else None)
            elif col == "payment_date":
                assert row[col] == (_date(raw) if raw else None)
            elif col == "mcc":
                assert row[col] == (int(raw) if re.fullmatch(r"-?[0-9]+", raw) else None)
            else:
                assert row[col] == (_amount(raw) if raw else None), (col, raw)


def test_parse_issues_are_the_untypable_cells(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    want = set()
    typed = {"Дата операции": ("operation_time", _time), "Дата платежа": ("payment_date", _date),
             "Сумма операции": ("operation_amount", _amount), "Сумма платежа": ("payment_amount", _amount),
             "Кэшбэк": ("cashback", _amount), "Бонусы (включая кэшбэк)": ("bonuses", _amount),
             "MCC": ("mcc", lambda v: int(v) if re.fullmatch(r"-?[0-9]+", v) else None)}
    for (path, line), cells in _expected(data_dir).items():
        for header, (field, parse) in typed.items():
            raw = cells.get(header, "")
            if raw and parse(raw) is None:
                want.add((path, line, field, raw))
    got = {tuple(r) for r in bank.statement_parse_issues(spark, data_dir).collect()}
    assert got == want and want


def test_duplicate_files(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    groups = {}
    for f in _files(data_dir):
        groups.setdefault(f["content"], []).append(f)
    want = set()
    for members in groups.values():
        if len(members) > 1:
            first = min(members, key=lambda f: (f["modification_time"], f["path"].encode()))
            want |= {(f["path"], first["path"], len(members)) for f in members if f is not first}
    got = {tuple(r) for r in bank.duplicate_statement_files(spark, data_dir).collect()}
    assert got == want and want


def test_month_coverage(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    pat = re.compile(r"acc-([0-9]+)/[^/]+/card-(.{4})_([0-9]{4})-([0-9]{2})\.csv$")
    months = {}
    for f in _files(data_dir):
        m = pat.search(f["path"])
        if m:
            months.setdefault((int(m.group(1)), "*" + m.group(2)), set()).add((int(m.group(3)), int(m.group(4))))
    want = set()
    for (acc, card), ms in months.items():
        y, mo = min(ms)
        while (y, mo) < max(ms):
            if (y, mo) not in ms:
                want.add((acc, card, dt.date(y, mo, 1)))
            y, mo = (y + 1, 1) if mo == 12 else (y, mo + 1)
    got = {tuple(r) for r in bank.statement_month_coverage(spark, data_dir).collect()}
    assert got == want


def test_folder_of_files_reads_like_the_landed_table(spark, data_root):
    import tempfile

    from kopilka.sources import statements as S

    data_dir = os.path.join(data_root, "odd")
    folder = tempfile.mkdtemp(prefix="kopilka-statements-")
    files = pq.read_table(os.path.join(data_dir, "statement_files.parquet")).to_pylist()[:12]
    for i, f in enumerate(files):
        name = f["path"].rsplit("/", 1)[-1]
        sub = os.path.join(folder, f"batch{i}")
        os.makedirs(sub)
        with open(os.path.join(sub, name), "wb") as out:
            out.write(f["content"])
    landed = S.statement_files_from_folder(spark, folder)
    csv_count = sum(1 for f in files if f["path"].endswith(".csv"))
    assert landed.count() == csv_count
    rows = S.transactions(landed).count()
    want = sum(len(list(csv.reader(io.StringIO(f["content"].decode("cp1251"), newline=""), delimiter=";"))) - 1
               for f in files if f["path"].endswith(".csv"))
    assert rows == want
