"""Bank statement files: landed CSV bytes to typed transaction rows.

Each landed file is one row ``(path, modification_time, length, content)``.
The content is Windows-1251 text, ``;``-separated, ``"``-quoted, CRLF line
ends, with a header row.  Files from different exports order their columns
differently and some lack a column, so columns bind by header text per file.

Everything runs in Spark expressions: the bytes are decoded, split into
records and cells with quote-aware patterns, and the header is parsed once per
file.  Records may have any number of cells.  A file is small, so one file is handled
by one task and no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from kopilka.functions import parsing as P

# Statement header text and the column it fills, in output order.
HEADER_COLUMNS = [
    ("Дата операции", "operation_time"),
    ("Дата платежа", "payment_date"),
    ("Номер карты", "card"),
    ("Статус", "status"),
    ("Сумма операции", "operation_amount"),
    ("Валюта операции", "operation_currency"),
    ("Сумма платежа", "payment_amount"),
    ("Валюта платежа", "payment_currency"),
    ("Кэшбэк", "cashback"),
    ("Категория", "category"),
    ("MCC", "mcc"),
    ("Описание", "description"),
    ("Бонусы (включая кэшбэк)", "bonuses"),
]

RAW_COLUMNS = [c for _, c in HEADER_COLUMNS]

# Columns that are typed from text, and so can fail to parse.
TYPED_COLUMNS = ["operation_time", "payment_date", "operation_amount", "payment_amount",
                 "cashback", "mcc", "bonuses"]

TRANSACTION_COLUMNS = ["account_id", "path", "line_no"] + RAW_COLUMNS

# One cell: quoted text (which may hold ';', line breaks and doubled quotes), or
# everything up to the next ';' or line end.  A quote opens a cell only at its start.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_CELL = rf'(?:{_QUOTED}(?=[;\r\n]|\z)|[^;\r\n]*+)'
# One CSV record: cells parted by ';'.  Blank lines yield no record.
_RECORD = rf'(?=[^\r\n]){_CELL}(?:;{_CELL})*+'

# '.../acc-<account>/<batch>/card-<last4>_<yyyy>-<mm>.csv'
PATH_PATTERN = r"acc-([0-9]+)/[^/]+/card-(.{4})_([0-9]{4})-([0-9]{2})\.csv$"


def statement_files_from_folder(spark, folder: str, recursive: bool = True) -> DataFrame:
    """Statement files lying in a folder, as the landed table ``(path, modification_time, length, content)``.

    Spark's ``binaryFile`` source lists and reads the files in parallel; only
    names ending in '.csv' (case-sensitive) are read.
    """
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
            .option("recursiveFileLookup", str(recursive).lower()).load(folder)
            .select("path", F.col("modificationTime").alias("modification_time"), "length", "content"))


def csv_files(files: DataFrame) -> DataFrame:
    """Only statement files: the path ends in '.csv' (case-sensitive)."""
    return files.where(F.col("path").endswith(".csv"))


def account_from_path(path: Column) -> Column:
    return F.regexp_extract(path, r"acc-([0-9]+)", 1).try_cast("bigint")


def _cells(record: Column) -> Column:
    """A record's cells as an array, still quoted."""
    return F.regexp_extract_all(F.concat(F.lit(";"), record), F.lit(f";({_CELL})"), 1)


def _unquoted(cell: Column) -> Column:
    """A cell's text without its quotes; NULL when blank."""
    inner = F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(cell.rlike(f"^{_QUOTED}$"), inner).otherwise(cell), F.lit(""))


def raw_rows(files: DataFrame) -> DataFrame:
    """One row per data record of every '.csv' file, cells bound by header.

    Columns: account_id, path, line_no and the 13 raw text cells (NULL when
    blank or when the file lacks the header).

    The records of a file are parsed and bound inside the array that is
    exploded (nested ``transform`` lambdas), so every record is parsed once
    and filters written on the typed columns stop at the explode instead of
    re-running the parse.
    """
    records = (csv_files(files)
               .select("path", F.regexp_extract_all(P.decode_cp1251("content"), F.lit(_RECORD), 0)
                       .alias("records")))
    per_file = (records.select("path", "records", F.transform(_cells(F.col("records")[0]), _unquoted).alias("header"))
                .select("path", "records",
                        F.struct(*[F.array_position("header", h).cast("int").alias(c)
                                   for h, c in HEADER_COLUMNS]).alias("pos")))
    body = F.slice("records", 2, F.greatest(F.size("records") - 1, F.lit(0)))
    parsed = F.transform(body, _cells)

    def bind(cells: Column) -> Column:
        return F.struct(*[F.when(F.col("pos")[c] > 0, _unquoted(F.try_element_at(cells, F.col("pos")[c]))).alias(c)
                          for c in RAW_COLUMNS])

    rows = per_file.select("path", F.posexplode(F.transform(parsed, bind)).alias("idx", "raw"))
    return rows.select(account_from_path(F.col("path")).alias("account_id"), "path",
                       (F.col("idx") + 1).cast("int").alias("line_no"), "raw.*")


def typed_columns(raw: DataFrame) -> list[Column]:
    """Typing of the raw cells; blank text cells are NULL and a blank category is '-'."""
    return [
        P.day_first_timestamp_ntz("operation_time").alias("operation_time"),
        P.day_first_date("payment_date").alias("payment_date"),
        F.col("card"),
        F.col("status"),
        P.decimal_comma("operation_amount").alias("operation_amount"),
        F.col("operation_currency"),
        P.decimal_comma("payment_amount").alias("payment_amount"),
        F.col("payment_currency"),
        P.decimal_comma("cashback").alias("cashback"),
        F.coalesce(F.col("category"), F.lit("-")).alias("category"),
        P.strict_int("mcc").alias("mcc"),
        F.col("description"),
        P.decimal_comma("bonuses").alias("bonuses"),
    ]


def transactions(files: DataFrame) -> DataFrame:
    """Typed transactions of every statement file (a file landed twice counts twice)."""
    raw = raw_rows(files)
    return raw.select("account_id", "path", "line_no", *typed_columns(raw))


def parse_issues(files: DataFrame) -> DataFrame:
    """Non-blank cells of typed columns whose typed value is NULL.

    Columns: path, line_no, field, raw_value.
    """
    raw = raw_rows(files)
    typed_exprs = dict(zip(RAW_COLUMNS, typed_columns(raw)))
    entries = [F.struct(F.lit(c).alias("field"), F.col(c).alias("raw_value"),
                        typed_exprs[c].isNull().alias("failed"))
               for c in TYPED_COLUMNS]
    return (raw.select("path", "line_no", F.explode(F.array(*entries)).alias("e"))
            .where(F.col("e.raw_value").isNotNull() & F.col("e.failed"))
            .select("path", "line_no", F.col("e.field").alias("field"),
                    F.col("e.raw_value").alias("raw_value")))


def file_facts(files: DataFrame) -> DataFrame:
    """Account, card, statement month and content digest of each '.csv' file whose path follows the pattern."""
    p = F.col("path")
    return (csv_files(files)
            .where(p.rlike(PATH_PATTERN))
            .select("path", "modification_time",
                    F.regexp_extract(p, PATH_PATTERN, 1).try_cast("bigint").alias("account_id"),
                    F.concat(F.lit("*"), F.regexp_extract(p, PATH_PATTERN, 2)).alias("card"),
                    F.try_to_date(F.concat_ws("-", F.regexp_extract(p, PATH_PATTERN, 3),
                                              F.regexp_extract(p, PATH_PATTERN, 4), F.lit("01")),
                                  "yyyy-MM-dd").alias("file_month"),
                    F.sha2(F.col("content"), 256).alias("digest")))
