"""Bond pages: coupon schedules and first trading dates.

The page parse (``mapInPandas``) returns raw cell text only: one output row
per schedule row, whitespace removed.  Picking columns by header, parsing
dates and numbers, adding the anchor row and sorting out rejects are Spark
expressions over those rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from kopilka.functions import parsing as P
from kopilka.sources import html as H

SCHEDULE_TITLE = "График выплаты купонов"
START_LABEL = "Дата начала торгов"
# Schedule header text (whitespace removed) and the column it fills.
SCHEDULE_HEADERS = [
    ("Датавыплаты", "payment_date"),
    ("Ставкакупона", "coupon"),
    ("Размервыплаты", "payment"),
    ("%отноминала", "percent"),
    ("номинал", "nominal"),
]
COUPON_COLUMNS = ["bond", "payment_date", "coupon", "payment", "percent", "nominal"]

_PAGE_ROWS_SCHEMA = ("bond string, fetched_at timestamp, has_schedule boolean, start_cell string, "
                     "header array<string>, row_no int, cells array<string>")


def _squeeze(text: str) -> str:
    return "".join(text.split())


def _schedule(root: H.Element) -> list[list[str]] | None:
    for header in root.find_all(cls="widget-header"):
        if SCHEDULE_TITLE in header.text():
            nxt = header.next_element_sibling()
            if nxt is None or "widget-text" not in nxt.classes():
                return None
            tables = nxt.find_all("table")
            if not tables:
                return None
            return [[_squeeze(c.text()) for c in row] for row in H.table_rows(tables[0])]
    return None


def _start_cell(root: H.Element) -> str | None:
    for cell in root.iter():
        if cell.tag in ("td", "th") and START_LABEL in cell.text():
            return cell.text()
    return None


def _page_rows(batches):
    for pdf in batches:
        out = []
        for bond, fetched_at, html in zip(pdf["bond"], pdf["fetched_at"], pdf["html"]):
            root = H.parse(html)
            rows = _schedule(root)
            start = _start_cell(root)
            header = rows[0] if rows else None
            if not rows:
                out.append((bond, fetched_at, rows is not None, start, header, None, None))
            for i, cells in enumerate(rows or [], 1):
                out.append((bond, fetched_at, True, start, header, i, cells))
        yield pd.DataFrame(out, columns=["bond", "fetched_at", "has_schedule", "start_cell", "header", "row_no",
                                         "cells"])


def latest_pages(pages: DataFrame) -> DataFrame:
    """The page with the latest fetched_at per bond (copies share a fetched_at)."""
    return (pages.groupBy("bond")
            .agg(F.max_by(F.struct("fetched_at", "html"), "fetched_at").alias("p"))
            .select("bond", "p.fetched_at", "p.html"))


def page_rows(pages: DataFrame) -> DataFrame:
    """Raw schedule rows of each page (row 1 is the header)."""
    return pages.select("bond", "fetched_at", "html").mapInPandas(_page_rows, _PAGE_ROWS_SCHEMA)


def _start_date(start_cell):
    return P.day_first_date(F.regexp_extract(start_cell, r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", 0))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Per latest page: raw rows (each with its header row), start date and reject reason."""
    rows = page_rows(latest_pages(pages))
    reason = (F.when(~F.col("has_schedule"), "no_schedule")
              .when(_start_date(F.col("start_cell")).isNull(), "no_start_date")
              .when(~F.coalesce(F.array_contains("header", SCHEDULE_HEADERS[0][0]), F.lit(False)),
                    "no_payment_date_header"))
    return rows.withColumn("reason", reason).withColumn("start_date", _start_date(F.col("start_cell")))


def page_rejects(parsed: DataFrame) -> DataFrame:
    """One row per page of ``parsed_pages`` that cannot give a schedule: bond, fetched_at, reason."""
    first = F.col("row_no").isNull() | (F.col("row_no") == 1)
    return parsed.where(first & F.col("reason").isNotNull()).select("bond", "fetched_at", "reason")


def _cell(name: str):
    pos = F.array_position("header", name).cast("int")
    return F.when(pos > 0, F.try_element_at("cells", pos))


def coupons(pages: DataFrame) -> DataFrame:
    return schedule_rows(parsed_pages(pages))


def schedule_rows(parsed: DataFrame) -> DataFrame:
    """Typed coupon rows of ``parsed_pages`` plus one anchor row per bond at its first trading date.

    Pages without a schedule or a start date give no rows.  The header row of
    each page becomes its anchor in the same projection, so each page is
    parsed once.
    """
    parsed = parsed.where(F.col("has_schedule") & F.col("start_date").isNotNull()
                                       & F.col("row_no").isNotNull())
    inv = {c: h for h, c in SCHEDULE_HEADERS}
    anchor = F.col("row_no") == 1
    amounts = [F.when(~anchor, P.leading_decimal(_cell(inv[c]))).alias(c)
               for c in ("coupon", "payment", "percent", "nominal")]
    day = F.when(anchor, F.col("start_date")).otherwise(P.day_first_date(_cell(inv["payment_date"])))
    return parsed.select("bond", day.alias("payment_date"), *amounts)
