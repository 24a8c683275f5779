"""Grocery pages: yearly order lists, order pages and receipt pages.

Page parsing runs the small HTML helper in ``mapInPandas`` and returns raw
text only; receipt lines are typed with Spark expressions afterwards.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from kopilka.functions import parsing as P
from kopilka.sources import html as H

ORDER_ID_CLASS = "order_view-id"
PRINT_LINK_CLASS = "page-control_blank"
ISSUE_DATE_LABEL = "Дата выдачи"
POSITIONS_CLASS = "positions"
# Genitive month names as receipts print them, January to December.
MONTHS_GENITIVE = ["января", "февраля", "марта", "апреля", "мая", "июня", "июля", "августа",
                   "сентября", "октября", "ноября", "декабря"]
ORDER_LINE_COLUMNS = ["order_id", "date", "name", "id", "article", "unit", "amount", "price", "total"]
RECEIPT_LINE_COLUMNS = ["receipt_id", "line_no", "date", "name", "id", "article", "unit", "amount", "price",
                        "total"]


def _order_ids(batches):
    for pdf in H.page_slices(batches):
        out = []
        for acc, year, html in zip(pdf["account_id"], pdf["year"], pdf["html"]):
            for el in H.parse(html).find_all(cls=ORDER_ID_CLASS):
                out.append((acc, year, el.text()))
        yield pd.DataFrame(out, columns=["account_id", "year", "order_id"])


def order_list_extract(pages: DataFrame) -> DataFrame:
    """Order ids listed on each yearly page, text exactly as written."""
    return pages.select("account_id", "year", "html").mapInPandas(
        _order_ids, "account_id bigint, year int, order_id string")


def _print_links(batches):
    for pdf in H.page_slices(batches):
        out = []
        for order_id, html in zip(pdf["order_id"], pdf["html"]):
            href = None
            for holder in H.parse(html).find_all(cls=PRINT_LINK_CLASS):
                link = H.first_link(holder)
                if link is not None:
                    href = link.attrs.get("href")
                    break
            out.append((order_id, href))
        yield pd.DataFrame(out, columns=["order_id", "href"])


def receipt_links(order_pages: DataFrame) -> DataFrame:
    """Order to receipt id: all digits of the first print link's href."""
    links = order_pages.select("order_id", "html").mapInPandas(_print_links, "order_id string, href string")
    return (links.select("order_id", P.digits("href").alias("receipt_id"))
            .where(F.col("receipt_id") != ""))


_RECEIPT_ROWS_SCHEMA = ("receipt_id string, year int, date_cell string, has_table boolean, row_no int, "
                        "n_rows int, texts array<string>, hrefs array<string>, link_texts array<string>")


def _date_cell(root: H.Element) -> str | None:
    for row in root.find_all("tr"):
        cells = [c for c in row.elements() if c.tag in ("td", "th")]
        if any(ISSUE_DATE_LABEL in c.text() for c in cells):
            return cells[-1].text()
    return None


def _receipt_rows(batches):
    for pdf in H.page_slices(batches):
        out = []
        for rid, year, html in zip(pdf["receipt_id"], pdf["year"], pdf["html"]):
            root = H.parse(html)
            date_cell = _date_cell(root)
            tables = root.find_all("table", POSITIONS_CLASS)
            rows = H.table_rows(tables[0]) if tables else []
            if not tables:
                out.append((rid, year, date_cell, False, None, 0, None, None, None))
            for i, cells in enumerate(rows, 1):
                links = [H.first_link(c) for c in cells]
                out.append((rid, year, date_cell, True, i, len(rows), [c.text() for c in cells],
                            [lk.attrs.get("href") if lk is not None else None for lk in links],
                            [lk.text() if lk is not None else None for lk in links]))
            if tables and not rows:
                out.append((rid, year, date_cell, True, None, 0, None, None, None))
        yield pd.DataFrame(out, columns=["receipt_id", "year", "date_cell", "has_table", "row_no", "n_rows",
                                         "texts", "hrefs", "link_texts"])


def receipt_rows(receipt_pages: DataFrame) -> DataFrame:
    """Raw rows of each receipt's positions table, with the issue-date cell text."""
    return receipt_pages.select("receipt_id", "year", "html").mapInPandas(_receipt_rows, _RECEIPT_ROWS_SCHEMA)


def issue_date(date_cell, year) -> F.Column:
    """'<day> <genitive month>' plus the page's year; unreadable gives NULL."""
    parts = F.split(P.trim_whitespace(date_cell), r"(?U)\s+")
    months = F.create_map(*[x for i, m in enumerate(MONTHS_GENITIVE, 1) for x in (F.lit(m), F.lit(i))])
    day = F.when(F.size(parts) == 2, parts[0].try_cast("int"))
    month = F.when(F.size(parts) == 2, F.try_element_at(months, F.lower(parts[1])))
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(day.isNotNull() & month.isNotNull() & year.isNotNull(), F.try_to_date(text, "yyyy-MM-dd"))


def _cell(arr: str, i: int):
    return F.when(F.size(arr) >= i, F.element_at(arr, i))


def receipt_lines(rows: DataFrame) -> DataFrame:
    """Typed item rows: every row of the positions table except the first and the last."""
    items = rows.where(F.col("has_table") & (F.col("row_no") > 1) & (F.col("row_no") < F.col("n_rows")))
    name = P.trim_whitespace(_cell("link_texts", 1))
    return items.select(
        "receipt_id",
        (F.col("row_no") - 1).cast("int").alias("line_no"),
        issue_date(F.col("date_cell"), F.col("year")).alias("date"),
        name.alias("name"),
        P.digits(_cell("hrefs", 1)).try_cast("bigint").alias("id"),
        P.trim_whitespace(_cell("link_texts", 2)).try_cast("bigint").alias("article"),
        P.trim_whitespace(_cell("texts", 3)).alias("unit"),
        P.flexible_decimal(_cell("texts", 4)).alias("amount"),
        P.flexible_decimal(_cell("texts", 5)).alias("price"),
        P.flexible_decimal(_cell("texts", 6)).alias("total"),
    )
