"""Page parsers: rendered pages round-trip to the rows they were rendered from.

All pages, products and amounts here are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pandas as pd

from kopilka.operators import grocery
from kopilka.sources import bond_pages, grocery_pages


def _bond_page(rows, start="15.03.2021", header=("Дата выплаты", "Ставка купона", "Размер выплаты", "% от номинала", "номинал")):
    head = "".join(f"<th>\n  {h}\n</th>" for h in header)
    body = "".join("<tr>" + "".join(f"<td> {c} </td>" for c in r) + "</tr>" for r in rows)
    start_cell = f"<tr><td>Дата начала торгов: {start}</td></tr>" if start else ""
    return (f"<html><body><div class='info'><table>{start_cell}</table></div>"
            f"<div class='widget-header'>График выплаты купонов</div>\n"
            f"<div class='widget-text'><table><tr>{head}</tr>{body}</table></div>"
            f"<div class='widget-header'>Новости</div><div class='widget-text'><table><tr><td>x</td></tr></table></div>"
            f"</body></html>")


def test_coupon_round_trip(spark):
    rows = [("17.08.2024", "7,3 %", "18,30 руб.", "1,83", "1000"), ("16.11.2024", "", "", "—", "1 000"),
            ("30.02.2025", "6", "15", "1.5", "1 000")]
    pages = spark.createDataFrame([
        ("RU000AAAAAA1", dt.datetime(2025, 1, 1), _bond_page(rows)),
        ("RU000AAAAAA1", dt.datetime(2024, 1, 1), _bond_page(rows[:1], start="01.01.2000")),
        ("RU000AAAAAA2", dt.datetime(2025, 1, 1), _bond_page(rows, start=None)),
        ("RU000AAAAAA3", dt.datetime(2025, 1, 1), "<html><body><p>nothing</p></body></html>"),
        ("RU000AAAAAA4", dt.datetime(2025, 1, 1), _bond_page(rows, header=("a", "b", "c", "d", "e"))),
    ], "bond string, fetched_at timestamp, html string")
    got = sorted((tuple(r) for r in bond_pages.coupons(pages).where("bond = 'RU000AAAAAA1'").collect()),
                 key=lambda r: r[1] or dt.date.min)
    d = Decimal
    assert got == [
        ("RU000AAAAAA1", None, d(6), d(15), d("1.5"), d(1000)),
        ("RU000AAAAAA1", dt.date(2021, 3, 15), None, None, None, None),
        ("RU000AAAAAA1", dt.date(2024, 8, 17), d("7.3"), d("18.3"), d("1.83"), d(1000)),
        ("RU000AAAAAA1", dt.date(2024, 11, 16), None, None, None, d(1000)),
    ]
    rejects = {r["bond"]: r["reason"] for r in bond_pages.page_rejects(bond_pages.parsed_pages(pages)).collect()}
    assert rejects == {"RU000AAAAAA2": "no_start_date", "RU000AAAAAA3": "no_schedule",
                       "RU000AAAAAA4": "no_payment_date_header"}


def _receipt(items, day="5 марта", footer="100,00"):
    rows = "".join(
        f"<tr><td><a href='/item/{pid}/'>\n  {name}  \n</a></td><td><a href='/item/{pid}/#art'>{art}</a></td>"
        f"<td> {unit} </td><td>{amount}</td><td>{price}</td><td>{total}</td></tr>"
        for pid, name, art, unit, amount, price, total in items)
    return (f"<html><body><table class='head'><tr><td>Дата выдачи</td><td>Москва</td><td>{day}</td></tr></table>"
            f"<table class='positions'><tr><th>Наименование</th><th>Артикул</th><th>Ед.</th><th>Кол-во</th>"
            f"<th>Цена</th><th>Сумма</th></tr>{rows}<tr><td colspan='5'>Итого</td><td>{footer}</td></tr></table>"
            f"</body></html>")


def test_receipt_round_trip(spark):
    items = [(1000001, "Доставка заказа", "", "шт", "1", "0,00", "0,00"),
             (1000090, "Огурцы Кулена 0,9 л", "204638", "кг", "0,512", "66,24", "33,91"),
             (1000036, "Сок", "368670", "шт", "3", "1 205,31", "3 615,93")]
    pages = spark.createDataFrame([("r1", 2023, _receipt(items, footer="3 649,84")),
                                   ("r2", 2024, _receipt(items[:1], day="31 февраля")),
                                   ("r3", 2024, "<html><body>no table</body></html>")],
                                  "receipt_id string, year int, html string")
    rows = grocery_pages.receipt_rows(pages)
    lines = sorted(tuple(r) for r in grocery_pages.receipt_lines(rows).where("receipt_id = 'r1'").collect())
    d = Decimal
    assert lines == [
        ("r1", 1, dt.date(2023, 3, 5), "Доставка заказа", 1000001, None, "шт", d(1), d(0), d(0)),
        ("r1", 2, dt.date(2023, 3, 5), "Огурцы Кулена 0,9 л", 1000090, 204638, "кг", d("0.512"), d("66.24"), d("33.91")),
        ("r1", 3, dt.date(2023, 3, 5), "Сок", 1000036, 368670, "шт", d(3), d("1205.31"), d("3615.93")),
    ]
    assert grocery_pages.receipt_lines(rows).where("receipt_id = 'r2'").first()["date"] is None
    totals = {r["receipt_id"]: (r["footer_total"], r["matches"]) for r in grocery.receipt_totals(rows).collect()}
    assert totals["r1"] == (d("3649.84"), True)
    assert "r3" not in totals


def test_order_list_and_links(spark):
    lists = spark.createDataFrame([(1, 2024, "<div class='order_view'><span class='order_view-id'> 17 </span></div>"
                                             "<span class='order_view-id'>18</span><span class='order_view-id'>18</span>")],
                                  "account_id bigint, year int, html string")
    ids = sorted(r["order_id"] for r in grocery_pages.order_list_extract(lists).collect())
    assert ids == [" 17 ", "18", "18"]
    pages = spark.createDataFrame([("17", "<div class='page-control_blank'><a href='/orders/print/5001?format=html'>p</a></div>"),
                                   ("18", "<div class='other'><a href='/x/1'>p</a></div>"),
                                   ("19", "<div class='page-control_blank'><a href='/orders/print/'>p</a></div>")],
                                  "order_id string, html string")
    links = {r["order_id"]: r["receipt_id"] for r in grocery_pages.receipt_links(pages).collect()}
    assert links == {"17": "5001"}


def test_parsed_receipts_leave_in_small_batches():
    pages = pd.DataFrame({"receipt_id": [str(i) for i in range(250)], "year": 2024,
                          "html": "<table class='positions'><tr><td>made up</td></tr></table>"})
    assert [len(rows) for rows in grocery_pages._receipt_rows([pages])] == [100, 100, 50]
