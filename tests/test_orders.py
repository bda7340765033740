"""Retention, products bought together, reversed sales and price bands, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb
import pytest

from tillsight.operators import orders
from tillsight.plans import catalog
from tillsight.sources.invoice_lines import RAW_SCHEMA

CASES = {
    "cohort_retention": orders.COHORT_RETENTION_SQL,
    "products_bought_together": orders.PRODUCTS_BOUGHT_TOGETHER_SQL,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_equals_sql(spark, data_dir, name, tables):
    folder = os.path.join(data_dir, tables)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW invoice_lines AS SELECT * FROM read_parquet('{folder}/invoice_lines.parquet')")
    rounded = lambda rows: sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in row) for row in rows)
    got = getattr(catalog, name)(spark, folder).collect()
    assert got and rounded(got) == rounded(con.execute(CASES[name]).fetchall())


def test_exactly_one_percent_of_orders_is_enough(spark):
    day = dt.datetime(2011, 1, 3)
    line = lambda invoice, code: (str(invoice), code, "x", 1, day, 1.0, 1, "UK")
    rows = [line(k, "10001") for k in range(200)] + [line(k, "10002") for k in range(2)] + [line(5, "10003")] + [line(1, "10002")]
    found = orders.products_bought_together(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert [tuple(row) for row in found] == [("10001", "10002", 200, 2, 2, 0.01, 0.01, 1.0, 1.0)]


def _greedy(sales: list[tuple], cancelled: list[tuple]) -> list[tuple]:
    """Cancelled lines in order, each with the latest open sale."""
    left, found = list(sales), []
    for invoice, code, customer, units, at in sorted(cancelled, key=lambda line: (line[4] or dt.datetime.min, line[0])):
        fits = [s for s in left if None not in (customer, at, s[4]) and s[1:4] == (code, customer, units) and s[4] <= at]
        sale = max(fits, key=lambda s: (s[4], s[0]), default=None)
        if sale:
            left.remove(sale)
        found.append((invoice, code, customer, units, at, sale and sale[0], sale and sale[4]))
    return found


def test_cancellations_take_the_latest_open_sale(spark):
    draw = random.Random(5)
    pick = lambda: (draw.choice(["10001", "10001b"]), draw.choice([1, 2, None]), draw.choice([1, 1, 3]), draw.choice([None, *(dt.datetime(2011, 1, k) for k in range(1, 15))] ))
    sales = [(f"{500 + k}", *pick()) for k in range(150)]
    cancelled = [(f"C{500 + k}", *pick()) for k in range(120)]
    rows = [(i, code, None, units, at, 2.5, customer, "UK") for i, code, customer, units, at in sales]
    rows += [(i, code, "x", -units, at, float("nan"), customer, "UK") for i, code, customer, units, at in cancelled]
    others = [("C9", "POST", "x", -1, None, 1.0, 1, "UK"), ("C8", "10001", "x", 1, None, 1.0, 1, "UK"), ("7", "10001", "x", -1, None, 1.0, 1, "UK")]
    found = orders.match_cancellations(spark.createDataFrame([*rows, *rows[::3], *others], RAW_SCHEMA)).collect()
    expected = _greedy(sales, cancelled)
    assert sum(row[5] is not None for row in expected) > 30
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
