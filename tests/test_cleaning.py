"""Cleaning rules, the audit counts and their edge cases, on small tables built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillsight.operators import cleaning
from tillsight.sources.invoice_lines import RAW_SCHEMA, integrity_check, load_transactions

TS = dt.datetime(2010, 1, 4)


def lines(spark, rows):
    """Rows of (invoice, stock_code, quantity, price, customer_id); other columns fixed."""
    full = [(inv, code, "x", q, TS, p, cust, "UK") for inv, code, q, p, cust in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


# Made-up invoice lines. Some break several rules at once, and one sale was sent three times.
EXAMPLE = [
    ("C812", "GIFT", -5, 0.0, None),  # breaks every rule
    ("813", "55501z", 7, 3.2, 9),
    ("813", "55501z", 7, 3.2, 9),
    ("814", "55501z", 7, 3.2, None),
    ("815", "5550", 0, -1.0, 9),  # a short code, nothing sold, and a negative price
    ("C816", "55502", 4, 2.0, 9),  # a cancellation with a positive quantity
    ("813", "55501z", 7, 3.2, 9),
]


def test_clean_keeps_real_demand_once(spark):
    clean = cleaning.clean_transactions(lines(spark, EXAMPLE)).collect()
    assert sorted(r["invoice"] for r in clean) == ["813", "814"]


def test_cleaning_report_counts(spark):
    r = cleaning.cleaning_report(lines(spark, EXAMPLE)).first()
    assert (r.raw_rows, r.cancellations, r.negative_qty, r.non_product_codes) == (7, 2, 1, 2)
    assert (r.nonpositive_price, r.duplicates, r.missing_customer_kept, r.clean_rows) == (2, 2, 1, 2)
    assert r.clean_share == pytest.approx(2 / 7)


def test_missing_customer_is_kept(spark):
    clean = cleaning.clean_transactions(lines(spark, EXAMPLE))
    assert clean.filter(F.col("customer_id").isNull()).count() == 1


@pytest.mark.parametrize(
    "code, ok",
    [("12345", True), ("12345ab", True), ("1234", False), ("123456", False), ("12345\n", False),
     (" 12345", False), ("１２３４５", False), ("POST", False), (None, False)],
)
def test_product_code_rule(spark, code, ok):
    df = lines(spark, [("1", code, 1, 1.0, 1)])
    assert cleaning.line_rule_flags(df).first()["is_product_code"] is ok


def test_null_invoice_is_not_a_cancellation_and_lower_c_is_not_either(spark):
    df = lines(spark, [(None, "12345", 1, 1.0, 1), ("c123", "12345", 1, 1.0, 1)])
    assert [r["is_cancellation"] for r in cleaning.line_rule_flags(df).collect()] == [False, False]
    assert cleaning.demand_rows(df).count() == 2


def test_nan_price_fails_and_becomes_null(spark):
    df = lines(spark, [("1", "12345", 3, float("nan"), 1)])
    flags = cleaning.line_rule_flags(df).first()
    assert flags["price"] is None and flags["line_revenue"] is None and flags["is_demand"] is False
    report = cleaning.cleaning_report(df).first()
    assert report.nonpositive_price == 0 and report.clean_rows == 0
    typed = load_transactions(df).first()
    assert typed["price"] is None and typed["source_period"] == "Year 2009-2010"


def test_zero_quantity_counts_in_funnel_not_in_negative(spark):
    df = lines(spark, [("1", "12345", 0, 1.0, 1)])
    assert cleaning.cleaning_funnel(df).first()["nonpositive_qty"] == 1
    assert cleaning.cleaning_report(df).first()["negative_qty"] == 0


def test_copies_with_null_customer_collapse(spark):
    df = lines(spark, [("1", "12345", 2, 1.0, None), ("1", "12345", 2, 1.0, None)])
    assert cleaning.clean_transactions(df).count() == 1
    assert cleaning.duplicate_profile(df).first()["duplicate_rows"] == 1


def test_huge_quantity_is_not_clipped(spark):
    df = lines(spark, [("1", "12345", 80995, 2.08, 1)])
    assert cleaning.clean_transactions(df).first()["quantity"] == 80995


def test_source_period_boundary(spark):
    rows = [("1", "12345", "x", 1, ts, 1.0, 1, "UK") for ts in (dt.datetime(2010, 11, 30, 23, 59), dt.datetime(2010, 12, 1), None)]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    assert [r["source_period"] for r in load_transactions(df).collect()] == [
        "Year 2009-2010", "Year 2010-2011", "Year 2010-2011"]


def test_integrity_check(spark):
    df = lines(spark, EXAMPLE)
    verdict = integrity_check(df, expected_rows=7, strict=False).first()
    assert verdict["passed"] and verdict["missing_columns"] == []
    bad = integrity_check(df.drop("country"), expected_rows=7, strict=False).first()
    assert not bad["passed"] and bad["missing_columns"] == ["country"]
    with pytest.raises(ValueError):
        integrity_check(df, expected_rows=8, strict=True)


def _brute_force_clean(rows):
    keep = []
    for inv, code, q, p, cust in rows:
        ok = (not (inv or "").startswith("C")) and q > 0 and not math.isnan(p) and p > 0
        ok = ok and code is not None and len(code) >= 5 and code[:5].isascii() and code[:5].isdigit()
        ok = ok and all(c.isascii() and c.isalpha() for c in code[5:])
        if ok:
            keep.append((inv, code, q, p, cust))
    return set(keep)


row_strategy = st.tuples(
    st.sampled_from(["1", "2", "C3", None]),
    st.sampled_from(["12345", "12345A", "1234", "POST", None, "12345\n", "22222"]),
    st.integers(-3, 3),
    st.sampled_from([0.0, 1.5, -1.0, float("nan")]),
    st.sampled_from([1, 2, None]),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row_strategy, min_size=0, max_size=12))
def test_clean_matches_brute_force_and_is_idempotent(spark, rows):
    df = lines(spark, rows)
    clean = cleaning.clean_transactions(df)
    got = {(r.invoice, r.stock_code, r.quantity, r.price, r.customer_id) for r in clean.collect()}
    assert got == _brute_force_clean(rows)
    assert clean.count() == len(got)
    assert cleaning.clean_transactions(clean).count() == clean.count()
    failing = df.count() - cleaning.demand_rows(df).count()
    assert failing + cleaning.demand_rows(df).count() == len(rows)
