"""Edge cases of the analyses, on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from tillsight.operators import customers, daily_total, panel_analytics, profiling
from tillsight.plans import build_panel
from tillsight.sources.invoice_lines import RAW_SCHEMA


def raw_lines(spark, rows):
    """(invoice, stock_code, quantity, invoice_date, price, customer_id) with fixed text columns."""
    return spark.createDataFrame([(i, c, "x", q, ts, p, cu, "UK") for i, c, q, ts, p, cu in rows], RAW_SCHEMA)


def test_recency_counts_calendar_days(spark):
    rows = [("1", "12345", 1, dt.datetime(2011, 12, 9, 23, 59), 1.0, 7), ("2", "12345", 1, None, 1.0, 8)]
    out = {r.customer_id: r.recency_days for r in customers.rfm_all_customers(raw_lines(spark, rows)).collect()}
    assert out == {7: 1, 8: None}


def test_constant_series_has_no_autocorrelation(spark):
    days = [(dt.date(2011, 1, 1) + dt.timedelta(days=i), 4.0) for i in range(20)]
    series = spark.createDataFrame(days, "date date, quantity double")
    row = daily_total.demand_autocorr(series).first()
    assert row.autocorr_lag1 is None and row.autocorr_lag7 is None


def test_negative_and_zero_prices_and_many_service_codes(spark):
    ts = dt.datetime(2011, 1, 3, 10)
    codes = [f"SVC{i:02d}" for i in range(20)]
    rows = [("A1", "12345", 1, ts, -11.06, None), ("2", "12345", 1, ts, 0.0, 1)]
    rows += [(str(10 + i), c, 1, ts, 1.0, 1) for i, c in enumerate(codes)]
    df = raw_lines(spark, rows)
    prof = profiling.raw_profile(df).first()
    assert prof.negative_price_share == pytest.approx(1 / 22) and prof.zero_price_share == pytest.approx(1 / 22)
    top = profiling.top_non_product_codes(df).collect()
    assert len(top) == 15 and [r.rank for r in top] == list(range(1, 16))
    assert [r.stock_code for r in top] == sorted(codes)[:15]


def test_equal_spend_is_a_tie(spark):
    """0.10 + 0.20 and 0.30 are the same money, so the lower customer comes first."""
    when = dt.datetime(2011, 12, 1)
    rows = [("1", "12345", 1, when, 0.10, 1), ("2", "12345", 1, when, 0.20, 1), ("3", "12345", 1, when, 0.30, 2)]
    assert [r.customer_id for r in customers.rfm_scores(raw_lines(spark, rows)).collect()] == [1, 2]


def test_percentages_round_halves_away_from_zero(spark):
    """23 zero days of 80 are exactly 28.75 %."""
    start = dt.date(2011, 1, 1)
    rows = [("40512", start + dt.timedelta(days=7 * k), 0.0 if k < 23 else 1.0) for k in range(80)]
    panel = spark.createDataFrame(rows, "stock_code string, date date, quantity double")
    assert tuple(panel_analytics.zero_rate_summary(panel).first()) == (28.8, 28.8, 28.8)
    assert panel_analytics.panel_weekday_demand(panel).first().pct_zero_days == 28.8


def test_panel_build_refuses_a_wrong_row_count(spark, scratch):
    when = dt.datetime(2011, 12, 1)
    raw_lines(spark, [("1", "12345", 1, when, 0.10, 1)]).write.parquet(f"{scratch}/lines")
    with pytest.raises(ValueError, match="1 rows where 2 were expected"):
        build_panel.build_demand_panel(spark, f"{scratch}/lines", f"{scratch}/out", expected_rows=2)
