"""Panel building, features, the seasonal-naive baseline and the time split."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillsight.operators import features, panel
from tillsight.sources.invoice_lines import RAW_SCHEMA

START = dt.date(2011, 3, 1)  # a Tuesday


def day(number: int) -> dt.date:
    return START + dt.timedelta(days=number)


def ramp_and_newcomer(spark):
    """Thirty days of made-up demand: 61234A grows by 2 a day and has no row on day 9; 70001 starts on day 12 with 8 a day and sells 500 on day 20."""
    ramp = [("61234A", day(k), 2.0 * k) for k in range(30) if k != 9]
    newcomer = [("70001", day(k), 500.0 if k == 20 else 8.0) for k in range(12, 30)]
    return spark.createDataFrame(ramp + newcomer, "stock_code string, date date, quantity double")


def test_seasonal_naive(spark):
    out = {(r.stock_code, r.date): r.pred_baseline for r in features.seasonal_naive(ramp_and_newcomer(spark)).collect()}
    ramp = [out[("61234A", day(k))] for k in range(30) if k != 9]
    assert ramp == [None] * 7 + [2.0 * (k - 7) if k != 16 else None for k in range(7, 30) if k != 9]
    assert [out[("70001", day(k))] for k in (12, 18, 19, 27, 28)] == [None, None, 8.0, 500.0, 8.0]


def test_features(spark):
    f = {(r.stock_code, r.date): r for r in features.build_features(ramp_and_newcomer(spark)).collect()}
    ramp = {k: f[("61234A", day(k))] for k in range(30) if k != 9}
    assert (ramp[0].weekofyear, ramp[0].dayofweek, ramp[0].is_saturday, ramp[0].month, ramp[0].is_december) == (9, 1, 0, 3, 0)
    assert [k for k, row in ramp.items() if row.is_saturday] == [4, 11, 18, 25]
    # A mean needs all of its days, so there is none before a week has passed, nor for a week after the missing day.
    assert [k for k, row in ramp.items() if row.roll_mean_7 is None] == [*range(7), *range(10, 17)]
    assert (ramp[7].roll_mean_7, ramp[8].roll_mean_7, ramp[29].roll_mean_7) == (6.0, 8.0, 50.0)
    assert [ramp[k].lag_28 for k in (27, 28, 29)] == [None, 0.0, 2.0]
    assert all(r.roll_mean_28 is None for r in f.values())
    # No value crosses between the two products.
    assert f[("70001", day(12))].lag_1 is None


def test_features_do_not_leak(spark):
    base, t = ramp_and_newcomer(spark), day(15)
    later = (F.col("date") >= F.lit(t)) & (F.col("stock_code") == "61234A")
    changed = base.withColumn("quantity", F.when(later, 999.0).otherwise(F.col("quantity")))
    cols = ["lag_1", "lag_7", "lag_14", "roll_mean_7"]
    a = features.build_features(base).filter(F.col("date") <= F.lit(t)).select("stock_code", "date", *cols)
    b = features.build_features(changed).filter(F.col("date") <= F.lit(t)).select("stock_code", "date", *cols)
    assert a.exceptAll(b).count() == 0


def test_lags_are_day_exact_across_gaps(spark):
    rows = [("1", START, 1.0), ("1", START + dt.timedelta(days=2), 3.0)]
    df = spark.createDataFrame(rows, "stock_code string, date date, quantity double")
    out = {r.date: r.lag_1 for r in features.build_features(df).collect()}
    assert out[START + dt.timedelta(days=2)] is None


def clean_rows(spark, rows):
    full = [("1", code, "x", q, ts, 1.0, 1, "UK") for code, q, ts in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_panel_span_and_zero_fill(spark):
    def ts(day):
        return dt.datetime(2010, 1, day, 10)

    rows = [("10001", 5, ts(1)), ("10001", 5, ts(4)), ("10002", 9, ts(3)), ("10003", 1, ts(9)), ("10002", 7, None)]
    clean = clean_rows(spark, rows)
    top2 = panel.daily_panel(clean, 2)
    got = sorted((r.stock_code, r.date.day, r.quantity) for r in top2.collect())
    # Span is that of the two top products only (1st to 4th); the later sale of 10003 does not extend it.
    assert len(got) == 2 * 4
    assert ("10002", 1, 0.0) in got and ("10002", 3, 9.0) in got
    assert sum(q for _, _, q in got) == 19.0
    tops = [r.stock_code for r in panel.top_products(clean, 2).collect()]
    assert tops == ["10002", "10001"]  # the undated line of 10002 counts towards its total


def test_top_products_tie_goes_to_lower_code(spark):
    ts = dt.datetime(2010, 1, 1)
    clean = clean_rows(spark, [("20002", 5, ts), ("20001", 5, ts), ("20003", 1, ts)])
    assert [r.stock_code for r in panel.top_products(clean, 1).collect()] == ["20001"]


def test_panel_laws_on_stored_lines(spark, data_dir):
    import os

    from tillsight.operators import cleaning
    from tillsight.sources.invoice_lines import read_invoice_lines

    raw = read_invoice_lines(spark, os.path.join(data_dir, "sf0.001", "invoice_lines.parquet"))
    clean = cleaning.clean_transactions(raw)
    top = panel.daily_panel(clean, 50)
    shape = top.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("stock_code").alias("products"),
                    F.count_distinct("date").alias("days"), F.sum("quantity").alias("total")).first()
    assert shape.rows == shape.products * shape.days and shape.products == 50
    codes = [r.stock_code for r in panel.top_products(clean, 50).collect()]
    dated = clean.filter(F.col("stock_code").isin(codes) & F.col("invoice_date").isNotNull())
    assert shape.total == dated.agg(F.sum("quantity")).first()[0]
    span = dated.agg(F.datediff(F.max(F.to_date("invoice_date")), F.min(F.to_date("invoice_date"))) + 1).first()[0]
    assert shape.days == span
