"""Large-order flags, the weekly backtest and next week's forecasts on small invented rows."""

from __future__ import annotations

import datetime as dt
from tillsight.operators.outliers import flag_demand_outliers
from tillsight.operators.weekly_backtest import weekly_panel_backtest


def test_only_quantities_above_the_limit_are_flagged(spark):
    quantities = {"10001": [1, 2, 3, 4, 10], "10002": [1, 2, 3, 4, 11], "10003": [500], "10004": [7, 7, 7]}
    lines = spark.createDataFrame([(code, q) for code, many in quantities.items() for q in many], "stock_code string, quantity long")
    found = flag_demand_outliers(lines)
    assert found.count() == 14
    assert {r.stock_code: r.quantity_limit for r in found.collect()} == {"10001": 10, "10002": 10, "10003": 500, "10004": 7}
    assert [(r.stock_code, r.quantity) for r in found.where("is_outlier").collect()] == [("10002", 11)]


def test_weekly_errors_count_whole_weeks_only(spark):
    """One unit a day, two in the second year, three in the last eight whole weeks; the part weeks at both ends are huge."""
    monday, rows = dt.date(2010, 1, 4), []
    for day in range(-3, 104 * 7 + 2):
        week = day // 7
        quantity = 1000.0 if week in (-1, 104) else 1.0 if week < 52 else 2.0 if week < 96 else 3.0
        rows.append(("20001", monday + dt.timedelta(days=day), quantity))
    found = weekly_panel_backtest(spark.createDataFrame(rows, "stock_code string, date date, quantity double")).first()
    assert (found.n_weeks, found.scale, found.mae_baseline, found.mase_baseline) == (8, 7.0, 14.0, 2.0)
    assert found.daily_mase_baseline > 0
