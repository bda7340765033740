"""The seasonal-naive backtest on weekly totals, beside the daily one of the same products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.calendar import week_start
from tillsight.functions.numeric import ratio
from tillsight.operators.backtest import BASELINE_BACKTEST_SQL, baseline_backtest
from tillsight.operators.features import value_days_before

TEST_WEEKS = 8
SEASON_WEEKS = 52


def weekly_panel_backtest(panel: DataFrame, test_weeks: int = TEST_WEEKS, season_weeks: int = SEASON_WEEKS) -> DataFrame:
    """Per product: accuracy of last year's same week as a forecast, and the daily baseline's scaled error.

    Weeks run from Monday to Sunday, and those that the panel covers only in part are left out. The last
    ``test_weeks`` are scored; the scale comes from the weeks before them. A product that only one of the two
    backtests can score has nulls for the other.
    """
    daily = baseline_backtest(panel).select("stock_code", F.col("mase_baseline").alias("daily_mase_baseline"))
    first, last = panel.agg(F.min("date"), F.max("date")).first()
    start = first + dt.timedelta(days=-first.weekday() % 7)
    end = last - dt.timedelta(days=(last.weekday() + 1) % 7)
    weeks = (
        panel.where(F.col("date").between(F.lit(start), F.lit(end)))
        .groupBy("stock_code", week_start("date").alias("date"))
        .agg(F.sum("quantity").alias("quantity"))
    )
    error = F.abs(F.col("quantity") - F.col("baseline"))
    tested = F.col("date") > F.lit(end - dt.timedelta(weeks=test_weeks))
    weekly = (
        weeks.select("stock_code", "date", "quantity", value_days_before("quantity", 7 * season_weeks).alias("baseline"))
        .where("baseline is not null")
        .groupBy("stock_code")
        .agg(
            F.count_if(tested).alias("n_weeks"),
            F.avg(F.when(~tested, error)).alias("scale"),
            F.avg(F.when(tested, error)).alias("mae_baseline"),
        )
        .where("scale > 0 and n_weeks > 0")
        .withColumn("mase_baseline", ratio("mae_baseline", "scale"))
    )
    return weekly.join(daily, "stock_code", "full")


WEEKLY_PANEL_BACKTEST_SQL = f"""
WITH daily AS ({BASELINE_BACKTEST_SQL}),
days AS (SELECT stock_code, CAST(date AS DATE) AS day, quantity FROM daily_demand),
weeks AS (
  SELECT stock_code, date_trunc('week', day)::DATE AS week, sum(quantity) AS quantity
  FROM days
  WHERE date_trunc('week', day) >= (SELECT min(day) FROM days)
    AND date_trunc('week', day) + INTERVAL 6 DAY <= (SELECT max(day) FROM days)
  GROUP BY 1, 2
),
errors AS (
  SELECT a.stock_code, abs(a.quantity - b.quantity) AS error,
         a.week > (SELECT max(week) FROM weeks) - INTERVAL 56 DAY AS tested
  FROM weeks a JOIN weeks b ON b.stock_code = a.stock_code AND b.week = a.week - INTERVAL 364 DAY
),
weekly AS (
  SELECT stock_code, count(*) FILTER (WHERE tested) AS n_weeks, avg(error) FILTER (WHERE NOT tested) AS scale,
         avg(error) FILTER (WHERE tested) AS mae_baseline
  FROM errors GROUP BY stock_code HAVING scale > 0 AND n_weeks > 0
)
SELECT stock_code, n_weeks, weekly.scale, weekly.mae_baseline, weekly.mae_baseline / weekly.scale AS mase_baseline,
       daily.mase_baseline AS daily_mase_baseline
FROM weekly FULL JOIN daily USING (stock_code)
"""
