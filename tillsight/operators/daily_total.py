"""The total-demand series: one zero-filled value per calendar day over all products.

The series has one row per day of the trading span, so its size is bounded by
the calendar, not by the number of invoice lines. Shifted copies are matched
with an equi-join on the date, which keeps the autocorrelation distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.calendar import weekday
from tillsight.functions.numeric import pearson, ratio
from tillsight.functions.rules import DEMAND_SQL
from tillsight.operators.cleaning import demand_rows

WEEKDAY_NAMES = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def daily_total(raw: DataFrame) -> DataFrame:
    """Sum of demand-row quantities per day (copies counted), 0 on days without demand."""
    return total_per_day(demand_rows(raw).select(F.to_date("invoice_date").alias("date"), "quantity"))


def total_per_day(quantities: DataFrame) -> DataFrame:
    """The same from dated quantities, such as saved daily sums; undated ones are left out."""
    sums = quantities.where("date is not null").groupBy("date").agg(F.sum("quantity").cast("double").alias("quantity"))
    days = sums.agg(F.sequence(F.min("date"), F.max("date")).alias("days")).select(
        F.explode("days").alias("date")
    )
    filled = days.select("date", F.lit(0.0).alias("quantity")).unionByName(sums)
    return filled.groupBy("date").agg(F.sum("quantity").alias("quantity"))


def weekday_profile(series: DataFrame) -> DataFrame:
    """Mean of the daily totals per weekday (Monday = 0), zero days included."""
    return series.groupBy(weekday("date").alias("weekday")).agg(
        F.avg("quantity").cast("double").alias("mean_quantity")
    )


def weekday_cv(series: DataFrame) -> DataFrame:
    """Sample spread of the weekday means over their unweighted mean."""
    means = weekday_profile(series)
    return means.agg(
        F.when(F.count("mean_quantity") >= 2, ratio(F.stddev_samp("mean_quantity"), F.avg("mean_quantity"))).alias(
            "weekday_cv"
        )
    )


def calendar_coverage(series: DataFrame) -> DataFrame:
    """Days in the series, overall and per weekday (zero-filled days count)."""
    wd = weekday("date")
    return series.agg(
        F.count(F.lit(1)).alias("span_days"),
        *[F.count_if(wd == i).alias(f"{name}_days") for i, name in enumerate(WEEKDAY_NAMES)],
    )


def demand_autocorr(series: DataFrame, lags: tuple[int, ...] = (1, 7)) -> DataFrame:
    """Pearson autocorrelation of the daily totals at each lag; null for constant sides."""
    pairs = None
    for k in lags:
        earlier = series.select(F.date_add("date", k).alias("date"), F.col("quantity").alias("x_prev"))
        lagged = series.join(earlier, "date").select(F.lit(k).alias("lag"), "quantity", "x_prev")
        pairs = lagged if pairs is None else pairs.unionByName(lagged)
    per_lag = pairs.groupBy("lag").agg(pearson("quantity", "x_prev").alias("r"))
    return per_lag.agg(*[F.max(F.when(F.col("lag") == k, F.col("r"))).alias(f"autocorr_lag{k}") for k in lags])


def total_series_sql(body: str) -> str:
    """Wrap an analysis of the daily-total series ``t`` with the series definition."""
    return f"""
WITH s AS (
  SELECT CAST(invoice_date AS DATE) AS date, sum(quantity)::DOUBLE AS quantity
  FROM invoice_lines WHERE {DEMAND_SQL} AND invoice_date IS NOT NULL GROUP BY 1
),
b AS (SELECT min(date) AS lo, max(date) AS hi FROM s),
t AS (
  SELECT CAST(g.d AS DATE) AS date, coalesce(s.quantity, 0.0) AS quantity
  FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
  LEFT JOIN s ON s.date = CAST(g.d AS DATE)
)
{body}
"""


DAILY_TOTAL_SQL = total_series_sql("SELECT date, quantity FROM t")

WEEKDAY_PROFILE_SQL = total_series_sql(
    "SELECT CAST(isodow(date) - 1 AS INTEGER) AS weekday, avg(quantity) AS mean_quantity FROM t GROUP BY 1"
)

WEEKDAY_CV_SQL = total_series_sql(
    """, m AS (SELECT avg(quantity) AS mq FROM t GROUP BY isodow(date))
SELECT CASE WHEN count(mq) >= 2 THEN stddev_samp(mq) / nullif(avg(mq), 0) END AS weekday_cv FROM m"""
)

CALENDAR_COVERAGE_SQL = total_series_sql(
    "SELECT count(*) AS span_days, "
    + ", ".join(f"count(*) FILTER (WHERE isodow(date) = {i + 1}) AS {n}_days" for i, n in enumerate(WEEKDAY_NAMES))
    + " FROM t"
)

DEMAND_AUTOCORR_SQL = total_series_sql(
    """, p1 AS (SELECT a.quantity AS x, b.quantity AS y FROM t a JOIN t b ON b.date = a.date - INTERVAL 1 DAY),
p7 AS (SELECT a.quantity AS x, b.quantity AS y FROM t a JOIN t b ON b.date = a.date - INTERVAL 7 DAY)
SELECT (SELECT covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) FROM p1) AS autocorr_lag1,
       (SELECT covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) FROM p7) AS autocorr_lag7"""
)
