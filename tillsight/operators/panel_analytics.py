"""Descriptive analyses of a daily demand panel (stock_code, date, quantity).

Per-product figures are grouped aggregates. Top-k lists are distributed
take-ordered operations, and windows without a partition run only after the
limit, over at most k rows. Figures over all products (grand totals, the
median zero rate) are scalar subqueries or distributed ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.calendar import month_start, weekday, weekday_name
from tillsight.functions.numeric import ratio, round_half_away
from tillsight.functions.ranking import exact_median
from tillsight.operators.features import PANEL_VIEW_SQL


def panel_shape(panel: DataFrame) -> DataFrame:
    """Rows, distinct products, first and last day, distinct days."""
    return panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("stock_code").cast("long").alias("products"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count_distinct("date").cast("long").alias("calendar_days"),
    )


def _zero_percent():
    """Percent of rows with quantity 0, from counts: a share that is scaled up later can land just below a half."""
    return ratio(100 * F.count_if(F.col("quantity") == 0), F.count(F.lit(1)))


def panel_weekday_demand(panel: DataFrame) -> DataFrame:
    """Per weekday (full name, Monday first): mean, total and percent of zero product-days."""
    per = panel.groupBy(weekday("date").alias("wd"), weekday_name("date").alias("weekday")).agg(
        F.avg("quantity").alias("avg_qty"),
        F.sum("quantity").alias("total_qty"),
        _zero_percent().alias("pct_zero"),
    )
    return per.orderBy("wd").select(
        "weekday",
        round_half_away("avg_qty", 2).alias("avg_qty"),
        round_half_away("total_qty", 0).alias("total_qty"),
        round_half_away("pct_zero", 1).alias("pct_zero_days"),
    )


def product_zero_rates(panel: DataFrame) -> DataFrame:
    """Per product: the share and the percent of its rows with quantity 0."""
    return panel.groupBy("stock_code").agg(
        F.avg(F.when(F.col("quantity") == 0, 1.0).otherwise(0.0)).alias("zero_rate"), _zero_percent().alias("pct_zero")
    )


def zero_rate_summary(panel: DataFrame) -> DataFrame:
    """Median, minimum and maximum per-product zero-day share, as percents (1 dp)."""
    rates = product_zero_rates(panel)
    median = exact_median(rates, "pct_zero")
    return rates.agg(F.min("pct_zero").alias("lo"), F.max("pct_zero").alias("hi")).select(
        round_half_away(median, 1).alias("median_pct_zero_days"),
        round_half_away("lo", 1).alias("min_pct_zero_days"),
        round_half_away("hi", 1).alias("max_pct_zero_days"),
    )


def _totals(panel: DataFrame) -> DataFrame:
    return panel.groupBy("stock_code").agg(F.sum("quantity").alias("total"), F.avg("quantity").alias("mean"))


def panel_leaders(panel: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the largest total, with total (0 dp) and mean daily quantity (2 dp)."""
    return (
        _totals(panel)
        .orderBy(F.desc("total"), F.asc("stock_code"))
        .limit(k)
        .select(
            "stock_code",
            round_half_away("total", 0).alias("total_qty"),
            round_half_away("mean", 2).alias("avg_daily_qty"),
        )
    )


def pareto_share(panel: DataFrame, k: int = 10) -> DataFrame:
    """Ranks 1..k by total with the cumulative percent of all panel demand they reach."""
    totals = _totals(panel)
    grand = totals.agg(F.sum("total")).scalar()
    order = Window.orderBy(F.desc("total"), F.asc("stock_code"))
    top = totals.orderBy(F.desc("total"), F.asc("stock_code")).limit(k)
    return top.select(
        F.row_number().over(order).cast("int").alias("rnk"),
        "stock_code",
        round_half_away("total", 0).alias("total_qty"),
        round_half_away(
            ratio(F.sum("total").over(order.rowsBetween(Window.unboundedPreceding, 0)) * 100, grand), 1
        ).alias("cum_pct_of_demand"),
    )


def monthly_trend(panel: DataFrame) -> DataFrame:
    """Per calendar month: total (0 dp) and mean per product-day (2 dp), in month order."""
    return (
        panel.groupBy(month_start("date").alias("month"))
        .agg(F.sum("quantity").alias("t"), F.avg("quantity").alias("m"))
        .orderBy("month")
        .select("month", round_half_away("t", 0).alias("total_qty"), round_half_away("m", 2).alias("avg_daily_qty"))
    )


def leader_rolling_mean(panel: DataFrame, days: int = 30, width: int = 7) -> DataFrame:
    """The top product's first ``days`` rows with a trailing mean that includes the day itself."""
    leader = _totals(panel).orderBy(F.desc("total"), F.asc("stock_code")).limit(1).select("stock_code")
    rows = panel.join(F.broadcast(leader), "stock_code", "left_semi")
    w = Window.partitionBy("stock_code").orderBy("date").rowsBetween(-(width - 1), 0)
    return (
        rows.select("date", "quantity", round_half_away(F.avg("quantity").over(w), 2).alias("qty_roll7"))
        .orderBy("date")
        .limit(days)
    )


def demand_volatility(panel: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the largest rounded coefficient of variation (mean > 0 only)."""
    per = panel.groupBy("stock_code").agg(F.avg("quantity").alias("m"), F.stddev_samp("quantity").alias("sd"))
    rounded = per.filter(F.col("m") > 0).select(
        "stock_code",
        round_half_away("m", 2).alias("mean_qty"),
        round_half_away("sd", 2).alias("sd_qty"),
        round_half_away(ratio("sd", "m"), 2).alias("coef_var"),
    )
    return rounded.orderBy(F.desc_nulls_last("coef_var"), F.asc("stock_code")).limit(k)


def approx_zero_rate_quantiles(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact product count and approximate 10th, 50th and 90th percentile zero rates.

    ``percentile_approx`` keeps a bounded sketch per task (rank error at most
    n / accuracy) and always returns one of the observed zero rates.
    """
    q = F.percentile_approx("zero_rate", [0.1, 0.5, 0.9], accuracy)
    return (
        product_zero_rates(panel)
        .agg(F.count(F.lit(1)).alias("n_products"), q.alias("q"))
        .select(
            F.col("n_products").cast("long"),
            F.col("q")[0].cast("double").alias("p10_zero_rate"),
            F.col("q")[1].cast("double").alias("median_zero_rate"),
            F.col("q")[2].cast("double").alias("p90_zero_rate"),
        )
    )


def _r(expr: str, d: int) -> str:
    """Round in DuckDB as Spark does: through a decimal, halves away from zero."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 9)), {d}) AS DOUBLE)"


_P = f"p AS ({PANEL_VIEW_SQL})"

READ_PANEL_SQL = "SELECT stock_code, date, quantity FROM (" + PANEL_VIEW_SQL + ")"

PANEL_SHAPE_SQL = f"""
WITH {_P}
SELECT count(*) AS rows, count(DISTINCT stock_code) AS products, min(date) AS first_day, max(date) AS last_day,
       count(DISTINCT date) AS calendar_days FROM p
"""

PANEL_WEEKDAY_DEMAND_SQL = f"""
WITH {_P}
SELECT dayname(date) AS weekday, {_r("avg(quantity)", 2)} AS avg_qty, {_r("sum(quantity)", 0)} AS total_qty,
       {_r("CAST(100 * count(*) FILTER (quantity = 0) AS DOUBLE) / count(*)", 1)} AS pct_zero_days
FROM p GROUP BY dayname(date), isodow(date) ORDER BY isodow(date)
"""

ZERO_RATE_SUMMARY_SQL = f"""
WITH {_P},
z AS (SELECT stock_code, CAST(100 * count(*) FILTER (quantity = 0) AS DOUBLE) / count(*) AS pct FROM p GROUP BY 1)
SELECT {_r("median(pct)", 1)} AS median_pct_zero_days, {_r("min(pct)", 1)}
       AS min_pct_zero_days, {_r("max(pct)", 1)} AS max_pct_zero_days FROM z
"""

PANEL_LEADERS_SQL = f"""
WITH {_P}
SELECT stock_code, {_r("sum(quantity)", 0)} AS total_qty, {_r("avg(quantity)", 2)} AS avg_daily_qty
FROM p GROUP BY stock_code ORDER BY sum(quantity) DESC, stock_code LIMIT 10
"""

PARETO_SHARE_SQL = f"""
WITH {_P},
t AS (SELECT stock_code, sum(quantity) AS total FROM p GROUP BY 1),
r AS (
  SELECT stock_code, total, row_number() OVER (ORDER BY total DESC, stock_code) AS rnk,
         sum(total) OVER (ORDER BY total DESC, stock_code ROWS UNBOUNDED PRECEDING) AS cum,
         sum(total) OVER () AS grand
  FROM t
)
SELECT CAST(rnk AS INTEGER) AS rnk, stock_code, {_r("total", 0)} AS total_qty,
       {_r("100.0 * cum / nullif(grand, 0)", 1)} AS cum_pct_of_demand
FROM r WHERE rnk <= 10 ORDER BY rnk
"""

MONTHLY_TREND_SQL = f"""
WITH {_P}
SELECT CAST(date_trunc('month', date) AS DATE) AS month, {_r("sum(quantity)", 0)} AS total_qty,
       {_r("avg(quantity)", 2)} AS avg_daily_qty
FROM p GROUP BY 1 ORDER BY 1
"""

LEADER_ROLLING_MEAN_SQL = f"""
WITH {_P},
leader AS (SELECT stock_code FROM p GROUP BY stock_code ORDER BY sum(quantity) DESC, stock_code LIMIT 1)
SELECT date, quantity,
       {_r("avg(quantity) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)", 2)} AS qty_roll7
FROM p JOIN leader USING (stock_code) ORDER BY date LIMIT 30
"""

DEMAND_VOLATILITY_SQL = f"""
WITH {_P},
s AS (SELECT stock_code, avg(quantity) AS m, stddev_samp(quantity) AS sd FROM p GROUP BY 1 HAVING avg(quantity) > 0)
SELECT stock_code, {_r("m", 2)} AS mean_qty, {_r("sd", 2)} AS sd_qty, {_r("sd / m", 2)} AS coef_var
FROM s ORDER BY coef_var DESC NULLS LAST, stock_code LIMIT 10
"""
