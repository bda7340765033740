"""Data-quality and demand-shape profiling of raw invoice lines.

Every profile is a single aggregate or a grouped aggregate with partial
(map-side) aggregation, so one hot product or country never concentrates raw
rows in one task. Top-k lists plan as a distributed take-ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.calendar import week_start
from tillsight.functions.numeric import ratio
from tillsight.functions.rules import (
    CANCELLATION_SQL,
    DEMAND_SQL,
    PRODUCT_CODE_SQL,
    is_cancellation,
    is_demand,
    is_product_code,
    nan_sql,
)
from tillsight.operators.activity import active_periods, product_activity
from tillsight.operators.cleaning import demand_rows
from tillsight.session import checkpoint_dir


def raw_profile_exprs() -> list:
    n = F.count(F.lit(1))
    cancel = is_cancellation()
    return [
        n.alias("rows"),
        F.min("invoice_date").alias("first_ts"),
        F.max("invoice_date").alias("last_ts"),
        ratio(F.count_if(F.col("customer_id").isNull()), n).alias("missing_customer_share"),
        ratio(F.count_if(cancel), n).alias("cancellation_share"),
        ratio(F.count_if(F.col("quantity") < 0), n).alias("negative_qty_share"),
        F.count_if(cancel).alias("cancellations"),
        F.count_if(cancel & (F.col("quantity") < 0)).alias("cancellations_negative"),
        ratio(F.count_if(F.col("price") == 0), n).alias("zero_price_share"),
        ratio(F.count_if(F.col("price") < 0), n).alias("negative_price_share"),
    ]


def raw_profile(raw: DataFrame) -> DataFrame:
    """Size, time range and the shares of the main kinds of dirt; shares divide by all rows."""
    return raw.agg(*raw_profile_exprs())


def _revenue():
    """Line revenue with NaN prices left out (null)."""
    p = F.col("price")
    return F.when(~F.isnan(p), F.col("quantity") * p)


def non_product_share_exprs() -> list:
    non_product = ~is_product_code()
    rev = _revenue()
    positive_rev = F.when(rev > 0, rev)
    return [
        ratio(F.count_if(non_product), F.count(F.lit(1))).alias("non_product_row_share"),
        (
            F.count_distinct(F.when(non_product, F.col("stock_code")))
            + F.max(F.when(F.col("stock_code").isNull(), 1).otherwise(0))
        ).cast("long").alias("distinct_non_product_codes"),
        ratio(F.sum(F.when(non_product, positive_rev)), F.sum(positive_rev)).alias("non_product_revenue_share"),
    ]


def non_product_share(raw: DataFrame) -> DataFrame:
    """Share of rows, distinct codes and share of positive revenue held by non-product codes."""
    return raw.agg(*non_product_share_exprs())


def top_non_product_codes(raw: DataFrame, k: int = 15) -> DataFrame:
    """The k most frequent non-product codes with row counts and net revenue."""
    per_code = (
        raw.filter(~is_product_code())
        .groupBy("stock_code")
        .agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(_revenue()), F.lit(0.0)).alias("revenue"))
    )
    top = per_code.orderBy(F.desc("rows"), F.asc_nulls_last("stock_code")).limit(k)
    order = Window.orderBy(F.desc("rows"), F.asc_nulls_last("stock_code"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "stock_code",
        F.col("rows").cast("long").alias("rows"),
        F.col("revenue").cast("double").alias("revenue"),
    )


def demand_retention_exprs() -> list:
    demand = is_demand()
    return [
        F.count_if(demand).alias("demand_rows"),
        ratio(F.count_if(demand), F.count(F.lit(1))).alias("demand_share"),
        F.count_distinct(F.when(demand, F.col("stock_code"))).cast("long").alias("distinct_products"),
    ]


def demand_retention(raw: DataFrame) -> DataFrame:
    """Rows passing the four demand rules, their share of raw rows and distinct products."""
    return raw.agg(*demand_retention_exprs())


def intermittency(raw: DataFrame, top_n: int = 50) -> DataFrame:
    """Mean and median share of zero days and zero weeks among the top sellers; demand rows keep their copies."""
    return intermittency_of_lines(demand_rows(raw), "invoice_date", top_n)


def intermittency_of_lines(lines: DataFrame, date: str = "date", top_n: int = 50) -> DataFrame:
    """The same from demand lines or from their daily sums.

    One aggregation, saved once, gives each product's total and its active days and weeks as bitmaps. No dense grid is
    built: a product's zero share is 1 - active periods / span periods.
    """
    checkpoint_dir(lines.sparkSession)
    activity = product_activity(lines, date).checkpoint(eager=True)
    periods = active_periods(activity)
    span = activity.agg(F.struct(F.min("first_day").alias("lo"), F.max("last_day").alias("hi"))).scalar()
    top = periods.orderBy(F.desc("quantity"), F.asc("stock_code")).limit(top_n)
    days = F.datediff(span["hi"], span["lo"]) + 1
    weeks = F.datediff(week_start(span["hi"]), week_start(span["lo"])) / 7 + 1
    shares = top.select(
        F.inline(
            F.array(
                F.struct(F.lit("daily").alias("grain"), (1 - F.col("active_days") / days).alias("share")),
                F.struct(F.lit("weekly").alias("grain"), (1 - F.col("active_weeks") / weeks).alias("share")),
            )
        )
    )
    # At most top_n shares per grain, so an exact in-task median is bounded.
    return shares.groupBy("grain").agg(
        F.avg("share").cast("double").alias("mean_zero_share"),
        F.median("share").cast("double").alias("median_zero_share"),
    )


RAW_PROFILE_SQL = f"""
SELECT count(*) AS rows, min(invoice_date) AS first_ts, max(invoice_date) AS last_ts,
       avg(CASE WHEN customer_id IS NULL THEN 1.0 ELSE 0.0 END) AS missing_customer_share,
       avg(CASE WHEN {CANCELLATION_SQL} THEN 1.0 ELSE 0.0 END) AS cancellation_share,
       avg(CASE WHEN quantity < 0 THEN 1.0 ELSE 0.0 END) AS negative_qty_share,
       count(*) FILTER (WHERE {CANCELLATION_SQL}) AS cancellations,
       count(*) FILTER (WHERE {CANCELLATION_SQL} AND quantity < 0) AS cancellations_negative,
       avg(CASE WHEN price = 0 THEN 1.0 ELSE 0.0 END) AS zero_price_share,
       avg(CASE WHEN price < 0 THEN 1.0 ELSE 0.0 END) AS negative_price_share
FROM invoice_lines
"""

NON_PRODUCT_SHARE_SQL = f"""
WITH t AS (
  SELECT stock_code, NOT {PRODUCT_CODE_SQL} AS non_product,
         CASE WHEN {nan_sql('price')} THEN NULL ELSE quantity * price END AS rev
  FROM invoice_lines
)
SELECT avg(CASE WHEN non_product THEN 1.0 ELSE 0.0 END) AS non_product_row_share,
       (count(DISTINCT stock_code) FILTER (WHERE non_product)
        + max(CASE WHEN stock_code IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_non_product_codes,
       sum(rev) FILTER (WHERE non_product AND rev > 0) / nullif(sum(rev) FILTER (WHERE rev > 0), 0)
         AS non_product_revenue_share
FROM t
"""

TOP_NON_PRODUCT_CODES_SQL = f"""
WITH c AS (
  SELECT stock_code, count(*) AS rows,
         coalesce(sum(CASE WHEN {nan_sql('price')} THEN NULL ELSE quantity * price END), 0.0) AS revenue
  FROM invoice_lines WHERE NOT {PRODUCT_CODE_SQL}
  GROUP BY stock_code
)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, stock_code ASC NULLS LAST) AS INTEGER) AS rank,
       stock_code, rows, revenue
FROM c ORDER BY rows DESC, stock_code ASC NULLS LAST LIMIT 15
"""

DEMAND_RETENTION_SQL = f"""
SELECT count(*) FILTER (WHERE {DEMAND_SQL}) AS demand_rows,
       (count(*) FILTER (WHERE {DEMAND_SQL}))::DOUBLE / nullif(count(*), 0) AS demand_share,
       count(DISTINCT stock_code) FILTER (WHERE {DEMAND_SQL}) AS distinct_products
FROM invoice_lines
"""

INTERMITTENCY_SQL = f"""
WITH d AS (
  SELECT stock_code, quantity, CAST(invoice_date AS DATE) AS day FROM invoice_lines WHERE {DEMAND_SQL}
),
top AS (
  SELECT stock_code FROM d GROUP BY stock_code ORDER BY sum(quantity) DESC, stock_code LIMIT 50
),
span AS (
  SELECT min(day) AS lo, max(day) AS hi,
         date_diff('day', min(day), max(day)) + 1 AS n_days,
         date_diff('day', date_trunc('week', min(day)), date_trunc('week', max(day))) / 7 + 1 AS n_weeks
  FROM d
),
act AS (
  SELECT stock_code, count(DISTINCT day) AS ad, count(DISTINCT date_trunc('week', day)) AS aw
  FROM d WHERE day IS NOT NULL GROUP BY stock_code
),
s AS (
  SELECT 1 - coalesce(ad, 0)::DOUBLE / n_days AS daily, 1 - coalesce(aw, 0)::DOUBLE / n_weeks AS weekly
  FROM top LEFT JOIN act USING (stock_code), span
)
SELECT 'daily' AS grain, avg(daily) AS mean_zero_share, median(daily) AS median_zero_share FROM s
UNION ALL
SELECT 'weekly', avg(weekly), median(weekly) FROM s
"""
