"""Cleaning: rule flags, demand rows, clean transactions and their audit counts.

Deduplication groups on all eight canonical columns. Spark aggregates that
group map-side before the shuffle, so a line copied millions of times is
collapsed inside each task and never lands in one reducer as millions of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numeric import ratio
from tillsight.functions.rules import (
    CANCELLATION_SQL,
    DEMAND_SQL,
    PRODUCT_CODE_SQL,
    is_cancellation,
    demand_filter,
    is_demand,
    is_product_code,
    line_revenue,
    nan_sql,
    nonpositive,
    source_period,
    valid_price,
)
from tillsight.session import checkpoint_dir
from tillsight.sources.invoice_lines import CANONICAL_COLUMNS


def line_rule_flags(raw: DataFrame) -> DataFrame:
    """Every raw line with the rules it breaks, its signed revenue and its period."""
    return raw.select(
        "invoice",
        "stock_code",
        "quantity",
        "invoice_date",
        valid_price("price").alias("price"),
        "customer_id",
        is_cancellation().alias("is_cancellation"),
        is_product_code().alias("is_product_code"),
        is_demand().alias("is_demand"),
        line_revenue().alias("line_revenue"),
        source_period("invoice_date").alias("source_period"),
    )


def demand_rows(raw: DataFrame) -> DataFrame:
    """Lines that are real demand; copies and missing customers stay."""
    return raw.filter(demand_filter()).select(*CANONICAL_COLUMNS)


def drop_exact_duplicates(lines: DataFrame) -> DataFrame:
    """One copy of each line, compared on all eight canonical columns (nulls equal).

    Planned as an aggregate on all columns, combined map-side before the shuffle.
    """
    return lines.dropDuplicates(list(CANONICAL_COLUMNS))


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Demand rows with each distinct line (all eight columns, nulls equal) kept once."""
    return drop_exact_duplicates(demand_rows(raw))


def line_multiplicity(raw: DataFrame) -> DataFrame:
    """Distinct canonical lines with their number of copies (one map-side-combined shuffle)."""
    return raw.select(*CANONICAL_COLUMNS).groupBy(*CANONICAL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def cleaning_report(raw: DataFrame) -> DataFrame:
    """One row: what each rule flags on raw rows, duplicates among demand rows, what survives.

    Every rule depends only on the canonical columns, so all counts come from
    one pass over the distinct lines weighted by their copies.
    """
    return cleaning_report_of_lines(line_multiplicity(raw))


def saved_daily_counts(lines: DataFrame) -> DataFrame:
    """The report's counts and the clean quantity per stock code and day, saved in the checkpoint folder.

    ``lines`` are distinct lines with their copy counts. The day is called ``invoice_date``, as in the lines.
    """
    checkpoint_dir(lines.sparkSession)
    groups = lines.groupBy("stock_code", F.to_date("invoice_date").alias("invoice_date"))
    return groups.agg(*_report_counts(), F.sum(F.when(is_demand(), F.col("quantity"))).alias("quantity")).checkpoint()


def clean_from_days(days: DataFrame) -> DataFrame:
    """Quantity of clean transactions per product and day, from the daily counts."""
    return days.where("clean_rows > 0").select("stock_code", "invoice_date", "quantity")


def _report_counts() -> list[Column]:
    """What the cleaning report counts in distinct lines with their copy counts."""
    c = F.col("copies")
    demand = is_demand()
    return [
        F.sum(c).alias("raw_rows"),
        F.sum(F.when(is_cancellation(), c).otherwise(0)).alias("cancellations"),
        F.sum(F.when(F.col("quantity") < 0, c).otherwise(0)).alias("negative_qty"),
        F.sum(F.when(~is_product_code(), c).otherwise(0)).alias("non_product_codes"),
        F.sum(F.when(nonpositive("price"), c).otherwise(0)).alias("nonpositive_price"),
        F.sum(F.when(demand, c).otherwise(0)).alias("demand_rows"),
        F.count_if(demand & F.col("customer_id").isNull()).alias("missing_customer_kept"),
        F.count_if(demand).alias("clean_rows"),
    ]


def cleaning_report_of_lines(lines: DataFrame) -> DataFrame:
    """The cleaning report from the distinct lines with their copy counts."""
    return _report(lines.agg(*_report_counts()))


def cleaning_report_of_days(days: DataFrame) -> DataFrame:
    """The cleaning report from the daily counts."""
    names = [c for c in days.columns if c not in ("stock_code", "invoice_date", "quantity")]
    return _report(days.agg(*[F.sum(c).alias(c) for c in names]))


def _report(counts: DataFrame) -> DataFrame:
    counts = counts.select(*[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts.columns])
    return counts.select(
        "raw_rows",
        "cancellations",
        "negative_qty",
        "non_product_codes",
        "nonpositive_price",
        (F.col("demand_rows") - F.col("clean_rows")).alias("duplicates"),
        "missing_customer_kept",
        "clean_rows",
        ratio("clean_rows", "raw_rows").alias("clean_share"),
    )


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Six independent counts over raw rows (quantity <= 0 here, zeros included)."""
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(is_cancellation()).alias("cancellations"),
        F.count_if(F.col("quantity") <= 0).alias("nonpositive_qty"),
        F.count_if(~is_product_code()).alias("non_product_codes"),
        F.count_if(nonpositive("price")).alias("nonpositive_price"),
        F.count_if(F.col("customer_id").isNull()).alias("missing_customer"),
    )


def duplicate_profile(raw: DataFrame) -> DataFrame:
    """Surplus copies in the unfiltered table and their share of all rows."""
    lines = line_multiplicity(raw)
    totals = lines.agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    dup = (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("long")
    return totals.select(dup.alias("duplicate_rows"), ratio(dup, "rows").alias("duplicate_share"))


LINE_RULE_FLAGS_SQL = f"""
SELECT invoice, stock_code, quantity, invoice_date,
       CASE WHEN {nan_sql('price')} THEN NULL ELSE price END AS price,
       customer_id,
       {CANCELLATION_SQL} AS is_cancellation,
       {PRODUCT_CODE_SQL} AS is_product_code,
       {DEMAND_SQL} AS is_demand,
       quantity * CASE WHEN {nan_sql('price')} THEN NULL ELSE price END AS line_revenue,
       CASE WHEN invoice_date < TIMESTAMP '2010-12-01 00:00:00' THEN 'Year 2009-2010'
            ELSE 'Year 2010-2011' END AS source_period
FROM invoice_lines
"""

DEMAND_ROWS_SQL = f"""
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
FROM invoice_lines WHERE {DEMAND_SQL}
"""

CLEAN_TRANSACTIONS_SQL = f"""
SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
FROM invoice_lines WHERE {DEMAND_SQL}
"""

CLEANING_REPORT_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL}),
raw AS (
  SELECT count(*) AS raw_rows,
         count(*) FILTER (WHERE {CANCELLATION_SQL}) AS cancellations,
         count(*) FILTER (WHERE quantity < 0) AS negative_qty,
         count(*) FILTER (WHERE NOT {PRODUCT_CODE_SQL}) AS non_product_codes,
         count(*) FILTER (WHERE price <= 0) AS nonpositive_price,
         count(*) FILTER (WHERE {DEMAND_SQL}) AS demand_rows
  FROM invoice_lines
),
c AS (SELECT count(*) AS clean_rows, count(*) FILTER (WHERE customer_id IS NULL) AS missing_customer_kept FROM clean)
SELECT raw_rows, cancellations, negative_qty, non_product_codes, nonpositive_price,
       demand_rows - clean_rows AS duplicates, missing_customer_kept, clean_rows,
       clean_rows::DOUBLE / nullif(raw_rows, 0) AS clean_share
FROM raw, c
"""

CLEANING_FUNNEL_SQL = f"""
SELECT count(*) AS raw_rows,
       count(*) FILTER (WHERE {CANCELLATION_SQL}) AS cancellations,
       count(*) FILTER (WHERE quantity <= 0) AS nonpositive_qty,
       count(*) FILTER (WHERE NOT {PRODUCT_CODE_SQL}) AS non_product_codes,
       count(*) FILTER (WHERE price <= 0) AS nonpositive_price,
       count(*) FILTER (WHERE customer_id IS NULL) AS missing_customer
FROM invoice_lines
"""

DUPLICATE_PROFILE_SQL = """
WITH g AS (
  SELECT count(*) AS copies FROM invoice_lines
  GROUP BY invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
)
SELECT (sum(copies) - count(*))::BIGINT AS duplicate_rows,
       (sum(copies) - count(*))::DOUBLE / nullif(sum(copies), 0) AS duplicate_share
FROM g
"""
