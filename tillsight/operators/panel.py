"""From clean transactions to demand per product and period, sparse or dense.

A panel needs three things from the clean lines: which products sell most, which days they span, and their demand per
day. All three come from one small table of daily sums, which is saved once, so the raw lines are read and
deduplicated a single time. The dense panel is built without a join: every product gets its calendar of zero rows
(``explode(sequence(...))``) and the sparse daily sums are added by one grouped aggregation over the union.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.calendar import week_start
from tillsight.functions.rules import DEMAND_SQL
from tillsight.session import checkpoint_dir

TOP_N = 50


def product_totals(clean: DataFrame) -> DataFrame:
    """Total quantity per code, of clean lines or of their daily sums; rows without a date count."""
    return clean.groupBy("stock_code").agg(F.sum("quantity").cast("double").alias("total_quantity"))


def top_products(clean: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n codes with the largest total clean quantity, ties to the lower code, ranked from 1."""
    top = product_totals(clean).orderBy(F.desc("total_quantity"), F.asc("stock_code")).limit(n)
    order = Window.orderBy(F.desc("total_quantity"), F.asc("stock_code"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "stock_code", "total_quantity")


def restrict_to_top(rows: DataFrame, top: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of the top products and the product list itself.

    The list is saved once, as both results need it. It is applied as a semi
    join, for which Spark picks a broadcast or a shuffle by the list's size.
    """
    checkpoint_dir(rows.sparkSession)
    products = top.select("stock_code").checkpoint(eager=True)
    return rows.join(products, "stock_code", "left_semi").select(*rows.columns), products


def top_product_lines(clean: DataFrame, n: int = TOP_N) -> DataFrame:
    """Clean lines of the n best-selling products, undated rows included."""
    return restrict_to_top(clean, top_products(clean, n))[0]


def saved_daily_sums(lines: DataFrame) -> DataFrame:
    """Quantity per product and calendar day, saved in the checkpoint folder; undated lines have a row of their own.

    This is the only pass over the lines: top lists, spans, totals and panels are all taken from the saved table.
    """
    checkpoint_dir(lines.sparkSession)
    day = F.to_date("invoice_date").alias("date")
    return lines.groupBy("stock_code", day).agg(F.sum("quantity").alias("quantity")).checkpoint(eager=True)


def period_demand(clean: DataFrame) -> DataFrame:
    """Sparse sums per product and day, and per product and Monday-start week.

    Each dated clean line is counted once in its day and once in its week and
    both grains are summed by one aggregation, so the clean lines are
    deduplicated and shuffled once.
    """
    day = F.to_date("invoice_date")
    periods = F.array(
        F.struct(F.lit("day").alias("grain"), day.alias("period_start")),
        F.struct(F.lit("week").alias("grain"), week_start(day).alias("period_start")),
    )
    return (
        clean.filter(F.col("invoice_date").isNotNull())
        .select("stock_code", "quantity", F.explode(periods).alias("p"))
        .groupBy(F.col("p.grain").alias("grain"), "stock_code", F.col("p.period_start").alias("period_start"))
        .agg(F.sum("quantity").cast("double").alias("quantity"))
    )


def calendar_grid(products: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """Every product with every day from lo to hi inclusive, quantity 0.

    Generated per product row with ``explode(sequence(...))``: the grid's
    size is products x days and nothing is broadcast or joined.
    """
    return products.select("stock_code", F.explode(F.sequence(lo, hi)).alias("date"), F.lit(0.0).alias("quantity"))


def dense_panel(products: DataFrame, sums: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """Every product x every day in [lo, hi], quantity 0 where ``sums`` has no row.

    ``sums`` must lie inside [lo, hi] (the span is taken from it).
    """
    grid = calendar_grid(products, lo, hi)
    # Partitioned by product: the aggregation needs no further shuffle, and neither do the
    # per-product windows that usually follow. A product holds at most one row per day.
    combined = grid.unionByName(sums.select("stock_code", "date", "quantity")).repartition("stock_code")
    return combined.groupBy("stock_code", "date").agg(F.sum("quantity").alias("quantity"))


@dataclass
class DatedPanel:
    """A dense daily panel with its first and last day, so that a time split needs no further pass over it."""

    rows: DataFrame
    span: tuple[dt.date, dt.date] | None


def dated_panel(clean: DataFrame, n: int | None = TOP_N) -> DatedPanel:
    """The panel of ``daily_panel`` with its span, which is null for a panel without rows."""
    sums = saved_daily_sums(clean)
    products = sums.select("stock_code").distinct()
    if n is not None:
        sums, products = restrict_to_top(sums, top_products(sums, n))
    dated = sums.where("date is not null").withColumn("quantity", F.col("quantity").cast("double"))
    first, last = dated.agg(F.min("date"), F.max("date")).first()
    span = (F.lit(first).cast("date"), F.lit(last).cast("date"))
    return DatedPanel(dense_panel(products, dated, *span), (first, last) if first else None)


def daily_panel(clean: DataFrame, n: int | None = TOP_N) -> DataFrame:
    """Zero-filled daily panel of the top-n products (or every product when n is None).

    The span runs from the first to the last dated clean row of the chosen
    products, shared by all of them, so days before a launch are zeros.
    """
    return dated_panel(clean, n).rows


def full_catalogue_panel(clean: DataFrame) -> DataFrame:
    """Zero-filled daily panel of every product with a clean row."""
    return daily_panel(clean, None)


CLEAN_CTE_SQL = f"""clean AS (
  SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
  FROM invoice_lines WHERE {DEMAND_SQL}
)"""

TOP_PRODUCTS_SQL = f"""
WITH {CLEAN_CTE_SQL},
t AS (SELECT stock_code, sum(quantity)::DOUBLE AS total_quantity FROM clean GROUP BY stock_code)
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, stock_code) AS INTEGER) AS rank,
       stock_code, total_quantity
FROM t ORDER BY total_quantity DESC, stock_code LIMIT 50
"""

TOP_PRODUCT_LINES_SQL = f"""
WITH {CLEAN_CTE_SQL},
top AS (SELECT stock_code FROM clean GROUP BY stock_code ORDER BY sum(quantity) DESC, stock_code LIMIT 50)
SELECT * FROM clean WHERE stock_code IN (SELECT stock_code FROM top)
"""

PERIOD_DEMAND_SQL = f"""
WITH {CLEAN_CTE_SQL},
d AS (
  SELECT stock_code, CAST(invoice_date AS DATE) AS day, quantity FROM clean WHERE invoice_date IS NOT NULL
)
SELECT 'day' AS grain, stock_code, day AS period_start, sum(quantity)::DOUBLE AS quantity
FROM d GROUP BY stock_code, day
UNION ALL
SELECT 'week', stock_code, CAST(date_trunc('week', day) AS DATE), sum(quantity)::DOUBLE
FROM d GROUP BY stock_code, date_trunc('week', day)
"""


def panel_sql(products_sql: str) -> str:
    """DuckDB form of the dense panel for the products chosen by ``products_sql`` over ``clean``."""
    return f"""
WITH {CLEAN_CTE_SQL},
p AS ({products_sql}),
s AS (
  SELECT stock_code, CAST(invoice_date AS DATE) AS date, sum(quantity)::DOUBLE AS quantity
  FROM clean WHERE invoice_date IS NOT NULL AND stock_code IN (SELECT stock_code FROM p)
  GROUP BY 1, 2
),
b AS (SELECT min(date) AS lo, max(date) AS hi FROM s),
grid AS (
  SELECT p.stock_code, CAST(g.d AS DATE) AS date
  FROM p, b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
)
SELECT grid.stock_code, grid.date, coalesce(s.quantity, 0.0) AS quantity
FROM grid LEFT JOIN s USING (stock_code, date)
"""


BUILD_DEMAND_PANEL_SQL = panel_sql(
    "SELECT stock_code FROM clean GROUP BY stock_code ORDER BY sum(quantity) DESC, stock_code LIMIT 50"
)

FULL_CATALOGUE_PANEL_SQL = panel_sql("SELECT DISTINCT stock_code FROM clean")
