"""What orders tell about customers and products: retention by cohort, products bought together, reversed sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.calendar import month_start
from tillsight.functions.rules import DEMAND_SQL, is_cancellation, is_product_code
from tillsight.operators.cleaning import clean_transactions, demand_rows, drop_exact_duplicates


def cohort_retention(raw: DataFrame) -> DataFrame:
    """How many of the customers that first bought in a month bought again in each later month.

    One row per cohort and month up to the latest month with a purchase, months without any purchase of the cohort
    included. Only known customers and dated demand rows count.
    """
    dated = demand_rows(raw).where("customer_id is not null and invoice_date is not null")
    active = dated.select("customer_id", month_start("invoice_date").alias("month")).distinct()
    # A customer has one row per month, so its window is bounded by the calendar.
    cohorts = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    counts = cohorts.groupBy("cohort_month", "month").agg(F.count("*").alias("customers"))
    last = F.max("month").over(Window.partitionBy())  # over one row per cohort and month
    sizes = counts.withColumn("last", last).where("month = cohort_month")
    months = sizes.select(
        "cohort_month",
        F.explode(F.sequence("cohort_month", "last", F.expr("interval 1 month"))).alias("month"),
        F.col("customers").alias("cohort_size"),
    )
    return months.join(counts, ["cohort_month", "month"], "left").select(
        "cohort_month",
        "month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        F.coalesce("customers", F.lit(0)).cast("long").alias("active_customers"),
        (F.coalesce("customers", F.lit(0)) / F.col("cohort_size")).alias("retention"),
    )


def products_bought_together(raw: DataFrame, least_percent: int = 1) -> DataFrame:
    """Pairs of products that are together on at least ``least_percent`` % of all orders, and how strongly they are linked.

    A product of such a pair is itself on that many orders. Only these products are paired, and as every order has
    few products on average there can only be few of them, whatever the size of the catalogue.
    """
    bought = demand_rows(raw).where("invoice is not null").select("invoice", "stock_code").distinct()
    total = bought.agg(F.count_distinct("invoice")).scalar()
    enough = lambda orders: F.col(orders) * 100 >= least_percent * total
    frequent = bought.groupBy("stock_code").agg(F.count("*").alias("orders")).where(enough("orders"))
    orders = bought.join(frequent, "stock_code", "left_semi").groupBy("invoice").agg(F.array_sort(F.collect_list("stock_code")).alias("products"))
    later = lambda product, place: F.transform(
        F.slice("products", place + 2, F.size("products")), lambda other: F.struct(product.alias("product_a"), other.alias("product_b"))
    )
    pairs = orders.select(F.inline(F.flatten(F.transform("products", later)))).groupBy("product_a", "product_b").agg(F.count("*").alias("orders_both"))
    share = lambda top, bottom: top.cast("double") / bottom
    both, a, b = F.col("orders_both"), F.col("orders_a"), F.col("orders_b")
    return (
        pairs.where(enough("orders_both"))
        .join(frequent.toDF("product_a", "orders_a"), "product_a")
        .join(frequent.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a", "product_b", "orders_a", "orders_b", "orders_both",
            share(both, total).alias("support"),
            share(both, a).alias("confidence_a_b"),
            share(both, b).alias("confidence_b_a"),
            share(both * total, a * b).alias("lift"),
        )
    )


def match_cancellations(raw: DataFrame) -> DataFrame:
    """Each cancelled product line with the sale that it reverses in full, if there is one.

    A cancelled line takes the latest earlier sale of the same customer, product and quantity that no earlier
    cancellation has taken. That is how brackets match: sales open and cancellations close. So a running count of
    open sales gives each line a level, and a cancellation belongs to the line before it on its level.
    """
    cancelled = drop_exact_duplicates(raw.where(is_cancellation() & (F.col("quantity") < 0) & is_product_code()))
    key = ["customer_id", "stock_code", "units"]
    line = lambda rows, closes, units: rows.select(
        "customer_id", "stock_code", units.alias("units"), F.col("invoice_date").alias("at"), "invoice", F.lit(closes).alias("closes")
    )
    cancelled = line(cancelled, True, -F.col("quantity"))
    known = "customer_id is not null and at is not null"
    # At one time, sales come before cancellations; the sale with the higher invoice comes last and is taken first.
    order = Window.partitionBy(*key).orderBy("at", "closes", "invoice")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = (
        line(clean_transactions(raw), False, F.col("quantity"))
        .unionByName(cancelled)
        .where(known)
        .withColumn("place", F.row_number().over(order))
        .withColumn("sum", F.sum(F.when(F.col("closes"), -1).otherwise(1)).over(so_far))
        # Each new low is a cancellation that found no open sale.
        .withColumn("low", F.least(F.lit(0), F.min("sum").over(so_far)))
        .withColumn("low_before", F.coalesce(F.lag("low").over(order), F.lit(0)))
        .withColumn("level", F.col("sum") - F.col("low") + F.col("closes").cast("int"))
    )
    on_level = Window.partitionBy(*key, "level").orderBy("place")
    opened = F.when(F.col("low") == F.col("low_before"), F.lag(F.struct("invoice", "at")).over(on_level))
    matched = lines.withColumn("sale", opened).where("closes")
    unmatched = cancelled.where(f"not ({known})").withColumn("sale", F.lit(None).cast(matched.schema["sale"].dataType))
    columns = ["invoice", *key, F.col("at").alias("cancelled_at"), F.col("sale.invoice").alias("sale_invoice"), F.col("sale.at").alias("sold_at")]
    found = matched.select(*columns).unionByName(unmatched.select(*columns))
    return found.select("invoice", "stock_code", "customer_id", "units", "cancelled_at", "sale_invoice", "sold_at")


COHORT_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month
  FROM invoice_lines WHERE {DEMAND_SQL} AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
),
first AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY 1),
grid AS (
  SELECT cohort_month, cohort_size, CAST(g.m AS DATE) AS month
  FROM sizes, (SELECT max(month) AS last FROM active), generate_series(cohort_month, last, INTERVAL 1 MONTH) AS g(m)
),
counts AS (SELECT cohort_month, month, count(*) AS n FROM first JOIN active USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       coalesce(n, 0) AS active_customers, coalesce(n, 0) / cohort_size AS retention
FROM grid LEFT JOIN counts USING (cohort_month, month)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT invoice, stock_code FROM invoice_lines WHERE {DEMAND_SQL}),
t AS (SELECT count(DISTINCT invoice) AS n FROM b),
c AS (SELECT stock_code, count(*) AS orders FROM b GROUP BY 1),
p AS (
  SELECT x.stock_code AS product_a, y.stock_code AS product_b, count(*) AS orders_both
  FROM b x JOIN b y ON x.invoice = y.invoice AND x.stock_code < y.stock_code GROUP BY 1, 2
)
SELECT product_a, product_b, a.orders AS orders_a, z.orders AS orders_b, orders_both, orders_both / n AS support,
       orders_both / a.orders AS confidence_a_b, orders_both / z.orders AS confidence_b_a,
       orders_both * n / (a.orders * z.orders) AS lift
FROM p JOIN c a ON a.stock_code = product_a JOIN c z ON z.stock_code = product_b, t WHERE orders_both * 100 >= n
"""
