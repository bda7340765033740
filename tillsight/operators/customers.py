"""Country revenue and customer recency, frequency and monetary (RFM) scores.

These analyses read demand rows with their copies (no deduplication). The
distinct-invoice counts plan as a two-level aggregation keyed first by
(group, invoice), so a dominant country or a huge customer is spread over
invoices. Quintiles come from distributed global ranks: an NTILE window with
no partition would put every customer in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numeric import round_half_away
from tillsight.functions.ranking import global_rank, ntile_of_rank
from tillsight.functions.rules import DEMAND_SQL
from tillsight.operators.cleaning import demand_rows
from tillsight.session import checkpoint_dir

# Recency is counted in days up to this as-of date (the day after trading ends).
RFM_AS_OF = dt.date(2011, 12, 10)
TILES = 5


def _revenue():
    """A line's money as a decimal, so that sums are exact and equal in any order."""
    return F.col("quantity").cast("decimal(18,0)") * F.col("price").try_cast("decimal(20,6)")


def revenue_by_country(raw: DataFrame, k: int = 15) -> DataFrame:
    """The k countries with the most demand revenue (0 dp) and their distinct invoices."""
    per = demand_rows(raw).groupBy("country").agg(
        F.sum(_revenue()).alias("rev"), F.count_distinct("invoice").alias("orders")
    )
    rounded = per.select(
        "country", round_half_away("rev", 0).alias("revenue"), F.col("orders").cast("long").alias("orders")
    )
    return rounded.orderBy(F.desc("revenue"), F.asc("country")).limit(k)


def approx_country_orders(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per country: exact demand lines and revenue, and a HyperLogLog++ estimate of distinct invoices.

    With ``rsd`` = 0.01 the estimate's standard error is 1%, so a 5% bound
    holds with a wide margin; the sketch is a fixed few kilobytes per group.
    """
    return demand_rows(raw).groupBy("country").agg(
        F.count(F.lit(1)).cast("long").alias("demand_lines"),
        F.sum(_revenue()).cast("double").alias("revenue"),
        F.approx_count_distinct("invoice", rsd).cast("long").alias("approx_orders"),
    )


def customer_rfm(raw: DataFrame, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Per identified customer: recency in days, distinct invoices and total spend."""
    rows = demand_rows(raw).filter(F.col("customer_id").isNotNull())
    return rows.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.to_date(F.max("invoice_date"))).cast("int").alias("recency_days"),
        F.count_distinct("invoice").cast("long").alias("frequency"),
        F.sum(_revenue()).alias("monetary"),
    )


def _scored_customers(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """Every identified customer with its three quintile scores and its unrounded spend."""
    checkpoint_dir(raw.sparkSession)
    # Saved once: the three rankings then read the small customer table, not the raw lines.
    base = customer_rfm(raw, as_of).checkpoint(eager=True)
    cid = F.asc("customer_id")
    r = global_rank(base, [F.desc_nulls_last("recency_days"), cid], "r_rank", "n")
    f = global_rank(base.select("customer_id", "frequency"), [F.asc("frequency"), cid], "f_rank")
    m = global_rank(base.select("customer_id", "monetary"), [F.asc("monetary"), cid], "m_rank")
    joined = r.join(f.select("customer_id", "f_rank"), "customer_id").join(
        m.select("customer_id", "m_rank"), "customer_id"
    )
    return joined.select(
        "customer_id",
        "recency_days",
        "frequency",
        round_half_away("monetary", 2).alias("monetary"),
        ntile_of_rank("r_rank", "n", TILES).alias("r_score"),
        ntile_of_rank("f_rank", "n", TILES).alias("f_score"),
        ntile_of_rank("m_rank", "n", TILES).alias("m_score"),
        F.col("monetary").alias("_monetary_exact"),
    )


def rfm_scores(raw: DataFrame, k: int = 20, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """RFM scores of the k biggest spenders (ties to the lower customer id)."""
    scored = _scored_customers(raw, as_of)
    return scored.orderBy(F.desc("_monetary_exact"), F.asc("customer_id")).limit(k).drop("_monetary_exact")


def rfm_all_customers(raw: DataFrame, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """RFM quintile scores for every identified customer (5 = most recent, frequent, spending)."""
    return _scored_customers(raw, as_of).drop("_monetary_exact")


REVENUE_BY_COUNTRY_SQL = f"""
SELECT country, CAST(round(sum(CAST(quantity AS DECIMAL(18, 0)) * TRY_CAST(price AS DECIMAL(20, 6))), 0) AS DOUBLE)
         AS revenue,
       count(DISTINCT invoice) AS orders
FROM invoice_lines WHERE {DEMAND_SQL}
GROUP BY country ORDER BY revenue DESC, country LIMIT 15
"""

_RFM_BASE_SQL = f"""
WITH tx AS (
  SELECT customer_id, invoice, invoice_date,
         CAST(quantity AS DECIMAL(18, 0)) * TRY_CAST(price AS DECIMAL(20, 6)) AS revenue
  FROM invoice_lines WHERE {DEMAND_SQL} AND customer_id IS NOT NULL
),
agg AS (
  SELECT customer_id, CAST(date_diff('day', CAST(max(invoice_date) AS DATE), DATE '2011-12-10') AS INTEGER)
           AS recency_days,
         count(DISTINCT invoice) AS frequency, sum(revenue) AS m_exact
  FROM tx GROUP BY customer_id
),
scored AS (
  SELECT customer_id, recency_days, frequency,
         CAST(round(m_exact, 2) AS DOUBLE) AS monetary, m_exact,
         CAST(ntile(5) OVER (ORDER BY recency_days DESC NULLS LAST, customer_id) AS INTEGER) AS r_score,
         CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
         CAST(ntile(5) OVER (ORDER BY m_exact, customer_id) AS INTEGER) AS m_score
  FROM agg
)
"""

RFM_SCORES_SQL = (
    _RFM_BASE_SQL
    + """SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score
FROM scored ORDER BY m_exact DESC, customer_id LIMIT 20"""
)

RFM_ALL_CUSTOMERS_SQL = (
    _RFM_BASE_SQL + "SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score FROM scored"
)
