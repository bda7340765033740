"""Unusually large order lines, marked for review and never removed or clipped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.cleaning import CLEAN_TRANSACTIONS_SQL


def flag_demand_outliers(clean: DataFrame, factor: float = 3.0) -> DataFrame:
    """Clean lines with their product's ``quantity_limit`` and whether they exceed it.

    The limit is the third quartile plus ``factor`` times the distance between the quartiles, taken over all of the
    product's lines. Exact quartiles come from counts per distinct quantity, which are combined before the shuffle,
    so one product may hold most of the lines. The limits are sent to the lines, which are not shuffled by product: there
    is one per product code, and five digits with a suffix only allow for so many codes.
    """
    quartiles = F.percentile("quantity", F.array(F.lit(0.25), F.lit(0.75)))
    limits = (
        clean.groupBy("stock_code")
        .agg(quartiles.alias("q"))
        .select("stock_code", (F.col("q")[1] + factor * (F.col("q")[1] - F.col("q")[0])).alias("quantity_limit"))
    )
    return clean.join(F.broadcast(limits), "stock_code").select(
        *clean.columns, "quantity_limit", (F.col("quantity") > F.col("quantity_limit")).alias("is_outlier")
    )


FLAG_DEMAND_OUTLIERS_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL}),
quartiles AS (
  SELECT stock_code, quantile_cont(quantity::DOUBLE, 0.25) AS q1, quantile_cont(quantity::DOUBLE, 0.75) AS q3
  FROM clean GROUP BY stock_code
)
SELECT clean.*, q3 + 3 * (q3 - q1) AS quantity_limit, quantity > q3 + 3 * (q3 - q1) AS is_outlier
FROM clean JOIN quartiles USING (stock_code)
"""
