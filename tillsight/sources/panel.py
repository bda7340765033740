"""Reading and writing the daily demand panel and the scored holdout.

Writes replace the target and are verified by reading the copy back and
comparing a row count and an order-independent checksum. Those of the source are
collected while it is written, so it is computed only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.calendar import month_start

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("stock_code", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("quantity", T.DoubleType()),
    ]
)

HOLDOUT_SCHEMA = T.StructType(
    [
        T.StructField("stock_code", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("y_true", T.DoubleType()),
        T.StructField("pred_baseline", T.DoubleType()),
        T.StructField("pred_model", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
    ]
)


def as_panel(df: DataFrame) -> DataFrame:
    """Cast any (stock_code, date, quantity) table to text, calendar date and double."""
    return df.select(
        F.col("stock_code").cast("string").alias("stock_code"),
        F.to_date(F.col("date")).alias("date"),
        F.col("quantity").cast("double").alias("quantity"),
    )


def read_panel(spark: SparkSession, path: str, view: str | None = "panel") -> DataFrame:
    """Scan a stored daily panel, cast it, and register it as a SQL view."""
    panel = as_panel(spark.read.schema(PANEL_SCHEMA).parquet(path))
    if view:
        panel.createOrReplaceTempView(view)
    return panel


def read_holdout_scores(spark: SparkSession, path: str) -> DataFrame:
    """A stored scored holdout: one row per product and forecast day."""
    return spark.read.schema(HOLDOUT_SCHEMA).parquet(path)


def _fingerprint(df: DataFrame) -> list[Column]:
    """Row count and wrapping sum of 64-bit row hashes: equal multisets of rows give equal pairs."""
    hashes = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    return [F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(hashes), F.lit(0)).alias("checksum")]


def write_panel(panel: DataFrame, target: str, partition_by_month: bool = False) -> DataFrame:
    """Overwrite ``target`` with the panel, read it back and verify it is identical.

    Returns the read-back panel. With ``partition_by_month`` the files are laid
    out by calendar month so date filters prune whole folders.
    """
    spark = panel.sparkSession
    data = panel.select("stock_code", "date", "quantity")
    written = Observation()
    data = data.observe(written, *_fingerprint(data))
    writer = data.write.mode("overwrite")
    if partition_by_month:
        writer = data.withColumn("month", month_start("date")).write.mode("overwrite").partitionBy("month")
    writer.parquet(target)
    back = spark.read.parquet(target).select("stock_code", F.col("date").cast("date"), "quantity")
    if back.agg(*_fingerprint(back)).first().asDict() != written.get:
        raise RuntimeError(f"panel written to {target} does not read back identically")
    return back
