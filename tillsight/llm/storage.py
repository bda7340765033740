"""Intermediate tables in the shared checkpoint folder, which cut lineage and outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillsight.session import scratch_path


def saved(table: DataFrame, name: str) -> DataFrame:
    """Write a table once under the shared checkpoint folder and read it back."""
    spark = table.sparkSession
    path = scratch_path(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
