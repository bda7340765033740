"""Tables that grow by one folder per micro-batch.

A batch that runs again after a restart replaces its own folder, so it never counts twice. Readers see the rows of all
batches and combine them, by a sum for example; no batch has to read what earlier ones wrote. Every hundred batches are
merged into one folder, each row once, so that the number of folders to read stays small. The merged batches' own
folders are no longer read; they may be removed by whoever keeps the storage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGE_BATCHES = 100


def _exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def _merged_spans(spark: SparkSession, table: str) -> int:
    """How many spans of batches have been merged. They are merged in order, so the last one is found by bisection."""
    done = lambda span: _exists(spark, f"{table}/merged/span={span}/_SUCCESS")
    beyond = 1
    while done(beyond - 1):
        beyond *= 2
    low, high = beyond // 2, beyond - 1
    while low < high:
        middle = (low + high) // 2
        low, high = (middle + 1, high) if done(middle) else (low, middle)
    return low


def read_batches(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of all batches, or of those before a batch; a later folder is one that is being replayed."""
    merged = _merged_spans(spark, table)
    parts = []
    if merged:
        parts.append(spark.read.schema(f"{schema}, span int").parquet(f"{table}/merged").where(F.col("span") < merged))
    # The current span, and the one before it while it waits to be merged.
    recent = [path for span in (merged, merged + 1) if _exists(spark, path := f"{table}/batches/span={span}")]
    if recent:
        rows = spark.read.schema(f"{schema}, span int, batch_id long").option("basePath", f"{table}/batches").parquet(*recent)
        parts.append((rows if before is None else rows.where(F.col("batch_id") < before)).drop("batch_id"))
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, parts).drop("span")


def write_batch(
    rows: DataFrame, table: str, schema: str, batch_id: int, merge: Callable[[DataFrame], DataFrame], partition_by: tuple[str, ...] = ()
) -> str:
    """Write a batch's rows, replacing those of an earlier attempt, and return their folder.

    The first batch of a span also merges the span before it. ``merge`` says how: it may combine rows or lay them out anew.
    """
    spark, span = rows.sparkSession, batch_id // MERGE_BATCHES
    past = f"{table}/merged/span={span - 1}"
    if span and not _exists(spark, f"{past}/_SUCCESS"):
        batches = spark.read.schema(f"{schema}, batch_id long").parquet(f"{table}/batches/span={span - 1}").drop("batch_id")
        merge(batches).write.mode("overwrite").partitionBy(*partition_by).parquet(past, compression="zstd")
    folder = f"{table}/batches/span={span}/batch_id={batch_id}"
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(folder, compression="zstd")
    return folder
