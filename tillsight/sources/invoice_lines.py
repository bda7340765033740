"""Reading raw invoice lines under a fixed schema, and the integrity check.

The schema is declared, never inferred, so a scan reads only the columns a
query needs (Parquet column pruning) and a changed upstream type fails loudly
instead of silently propagating.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.rules import nan_sql, source_period, valid_price

# The eight canonical columns of an invoice line, in their stored types.
CANONICAL_COLUMNS = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

FEED_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("received_at", T.TimestampNTZType())])

# Row count of the complete published table the integrity check expects by default.
EXPECTED_ROWS = 1067371

# Decimal type of typed prices: exact for prices stored with up to three decimals.
PRICE_TYPE = T.DecimalType(18, 3)


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """The eight canonical columns of raw invoice lines; extra feed columns are not read."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_invoice_feed(spark: SparkSession, path: str) -> DataFrame:
    """Raw invoice lines including the feed's ``received_at`` column."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def load_transactions(raw: DataFrame) -> DataFrame:
    """Typed transactions: double quantity, decimal price, ``invoice_ts``, source period.

    One row per raw row, copies kept. A NaN price becomes null before the
    decimal cast (ANSI mode would otherwise fail the cast).
    """
    return raw.select(
        "invoice",
        "stock_code",
        "description",
        F.col("quantity").cast("double").alias("quantity"),
        F.col("invoice_date").alias("invoice_ts"),
        valid_price("price").cast(PRICE_TYPE).alias("price"),
        "customer_id",
        "country",
        source_period("invoice_date").alias("source_period"),
    )


def integrity_check(
    table: DataFrame,
    required: Sequence[str] = CANONICAL_COLUMNS,
    expected_rows: int | None = EXPECTED_ROWS,
    strict: bool = True,
) -> DataFrame:
    """One-row verdict: missing required columns, row count, expected count, passed.

    Column presence comes from the table's schema (no data is read for it);
    the count is one aggregate. With ``expected_rows=None`` only the columns
    are checked. In strict mode the verdict is evaluated at once and a failed
    check raises instead of returning ``passed = false``.
    """
    present = set(table.columns)
    missing = [c for c in required if c not in present]
    verdict = table.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
        F.col("row_count").cast("long").alias("row_count"),
        F.lit(expected_rows).cast("long").alias("expected_rows"),
        (
            (F.lit(True) if expected_rows is None else F.col("row_count") == F.lit(expected_rows))
            & F.lit(not missing)
        ).alias("passed"),
    )
    if strict:
        row = verdict.first()
        if not row["passed"]:
            raise ValueError(
                f"integrity check failed: missing columns {list(row['missing_columns'])}, "
                f"{row['row_count']} rows where {expected_rows} were expected"
            )
    return verdict


LOAD_TRANSACTIONS_SQL = f"""
SELECT invoice, stock_code, description, CAST(quantity AS DOUBLE) AS quantity, invoice_date AS invoice_ts,
       CAST(CASE WHEN {nan_sql('price')} THEN NULL ELSE price END AS DECIMAL(18, 3)) AS price,
       customer_id, country,
       CASE WHEN invoice_date < TIMESTAMP '2010-12-01 00:00:00' THEN 'Year 2009-2010' ELSE 'Year 2010-2011' END
         AS source_period
FROM invoice_lines
"""
