"""Structured Streaming over the invoice-line feed: clean lines, daily demand, cleaning report, days without demand.

The feed arrives as Parquet files in ``received_at`` order; a line can come
weeks after its invoice, and copies of a line can arrive in different
micro-batches. One job can keep all four tables current, so that the feed is
read and deduplicated once. Every batch writes its own part of each table into
a folder named after the batch, and readers combine the parts: sums are added,
bitmaps of active days are merged. Together with the stream's checkpoint
(source offsets) this gives exactly-once results: a replayed batch overwrites
its own output and never double-counts.

Only the search for copies has to look at earlier lines. A copy shares its
line's invoice date, and the stored lines are partitioned by invoice month and
sorted by day, so a batch reads only the days that it touches itself.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight.functions.calendar import month_start
from tillsight.functions.rules import demand_filter, is_cancellation, is_demand, is_product_code, nonpositive
from tillsight.operators.activity import ACTIVITY_SCHEMA, active_periods, merged_activity, product_activity
from tillsight.sources.invoice_lines import CANONICAL_COLUMNS, FEED_SCHEMA
from tillsight.streaming.batch_tables import read_batches, write_batch

NO_MONTH = "1900-01-01"  # partition value for lines without an invoice date

LINES_SCHEMA = (
    "invoice string, stock_code string, description string, quantity bigint, invoice_date timestamp_ntz, "
    "price double, customer_id bigint, country string, first_received_at timestamp_ntz, invoice_day date, invoice_month date"
)
DAILY_SCHEMA = "stock_code string, date date, quantity long"
REPORT_COUNTS = (
    "raw_rows",
    "cancellations",
    "negative_qty",
    "non_product_codes",
    "nonpositive_price",
    "demand_rows",
    "missing_customer_kept",
    "clean_rows",
)
REPORT_SCHEMA = ", ".join(f"{c} long" for c in REPORT_COUNTS)

#: The tables that a job can keep: clean lines, demand per product and day, the cleaning report, products' active days.
TABLES = ("lines", "daily", "report", "activity")


def read_line_feed(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of raw invoice lines from Parquet files arriving in ``folder``."""
    return spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _by_day(lines: DataFrame) -> DataFrame:
    """Lines laid out by month and day; a month too large for one task is split."""
    return lines.hint("rebalance", "invoice_month").sortWithinPartitions("invoice_month", "invoice_day")


def _with_days(lines: DataFrame) -> DataFrame:
    """Add the columns that stored lines are laid out by."""
    day = F.to_date("invoice_date")
    return lines.withColumn("invoice_day", day).withColumn("invoice_month", F.coalesce(month_start(day), F.lit(NO_MONTH).cast("date")))


def _same_days(lines: DataFrame) -> Column:
    """A filter on stored lines for the days that ``lines`` spans within each of its months.

    At most one row per calendar month reaches the driver.
    """
    months = lines.groupBy("invoice_month").agg(F.min("invoice_day").alias("first"), F.max("invoice_day").alias("last")).collect()
    days = [F.col("invoice_day").between(m["first"], m["last"]) if m["first"] else F.col("invoice_day").isNull() for m in months]
    return F.col("invoice_month").isin([m["invoice_month"] for m in months]) & reduce(or_, days, F.lit(False))


def new_clean_lines(batch: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Clean lines of this batch that no earlier batch had, with their earliest arrival, as stored in ``table``.

    Copies within the batch and copies of stored lines are found by the same aggregation, so every line is shuffled once.
    """
    demand = batch.filter(demand_filter())
    lines = demand.select(*CANONICAL_COLUMNS, F.col("received_at").alias("first_received_at"), F.lit(False).alias("stored"))
    if batch_id:
        earlier = read_batches(batch.sparkSession, table, LINES_SCHEMA, before=batch_id).filter(_same_days(_with_days(demand)))
        lines = lines.union(earlier.select(*CANONICAL_COLUMNS, "first_received_at", F.lit(True)))
    distinct = lines.groupBy(*CANONICAL_COLUMNS).agg(F.min("first_received_at").alias("first_received_at"), F.bool_or("stored").alias("stored"))
    new = _with_days(distinct.where(~F.col("stored")).drop("stored")).sortWithinPartitions("invoice_month", "invoice_day")
    folder = write_batch(new, table, LINES_SCHEMA, batch_id, _by_day, partition_by=("invoice_month",))
    return batch.sparkSession.read.schema(LINES_SCHEMA).parquet(folder)


def _daily_sums(lines: DataFrame) -> DataFrame:
    return lines.groupBy("stock_code", "date").agg(F.sum("quantity").alias("quantity"))


def _summed_counts(counts: DataFrame) -> DataFrame:
    return counts.agg(*[F.sum(c).alias(c) for c in REPORT_COUNTS])


def _report_counts(batch: DataFrame, new: DataFrame) -> DataFrame:
    """What a batch adds to the cleaning report: counts of its raw lines and of its new clean lines."""
    raw = {
        "raw_rows": F.count(F.lit(1)),
        "cancellations": F.count_if(is_cancellation()),
        "negative_qty": F.count_if(F.col("quantity") < 0),
        "non_product_codes": F.count_if(~is_product_code()),
        "nonpositive_price": F.count_if(nonpositive("price")),
        "demand_rows": F.count_if(is_demand()),
    }
    clean = {"missing_customer_kept": F.count_if(F.col("customer_id").isNull()), "clean_rows": F.count(F.lit(1))}
    none = F.lit(0).cast("long")
    rows = [lines.agg(*[counts.get(c, none).alias(c) for c in REPORT_COUNTS]) for lines, counts in ((batch, raw), (new, clean))]
    return _summed_counts(rows[0].union(rows[1]))


def start_line_tables(
    feed: DataFrame, folder: str, checkpoint: str, tables: tuple[str, ...] = TABLES, available_now: bool = True
) -> StreamingQuery:
    """Keep the named tables in ``folder`` current from one pass over the feed; resumable from ``checkpoint``.

    Daily demand and the report need the clean lines, so these are kept with them. With ``available_now`` the job
    ends when the feed is drained; otherwise it looks for new files every minute.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if set(tables) & {"lines", "daily", "report"}:
            new = new_clean_lines(batch, f"{folder}/lines", batch_id)
        if "daily" in tables:
            dated = new.filter(F.col("invoice_day").isNotNull()).withColumnRenamed("invoice_day", "date")
            write_batch(_daily_sums(dated), f"{folder}/daily", DAILY_SCHEMA, batch_id, _daily_sums)
        if "report" in tables:
            write_batch(_report_counts(batch, new), f"{folder}/report", REPORT_SCHEMA, batch_id, _summed_counts)
        if "activity" in tables:
            activity = product_activity(batch.filter(demand_filter()), "invoice_date")
            write_batch(activity, f"{folder}/activity", ACTIVITY_SCHEMA, batch_id, merged_activity)

    writer = feed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_clean_lines(feed: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each clean line exactly once."""
    return start_line_tables(feed, folder, checkpoint, ("lines",), available_now)


def start_daily_demand(feed: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep clean demand per product and day current; late lines count on their own day."""
    return start_line_tables(feed, folder, checkpoint, ("daily",), available_now)


def start_cleaning_report(feed: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the cleaning report current, with copies recognised across batches."""
    return start_line_tables(feed, folder, checkpoint, ("report",), available_now)


def start_intermittency(feed: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the days on which each product had demand; no earlier line is read again."""
    return start_line_tables(feed, folder, checkpoint, ("activity",), available_now)


def read_clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct clean line once, with its first arrival."""
    return read_batches(spark, f"{folder}/lines", LINES_SCHEMA).select(*CANONICAL_COLUMNS, "first_received_at")


def read_daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Current clean demand: one row per product and day with at least one clean line."""
    return _daily_sums(read_batches(spark, f"{folder}/daily", DAILY_SCHEMA)).withColumn("quantity", F.col("quantity").cast("double"))


def read_cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """The running cleaning report, one row."""
    return _summed_counts(read_batches(spark, f"{folder}/report", REPORT_SCHEMA)).select(
        "raw_rows",
        "cancellations",
        "negative_qty",
        "non_product_codes",
        "nonpositive_price",
        (F.col("demand_rows") - F.col("clean_rows")).alias("duplicates"),
        "missing_customer_kept",
        "clean_rows",
        F.try_divide(F.col("clean_rows").cast("double"), F.col("raw_rows").cast("double")).alias("clean_share"),
    )


def read_intermittency(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: days with demand, days without, and their share of all days that the feed has covered so far."""
    activity = read_batches(spark, f"{folder}/activity", ACTIVITY_SCHEMA)
    span = activity.agg(F.coalesce(F.date_diff(F.max("last_day"), F.min("first_day")) + 1, F.lit(0)).cast("long")).scalar()
    active = active_periods(merged_activity(activity)).select("stock_code", "active_days").withColumn("span_days", span)
    zero_days = F.col("span_days") - F.col("active_days")
    return active.withColumn("zero_days", zero_days).withColumn(
        "zero_share", F.try_divide(F.col("zero_days").cast("double"), F.col("span_days").cast("double"))
    )
