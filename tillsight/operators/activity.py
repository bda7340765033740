"""On which days and weeks each product had demand, as bitmaps that merge across tasks, tables and micro-batches.

A bitmap has one bit per day, so however many lines a day has, it counts once. Bitmaps of different parts of the data are
merged by OR, so the parts can be summarised apart and in any order. One bitmap covers a block of 4,096 weeks; dates in
another block have a row of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEKS_PER_BLOCK = 4096
ACTIVITY_SCHEMA = "stock_code string, block long, quantity long, first_day date, last_day date, days binary, weeks binary"


def product_activity(lines: DataFrame, date: str) -> DataFrame:
    """One row per product and block of weeks: total quantity, first and last day, bitmaps of active days and weeks.

    Lines without a date count towards the quantity only, in a row whose block is null.
    """
    day = F.unix_date(F.to_date(date)) - F.lit(4)  # 1970-01-05 was a Monday
    block = F.floor(day / F.lit(7 * WEEKS_PER_BLOCK))
    in_block = (day - block * F.lit(7 * WEEKS_PER_BLOCK)).cast("long")
    return lines.groupBy("stock_code", block.alias("block")).agg(
        F.sum("quantity").cast("long").alias("quantity"),
        F.to_date(F.min(date)).alias("first_day"),
        F.to_date(F.max(date)).alias("last_day"),
        F.bitmap_construct_agg(in_block).alias("days"),
        F.bitmap_construct_agg(F.floor(in_block / F.lit(7))).alias("weeks"),
    )


def merged_activity(parts: DataFrame) -> DataFrame:
    """The activity of all parts together, in the same columns."""
    return parts.groupBy("stock_code", "block").agg(
        F.sum("quantity").alias("quantity"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.bitmap_or_agg("days").alias("days"),
        F.bitmap_or_agg("weeks").alias("weeks"),
    )


def active_periods(activity: DataFrame) -> DataFrame:
    """Total quantity, active days and active weeks per product, from activity with one row per product and block."""
    return activity.groupBy("stock_code").agg(
        F.sum("quantity").alias("quantity"),
        F.sum(F.bitmap_count("days")).alias("active_days"),
        F.sum(F.bitmap_count("weeks")).alias("active_weeks"),
    )
