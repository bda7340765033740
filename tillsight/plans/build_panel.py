"""Job: raw invoice lines to the stored zero-filled daily panel of the best sellers.

Steps: check the raw table's columns (and row count when one is expected),
count what each cleaning rule removes, clean, build the top-N dense daily
panel, overwrite the panel table and verify it reads back identically. The
integrity verdict and the cleaning report are stored as JSON next to the
panel, so every published panel carries its audit.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.cleaning import clean_from_days, cleaning_report_of_days, line_multiplicity, saved_daily_counts
from tillsight.operators.panel import TOP_N, daily_panel
from tillsight.sources.invoice_lines import EXPECTED_ROWS, integrity_check, read_invoice_lines
from tillsight.sources.panel import write_panel


def build_demand_panel(
    spark: SparkSession,
    source: str,
    target: str,
    top_n: int | None = TOP_N,
    expected_rows: int | None = EXPECTED_ROWS,
) -> DataFrame:
    """Build, store and verify the daily panel from the raw lines at ``source``.

    ``target`` is a folder: the panel goes to ``target/panel`` and the audit to
    ``target/integrity`` and ``target/cleaning_report``. Returns the panel as
    read back from storage. Raises when the integrity check fails, or when the
    cleaning pass has not read every row that the table's files hold.
    """
    # Column names come from the file footer; the scan itself uses the fixed schema.
    table = spark.read.parquet(source)
    integrity_check(table, expected_rows=expected_rows, strict=True).write.mode("overwrite").json(
        os.path.join(target, "integrity")
    )
    raw = read_invoice_lines(spark, source)
    # The audit and the panel are both taken from daily counts, so the raw lines are shuffled once and not kept.
    days = saved_daily_counts(line_multiplicity(raw))
    report_path = os.path.join(target, "cleaning_report")
    cleaning_report_of_days(days).write.mode("overwrite").json(report_path)
    # The files' footers know how many rows there are; cleaning must have seen them all.
    seen, stored_rows = spark.read.json(report_path).first()["raw_rows"], table.count()
    if seen != stored_rows:
        raise ValueError(f"cleaning read {seen} rows where the table has {stored_rows}")
    return write_panel(daily_panel(clean_from_days(days), top_n), os.path.join(target, "panel"))
