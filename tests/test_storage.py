"""Writes that replace their target and are verified by reading back."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time

import pytest

from tillsight.operators import cleaning
from tillsight.sources.invoice_lines import read_invoice_lines
from tillsight.sources.panel import read_panel, write_panel


def test_write_panel_twice_leaves_one_copy(spark, data_dir, scratch):
    panel = read_panel(spark, os.path.join(data_dir, "sf0.001", "daily_demand.parquet"))
    target = os.path.join(scratch, "panel")
    write_panel(panel, target, partition_by_month=True)
    back = write_panel(panel, target, partition_by_month=True)
    assert back.count() == panel.count()
    assert back.exceptAll(panel).count() == 0 and panel.exceptAll(back).count() == 0
    assert spark.sql("SELECT count(*) AS n FROM panel").first()["n"] == panel.count()


def test_write_panel_computes_its_source_once_and_notices_damage(spark, scratch, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    schema = "stock_code string, date date, quantity double"
    rows = spark.createDataFrame([(str(k % 5), dt.date(2011, 1, 1 + k // 5), float(k)) for k in range(100)], schema).mapInArrow(passed, schema)
    assert write_panel(rows, os.path.join(scratch, "panel")).count() == 100
    assert seen.value == 100
    # A file that loses its rows between writing and reading.
    read = type(spark.read).parquet
    monkeypatch.setattr(type(spark.read), "parquet", lambda reader, path: read(reader, path).where("quantity <> 7"))
    with pytest.raises(RuntimeError):
        write_panel(rows, os.path.join(scratch, "damaged"))


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    raw = read_invoice_lines(spark, os.path.join(data_dir, "sf0.001", "invoice_lines.parquet"))
    spread = raw.repartition(7)
    assert cleaning.cleaning_report(raw).first() == cleaning.cleaning_report(spread).first()
    assert cleaning.clean_transactions(raw).exceptAll(cleaning.clean_transactions(spread)).count() == 0
