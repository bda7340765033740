"""Streaming jobs on a small made-up feed: copies across batches, late lines, restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException

from tillsight.operators import cleaning
from tillsight.sources.invoice_lines import FEED_SCHEMA, RAW_SCHEMA
from tillsight.streaming import batch_tables, line_feed


def _line(inv, code, q, day, received, price=1.0, cust=1):
    ts = None if day is None else dt.datetime(2010, 3, day, 10)
    return (inv, code, "x", q, ts, price, cust, "UK", dt.datetime(2010, 3, received, 11))


# Invented feed: batch 2 resends a batch-1 line and brings a line 8 days late.
BATCHES = [
    [_line("1", "12345", 2, 1, 1), _line("1", "12345", 2, 1, 1), _line("2", "POST", 1, 1, 1),
     _line("3", "22222", 5, 2, 2, cust=None)],
    [_line("1", "12345", 2, 1, 9), _line("4", "22222", 1, 1, 9), _line("C5", "22222", -1, 9, 9),
     _line("6", "33333", 4, None, 9)],
    [_line("7", "12345", 3, 10, 10), _line("8", "12345", 1, 10, 10, price=float("nan"))],
]


def _write_feed(spark, folder, batches):
    for rows in batches:
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _all_rows(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], FEED_SCHEMA)


def _run(spark, start, feed_dir, sink):
    query = start(line_feed.read_line_feed(spark, feed_dir), sink, os.path.join(sink, "_checkpoint"))
    query.awaitTermination()


def test_clean_lines_once_with_first_arrival(spark, scratch):
    feed_dir, sink = os.path.join(scratch, "feed"), os.path.join(scratch, "sink")
    _write_feed(spark, feed_dir, BATCHES)
    _run(spark, line_feed.start_clean_lines, feed_dir, sink)
    got = line_feed.read_clean_lines(spark, sink)
    expected = cleaning.clean_transactions(_all_rows(spark).select(*RAW_SCHEMA.fieldNames()))
    assert got.drop("first_received_at").exceptAll(expected).count() == 0
    assert expected.exceptAll(got.drop("first_received_at")).count() == 0
    first = {r.invoice: r.first_received_at.day for r in got.collect()}
    assert first["1"] == 1  # the resend on day 9 was recognised as a copy


def test_daily_demand_survives_restart(spark, scratch):
    feed_dir, sink = os.path.join(scratch, "feed"), os.path.join(scratch, "sink")
    _write_feed(spark, feed_dir, BATCHES[:2])
    _run(spark, line_feed.start_daily_demand, feed_dir, sink)
    _write_feed(spark, feed_dir, BATCHES[2:])
    _run(spark, line_feed.start_daily_demand, feed_dir, sink)  # resumes from the checkpoint
    got = {(r.stock_code, r.date.day): r.quantity for r in line_feed.read_daily_demand(spark, sink).collect()}
    assert got == {("12345", 1): 2.0, ("22222", 2): 5.0, ("22222", 1): 1.0, ("12345", 10): 3.0}


def test_cleaning_report_equals_batch_report(spark, scratch):
    feed_dir, sink = os.path.join(scratch, "feed"), os.path.join(scratch, "sink")
    _write_feed(spark, feed_dir, BATCHES)
    _run(spark, line_feed.start_cleaning_report, feed_dir, sink)
    got = line_feed.read_cleaning_report(spark, sink).first().asDict()
    expected = cleaning.cleaning_report(_all_rows(spark).select(*RAW_SCHEMA.fieldNames())).first().asDict()
    assert got == expected


def _intermittency(spark, folder):
    return {r.stock_code: (r.active_days, r.span_days, r.zero_share) for r in line_feed.read_intermittency(spark, folder).collect()}


def test_intermittency_follows_the_span(spark, scratch):
    feed_dir, sink = os.path.join(scratch, "feed"), os.path.join(scratch, "sink")
    _write_feed(spark, feed_dir, BATCHES[:2])
    _run(spark, line_feed.start_intermittency, feed_dir, sink)
    assert _intermittency(spark, sink) == {"12345": (1, 2, 0.5), "22222": (2, 2, 0.0), "33333": (0, 2, 1.0)}
    _write_feed(spark, feed_dir, BATCHES[2:])
    _run(spark, line_feed.start_intermittency, feed_dir, sink)
    assert _intermittency(spark, sink) == {"12345": (2, 10, 0.8), "22222": (2, 10, 0.8), "33333": (0, 10, 1.0)}


def _contents(spark, folder):
    read = (line_feed.read_clean_lines, line_feed.read_daily_demand, line_feed.read_cleaning_report, line_feed.read_intermittency)
    return [sorted(map(str, table(spark, folder).collect())) for table in read]


@pytest.mark.parametrize("failing", line_feed.TABLES)
def test_a_half_finished_batch_is_replayed_without_loss_or_repeats(spark, scratch, monkeypatch, failing):
    feed_dir, whole, stopped = (os.path.join(scratch, name) for name in ("feed", "whole", "stopped"))
    _write_feed(spark, feed_dir, BATCHES)
    _run(spark, line_feed.start_line_tables, feed_dir, whole)
    write = line_feed.write_batch

    def write_then_stop(rows, table, schema, batch_id, *args, **options):
        folder = write(rows, table, schema, batch_id, *args, **options)
        if batch_id == 1 and table.endswith(failing):
            raise OSError("stopped right after this table was written")
        return folder

    with monkeypatch.context() as patch:
        patch.setattr(line_feed, "write_batch", write_then_stop)
        with pytest.raises(StreamingQueryException):
            _run(spark, line_feed.start_line_tables, feed_dir, stopped)
    _run(spark, line_feed.start_line_tables, feed_dir, stopped)
    assert _contents(spark, stopped) == _contents(spark, whole)


def test_merged_batches_hold_the_same_rows(spark, scratch, monkeypatch):
    feed_dir, plain, merged = (os.path.join(scratch, name) for name in ("feed", "plain", "merged"))
    _write_feed(spark, feed_dir, [[line] for batch in BATCHES for line in batch])
    _run(spark, line_feed.start_line_tables, feed_dir, plain)
    monkeypatch.setattr(batch_tables, "MERGE_BATCHES", 2)
    _run(spark, line_feed.start_line_tables, feed_dir, merged)
    assert sorted(os.listdir(os.path.join(merged, "lines", "merged"))) == [f"span={k}" for k in range(4)]
    assert _contents(spark, merged) == _contents(spark, plain)


def test_a_batch_reads_only_the_days_it_touches(spark):
    days = [dt.date(2010, 3, 2), dt.date(2010, 3, 4), dt.date(2010, 5, 9), None]
    lines = spark.createDataFrame([(day, day and day.replace(day=1) or dt.date(1900, 1, 1)) for day in days], "invoice_day date, invoice_month date")
    stored = [*days, dt.date(2010, 3, 3), dt.date(2010, 3, 5), dt.date(2010, 4, 3), dt.date(2010, 5, 8)]
    table = spark.createDataFrame([(day, day and day.replace(day=1) or dt.date(1900, 1, 1)) for day in stored], lines.schema)
    read = {row.invoice_day for row in table.where(line_feed._same_days(lines)).collect()}
    assert read == {*days, dt.date(2010, 3, 3)}


def _shuffles_of_whole_lines(spark, rows) -> int:
    """Shuffles of a plan whose rows have descriptions."""
    text = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(rows._jdf.queryExecution(), "formatted")
    blocks = [block for block in text.split("\n\n") if ") Exchange" in block.split("\n")[0]]
    return sum("description" in block for block in blocks)


def test_every_line_is_shuffled_once(spark, scratch, monkeypatch):
    feed_dir, sink = os.path.join(scratch, "feed"), os.path.join(scratch, "sink")
    _write_feed(spark, feed_dir, BATCHES)
    shuffles, write = [], line_feed.write_batch

    def noted(rows, *args, **options):
        shuffles.append(_shuffles_of_whole_lines(spark, rows))
        return write(rows, *args, **options)

    monkeypatch.setattr(line_feed, "write_batch", noted)
    _run(spark, line_feed.start_clean_lines, feed_dir, sink)
    assert shuffles == [1, 1, 1]  # to find copies; lines are not shuffled again to be joined or stored
    expected = cleaning.clean_transactions(_all_rows(spark).select(*RAW_SCHEMA.fieldNames()))
    assert sorted(map(str, line_feed.read_clean_lines(spark, sink).drop("first_received_at").collect())) == sorted(map(str, expected.collect()))


def test_batches_are_not_cached(spark, scratch, monkeypatch):
    """Each table reads the few columns that it needs from the arrived files."""
    feed_dir, sink = os.path.join(scratch, "feed"), os.path.join(scratch, "sink")
    _write_feed(spark, feed_dir, BATCHES)
    kept, persist = [], type(spark.range(0)).persist
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df, *a: kept.append(df) or persist(df, *a))
    _run(spark, line_feed.start_line_tables, feed_dir, sink)
    assert not kept and line_feed.read_cleaning_report(spark, sink).first().raw_rows == 10
