"""The report jobs carry exactly the figures of the analyses they are built from."""

from __future__ import annotations

import os

import pytest

from tillsight.operators import cleaning, panel_analytics, profiling
from tillsight.plans import reports
from tillsight.sources.invoice_lines import read_invoice_lines
from tillsight.sources.panel import read_panel


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _entries(report, analysis):
    return {(r.item, r.metric): r.value for r in report.filter(report.analysis == analysis).collect()}


def _as_text(df, keys=()):
    long = reports.to_long(df, "x", keys)
    return {(r.item, r.metric): r.value for r in long.collect()}


def test_panel_report_matches_its_analyses(spark, tables):
    p = read_panel(spark, os.path.join(tables, "daily_demand.parquet"))
    report = reports.panel_sql_report(p)
    assert _entries(report, "panel_shape") == _as_text(panel_analytics.panel_shape(p))
    assert _entries(report, "panel_leaders") == _as_text(panel_analytics.panel_leaders(p), ["stock_code"])
    assert _entries(report, "monthly_trend") == _as_text(panel_analytics.monthly_trend(p), ["month"])


def test_profile_and_raw_reports_match_their_analyses(spark, tables):
    raw = read_invoice_lines(spark, os.path.join(tables, "invoice_lines.parquet"))
    profile = reports.profile_transactions(raw)
    assert _entries(profile, "raw_profile") == _as_text(profiling.raw_profile(raw))
    assert _entries(profile, "demand_retention") == _as_text(profiling.demand_retention(raw))
    assert _entries(profile, "duplicate_profile") == _as_text(cleaning.duplicate_profile(raw))
    raw_report = reports.raw_sql_report(raw)
    assert _entries(raw_report, "cleaning_funnel") == _as_text(cleaning.cleaning_funnel(raw))
