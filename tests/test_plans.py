"""Physical-plan checks: scans are pruned, no Python runs per row, no window collapses to one task."""

from __future__ import annotations

import os

import pytest
from tillsight.plans import catalog


def plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize(
    "name",
    ["cleaning_report", "revenue_by_country", "daily_total_series", "intermittency", "baseline_backtest",
     "build_features", "per_series_metrics", "top_products", "period_demand"],
)
def test_no_python_evaluation(spark, tables, name):
    text = plan(getattr(catalog, name)(spark, tables))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_filters_and_columns_reach_the_scan(spark, tables):
    text = plan(catalog.revenue_by_country(spark, tables))
    pushed = text.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "GreaterThan(quantity,0)" in pushed and "GreaterThan(price,0.0)" in pushed
    assert "StringStartsWith(invoice,C)" in pushed
    assert "ReadSchema: struct<invoice:string,stock_code:string,quantity:bigint,price:double,country:string>" in text


def test_panel_windows_are_partitioned_by_product(spark, tables):
    text = plan(catalog.build_features(spark, tables))
    assert "hashpartitioning(stock_code" in text
    assert "SinglePartition" not in text


def test_lines_are_not_shuffled_again_to_get_their_limit(spark, tables):
    text = plan(catalog.flag_demand_outliers(spark, tables))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


@pytest.fixture
def saved_plans(spark, monkeypatch):
    """Plans of all tables that are saved to the checkpoint folder during a test."""
    frame = type(spark.range(0))
    plans, save = [], frame.checkpoint

    def noted(df, *args, **options):
        plans.append(plan(df))
        return save(df, *args, **options)

    monkeypatch.setattr(frame, "checkpoint", noted)
    return plans


def _scans(plans: list[str]) -> int:
    """How often stored tables are read: each scan has one line with its schema."""
    return sum(text.count("ReadSchema:") for text in plans)


@pytest.mark.parametrize(
    ("name", "scans"), [("baseline_backtest_from_raw", 1), ("catalogue_baseline_backtest", 1), ("profile_transactions", 4)]
)
def test_raw_lines_are_read_once_per_purpose(spark, tables, saved_plans, name, scans):
    result = getattr(catalog, name)(spark, tables)
    assert _scans([*saved_plans, plan(result)]) == scans


def test_a_panel_is_built_without_keeping_every_line(spark, tables, saved_plans):
    catalog.build_demand_panel(spark, tables)
    assert _scans(saved_plans) == 1 and not any("InMemoryTableScan" in text for text in saved_plans)
