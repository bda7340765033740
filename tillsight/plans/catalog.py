"""Ready-made analyses over a folder of stored tables.

Each function takes a SparkSession and a folder holding ``invoice_lines``,
``daily_demand`` and ``holdout_scores`` as Parquet, and returns the analysis
as a DataFrame. Jobs that store results write them under the session's
shared checkpoint folder (``spark.checkpoint.dir``).

The backtests here fit the boosted model with the settings of ``BoostParams()``
unless ``params`` says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import (
    backtest,
    cleaning,
    customers,
    daily_total,
    features,
    orders,
    outliers,
    panel,
    panel_analytics,
    profiling,
    scoring,
    weekly_backtest,
)
from tillsight.operators.boosting import BoostParams
from tillsight.plans import backtest as backtest_job
from tillsight.plans import build_panel, forecast, price_changes, reports
from tillsight.session import scratch_path
from tillsight.sources import invoice_lines as lines_source
from tillsight.sources import panel as panel_source


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return lines_source.read_invoice_lines(spark, os.path.join(tables, "invoice_lines.parquet"))


def _lines_path(tables: str) -> str:
    return os.path.join(tables, "invoice_lines.parquet")


def _panel(spark: SparkSession, tables: str) -> DataFrame:
    return panel_source.read_panel(spark, os.path.join(tables, "daily_demand.parquet"))


def _scorable(spark: SparkSession, tables: str) -> DataFrame:
    return scoring.scorable_holdout(
        panel_source.read_holdout_scores(spark, os.path.join(tables, "holdout_scores.parquet"))
    )


# Raw lines: loading, audit and cleaning.


def load_transactions(spark: SparkSession, tables: str) -> DataFrame:
    return lines_source.load_transactions(_lines(spark, tables))


def integrity_check(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict with the default expectations, returned rather than raised."""
    return lines_source.integrity_check(spark.read.parquet(_lines_path(tables)), strict=False)


def line_rule_flags(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.line_rule_flags(_lines(spark, tables))


def demand_rows(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.demand_rows(_lines(spark, tables))


def clean_transactions(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.clean_transactions(_lines(spark, tables))


def flag_demand_outliers(spark: SparkSession, tables: str) -> DataFrame:
    return outliers.flag_demand_outliers(clean_transactions(spark, tables))


def cleaning_report(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.cleaning_report(_lines(spark, tables))


def cleaning_funnel(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.cleaning_funnel(_lines(spark, tables))


def duplicate_profile(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.duplicate_profile(_lines(spark, tables))


def raw_profile(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.raw_profile(_lines(spark, tables))


def non_product_share(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.non_product_share(_lines(spark, tables))


def top_non_product_codes(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.top_non_product_codes(_lines(spark, tables))


def demand_retention(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.demand_retention(_lines(spark, tables))


def intermittency(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.intermittency(_lines(spark, tables))


def daily_total_series(spark: SparkSession, tables: str) -> DataFrame:
    return daily_total.daily_total(_lines(spark, tables))


def weekday_profile(spark: SparkSession, tables: str) -> DataFrame:
    return daily_total.weekday_profile(daily_total_series(spark, tables))


def weekday_cv(spark: SparkSession, tables: str) -> DataFrame:
    return daily_total.weekday_cv(daily_total_series(spark, tables))


def calendar_coverage(spark: SparkSession, tables: str) -> DataFrame:
    return daily_total.calendar_coverage(daily_total_series(spark, tables))


def demand_autocorr(spark: SparkSession, tables: str) -> DataFrame:
    return daily_total.demand_autocorr(daily_total_series(spark, tables))


def profile_transactions(spark: SparkSession, tables: str) -> DataFrame:
    return reports.profile_transactions(_lines(spark, tables))


# Products and panels built from clean lines.


def top_products(spark: SparkSession, tables: str) -> DataFrame:
    return panel.top_products(cleaning.clean_transactions(_lines(spark, tables)))


def top_product_lines(spark: SparkSession, tables: str) -> DataFrame:
    return panel.top_product_lines(cleaning.clean_transactions(_lines(spark, tables)))


def period_demand(spark: SparkSession, tables: str) -> DataFrame:
    return panel.period_demand(cleaning.clean_transactions(_lines(spark, tables)))


def full_catalogue_panel(spark: SparkSession, tables: str) -> DataFrame:
    return panel.full_catalogue_panel(cleaning.clean_transactions(_lines(spark, tables)))


def build_demand_panel(spark: SparkSession, tables: str) -> DataFrame:
    """Top-50 panel stored under the checkpoint folder; columns checked, row count reported."""
    return build_panel.build_demand_panel(
        spark, _lines_path(tables), scratch_path(spark, "demand-panel"), expected_rows=None
    )


def baseline_backtest_from_raw(spark: SparkSession, tables: str) -> DataFrame:
    top = panel.dated_panel(cleaning.clean_transactions(_lines(spark, tables)))
    return backtest.baseline_backtest(top.rows, span=top.span)


def catalogue_baseline_backtest(spark: SparkSession, tables: str) -> DataFrame:
    full = panel.dated_panel(cleaning.clean_transactions(_lines(spark, tables)), None)
    return backtest.baseline_backtest(full.rows, span=full.span)


def raw_to_backtest(spark: SparkSession, tables: str, params: BoostParams | None = None) -> DataFrame:
    return backtest_job.raw_to_backtest(spark, _lines_path(tables), scratch_path(spark, "raw-backtest"), params)


def price_change_accuracy(spark: SparkSession, tables: str, params: BoostParams | None = None) -> DataFrame:
    return price_changes.price_change_accuracy(_lines(spark, tables), params)


# Customers, orders and countries.


def cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    return orders.cohort_retention(_lines(spark, tables))


def products_bought_together(spark: SparkSession, tables: str) -> DataFrame:
    return orders.products_bought_together(_lines(spark, tables))


def match_cancellations(spark: SparkSession, tables: str) -> DataFrame:
    return orders.match_cancellations(_lines(spark, tables))


def revenue_by_country(spark: SparkSession, tables: str) -> DataFrame:
    return customers.revenue_by_country(_lines(spark, tables))


def rfm_scores(spark: SparkSession, tables: str) -> DataFrame:
    return customers.rfm_scores(_lines(spark, tables))


def rfm_all_customers(spark: SparkSession, tables: str) -> DataFrame:
    return customers.rfm_all_customers(_lines(spark, tables))


def approx_country_orders(spark: SparkSession, tables: str) -> DataFrame:
    return customers.approx_country_orders(_lines(spark, tables))


def raw_sql_report(spark: SparkSession, tables: str) -> DataFrame:
    return reports.raw_sql_report(_lines(spark, tables))


# The stored daily panel.


def read_panel(spark: SparkSession, tables: str) -> DataFrame:
    """The stored panel, also registered as the SQL view ``panel``."""
    return _panel(spark, tables)


def write_panel(spark: SparkSession, tables: str) -> DataFrame:
    return panel_source.write_panel(_panel(spark, tables), scratch_path(spark, "panel"), partition_by_month=True)


def panel_shape(spark: SparkSession, tables: str) -> DataFrame:
    return panel_analytics.panel_shape(_panel(spark, tables))


def panel_weekday_demand(spark: SparkSession, tables: str) -> DataFrame:
    return panel_analytics.panel_weekday_demand(_panel(spark, tables))


def zero_rate_summary(spark: SparkSession, tables: str) -> DataFrame:
    return panel_analytics.zero_rate_summary(_panel(spark, tables))


def panel_leaders(spark: SparkSession, tables: str) -> DataFrame:
    return panel_analytics.panel_leaders(_panel(spark, tables))


def pareto_share(spark: SparkSession, tables: str) -> DataFrame:
    return panel_analytics.pareto_share(_panel(spark, tables))


def monthly_trend(spark: SparkSession, tables: str) -> DataFrame:
    return panel_analytics.monthly_trend(_panel(spark, tables))


def leader_rolling_mean(spark: SparkSession, tables: str) -> DataFrame:
    return panel_analytics.leader_rolling_mean(_panel(spark, tables))


def demand_volatility(spark: SparkSession, tables: str) -> DataFrame:
    return panel_analytics.demand_volatility(_panel(spark, tables))


def approx_zero_rate_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return panel_analytics.approx_zero_rate_quantiles(_panel(spark, tables))


def panel_sql_report(spark: SparkSession, tables: str) -> DataFrame:
    return reports.panel_sql_report(_panel(spark, tables))


def build_features(spark: SparkSession, tables: str) -> DataFrame:
    return features.build_features(_panel(spark, tables))


def seasonal_naive_forecast(spark: SparkSession, tables: str) -> DataFrame:
    return features.seasonal_naive(_panel(spark, tables))


def holdout_split(spark: SparkSession, tables: str) -> DataFrame:
    return backtest.holdout_split(_panel(spark, tables))


def seasonal_scale(spark: SparkSession, tables: str) -> DataFrame:
    return backtest.seasonal_scale(_panel(spark, tables))


def baseline_backtest(spark: SparkSession, tables: str) -> DataFrame:
    return backtest.baseline_backtest(_panel(spark, tables))


def weekly_panel_backtest(spark: SparkSession, tables: str) -> DataFrame:
    return weekly_backtest.weekly_panel_backtest(_panel(spark, tables))


def stand_in_forecast_evaluation(spark: SparkSession, tables: str) -> DataFrame:
    return backtest.stand_in_forecast_evaluation(_panel(spark, tables))


def fit_forecast_model(spark: SparkSession, tables: str, params: BoostParams | None = None) -> DataFrame:
    return backtest_job.fit_forecast_model(_panel(spark, tables), params)


def backtest_per_series(spark: SparkSession, tables: str, params: BoostParams | None = None) -> DataFrame:
    return backtest_job.backtest_per_series(_panel(spark, tables), params)


def evaluate_backtest(spark: SparkSession, tables: str, params: BoostParams | None = None) -> DataFrame:
    return backtest_job.evaluate_backtest(_panel(spark, tables), scratch_path(spark, "backtest"), params)


def stored_model_forecast(spark: SparkSession, tables: str, params: BoostParams | None = None) -> DataFrame:
    return backtest_job.stored_model_forecast(_panel(spark, tables), scratch_path(spark, "model"), params)


def forecast_horizon_accuracy(spark: SparkSession, tables: str, params: BoostParams | None = None) -> DataFrame:
    return forecast.forecast_horizon_accuracy(_panel(spark, tables), params)


def forecast_next_week(spark: SparkSession, tables: str, params: BoostParams | None = None) -> DataFrame:
    return forecast.forecast_next_week(_panel(spark, tables), params)


# A stored scored holdout.


def scorable_holdout(spark: SparkSession, tables: str) -> DataFrame:
    return _scorable(spark, tables)


def per_series_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return scoring.per_series_metrics(_scorable(spark, tables))


def pooled_forecast_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return scoring.pooled_forecast_metrics(_scorable(spark, tables))


def series_summary(spark: SparkSession, tables: str) -> DataFrame:
    return scoring.series_summary(scoring.per_series_metrics(_scorable(spark, tables)))


def closure_day_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return scoring.closure_day_metrics(_scorable(spark, tables))


def best_worst_series(spark: SparkSession, tables: str) -> DataFrame:
    return scoring.best_worst_series(scoring.per_series_metrics(_scorable(spark, tables)))


def forecast_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """The scorecard, stored as JSON with null fields kept and returned as read back."""
    card = scoring.forecast_scorecard(_scorable(spark, tables))
    return scoring.write_run_metrics(card, scratch_path(spark, "scorecard"))


def write_run_metrics(spark: SparkSession, tables: str) -> DataFrame:
    card = scoring.forecast_scorecard(_scorable(spark, tables))
    return scoring.write_run_metrics(card, scratch_path(spark, "run-metrics"))


def _panelbacktest_sql(panel_query: str) -> str:
    """DuckDB statement of the baseline backtest over a dense panel defined by ``panel_query``."""
    view = (
        "SELECT stock_code, date, quantity, "
        "CAST(date_diff('day', DATE '1970-01-01', date) AS BIGINT) AS epoch_days "
        f"FROM ({panel_query})"
    )
    return backtest.backtest_sql(view) + (
        "SELECT stock_code, n_points, scale, mae_baseline, mae_baseline / scale AS mase_baseline "
        "FROM s WHERE scale > 0 AND n_points > 0"
    )


BASELINE_BACKTEST_FROM_RAW_SQL = _panelbacktest_sql(panel.BUILD_DEMAND_PANEL_SQL)
CATALOGUE_BASELINE_BACKTEST_SQL = _panelbacktest_sql(panel.FULL_CATALOGUE_PANEL_SQL)
