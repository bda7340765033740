"""Report jobs: the data-quality profile and the two batches of descriptive analyses.

Each report runs its analyses and returns them together in one long table
(analysis, item, metric, value), with values as text so tables of different
shapes fit one schema. Every analysis is computed by its own operator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators import cleaning, customers, daily_total, panel, panel_analytics, profiling

REPORT_SCHEMA = "analysis string, item string, metric string, value string"


def to_long(df: DataFrame, analysis: str, keys: Sequence[str] = ()) -> DataFrame:
    """One row per (row, non-key column) of ``df``, labelled with the analysis name."""
    metrics = [c for c in df.columns if c not in keys]
    item = F.concat_ws("|", *[F.col(k).cast("string") for k in keys]) if keys else F.lit("")
    pairs = ", ".join(f"'{m}', CAST(`{m}` AS STRING)" for m in metrics)
    return df.select(
        F.lit(analysis).alias("analysis"),
        item.alias("item"),
        F.expr(f"stack({len(metrics)}, {pairs}) AS (metric, value)"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_transactions(raw: DataFrame) -> DataFrame:
    """Data-quality and demand-shape profile of raw invoice lines.

    The three whole-table profiles are one saved row, and everything about demand over time comes from saved daily
    sums. With the duplicates and the non-product codes, the raw lines are read four times.
    """
    sums = panel.saved_daily_sums(cleaning.demand_rows(raw))
    series = daily_total.total_per_day(sums)
    groups = {
        "raw_profile": profiling.raw_profile_exprs(),
        "non_product_share": profiling.non_product_share_exprs(),
        "demand_retention": profiling.demand_retention_exprs(),
    }
    whole = raw.agg(*[e for exprs in groups.values() for e in exprs]).checkpoint()
    names = {g: raw.agg(*exprs).columns for g, exprs in groups.items()}
    return _union(
        [
            *[to_long(whole.select(*cols), g) for g, cols in names.items()],
            to_long(profiling.top_non_product_codes(raw), "top_non_product_codes", ["rank", "stock_code"]),
            to_long(cleaning.duplicate_profile(raw), "duplicate_profile"),
            to_long(profiling.intermittency_of_lines(sums), "intermittency", ["grain"]),
            to_long(daily_total.demand_autocorr(series), "demand_autocorr"),
            to_long(daily_total.weekday_profile(series), "weekday_profile", ["weekday"]),
            to_long(daily_total.weekday_cv(series), "weekday_cv"),
            to_long(daily_total.calendar_coverage(series), "calendar_coverage"),
        ]
    )


def panel_sql_report(rows: DataFrame) -> DataFrame:
    """The eight descriptive analyses of a daily panel."""
    return _union(
        [
            to_long(panel_analytics.panel_shape(rows), "panel_shape"),
            to_long(panel_analytics.panel_weekday_demand(rows), "panel_weekday_demand", ["weekday"]),
            to_long(panel_analytics.zero_rate_summary(rows), "zero_rate_summary"),
            to_long(panel_analytics.panel_leaders(rows), "panel_leaders", ["stock_code"]),
            to_long(panel_analytics.pareto_share(rows), "pareto_share", ["rnk", "stock_code"]),
            to_long(panel_analytics.monthly_trend(rows), "monthly_trend", ["month"]),
            to_long(panel_analytics.leader_rolling_mean(rows), "leader_rolling_mean", ["date"]),
            to_long(panel_analytics.demand_volatility(rows), "demand_volatility", ["stock_code"]),
        ]
    )


def raw_sql_report(raw: DataFrame) -> DataFrame:
    """The raw-table analyses: cleaning funnel, revenue by country, RFM of the top spenders."""
    return _union(
        [
            to_long(cleaning.cleaning_funnel(raw), "cleaning_funnel"),
            to_long(customers.revenue_by_country(raw), "revenue_by_country", ["country"]),
            to_long(customers.rfm_scores(raw), "rfm_scores", ["customer_id"]),
        ]
    )
