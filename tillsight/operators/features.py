"""Leakage-safe calendar, lag and trailing-mean features for the daily panel.

All windows share one specification, partitioned by product and ordered by the
day number, so the whole feature set costs one shuffle and one sort. Frames
are RANGE frames in days: a lag is the value exactly k days earlier and is
null when that day is missing, whether or not the panel has gaps. A series is
bounded by the calendar, so no window partition can grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.calendar import CLOSED_WEEKDAY, day_number, weekday

LAGS = (1, 7, 14, 28)
ROLL_WINDOWS = (7, 28)
SEASON = 7

CALENDAR_COLUMNS = ("dayofweek", "is_saturday", "weekofyear", "month", "is_december")
FEATURE_COLUMNS = (
    ("stock_code",)
    + CALENDAR_COLUMNS
    + tuple(f"lag_{k}" for k in LAGS)
    + tuple(f"roll_mean_{k}" for k in ROLL_WINDOWS)
)


def by_product() -> Window:
    """The panel's one window: per product, in day order."""
    return Window.partitionBy("stock_code").orderBy(day_number("date"))


def value_days_before(column: str, k: int):
    """The column's value exactly k days earlier in the same product, else null."""
    return F.max(column).over(by_product().rangeBetween(-k, -k))


def trailing_mean(column: str, k: int):
    """Mean over the k days before today, null unless all k days are present."""
    frame = by_product().rangeBetween(-k, -1)
    return F.when(F.count(column).over(frame) == k, F.avg(column).over(frame))


def calendar_features(date: str = "date") -> list:
    d = F.col(date)
    return [
        weekday(d).cast("int").alias("dayofweek"),
        (weekday(d) == CLOSED_WEEKDAY).cast("int").alias("is_saturday"),
        F.weekofyear(d).cast("int").alias("weekofyear"),
        F.month(d).cast("int").alias("month"),
        (F.month(d) == 12).cast("int").alias("is_december"),
    ]


def lag_features(lags=LAGS) -> list:
    """``lag_k``: the product's quantity exactly k days earlier."""
    return [value_days_before("quantity", k).cast("double").alias(f"lag_{k}") for k in lags]


def rolling_features(windows=ROLL_WINDOWS) -> list:
    """``roll_mean_k``: mean of the k days before the date, null unless all k exist."""
    return [trailing_mean("quantity", k).cast("double").alias(f"roll_mean_{k}") for k in windows]


def build_features(panel: DataFrame, lags=LAGS, windows=ROLL_WINDOWS) -> DataFrame:
    """Panel plus calendar, lag and trailing-mean columns; no row is dropped.

    One select, so all windows share one shuffle and one sort.
    """
    return panel.select(
        "stock_code", "date", "quantity", *calendar_features(), *lag_features(lags), *rolling_features(windows)
    )


def seasonal_naive(panel: DataFrame, season: int = SEASON) -> DataFrame:
    """Panel plus ``pred_baseline``: the product's quantity exactly ``season`` days earlier."""
    return panel.select(
        "stock_code", "date", "quantity", value_days_before("quantity", season).cast("double").alias("pred_baseline")
    )


def _lag_sql(k: int) -> str:
    return (
        f"max(quantity) OVER (PARTITION BY stock_code ORDER BY epoch_days "
        f"RANGE BETWEEN {k} PRECEDING AND {k} PRECEDING)"
    )


def _roll_sql(k: int) -> str:
    frame = f"OVER (PARTITION BY stock_code ORDER BY epoch_days RANGE BETWEEN {k} PRECEDING AND 1 PRECEDING)"
    return f"CASE WHEN count(quantity) {frame} = {k} THEN avg(quantity) {frame} END"


PANEL_VIEW_SQL = (
    "SELECT CAST(stock_code AS VARCHAR) AS stock_code, CAST(date AS DATE) AS date, "
    "CAST(quantity AS DOUBLE) AS quantity, CAST(date_diff('day', DATE '1970-01-01', CAST(date AS DATE)) AS BIGINT) "
    "AS epoch_days FROM daily_demand"
)

BUILD_FEATURES_SQL = f"""
WITH p AS ({PANEL_VIEW_SQL})
SELECT stock_code, date, quantity,
       CAST(isodow(date) - 1 AS INTEGER) AS dayofweek,
       CAST(isodow(date) = 6 AS INTEGER) AS is_saturday,
       CAST(weekofyear(date) AS INTEGER) AS weekofyear,
       CAST(month(date) AS INTEGER) AS month,
       CAST(month(date) = 12 AS INTEGER) AS is_december,
       {", ".join(f"{_lag_sql(k)} AS lag_{k}" for k in LAGS)},
       {", ".join(f"{_roll_sql(k)} AS roll_mean_{k}" for k in ROLL_WINDOWS)}
FROM p
"""

SEASONAL_NAIVE_FORECAST_SQL = f"""
WITH p AS ({PANEL_VIEW_SQL})
SELECT stock_code, date, quantity, {_lag_sql(SEASON)} AS pred_baseline FROM p
"""
