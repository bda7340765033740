"""Job: are demand forecasts as good on days when a product sells below or above its usual price?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numeric import round_half_away
from tillsight.operators.backtest import TEST_DAYS, split_cutoff
from tillsight.operators.boosting import BoostParams
from tillsight.operators.cleaning import clean_transactions
from tillsight.operators.panel import TOP_N, dated_panel
from tillsight.plans.backtest import fit_forecast_model
from tillsight.session import checkpoint_dir


def saved_daily_prices(clean: DataFrame) -> DataFrame:
    """Quantity and number of clean lines per product, day and price, saved in the checkpoint folder.

    The panel and the price bands are both taken from it, so the raw lines are read and deduplicated once. The day is
    called ``invoice_date``, as in the lines.
    """
    checkpoint_dir(clean.sparkSession)
    sums = clean.groupBy("stock_code", F.to_date("invoice_date").alias("invoice_date"), "price")
    return sums.agg(F.sum("quantity").alias("quantity"), F.count("*").alias("lines")).checkpoint()


def price_bands(prices: DataFrame, scored: DataFrame, cutoff) -> DataFrame:
    """Scored rows with ``price_band``: the day's median price against the median price of all training days.

    Each clean line counts once, whatever its quantity. 'none' marks days without a line.
    """
    day = prices.where("invoice_date is not null").withColumnRenamed("invoice_date", "date")
    day = day.join(F.broadcast(scored.select("stock_code").distinct()), "stock_code", "left_semi")  # as many as the panel has
    median = round_half_away(F.percentile("price", 0.5, F.col("lines")), 3)
    usual = day.where(F.col("date") < F.lit(cutoff)).groupBy("stock_code").agg(median.alias("usual_price"))
    daily = day.where(F.col("date") >= F.lit(cutoff)).groupBy("stock_code", "date").agg(median.alias("day_price"))
    band = (
        F.when(F.col("day_price").isNull(), "none")
        .when(F.col("day_price") < F.col("usual_price"), "cut")
        .when(F.col("day_price") > F.col("usual_price"), "raised")
        .otherwise("usual")
    )
    return scored.join(daily, ["stock_code", "date"], "left").join(usual, "stock_code", "left").withColumn("price_band", band)


def price_change_accuracy(raw: DataFrame, params: BoostParams | None = None, test_days: int = TEST_DAYS, top_n: int = TOP_N) -> DataFrame:
    """Mean demand, forecasts and errors of the backtest of the best sellers, per price band."""
    prices = saved_daily_prices(clean_transactions(raw))
    panel = dated_panel(prices, top_n)
    scored = fit_forecast_model(panel.rows, params, test_days)
    banded = price_bands(prices, scored, split_cutoff(panel.rows, test_days, panel.span))
    mean = lambda column, name: F.avg(column).alias(name)
    error = lambda forecast: F.abs(F.col("y_true") - F.col(forecast))
    return banded.groupBy("price_band").agg(
        F.count("*").alias("n_points"),
        mean("y_true", "actual_mean"),
        mean("pred_baseline", "pred_baseline_mean"),
        mean("pred_model", "pred_model_mean"),
        mean(error("pred_baseline"), "mae_baseline"),
        mean(error("pred_model"), "mae_model"),
    )
