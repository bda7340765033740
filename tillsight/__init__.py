"""tillsight: retail demand analytics and forecasting on Spark DataFrames.

The package turns raw invoice lines into audited, cleaned transactions and a
zero-filled daily demand panel, profiles data quality and demand shape, runs
descriptive analyses of the panel and of customers, and backtests a global
absolute-error boosted-tree forecaster against a seasonal-naive baseline.

Every operator is a function from DataFrames to a DataFrame, so the same code
runs on a laptop in local mode and on a cluster reading terabytes.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
