"""End-to-end jobs composed from the operators: panel build, backtest, reports."""
