"""DataFrame-to-DataFrame operators: cleaning, profiling, panels, features, backtests, analyses."""
