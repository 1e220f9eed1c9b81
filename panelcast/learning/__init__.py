"""Model training, backtesting and selection, with Spark passes shared across all segments."""
