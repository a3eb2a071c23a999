"""Models trained on tick history. Spark first aggregates the ticks into candles or summary statistics."""
