"""State persisted between job runs: features, models, reported sales and the daily panel."""
