"""State-level, time series and per capita analytics that supplement the three Gold tables."""
