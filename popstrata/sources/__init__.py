"""Data sources and storage: input tables, the statistics service, the landing zone and the lake."""
