"""Statistical models of the daily series."""
