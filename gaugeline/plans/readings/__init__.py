"""Data quality jobs for the readings archive: validation, corrections and gaps."""
