"""Batch and streaming jobs for daily weather observations, on PySpark."""
