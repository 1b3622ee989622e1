"""Batch jobs and reports, organized by subject.

Each module provides reusable functions that take DataFrames and paths, plus queries with the signature
`(spark, data_dir)` that run the same logic on the datasets in a data directory. Queries that write output
do so to a new directory in the shared workspace, then read it back and return it.
"""
