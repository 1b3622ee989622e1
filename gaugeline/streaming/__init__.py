"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a folder for its tables and checkpoint, from which it resumes on
restart. None uses a watermark, because observations arrive days to years late and must all be included.
Query functions with the signature `(spark, data_dir)` run a job until all available data has been processed.
"""
