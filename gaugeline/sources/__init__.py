"""Data sources: text folders, topics, Parquet datasets and relational tables."""
