"""Data sinks: folder-backed keyed tables and document indexes, or any Spark connector."""
