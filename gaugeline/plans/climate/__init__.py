"""Climate statistics for dashboards."""
