"""Maintenance jobs that load, clean and migrate keyed stores and document indexes."""
