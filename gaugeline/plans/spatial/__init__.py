"""Spatial jobs based on station locations."""
