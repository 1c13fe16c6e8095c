"""Whole jobs: each function reads the catalog tables from a folder and returns a DataFrame."""
