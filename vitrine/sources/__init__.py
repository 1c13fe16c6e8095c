"""Readers and writers of the catalog tables, and the page fetcher."""
