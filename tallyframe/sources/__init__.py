"""Batch and streaming readers for text, name sheets, hourly directories and Parquet tables."""
