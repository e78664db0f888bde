"""Sinks for flat rows: Parquet and CSV directories, incrementally updated tables, and databases."""
