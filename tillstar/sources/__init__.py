"""Readers for Parquet tables, zip archives, standalone CSV exports and staged CSV."""
