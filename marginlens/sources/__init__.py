"""Readers: Parquet ledger tables, dropped CSV files, schemas and previews."""
