"""Readers: project tables, the stage listing and Parquet footers, and the market-data API."""
