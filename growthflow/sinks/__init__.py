"""Sinks for keyed Parquet tables, JDBC tables and CSV files."""
