"""Idempotent batch jobs that write tables, views or files."""
