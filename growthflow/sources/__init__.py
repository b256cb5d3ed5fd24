"""Readers for data directories, fetched API pages, history files and Kafka."""
