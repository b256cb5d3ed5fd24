"""Contributor growth accounting on Apache Spark.

Packages, in dependency order:

``functions``  column expressions: business rules, timestamps, periods and strict JSON parsing
``sources``    readers for data directories, fetched pages, history files and Kafka
``operators``  DataFrame transformations
``sinks``      keyed tables and CSV files
``jobs``       batch jobs that write data: backfill, export, maintenance and end-to-end refresh
``streaming``  Structured Streaming jobs
``models``     scoring and clustering models
``plans``      predefined queries that take a session and a data directory

``llm`` is standalone: it prepares text for language model training, and no other package uses it.
"""

__version__ = "0.1.0"
