"""Streaming test helpers for supplying input, recording metrics and injecting failures."""

import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from growthflow.reporting import Metrics
from growthflow.schemas import TableSpec
from growthflow.sources.folder import stream_log
from growthflow.streaming.runtime import StreamContext, await_all
from tests.support.rows import make_arrow_table, parse_timestamp

StreamStarter = Callable[[DataFrame, StreamContext], StreamingQuery]


class RecordingReporter:
    """A reporter that records metrics by stage."""

    def __init__(self) -> None:
        self._stages = defaultdict(list)

    def __call__(self, stage: str, metrics: Metrics) -> None:
        self._stages[stage].append(dict(metrics))

    def __getitem__(self, stage: str) -> list[dict]:
        return self._stages[stage]

    def written(self, stage: str) -> list[int]:
        """Return the written row count from each of a stage's reports."""
        return [metrics["written"] for metrics in self[stage]]


class ParquetStreamSource:
    """A directory of Parquet files, streamed one file per micro-batch."""

    def __init__(self, path: Path, spec: TableSpec) -> None:
        path.mkdir()
        self.path = path
        self._spec = spec
        self._files = 0
        self._rows = 0

    def add_rows(self, rows: Iterable[Sequence]) -> None:
        """Append a micro-batch of rows that match the table schema."""
        table = make_arrow_table(self._spec.ddl, rows)
        file = self.path / f"{self._files}.parquet"
        pq.write_table(table, file)
        # The file source orders by modification time, which could tie for back-to-back writes.
        mtime = parse_timestamp("2025-01-01").timestamp() + self._files
        os.utime(file, (mtime, mtime))
        self._files, self._rows = self._files + 1, self._rows + len(table)

    def add(self, *values: bytes | None, appended: str = "2025-01-01") -> None:
        """Append a micro-batch of messages at the next zero-based offsets."""
        self.add_rows(
            (self._rows + n, parse_timestamp(appended), value)
            for n, value in enumerate(values)
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads the log from the beginning."""
        return stream_log(
            SparkSession.active(), str(self.path), self._spec, max_files=1
        )

    def run(self, start_query: StreamStarter, context: StreamContext) -> StreamingQuery:
        """Run a streaming job until it has processed all pending micro-batches."""
        query = start_query(self.stream(), context)
        await_all(query)
        return query

    def crash(
        self, start_query: StreamStarter, context: StreamContext, stage: str
    ) -> None:
        """Fail a job just after ``stage`` writes rows, before its progress is committed."""

        def report_and_fail(reporting_stage: str, metrics: Metrics) -> None:
            context.report(reporting_stage, metrics)
            if reporting_stage == stage and metrics["written"]:
                raise RuntimeError("simulated crash")

        with pytest.raises(StreamingQueryException, match="simulated crash"):
            self.run(start_query, replace(context, report=report_and_fail))


def uses_rocksdb_state_store(query: StreamingQuery) -> bool:
    """Return whether the query is stateful and all its state operators use RocksDB."""
    operators = query.lastProgress.stateOperators
    return bool(operators) and all(
        "rocksdbGetCount" in operator.customMetrics for operator in operators
    )


def count_state_rows(query: StreamingQuery) -> int:
    """Return the number of state store rows after the query's last micro-batch."""
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
