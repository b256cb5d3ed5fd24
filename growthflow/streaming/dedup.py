"""Streaming deduplication of redelivered events with bounded state."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from growthflow.functions.times import DAY_SECONDS
from growthflow.operators.messages import valid_messages
from growthflow.schemas import EVENT_COLUMNS, EVENT_FIELDS, TableSpec
from growthflow.sinks.warehouse import Warehouse
from growthflow.streaming.event_time import with_event_time
from growthflow.streaming.runtime import (
    ROCKSDB_STATE_STORE_SETTING,
    StreamContext,
    stream_setting,
)

UNIQUE_EVENTS = TableSpec("unique_events", EVENT_COLUMNS)


def start_dedup(
    messages: DataFrame, context: StreamContext, horizon_seconds: int = 7 * DAY_SECONDS
) -> StreamingQuery:
    """Append one valid message per event id to a Parquet directory, without reading any table.

    An id's state expires ``horizon_seconds`` after its log append time, so at least that long after
    the event occurred. Later duplicates are emitted again. Because the watermark uses append time,
    events that arrive months late are kept, and future-dated events do not evict state.
    Append time must not move backwards by more than the horizon; any rows dropped as a result
    appear in the query progress as ``numRowsDroppedByWatermark``.
    """
    valid_df = valid_messages(messages).select(*EVENT_FIELDS, "appended_at")
    pre_deduped_df = deduplicate_within_batches(valid_df, ["event_id"])
    watermarked_df = with_event_time(pre_deduped_df, horizon_seconds, "appended_at")
    deduped_df = watermarked_df.dropDuplicatesWithinWatermark(["event_id"]).select(
        *EVENT_FIELDS
    )
    output_path = context.warehouse.path(UNIQUE_EVENTS.name)
    writer = deduped_df.writeStream.format("parquet").option("path", output_path)
    with stream_setting(messages.sparkSession, *ROCKSDB_STATE_STORE_SETTING):
        return context.launch(UNIQUE_EVENTS.name, writer)


def read_unique_events(warehouse: Warehouse) -> DataFrame:
    """Read the deduplicated events written by :func:`start_dedup`."""
    reader = warehouse.spark.read.schema(UNIQUE_EVENTS.ddl)
    return reader.parquet(warehouse.path(UNIQUE_EVENTS.name))


def deduplicate_within_batches(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep only the first row per key within each Arrow batch, without a shuffle.

    Spark's streaming deduplication has no map-side combine, so a repeatedly redelivered event
    would become a hot key in one task. Deduplicating before the shuffle reduces that skew.
    """
    key_cols = list(key)

    def keep_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_cols)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(
                key_cols, use_threads=False
            ).aggregate([("row", "min")])
            yield batch.take(first_indices["row_min"].combine_chunks())

    return df.mapInArrow(keep_first, df.schema)
