"""Exactly-once ingestion of events from a message stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from growthflow.jobs.quarantine import quarantine_messages
from growthflow.operators.messages import decode, deduplicate_messages, is_valid
from growthflow.schemas import EVENTS, TableSpec
from growthflow.scratch import cached
from growthflow.streaming.runtime import StreamContext


def start_ingest(
    messages: DataFrame, context: StreamContext, target: TableSpec = EVENTS
) -> StreamingQuery:
    """Insert the first valid message for each new event id, and quarantine invalid messages.

    There is no watermark, so late events are never dropped. Events are deduplicated against the
    target table itself, which makes replaying a message or batch idempotent.
    """
    events_table = context.warehouse.table(target)

    def process_batch(batch_df: DataFrame) -> int:
        invalid_payload = when(~is_valid(), col("value"))
        with cached(
            decode(batch_df).withColumn("value", invalid_payload)
        ) as decoded_df:
            quarantine_messages(decoded_df, context.warehouse, context.report)
            return events_table.insert_absent(
                deduplicate_messages(decoded_df), keys_from=decoded_df
            )

    return context.start(target.name, messages, process_batch)
