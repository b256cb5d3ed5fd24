"""Long-running job that writes one message stream to the event table and the window table."""

from pyspark.sql import DataFrame

from growthflow.streaming.ingest import start_ingest
from growthflow.streaming.runtime import StreamContext, await_all
from growthflow.streaming.windows import start_window_activity


def run_processor(messages: DataFrame, context: StreamContext) -> None:
    """Run both queries concurrently, with separate checkpoints, until both finish or one fails.

    They are separate queries because only the window aggregation may drop late messages.
    """
    ingest_query = start_ingest(messages, context)
    try:
        await_all(ingest_query, start_window_activity(messages, context))
    finally:
        ingest_query.stop()
