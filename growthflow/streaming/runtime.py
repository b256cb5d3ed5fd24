"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from growthflow.functions.times import add_seconds
from growthflow.reporting import Reporter, log_report
from growthflow.schemas import TableSpec
from growthflow.sinks.warehouse import Warehouse
from growthflow.timing import BATCH_SECONDS, LATENESS_SECONDS

# For :func:`stream_setting`: state with a row per event or login may outgrow an executor's heap.
ROCKSDB_STATE_STORE_SETTING = (
    "spark.sql.streaming.stateStore.providerClass",
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
)

_POLL_INTERVAL_SECONDS = 1


@dataclass(frozen=True)
class StreamContext:
    """Shared configuration for streaming jobs.

    Attributes:
        warehouse: Storage for the jobs' tables and checkpoints.
        trigger_seconds: Trigger interval; with ``None`` a job processes available data and stops.
        report: Callback that receives the metrics of each batch.
        lateness_seconds: Event-time watermark delay for windows and sessions.
        max_ahead_seconds: If set, windows and sessions drop messages whose event time exceeds
            their arrival time by more than this. A single such message would advance the
            watermark and close windows and sessions prematurely.
    """

    warehouse: Warehouse
    trigger_seconds: int | None = BATCH_SECONDS
    report: Reporter = log_report
    lateness_seconds: int = LATENESS_SECONDS
    max_ahead_seconds: int | None = None

    @classmethod
    def drain(
        cls, warehouse: Warehouse, report: Reporter = log_report
    ) -> "StreamContext":
        """Create a context whose jobs process all available data and then stop."""
        return cls(warehouse, None, report)

    def plausible(self, messages: DataFrame) -> DataFrame:
        """Filter out messages dated more than ``max_ahead_seconds`` after their arrival.

        Dropped messages are counted in the query progress as the observed metric ``dated_ahead``.
        """
        if self.max_ahead_seconds is None:
            return messages
        max_event_time = add_seconds(col("appended_at"), self.max_ahead_seconds)
        is_future = col("event_created_at") > max_event_time
        return messages.observe(
            "dated_ahead", count_if(is_future).alias("messages")
        ).filter(~is_future)

    def launch(self, job_name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a writer with this context's trigger, resuming from the job's checkpoint."""
        if self.trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.trigger_seconds} seconds")
        return writer.option(
            "checkpointLocation", self.warehouse.progress(job_name)
        ).start()

    def start(
        self, job_name: str, df: DataFrame, write_batch: Callable[[DataFrame], int]
    ) -> StreamingQuery:
        """Pass each micro-batch to ``write_batch`` and report the row count it returns.

        The last batch is replayed after a crash, so ``write_batch`` must be idempotent.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.report(job_name, {"batch": batch_id, "written": write_batch(batch)})

        return self.launch(job_name, df.writeStream.foreachBatch(process_batch))

    def start_inserting(
        self,
        df: DataFrame,
        spec: TableSpec,
        transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    ) -> StreamingQuery:
        """Apply ``transform`` to each batch and insert rows whose keys are not in the table."""
        table = self.warehouse.table(spec)
        # Wrapping rows in a struct hides the state partitioning. Otherwise Spark would not reuse
        # the cached batch on both sides of the lookup, and would run the stateful stage twice.
        struct_df = df.select(struct("*").alias("row"))
        return self.start(
            spec.name,
            struct_df,
            lambda batch: table.insert_absent(transform(batch.select("row.*"))),
        )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query
                for query in running
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()


@contextmanager
def stream_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config. Streams started in the block keep the override."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
