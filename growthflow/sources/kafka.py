"""Kafka source for the message log. Requires the ``spark-sql-kafka`` package on the classpath."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from growthflow.functions.times import to_timestamp_ntz

MAX_PARTITIONS = 65_536
MAX_BATCH_RECORDS = 10_000_000


@dataclass(frozen=True)
class Topic:
    """A Kafka topic with its bootstrap servers and maximum records per micro-batch."""

    servers: str
    name: str
    max_batch_records: int = MAX_BATCH_RECORDS

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic as a message log, starting at the earliest offsets on the first run."""
        options = self.read_options(spark.sparkContext.defaultParallelism)
        return records_to_messages(spark.readStream.load(format="kafka", **options))

    def read_options(self, cores: int) -> dict[str, str]:
        """Return options that cap the batch size and use all cores even with few topic partitions."""
        return {
            **self.connection,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.max_batch_records),
            "minPartitions": str(cores),
        }

    @property
    def connection(self) -> dict[str, str]:
        """Spark options for connecting to the Kafka cluster."""
        return {"kafka.bootstrap.servers": self.servers}


def records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message log schema.

    ``msg_offset`` is unique across partitions and preserves the order within each. Records are
    keyed by event id, so all deliveries of an event are in one partition and stay in order.
    """
    return records.select(
        (col("offset") * MAX_PARTITIONS + col("partition")).alias("msg_offset"),
        to_timestamp_ntz(col("timestamp")).alias("appended_at"),
        "value",
    )


def messages_to_records(messages: DataFrame) -> DataFrame:
    """Convert published messages to Kafka records keyed by event id."""
    return messages.select(col("event_id").cast("binary").alias("key"), "value")
