"""Producer that publishes one flattened message per event from overlapping feed pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from growthflow.jobs.quarantine import BAD_FEED_ITEMS, BAD_PAGE_FILES
from growthflow.operators.feed import (
    deduplicate_feed_events,
    parse_pages,
    rejected_feed_items,
)
from growthflow.operators.keys import Probe
from growthflow.operators.messages import message_json
from growthflow.schemas import EVENT_FIELDS, MESSAGES, TableSpec
from growthflow.scratch import cached
from growthflow.sinks.warehouse import Warehouse
from growthflow.sources.kafka import Topic, messages_to_records
from growthflow.streaming.runtime import StreamContext

# The output log. Also used to deduplicate against event IDs that are already published.
PUBLISHED = TableSpec(
    "published_messages",
    {**dict.fromkeys(EVENT_FIELDS, "string"), "poll_id": "bigint", **MESSAGES.columns},
    key=("event_id",),
    stamp="appended_at",
)

# Output offsets use the upper half of the offset range, so when this log is read together with
# another, its messages sort last no matter how large the other log grows.
OFFSET_BASE = 2**62

# ``monotonically_increasing_id`` starts each partition at a multiple of this.
_IDS_PER_PARTITION = 2**33


def start_publisher(polls: DataFrame, context: StreamContext) -> StreamingQuery:
    """Publish each event in a stream of polls once, and quarantine invalid records."""
    output_log = context.warehouse.parquet_table(PUBLISHED)
    quarantine = context.warehouse.table(BAD_FEED_ITEMS)

    def quarantine_misnamed_files(batch: DataFrame) -> DataFrame:
        if "file_name" not in batch.columns:
            return batch
        misnamed = batch.filter(col("poll_id").isNull()).dropDuplicates(
            BAD_PAGE_FILES.key
        )
        written_count = context.warehouse.table(BAD_PAGE_FILES).insert_absent(misnamed)
        context.report(BAD_PAGE_FILES.name, {"written": written_count})
        return batch.filter(col("poll_id").isNotNull())

    def publish_batch(batch: DataFrame) -> int:
        unparsed_body = when(col("page").isNull(), col("body"))
        with cached(
            parse_pages(quarantine_misnamed_files(batch)).withColumn(
                "body", unparsed_body
            )
        ) as pages:
            rejected_count = quarantine.insert_absent(rejected_feed_items(pages))
            context.report(BAD_FEED_ITEMS.name, {"written": rejected_count})
            with cached(deduplicate_feed_events(pages)) as events:
                probe = Probe.of(events, PUBLISHED.key)
                if probe.is_empty:
                    return 0
                unpublished = (
                    events if output_log.is_blank() else probe.misses(output_log.keys())
                )
                last_offset = output_log.latest("msg_offset") or OFFSET_BASE
                return output_log.append(
                    _to_messages(unpublished, last_offset, probe.count)
                )

    return context.start(PUBLISHED.name, polls, publish_batch)


def published_messages(warehouse: Warehouse) -> DataFrame:
    """Read the output log as a message stream."""
    return warehouse.parquet_table(PUBLISHED).stream().select(*MESSAGES.columns)


def start_relay(topic: Topic, context: StreamContext) -> StreamingQuery:
    """Forward the output log to Kafka. Delivery is at-least-once; ingestion drops duplicates."""
    records = messages_to_records(context.warehouse.parquet_table(PUBLISHED).stream())
    writer = records.writeStream.format("kafka").options(
        **topic.connection, topic=topic.name
    )
    return context.launch("kafka_relay", writer)


def _to_messages(events: DataFrame, last_offset: int, max_events: int) -> DataFrame:
    """Serialize up to ``max_events`` events in feed order, with one offset range per partition."""
    row_index = monotonically_increasing_id() % _IDS_PER_PARTITION
    offset = (
        spark_partition_id().cast("bigint") * max_events + row_index + last_offset + 1
    )
    return events.orderBy("poll_id", "element_no").withColumns(
        {"msg_offset": offset, "value": message_json()}
    )
