"""Message log audits: duplicate deliveries, batch counts and late-arriving data."""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from growthflow.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    MINUTE_SECONDS,
    add_seconds,
    floor_time,
    micros_between,
    time_bucket_index,
    time_bucket_start,
)
from growthflow.operators.joins import join_lookup
from growthflow.operators.keys import Probe
from growthflow.operators.messages import (
    decode,
    is_valid,
    timed_messages,
    valid_messages,
)
from growthflow.operators.series import with_exclusive_scan
from growthflow.schemas import EVENT_FIELDS
from growthflow.scratch import materialize
from growthflow.timing import BATCH_SECONDS, LATENESS_SECONDS, WINDOW_SECONDS

# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000


def _batch() -> Column:
    return time_bucket_index(col("appended_at"), BATCH_SECONDS).alias("batch")


def _batch_day() -> Column:
    return floor(col("batch") * BATCH_SECONDS / DAY_SECONDS)


def _window_start() -> Column:
    return floor_time(col("event_created_at"), WINDOW_SECONDS).alias("window_start")


def find_duplicate_ids(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Find event ids delivered more than once or already stored, and count their distinct versions."""
    offset = col("msg_offset")
    valid_deliveries = valid_messages(messages).select(*EVENT_FIELDS, offset)
    delivery_probe = Probe.materializing(valid_deliveries, ["event_id"])
    stored_events = delivery_probe.hits(events.select(*EVENT_FIELDS))
    return (
        delivery_probe.rows.unionByName(stored_events, allowMissingColumns=True)
        .groupBy("event_id")
        .agg(
            count(offset).alias("deliveries"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            bool_or(offset.isNull()).alias("already_stored"),
            count_distinct(*EVENT_FIELDS[1:]).alias("versions"),
        )
        .filter((col("deliveries") > 1) | col("already_stored"))
    )


def batch_counts(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Count received, rejected, duplicate and inserted messages, and total table rows, per batch."""
    event_id = when(is_valid(), col("event_id")).alias("event_id")
    delivery_probe = Probe.materializing(
        decode(messages).select(_batch(), event_id), ["event_id"]
    )
    first_deliveries = (
        delivery_probe.rows.dropna()
        .groupBy("event_id")
        .agg(F.min("batch").alias("batch"))
    )
    inserts = delivery_probe.misses(events, among=first_deliveries)
    is_insert = col("is_insert")
    batches = materialize(
        delivery_probe.rows.withColumn("is_insert", lit(False))
        .unionByName(inserts.withColumn("is_insert", lit(True)))
        .groupBy("batch")
        .agg(
            count_if(~is_insert).alias("received"),
            count_if(col("event_id").isNull()).alias("rejected"),
            count_if(is_insert).alias("inserted"),
        )
    )
    inserted = col("inserted")
    initial_row_count = events.agg(count("*")).scalar()
    return with_exclusive_scan(
        batches, inserted, F.sum, operator.add, ["batch"], _batch_day()
    ).select(
        time_bucket_start(col("batch"), BATCH_SECONDS).alias("batch_start"),
        "received",
        "rejected",
        (col("received") - col("rejected") - inserted).alias("duplicates"),
        inserted,
        (initial_row_count + zeroifnull("earlier") + inserted).alias("table_rows"),
    )


def _prior_max_event_times(df: DataFrame) -> DataFrame:
    """Return, for each batch, the maximum event time of all prior batches as ``frontier``."""
    batches = materialize(
        df.groupBy("batch").agg(F.max("event_created_at").alias("newest"))
    )
    running_max = with_exclusive_scan(
        batches, col("newest"), F.max, greatest, ["batch"], _batch_day()
    )
    return running_max.select("batch", col("earlier").alias("frontier"))


def find_late_messages(
    messages: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Find messages whose window ended at or before their batch's watermark."""
    output_columns = ("msg_offset", "event_id", "actor_login", "event_created_at")
    batched_messages = materialize(
        timed_messages(messages).select(*output_columns, _batch())
    )
    watermark = add_seconds(col("frontier"), -lateness_seconds)
    return (
        join_lookup(
            batched_messages,
            _prior_max_event_times(batched_messages),
            ["batch"],
            spread_by=["msg_offset"],
        )
        .select(*output_columns, _window_start(), watermark.alias("watermark"))
        .filter(add_seconds(col("window_start"), WINDOW_SECONDS) <= col("watermark"))
    )


def losses_by_watermark_delay(
    messages: DataFrame, delays_minutes: Sequence[int] = (0, 10, 60, 360, 1440)
) -> DataFrame:
    """Count the messages that each watermark delay would drop and the windows affected."""
    batch_windows = materialize(
        timed_messages(messages)
        .groupBy(_batch(), _window_start())
        .agg(
            count("*").alias("messages"),
            F.max("event_created_at").alias("event_created_at"),
        )
    )

    def count_dropped(delay: int) -> Column:
        window_expiry = add_seconds(
            col("window_start"), WINDOW_SECONDS + delay * MINUTE_SECONDS
        )
        return F.sum(when(window_expiry <= col("frontier"), col("messages")))

    def build_loss_metrics(index: int, delay: int) -> Column:
        dropped_count = col("dropped")[index]
        return struct(
            lit(delay).alias("delay_minutes"),
            zeroifnull(F.sum("messages")).alias("messages"),
            zeroifnull(F.sum(dropped_count)).alias("dropped_messages"),
            (zeroifnull(F.sum(dropped_count)) / F.sum("messages")).alias(
                "dropped_share"
            ),
            count(dropped_count).alias("windows_affected"),
        )

    windows = (
        batch_windows.join(_prior_max_event_times(batch_windows), "batch")
        .groupBy("window_start")
        .agg(
            F.sum("messages").alias("messages"),
            array(*map(count_dropped, delays_minutes)).alias("dropped"),
        )
    )
    loss_metrics = array(
        *[
            build_loss_metrics(*indexed_delay)
            for indexed_delay in enumerate(delays_minutes)
        ]
    )
    return windows.agg(loss_metrics.alias("outcomes")).select(inline("outcomes"))


def delivery_lags(messages: DataFrame) -> DataFrame:
    """Estimate hourly percentiles of the lag from event creation to log append, in seconds."""
    percentiles = (50, 90, 99)
    lag = (
        micros_between(col("event_created_at"), col("appended_at")) / MICROS_PER_SECOND
    )
    estimates = percentile_approx(
        lag, [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        timed_messages(messages)
        .groupBy(floor_time(col("appended_at"), HOUR_SECONDS).alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            *[
                estimates[index].alias(f"p{p}_lag")
                for index, p in enumerate(percentiles)
            ],
            F.max(lag).alias("max_lag"),
        )
    )
