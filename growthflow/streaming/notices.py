"""Streaming job that emits churn notices when a month closes and withdraws them on late events.

A user is churned in a closed month if they have known activity in the previous month but not in
that one. A churn interval thus depends on three offsets: where the month closed, and where activity
in each of the two months was first seen. These are stored and immutable, so replays are idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    greatest,
    lead,
    lit,
    stack,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from growthflow.functions.periods import MONTH
from growthflow.functions.times import add_seconds
from growthflow.operators.growth import aggregate_activity
from growthflow.operators.keys import Probe
from growthflow.operators.messages import valid_messages
from growthflow.operators.series import period_window
from growthflow.schemas import EVENTS, TableSpec
from growthflow.scratch import cached
from growthflow.streaming.runtime import StreamContext

NOTICES = TableSpec(
    "churn_notices",
    {
        "user_id": "string",
        "activity_month": "date",
        "notice": "string",
        "msg_offset": "bigint",
    },
    key=("user_id", "activity_month", "notice"),
)

# Active user-months. ``since`` is the offset at which the activity was first seen.
NOTICED_MONTHS = TableSpec(
    "noticed_months",
    {"user_id": "string", "period": "int", "since": "bigint"},
    key=("user_id", "period"),
)

# Watermark history, at most one row per month. All earlier months are closed as of offset ``since``.
NOTICE_CLOCK = TableSpec(
    "notice_clock", {"period": "int", "since": "bigint"}, key=("period",)
)

# Sentinel offset for state seeded from the event table before the first message.
_MIN_OFFSET = -(2**63)


def start_churn_notices(messages: DataFrame, context: StreamContext) -> StreamingQuery:
    """Write a notice whenever a message starts or ends a churn interval.

    A month closes ``lateness_seconds`` after its end, based on the append times of all messages,
    valid or not. Churn that predates the first message emits no notice but can still be withdrawn.
    """
    notices_table = context.warehouse.table(NOTICES)
    activity_table, watermark_table = map(
        context.warehouse.parquet_table, (NOTICED_MONTHS, NOTICE_CLOCK)
    )

    def compute_watermarks(df: DataFrame, time_col: str, offset: Column) -> DataFrame:
        month = MONTH.of(add_seconds(col(time_col), -context.lateness_seconds)).alias(
            "period"
        )
        return df.groupBy(month).agg(F.min(offset).alias("since"))

    if activity_table.is_blank():
        events_df = context.warehouse.table(EVENTS).read()
        seed_offset = lit(_MIN_OFFSET)
        watermark_table.insert_absent(
            compute_watermarks(events_df, "ingested_at", seed_offset)
        )
        activity_table.append(
            aggregate_activity(events_df)
            .withColumn("since", seed_offset)
            .orderBy(*NOTICED_MONTHS.key)
        )

    def process_batch(batch_df: DataFrame) -> int:
        with (
            cached(
                compute_watermarks(batch_df, "appended_at", col("msg_offset"))
            ) as batch_watermarks_df,
            cached(
                aggregate_activity(valid_messages(batch_df), since=F.min("msg_offset"))
            ) as activity_df,
        ):
            watermark_table.insert_absent(batch_watermarks_df)
            activity_table.insert_absent(activity_df)
            user_months_df = activity_table.lookup(Probe.of(activity_df, ["user_id"]))
            intervals_df = _churn_intervals(user_months_df, watermark_table.read())
            if closed_months := _months_closed_by(
                batch_watermarks_df, watermark_table.read()
            ):
                period = col("period")
                closed_activity_df = activity_table.read().filter(
                    period.between(closed_months[0] - 1, closed_months[-1])
                )
                month_end_df = _churn_intervals(
                    closed_activity_df, watermark_table.read()
                ).filter(period <= closed_months[-1])
                intervals_df = intervals_df.union(month_end_df).distinct()
            return notices_table.insert_absent(_build_notices(intervals_df))

    return context.start(NOTICES.name, messages, process_batch)


def _months_closed_by(
    batch_watermarks_df: DataFrame, watermarks_df: DataFrame
) -> range:
    """Return the months a batch may have closed. ``watermarks_df`` must already include the batch."""
    stored_rows = set(watermarks_df.collect())
    batch_rows = set(batch_watermarks_df.collect())
    prev_watermark = max(
        (period for period, _ in stored_rows - batch_rows), default=-(2**31) + 1
    )
    return range(
        prev_watermark,
        max((period for period, _ in stored_rows), default=prev_watermark),
    )


def _churn_intervals(user_months_df: DataFrame, watermarks_df: DataFrame) -> DataFrame:
    """Return churn ``began`` and ``ended`` offsets for each closed month following an active one."""
    period = col("period")
    user_window = period_window("user_id")
    next_month_df = user_months_df.select(
        "user_id",
        (period + 1).alias("period"),
        "since",
        when(
            lead(period).over(user_window) == period + 1,
            lead("since").over(user_window),
        ).alias("ended"),
    )
    with_watermarks_df = next_month_df.withColumn(
        "clock", watermarks_df.agg(collect_list(struct("*"))).scalar()
    )
    close_offset = array_min(
        F.filter("clock", lambda watermark: watermark["period"] > period)["since"]
    )
    start_offset = greatest("since", close_offset).alias("began")
    return with_watermarks_df.filter(close_offset.isNotNull()).select(
        "user_id", "period", start_offset, "ended"
    )


def _build_notices(intervals_df: DataFrame) -> DataFrame:
    start_offset = col("began")
    end_offset = col("ended")
    transitions = stack(
        lit(2), lit("churned"), start_offset, lit("withdrawn"), end_offset
    )
    churned_df = intervals_df.filter(end_offset.isNull() | (start_offset < end_offset))
    notices_df = churned_df.select(
        "user_id", MONTH.label(), transitions.alias("notice", "msg_offset")
    )
    return notices_df.filter(col("msg_offset") > _MIN_OFFSET)
