"""Streaming job that emits each contributor's first contribution of a month as it arrives."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, struct
from pyspark.sql.streaming import StreamingQuery

from growthflow.functions.periods import MONTH
from growthflow.operators.growth import active_status, aggregate_activity
from growthflow.operators.keys import Probe
from growthflow.operators.messages import valid_messages
from growthflow.operators.series import period_window
from growthflow.schemas import EVENTS, TableSpec
from growthflow.scratch import cached
from growthflow.sinks.warehouse import Warehouse
from growthflow.streaming.runtime import StreamContext

# All user-months seen by the job. Rows with an offset and a status are emitted arrivals;
# the rest were seeded from the event table on the first run.
CONTRIBUTOR_ARRIVALS = TableSpec(
    "contributor_arrivals",
    {
        "user_id": "string",
        "activity_month": "date",
        "msg_offset": "bigint",
        "status": "string",
    },
    key=("user_id", "activity_month"),
    optional=("msg_offset", "status"),
)


def start_arrivals(messages: DataFrame, context: StreamContext) -> StreamingQuery:
    """Start a query that emits user-months not seen in the event table or an earlier message.

    The status reflects the activity known as of the message's offset and is never updated.
    """
    arrivals_table = context.warehouse.parquet_table(CONTRIBUTOR_ARRIVALS)
    if arrivals_table.is_blank():
        seed_df = aggregate_activity(context.warehouse.table(EVENTS).read())
        null_cols = [lit(None).alias(name) for name in CONTRIBUTOR_ARRIVALS.optional]
        arrivals_table.append(
            seed_df.select("user_id", MONTH.label(), *null_cols).orderBy("user_id")
        )

    def process_batch(batch_df: DataFrame) -> int:
        with cached(
            aggregate_activity(valid_messages(batch_df), msg_offset=F.min("msg_offset"))
        ) as activity_df:
            existing_df = arrivals_table.lookup(Probe.of(activity_df, ["user_id"]))
            return arrivals_table.append(_classify_arrivals(activity_df, existing_df))

    return context.start(CONTRIBUTOR_ARRIVALS.name, messages, process_batch)


def read_arrivals(warehouse: Warehouse) -> DataFrame:
    """Read the arrivals emitted by :func:`start_arrivals`."""
    return (
        warehouse.table(CONTRIBUTOR_ARRIVALS)
        .read()
        .filter(col("msg_offset").isNotNull())
    )


def _classify_arrivals(activity_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Classify each new user-month in a batch using the activity seen at earlier offsets."""
    month = col("period")
    first_offset = col("since")
    existing_months_df = existing_df.select(
        "user_id", MONTH.of("activity_month").alias("period")
    )
    # Wrap the offset in a struct so that nulls from earlier batches compare lower than any offset.
    user_months_df = (
        activity_df.unionByName(existing_months_df, allowMissingColumns=True)
        .repartition("user_id")
        .groupBy("user_id", month)
        .agg(F.min(struct("msg_offset")).alias("since"))
    )
    user_window = period_window("user_id")
    previously_active = (
        F.min(first_offset).over(user_window.rowsBetween(Window.unboundedPreceding, -1))
        < first_offset
    )
    active_prev_month = (lag(month).over(user_window) == month - 1) & (
        lag(first_offset).over(user_window) < first_offset
    )
    return user_months_df.select(
        "user_id",
        MONTH.label(),
        "since.msg_offset",
        active_status(previously_active, active_prev_month).alias("status"),
    ).filter(col("msg_offset").isNotNull())
