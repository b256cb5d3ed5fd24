"""Feed polling audits: poll outcomes and potentially missed events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    size,
    struct,
    when,
)

from growthflow.functions.times import (
    HOUR_SECONDS,
    MINUTE_SECONDS,
    floor_time,
    time_bucket_index,
)
from growthflow.operators.feed import (
    is_malformed_page,
    is_usable,
    explode_pages,
    parse_pages,
)
from growthflow.operators.keys import Probe
from growthflow.operators.messages import valid_messages
from growthflow.operators.series import with_exclusive_scan
from growthflow.schemas import STATUS_NOT_MODIFIED, STATUS_OK
from growthflow.scratch import materialize


def poll_outcomes(polls: DataFrame) -> DataFrame:
    """Return each poll's outcome, element counts and number of events not seen in earlier polls."""
    page = coalesce("page", array())
    outcome = (
        when(col("page").isNotNull(), "page")
        .when(col("status_code") == STATUS_NOT_MODIFIED, "not_modified")
        .otherwise("failed")
    )
    outcomes = materialize(
        parse_pages(polls).select(
            "poll_id",
            "polled_repo",
            "rate_limit_remaining",
            outcome.alias("outcome"),
            size(page).cast("bigint").alias("elements"),
            F.filter(page, is_usable)["id"].alias("usable_ids"),
        )
    )
    new_event_counts = (
        outcomes.select("poll_id", explode("usable_ids").alias("event_id"))
        .groupBy("event_id")
        .agg(F.min("poll_id").alias("poll_id"))
        .groupBy("poll_id")
        .count()
    )
    return outcomes.join(new_event_counts, "poll_id", "left").select(
        "poll_id",
        "polled_repo",
        "outcome",
        "elements",
        size("usable_ids").cast("bigint").alias("usable_elements"),
        coalesce("count", lit(0)).alias("new_events"),
        "rate_limit_remaining",
    )


def hourly_health(polls: DataFrame) -> DataFrame:
    """Return hourly poll counts by outcome and the minimum remaining rate limit."""
    status = col("status_code")
    return (
        parse_pages(polls)
        .groupBy(floor_time(col("polled_at"), HOUR_SECONDS).alias("hour_start"))
        .agg(
            count("*").alias("polls"),
            count("page").alias("pages"),
            count_if(status == STATUS_NOT_MODIFIED).alias("not_modified"),
            count_if(is_malformed_page()).alias("broken_pages"),
            count_if(~status.isin(STATUS_OK, STATUS_NOT_MODIFIED)).alias("errors"),
            count_if(status.isNull()).alias("timeouts"),
            F.min("rate_limit_remaining").alias("least_rate_limit_remaining"),
        )
    )


def page_gaps(polls: DataFrame) -> DataFrame:
    """Find pages that share no event id with the previous page fetched for the same repository."""
    event_ids = array_distinct(array_compact("page.id"))
    pages = materialize(
        parse_pages(polls)
        .filter(array_max("page.id").isNotNull())
        .select("poll_id", "polled_repo", "polled_at", event_ids.alias("ids"))
    )
    pages_with_previous = with_exclusive_scan(
        pages,
        value=struct("polled_at", "poll_id", "ids"),
        aggregate=F.max,
        combine=greatest,
        order=["polled_at", "poll_id"],
        block=time_bucket_index(col("polled_at"), 10 * MINUTE_SECONDS),
        by=["polled_repo"],
    )
    return pages_with_previous.filter(~arrays_overlap("ids", "earlier.ids")).select(
        "poll_id",
        "polled_repo",
        col("earlier.poll_id").alias("previous_poll_id"),
        col("earlier.polled_at").alias("gap_start"),
        col("polled_at").alias("gap_end"),
        size("ids").cast("bigint").alias("page_ids"),
    )


def redirects(polls: DataFrame) -> DataFrame:
    """Find polled repositories whose events report a different name, with one row per name pair."""
    return (
        explode_pages(parse_pages(polls))
        .filter(col("event_id").isNotNull() & (col("repo_name") != col("polled_repo")))
        .groupBy("polled_repo", col("repo_name").alias("reported_name"))
        .agg(
            count_distinct("event_id").alias("events"),
            F.min("polled_at").alias("first_seen"),
            F.max("polled_at").alias("last_seen"),
        )
    )


def unpublished_events(
    polls: DataFrame, messages: DataFrame, events: DataFrame
) -> DataFrame:
    """Find feed events that are missing from both the valid messages and the event table.

    An event is ``lost`` if the message log has advanced since it was first seen, else ``pending``.
    """
    feed_events = (
        explode_pages(parse_pages(polls))
        .filter("usable")
        .groupBy("event_id")
        .agg(
            F.min("polled_at").alias("first_seen"),
            count_distinct("poll_id").alias("pages"),
        )
    )
    delivered_ids = valid_messages(messages).select("event_id").distinct()
    last_appended_at = messages.agg(F.max("appended_at")).scalar()
    return (
        Probe.materializing(feed_events, ["event_id"])
        .misses(events)
        .join(delivered_ids, "event_id", "left_anti")
        .withColumn(
            "state",
            when(col("first_seen") < last_appended_at, "lost").otherwise("pending"),
        )
    )
