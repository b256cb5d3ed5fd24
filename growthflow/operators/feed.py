"""Parsing of logged responses from the events feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    least,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from growthflow.functions.strict_json import parse_strict
from growthflow.operators.columns import with_column_no_pushdown
from growthflow.operators.keys import first_per_key
from growthflow.operators.messages import message_json
from growthflow.schemas import EVENT_FIELDS, STATUS_OK

# Sentinel ``element_no`` used when an entire page is quarantined.
WHOLE_PAGE_POSITION = -1

_ELEMENT_TYPE = (
    "struct<id: string, type: string, actor: struct<login: string>,"
    " repo: struct<name: string>, created_at: string>"
)


def parse_pages(polls: DataFrame) -> DataFrame:
    """Parse each response body into a ``page`` array, or null if the poll returned no valid page."""
    body = when(col("status_code") == STATUS_OK, col("body"))
    # A single element of an unexpected type fails the fast path; fall back to per-element parsing.
    elements = coalesce(
        parse_strict(body, f"array<{_ELEMENT_TYPE}>"),
        transform(
            parse_strict(body, "array<string>"), lambda e: from_json(e, _ELEMENT_TYPE)
        ),
    )
    return with_column_no_pushdown(polls, "page", elements)


def _event_fields(element: Column) -> list[Column]:
    return [
        element["id"].alias("event_id"),
        element["type"].alias("event_type"),
        element["actor"]["login"].alias("actor_login"),
        element["repo"]["name"].alias("repo_name"),
        element["created_at"].alias("event_created_at"),
    ]


def is_usable(element: Column) -> Column:
    """Return whether all five event fields of a nested element are non-null."""
    return least(*[field.isNotNull() for field in _event_fields(element)])


def explode_pages(pages: DataFrame) -> DataFrame:
    """Return one row per element with its poll, zero-based position, string fields and ``usable`` flag."""
    element = col("element")
    poll_columns = ("poll_id", "polled_repo", "polled_at")
    return pages.select(
        *poll_columns, posexplode("page").alias("element_no", "element")
    ).select(
        *poll_columns,
        "element_no",
        *_event_fields(element),
        is_usable(element).alias("usable"),
    )


def deduplicate_feed_events(pages: DataFrame) -> DataFrame:
    """Keep the first usable element for each event id, ordered by poll id and then position."""
    usable_elements = (
        explode_pages(pages)
        .filter("usable")
        .select(*EVENT_FIELDS, "poll_id", "element_no")
    )
    return first_per_key(usable_elements, ["event_id"], struct("poll_id", "element_no"))


def is_malformed_page() -> Column:
    """Return whether a poll succeeded but its body could not be parsed as a page."""
    return (col("status_code") == STATUS_OK) & col("page").isNull()


def rejected_feed_items(pages: DataFrame) -> DataFrame:
    """Return malformed pages with their raw body and unusable elements with their available fields."""
    malformed_pages = pages.filter(is_malformed_page()).select(
        "poll_id",
        lit(WHOLE_PAGE_POSITION).alias("element_no"),
        lit("broken_page").alias("reason"),
        col("body").alias("content"),
    )
    unusable_elements = explode_pages(pages).filter(~col("usable"))
    return malformed_pages.union(
        unusable_elements.select(
            "poll_id", "element_no", lit("unusable_element"), message_json()
        )
    )
