"""Quarantine invalid input for inspection without affecting valid rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, least, lit, sequence

from growthflow.operators import history as history_rows
from growthflow.operators import messages
from growthflow.reporting import Reporter, log_report
from growthflow.schemas import HISTORY, TableSpec
from growthflow.scratch import cached
from growthflow.sinks.warehouse import Warehouse

_REPEAT_CHUNK_ROWS = 100_000

BAD_MESSAGES = TableSpec(
    "quarantined_messages",
    {
        "msg_offset": "bigint",
        "value": "binary",
        "reason": "string",
        "null_fields": "string",
    },
    key=("msg_offset",),
    optional=("value",),
)

BAD_HISTORY = TableSpec(
    "quarantined_history",
    {**HISTORY.columns, "reason": "string"},
    optional=HISTORY.optional,
)

BAD_FEED_ITEMS = TableSpec(
    "quarantined_feed_items",
    {"poll_id": "bigint", "element_no": "int", "reason": "string", "content": "string"},
    key=("poll_id", "element_no"),
    optional=("content",),
)

BAD_PAGE_FILES = TableSpec(
    "quarantined_page_files",
    {"file_name": "string", "body": "string"},
    key=("file_name",),
    optional=("body",),
)


def quarantine_messages(
    decoded: DataFrame, warehouse: Warehouse, report: Reporter = log_report
) -> None:
    """Quarantine each invalid decoded message once, and report counts by rejection reason."""
    table = warehouse.table(BAD_MESSAGES)
    with cached(messages.rejected_messages(decoded)) as rejected:
        reason_counts = _count_reasons(rejected, messages.REJECT_REASONS)
        rows_written = (
            table.insert_absent(rejected) if any(reason_counts.values()) else 0
        )
    report(BAD_MESSAGES.name, {**reason_counts, "written": rows_written})


def quarantine_history(
    history: DataFrame, warehouse: Warehouse, report: Reporter = log_report
) -> None:
    """Quarantine invalid history rows, including duplicates, and report counts by reason.

    The rows have no key, so any row identical to one stored by a previous run is skipped.
    """
    table = warehouse.table(BAD_HISTORY)
    with cached(history_rows.rejected_history(history)) as rejected:
        reason_counts = _count_reasons(rejected, history_rows.REJECT_REASONS)
        existing = table.read().distinct()
        row_counts = rejected.groupBy(*BAD_HISTORY.columns).count()
        join_cond = [
            row_counts[name].eqNullSafe(existing[name]) for name in HISTORY.columns
        ]
        rows_written = table.append(
            _repeat_rows(row_counts.join(existing, join_cond, "left_anti"))
        )
    report(BAD_HISTORY.name, {**reason_counts, "written": rows_written})


def _repeat_rows(row_counts: DataFrame) -> DataFrame:
    """Repeat each row ``count`` times, exploding in chunks to avoid building very large arrays."""
    count = col("count")
    chunk_start = col("first")
    chunks = row_counts.withColumn(
        "first", explode(sequence(lit(1), count, lit(_REPEAT_CHUNK_ROWS)))
    )
    chunk_end = least(chunk_start + _REPEAT_CHUNK_ROWS - 1, count)
    return chunks.withColumn("copy", explode(sequence(chunk_start, chunk_end)))


def _count_reasons(rejected: DataFrame, reasons: Sequence[str]) -> dict[str, int]:
    counts = [count_if(col("reason") == reason).alias(reason) for reason in reasons]
    return rejected.agg(*counts).first().asDict()
