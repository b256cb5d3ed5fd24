"""Names, schemas and constraints of the tables shared across jobs.

All timestamps are stored in UTC without a time zone (``timestamp_ntz``).
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and constraints.

    Attributes:
        name: Directory or database table name.
        columns: Mapping of column name to Spark data type.
        key: Primary key columns. Lookups prune files by the min/max range of the first one.
        optional: Nullable columns; writing a null to any other column fails.
        stamp: Audit column set to the write timestamp.
        revisable: Whether upserts are allowed, replacing an existing row with the same key.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    stamp: str | None = None
    revisable: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


EVENT_COLUMNS = {
    "event_id": "string",
    "event_type": "string",
    "actor_login": "string",
    "repo_name": "string",
    "event_created_at": "timestamp_ntz",
}
EVENT_FIELDS = tuple(EVENT_COLUMNS)

WINDOW_KEY = ("window_start", "window_end")
WINDOW_COUNTS = ("total_events", "unique_active_users")

# HTTP status codes for a poll that returned a page and one that found the feed unchanged.
STATUS_OK = 200
STATUS_NOT_MODIFIED = 304

POLLS = TableSpec(
    "api_polls",
    {
        "poll_id": "bigint",
        "polled_repo": "string",
        "polled_at": "timestamp_ntz",
        "status_code": "int",
        "etag": "string",
        "rate_limit_remaining": "int",
        "body": "string",
    },
    key=("poll_id",),
    optional=("status_code", "etag", "rate_limit_remaining", "body"),
)

MESSAGES = TableSpec(
    "event_messages",
    {"msg_offset": "bigint", "appended_at": "timestamp_ntz", "value": "binary"},
    key=("msg_offset",),
    optional=("value",),
)

EVENTS = TableSpec(
    "raw_events",
    {**EVENT_COLUMNS, "ingested_at": "timestamp_ntz"},
    key=("event_id",),
    stamp="ingested_at",
)

# Event table variant that records each row's source message offset for lineage.
TRACED_EVENTS = replace(
    EVENTS, name="traced_events", columns={**EVENTS.columns, "msg_offset": "bigint"}
)

WINDOWS = TableSpec(
    "stored_windows",
    {
        **dict.fromkeys(WINDOW_KEY, "timestamp_ntz"),
        **dict.fromkeys(WINDOW_COUNTS, "bigint"),
        "computed_at": "timestamp_ntz",
    },
    key=WINDOW_KEY,
    stamp="computed_at",
    revisable=True,
)

HISTORY = TableSpec(
    "history_rows",
    {"user_id": "string", "activity_month": "string"},
    optional=("user_id", "activity_month"),
)

RENAMES = TableSpec(
    "repo_renames",
    {"old_name": "string", "new_name": "string", "renamed_at": "timestamp_ntz"},
    optional=("old_name", "new_name", "renamed_at"),
)
