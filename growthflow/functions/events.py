"""Event-level business rules for identifying bots, contributions and placeholder events."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, expr, left, lit, sha1

# Event types that count as contributions (exact match).
CONTRIBUTION_TYPES = (
    "PushEvent",
    "PullRequestEvent",
    "IssuesEvent",
    "IssueCommentEvent",
    "PullRequestReviewEvent",
)
# Contribution types that change code.
CODE_TYPES = ("PushEvent", "PullRequestEvent")
# Event types that show interest without contributing.
PASSIVE_TYPES = ("WatchEvent", "ForkEvent")
# Case-insensitive substring that identifies a bot login.
BOT_MARKER = "[bot]"

# Format of the placeholder events that represent backfilled history.
PLACEHOLDER_PREFIX = "bf_"
PLACEHOLDER_HASH_LABEL = "backfill"
PLACEHOLDER_HASH_DIGITS = 16
PLACEHOLDER_TYPE = "PushEvent"

# The rules are SQL strings so that the SQL views and the DataFrame code share one definition.
# Checking for the marker's first character short-circuits the regex for most logins.
_IS_BOT_SQL = f"(contains(actor_login, '{BOT_MARKER[0]}') AND actor_login RLIKE r'(?i){re.escape(BOT_MARKER)}')"
_IS_CONTRIBUTION_TYPE_SQL = (
    f"event_type IN ({', '.join(map(repr, CONTRIBUTION_TYPES))})"
)
IS_CONTRIBUTION_SQL = f"{_IS_CONTRIBUTION_TYPE_SQL} AND NOT {_IS_BOT_SQL}"


def is_bot() -> Column:
    """Return whether ``actor_login`` contains the bot marker."""
    return expr(_IS_BOT_SQL)


def is_contribution_type() -> Column:
    """Return whether ``event_type`` is a contribution type."""
    return expr(_IS_CONTRIBUTION_TYPE_SQL)


def is_contribution() -> Column:
    """Return whether an event has a contribution type and a login without the bot marker."""
    return expr(IS_CONTRIBUTION_SQL)


def is_placeholder() -> Column:
    """Return whether an event is a placeholder for backfilled history."""
    return col("event_id").startswith(PLACEHOLDER_PREFIX)


def placeholder_id(user: Column, month: Column) -> Column:
    """Build a deterministic event ID from a history row's raw values, stable across reloads."""
    digest = sha1(concat_ws("-", lit(PLACEHOLDER_HASH_LABEL), user, month))
    return concat(lit(PLACEHOLDER_PREFIX), left(digest, lit(PLACEHOLDER_HASH_DIGITS)))
