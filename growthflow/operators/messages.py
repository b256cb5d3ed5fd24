"""Encode, decode and validate event messages in both streaming and batch DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    greatest,
    length,
    struct,
    to_json,
    when,
)

from growthflow.functions.strict_json import parse_strict
from growthflow.functions.times import parse_event_time
from growthflow.operators.columns import with_column_no_pushdown
from growthflow.operators.keys import first_per_key
from growthflow.schemas import EVENT_FIELDS

REJECT_REASONS = ("empty", "not_object", "missing_field", "bad_time")

_MESSAGE_TYPE = f"struct<{', '.join(f'{name}: string' for name in EVENT_FIELDS)}>"
_TIME_FIELD = "event_created_at"


def message_json() -> Column:
    """Serialize the five event fields, which must all be strings, as a JSON message."""
    return to_json(struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})


def decode(messages: DataFrame) -> DataFrame:
    """Parse each message's ``value`` into the five event fields, with a ``reason`` if any is null.

    Malformed messages never fail the job: unparseable fields become null and the rest are kept.
    """
    fields = col("fields")
    value = col("value")
    parsed = with_column_no_pushdown(
        messages, "fields", parse_strict(value.cast("string"), _MESSAGE_TYPE)
    )
    timestamped = with_column_no_pushdown(
        parsed, _TIME_FIELD, parse_event_time(fields[_TIME_FIELD])
    )
    reason = (
        when(value.isNull() | (length(value) == 0), "empty")
        .when(fields.isNull(), "not_object")
        .when(
            greatest(*[fields[name].isNull() for name in EVENT_FIELDS]), "missing_field"
        )
        .when(col(_TIME_FIELD).isNull(), "bad_time")
    )
    string_cols = [
        fields[name].alias(name) for name in EVENT_FIELDS if name != _TIME_FIELD
    ]
    return timestamped.select(
        *messages.columns, *string_cols, _TIME_FIELD, reason.alias("reason")
    )


def is_valid() -> Column:
    """Return whether a decoded message has all five fields."""
    return col("reason").isNull()


def valid_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and keep those that can be stored as events."""
    return decode(messages).filter(is_valid())


def timed_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and keep all those with a valid event time, for live window counts."""
    return decode(messages).filter(col(_TIME_FIELD).isNotNull())


def deduplicate_messages(decoded: DataFrame) -> DataFrame:
    """Return the fields and offset of the first valid message for each event ID."""
    valid = decoded.filter(is_valid()).select(*EVENT_FIELDS, "msg_offset")
    return first_per_key(valid, ["event_id"], "msg_offset")


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return invalid messages with their raw payload, reject reason and null field names."""
    null_fields = concat_ws(
        ",", *[when(col(name).isNull(), name) for name in EVENT_FIELDS]
    )
    return decoded.filter(~is_valid()).select(
        "msg_offset", "value", "reason", null_fields.alias("null_fields")
    )
