"""Helpers for building input rows and collecting results."""

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from growthflow.schemas import EVENTS, HISTORY, MESSAGES, POLLS, RENAMES, WINDOWS

INPUT_TABLES = (EVENTS, MESSAGES, POLLS, HISTORY, WINDOWS, RENAMES)
DEFAULT_REPO = "org/lib"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_id_counter = count(1_000_000)

parse_timestamp = datetime.fromisoformat


def parse_month(year_month: str) -> date:
    """Return the first day of a month such as ``"2024-01"``."""
    return date.fromisoformat(f"{year_month}-01")


def make_event(
    login: str,
    time: str | datetime,
    kind: str = "PushEvent",
    repo: str = DEFAULT_REPO,
    event_id: str | None = None,
    ingested: str | datetime | None = None,
) -> tuple:
    """Build an event row, by default with a unique ID and ingestion time equal to event time."""
    timestamps = (parse_timestamp(str(time)), parse_timestamp(str(ingested or time)))
    return (event_id or str(next(_id_counter)), kind, login, repo, *timestamps)


def make_message(
    event_id: object, time: object = "2025-01-01T12:00:00Z", **fields: object
) -> bytes:
    """Build a JSON message value; ``fields`` override or extend the push event defaults."""
    defaults = {
        "event_type": "PushEvent",
        "actor_login": "ann",
        "repo_name": DEFAULT_REPO,
    }
    return json.dumps(
        {"event_id": event_id, **defaults, "event_created_at": time, **fields}
    ).encode()


def element(
    event_id: object, login: str = "ann", repo: str = DEFAULT_REPO, **fields: object
) -> dict:
    """Build a feed page element whose payload reuses top-level field names to catch parser bugs."""
    return {
        "payload": {"id": "inner", "type": "inner", "actor": {"login": "inner"}},
        "id": event_id,
        "type": "PushEvent",
        "actor": {"login": login},
        "repo": {"name": repo},
        "created_at": "2025-09-02T12:00:00Z",
        **fields,
    }


def make_poll(
    poll_id: int,
    body: list | str | None,
    status: int | None = 200,
    repo: str = DEFAULT_REPO,
    time: str | datetime = "2025-09-02 12:00",
) -> tuple:
    """Build a poll log row; a list ``body`` is serialized as a JSON feed page."""
    body_text = json.dumps(body) if isinstance(body, list) else body
    return (
        poll_id,
        repo,
        parse_timestamp(str(time)),
        status,
        None,
        None if status is None else poll_id,
        body_text,
    )


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows and a flat Spark DDL schema string."""
    column_types = {
        name: _ARROW_TYPES[spark_type]
        for name, spark_type in map(str.split, schema.split(", "))
    }
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )


def make_df(schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows and a flat Spark DDL schema string."""
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows), schema)


def make_events_df(*rows: tuple) -> DataFrame:
    """Build an events DataFrame from rows created by :func:`make_event`."""
    return make_df(EVENTS.ddl, rows)


def make_monthly_events_df(**months: str) -> DataFrame:
    """An event table from each user's active months, such as ``ann="2024-01 2024-03"``."""
    return make_events_df(
        *[
            make_event(user, f"{month}-15")
            for user in months
            for month in months[user].split()
        ]
    )


def write_data_folder(path: Path, **tables: Iterable[Sequence]) -> str:
    """Write each input table as Parquet under ``path``; unspecified tables are written empty."""
    path.mkdir(exist_ok=True)
    for spec in INPUT_TABLES:
        table = make_arrow_table(spec.ddl, tables.get(spec.name, ()))
        pq.write_table(table, path / f"{spec.name}.parquet")
    return str(path)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, nulls last, for order-independent comparison."""

    def sort_key(value: object) -> tuple:
        return (value is None, round(value, 6) if isinstance(value, float) else value)

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sort_rows((df.select(*columns) if columns else df).collect())
