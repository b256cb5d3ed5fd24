"""Tests of streaming growth accounting, which must be independent of micro-batch boundaries."""

import pyarrow.parquet as pq
import pytest

from growthflow.jobs.compaction import compact_by_key, compact_events
from growthflow.operators.growth import growth_summary
from growthflow.plans.definitions import load_definition
from growthflow.schemas import EVENTS, MESSAGES
from growthflow.sinks.warehouse import Warehouse
from growthflow.sources.folder import table_path
from growthflow.streaming.arrivals import (
    CONTRIBUTOR_ARRIVALS,
    read_arrivals,
    start_arrivals,
)
from growthflow.streaming.notices import NOTICES, start_churn_notices
from growthflow.streaming.runtime import StreamContext, await_all
from growthflow.streaming.summary import (
    GROWTH_COUNTS,
    USER_MONTHS,
    read_summary,
    start_summary,
)
from tests.support.comparisons import assert_same_table, run_sql, arrow_to_rows
from tests.support.rows import (
    make_monthly_events_df,
    parse_timestamp,
    make_event,
    make_df,
    make_message,
    parse_month,
    collect_sorted_rows,
    write_data_folder,
)


def active(login, year_month):
    return make_message("any id", f"{year_month}-15T00:00:00Z", actor_login=login)


@pytest.fixture
def odd_batches(folders):
    """Split the edge-case ("odd") message log into three batches."""
    rows = arrow_to_rows(pq.read_table(table_path(folders["odd"], MESSAGES)))
    return [rows[:50], rows[50:500], rows[500:]]


@pytest.fixture
def odd_context(spark, folders):
    return StreamContext.drain(Warehouse.temporary(spark, folders["odd"], EVENTS))


def test_arrivals_are_classified_as_of_their_offset(log, context, warehouse):
    warehouse.table(EVENTS).append(make_monthly_events_df(ann="2024-01"))
    log.add(
        active("ann", "2024-01"), active("ann", "2024-03"), active("ann", "2024-02")
    )
    log.add(
        active("bob", "2024-03"), active("bob", "2024-02"), active("ann", "2024-04")
    )
    log.crash(start_arrivals, context, CONTRIBUTOR_ARRIVALS.name)
    log.run(start_arrivals, context)

    assert collect_sorted_rows(
        read_arrivals(warehouse), "msg_offset", "user_id", "status"
    ) == [
        (1, "ann", "resurrected"),
        (2, "ann", "retained"),
        (3, "bob", "new"),
        (4, "bob", "new"),
        (5, "ann", "retained"),
    ]


def test_arrivals_do_not_depend_on_batch_boundaries(
    log, folders, odd_batches, odd_context
):
    for batch in odd_batches:
        log.add_rows(batch)
    log.run(start_arrivals, odd_context)
    expected = run_sql(folders["odd"], load_definition("stream_contributor_arrivals"))
    assert_same_table(read_arrivals(odd_context.warehouse).toArrow(), expected)


@pytest.mark.parametrize("batch_size", [1, 3, 7])
def test_churn_notices_are_emitted_at_month_close_and_retracted_by_late_events(
    spark, log, tmp_path, batch_size
):
    stored_events = [make_event(user, "2024-02-15") for user in ("ann", "bob", "cy")]
    stored_events.append(make_event("dee", "2024-01-15", ingested="2024-03-20"))
    data_dir = write_data_folder(tmp_path / "data", raw_events=stored_events)
    context = StreamContext.drain(Warehouse.temporary(spark, data_dir, EVENTS))
    arrivals = [
        ("2024-04-01 00:09:59", active("ann", "2024-03")),
        ("2024-04-01 00:10:00", None),
        ("2024-04-01 00:05:00", active("bob", "2024-03")),
        ("2024-04-02 00:00:00", active("dee", "2024-02")),
        ("2024-04-02 00:00:00", active("dee", "2024-02")),
        ("2024-06-01 00:10:00", active("ann", "2024-04")),
    ]
    rows = [
        (offset, parse_timestamp(time), value)
        for offset, (time, value) in enumerate(arrivals)
    ]
    for batch_start in range(0, len(rows), batch_size):
        log.add_rows(rows[batch_start : batch_start + batch_size])
    log.crash(start_churn_notices, context, NOTICES.name)
    log.run(start_churn_notices, context)

    assert collect_sorted_rows(context.warehouse.table(NOTICES).read()) == [
        ("ann", parse_month("2024-05"), "churned", 5),
        ("bob", parse_month("2024-03"), "churned", 1),
        ("bob", parse_month("2024-03"), "withdrawn", 2),
        ("bob", parse_month("2024-04"), "churned", 5),
        ("cy", parse_month("2024-03"), "churned", 1),
        ("dee", parse_month("2024-02"), "withdrawn", 3),
        ("dee", parse_month("2024-03"), "churned", 3),
    ]


def test_late_events_update_summary_exactly_once(log, context, warehouse, reports):
    events_table = warehouse.table(EVENTS)
    events_table.append(make_monthly_events_df(ann="2024-02 2024-04", bob="2024-04"))
    await_all(start_summary(context))
    events_table.append(make_monthly_events_df(ann="2024-01 2024-03", cy="2024-07"))
    compact_events(warehouse)
    log.crash(
        lambda _, failing_context: start_summary(failing_context),
        context,
        GROWTH_COUNTS.name,
    )
    await_all(start_summary(context))

    assert reports[GROWTH_COUNTS.name][-1] == {"batch": 1, "written": 0}
    assert collect_sorted_rows(read_summary(warehouse)) == collect_sorted_rows(
        growth_summary(events_table.read())
    )


@pytest.mark.parametrize("compacted", [False, True])
def test_summary_recovers_from_crash_between_writes(context, warehouse, compacted):
    events_table = warehouse.table(EVENTS)
    events_table.append(make_monthly_events_df(ann="2024-01"))
    await_all(start_summary(context))
    events_table.append(make_monthly_events_df(ann="2024-02"))
    warehouse.table(USER_MONTHS).append(
        make_df(USER_MONTHS.ddl, [("ann", parse_month("2024-02"))])
    )
    if compacted:
        compact_by_key(warehouse, USER_MONTHS)
    await_all(start_summary(context))
    assert collect_sorted_rows(read_summary(warehouse)) == collect_sorted_rows(
        growth_summary(events_table.read())
    )
