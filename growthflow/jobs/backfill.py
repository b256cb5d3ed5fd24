"""Backfill history that predates the live feed, so the growth report covers earlier months."""

from pyspark.sql import DataFrame

from growthflow.jobs.quarantine import quarantine_history
from growthflow.operators.history import HISTORY_REPO, placeholder_events
from growthflow.operators.keys import Probe
from growthflow.reporting import Reporter, log_report
from growthflow.schemas import EVENTS
from growthflow.scratch import materialize
from growthflow.sinks.warehouse import Warehouse


def backfill(
    history: DataFrame,
    warehouse: Warehouse,
    repo_name: str = HISTORY_REPO,
    report: Reporter = log_report,
) -> None:
    """Insert a placeholder event for each valid history row and quarantine the invalid rows.

    Event IDs are deterministic, so a rerun inserts only the rows that an interrupted load missed.
    The history is parsed only once.
    """
    placeholders = prepare_placeholders(
        materialize(history), warehouse, repo_name, report
    )
    insert_placeholders(placeholders, warehouse, report)


def prepare_placeholders(
    history: DataFrame,
    warehouse: Warehouse,
    repo_name: str = HISTORY_REPO,
    report: Reporter = log_report,
) -> Probe:
    """Quarantine invalid history rows and materialize placeholder events for the valid ones.

    Reads ``history`` twice, so it should already be materialized. Does not need the event table.
    """
    quarantine_history(history, warehouse, report)
    return Probe.materializing(placeholder_events(history, repo_name), EVENTS.key)


def insert_placeholders(
    placeholders: Probe, warehouse: Warehouse, report: Reporter = log_report
) -> None:
    """Insert the prepared placeholders that are not already in the event table."""
    events = warehouse.table(EVENTS)
    rows_written = events.append(placeholders.misses(events.keys()))
    report(
        "backfill",
        {
            "prepared": placeholders.count,
            "written": rows_written,
            "total": events.count(),
        },
    )
