"""Run the pipeline end to end, from feed pages to dashboard exports."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from growthflow.jobs.backfill import insert_placeholders, prepare_placeholders
from growthflow.jobs.export import export_dashboard
from growthflow.jobs.views import SUMMARY_VIEW, define_views
from growthflow.reporting import Reporter, log_report
from growthflow.schemas import EVENTS, HISTORY, MESSAGES, POLLS, WINDOWS
from growthflow.scratch import materialize
from growthflow.sinks.warehouse import Warehouse
from growthflow.sources.folder import read_table, stream_table
from growthflow.streaming.processor import run_processor
from growthflow.streaming.publisher import published_messages, start_publisher
from growthflow.streaming.runtime import StreamContext, await_all


def refresh_all(
    data_dir: str, warehouse: Warehouse, export_dir: str, report: Reporter = log_report
) -> DataFrame:
    """Process pending polls, messages and history in ``data_dir``; return the monthly summary.

    Each stage skips input it has already processed, so the job is safe to schedule or rerun.
    """
    spark = warehouse.spark
    context = StreamContext.drain(warehouse, report)

    # Prepare the backfill while the streams run, but insert it last so streamed events take priority.
    with ThreadPoolExecutor(1) as pool:
        prepare = inheritable_thread_target(spark)(prepare_placeholders)
        history = read_table(spark, data_dir, HISTORY)
        placeholders_future = pool.submit(prepare, history, warehouse, report=report)
        await_all(start_publisher(stream_table(spark, data_dir, POLLS), context))
        pending_messages = stream_table(spark, data_dir, MESSAGES)
        run_processor(pending_messages.union(published_messages(warehouse)), context)
    insert_placeholders(placeholders_future.result(), warehouse, report)

    define_views(spark, warehouse.table(EVENTS).sql_relation())
    summary = materialize(spark.table(SUMMARY_VIEW))
    export_dashboard(export_dir, summary, warehouse.table(WINDOWS).read(), report)
    return summary
