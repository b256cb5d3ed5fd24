"""Tests of the execution plan properties that determine performance at scale."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import (
    col,
    format_string,
    least,
    lit,
    spark_partition_id,
    when,
)

from growthflow.jobs.archive import ARCHIVE, archive_events
from growthflow.jobs.refresh import refresh_all
from growthflow.operators import joins, keys, messages
from growthflow.plans import catalog
from growthflow.schemas import EVENTS, MESSAGES
from growthflow.sinks.warehouse import Warehouse
from growthflow.sources.folder import read_table, table_path
from growthflow.streaming.arrivals import CONTRIBUTOR_ARRIVALS, start_arrivals
from growthflow.streaming.runtime import await_all
from growthflow.streaming.summary import USER_MONTHS, start_summary
from tests.support.rows import make_event, make_df, make_message, write_data_folder

COPIES = 200_000

SINGLE_PASS_QUERIES = (
    "user_activity",
    "growth_classification",
    "monthly_growth_summary",
    "growth_status_rows",
    "rolling_growth_summary",
    "growth_restatements",
    "growth_rule_sensitivity",
    "repo_growth_summary",
    "status_transitions",
    "cohort_retention",
    "resurrection_gaps",
    "contributor_lifecycle",
    "top_churned_contributors",
    "contributor_concentration",
    "rebuild_window_activity",
    "activity_bursts",
    "activity_filter_audit",
    "timeline_coverage",
    "approx_rolling_active_users",
    "approx_heavy_actors",
)


@pytest.fixture(scope="module")
def hot_folder(spark, tmp_path_factory):
    """Create a data folder of skewed events with one login, one repository and two timestamps."""
    data_dir = str(tmp_path_factory.mktemp("hot"))
    event_time = (
        when(col("id") % 2 == 0, "2024-01-01")
        .otherwise("2024-03-01")
        .cast("timestamp_ntz")
    )
    columns = [
        col("id").cast("string"),
        *map(lit, ("PushEvent", "ann", "org/lib")),
        event_time,
        event_time,
    ]
    events_df = (
        spark.range(COPIES, numPartitions=4).select(*columns).toDF(*EVENTS.columns)
    )
    events_df.write.parquet(table_path(data_dir, EVENTS))
    return data_dir


@pytest.fixture
def executed_plan(capsys):
    """Provide a function that executes a DataFrame and returns its formatted physical plan."""

    def collect_and_explain(df):
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return collect_and_explain


@pytest.fixture
def actions(spark, monkeypatch):
    """Record the optimized plans of subsequent actions and writes, keyed by method name."""
    plans = {"count": [], "collect": [], "isEmpty": [], "parquet": []}

    def spy_on(target_class, name):
        original_method = getattr(target_class, name)

        def record_plan(self, *args, **kwargs):
            df = self._df if target_class is DataFrameWriter else self
            result_df = df.groupBy().count() if name == "count" else df
            plans[name].append(
                result_df._jdf.queryExecution().optimizedPlan().toString()
            )
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(target_class, name, record_plan)

    for name in plans:
        spy_on(DataFrameWriter if name == "parquet" else type(spark.range(0)), name)
    return plans


def get_shuffle_row_counts(plan):
    return [
        float(row_count)
        for row_count in re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan)
    ]


def count_scans(plan):
    """Count executed scans by their ColumnarToRow nodes, which scans in discarded plans lack."""
    return len(set(re.findall(r"^\((\d+)\) ColumnarToRow", plan, re.MULTILINE)))


@pytest.mark.parametrize("name", SINGLE_PASS_QUERIES)
def test_query_scans_events_once_and_preaggregates_hot_key_before_shuffle(
    spark, hot_folder, executed_plan, name
):
    plan = executed_plan(catalog()[name](spark, hot_folder))
    assert count_scans(plan) == 1
    assert max(get_shuffle_row_counts(plan)) < 100
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_refresh_avoids_copying_history_and_pushes_down_event_counts(
    spark, tmp_path, reports, actions
):
    data_dir = write_data_folder(
        tmp_path / "data",
        raw_events=[make_event("ann", "2025-08-01")],
        history_rows=[("bob", "2025-07-01"), (None, None)] * 2,
    )
    warehouse = Warehouse.temporary(spark, data_dir, EVENTS)
    refresh_all(data_dir, warehouse, str(tmp_path / "exports"), reports)

    assert reports["backfill"] == [{"prepared": 1, "written": 1, "total": 2}]
    assert reports.written("quarantined_history") == [2]
    assert not any(plan.startswith("Relation [user_id") for plan in actions["parquet"])
    assert ["RelationV2[count(*)" in plan for plan in actions["count"]] == [True, True]


def test_archive_validation_does_not_recompute_joins(
    spark, hot_folder, reports, actions
):
    archive_events(
        Warehouse.temporary(spark, hot_folder, EVENTS), "2024-02-01", reports
    )

    assert reports[ARCHIVE.name] == [
        {"moved": COPIES // 2 - 1, "kept": COPIES // 2 + 1}
    ]
    assert sum("Join" in plan for plan in actions["parquet"]) == 2
    validation_plans = [*actions["collect"], *actions["isEmpty"]]
    assert validation_plans and not any("Join" in plan for plan in validation_plans)
    assert ["RelationV2[count(*)" in plan for plan in actions["count"]] == [True]


def test_messages_are_deduplicated_per_partition_before_shuffle(spark, executed_plan):
    offsets_df = spark.range(COPIES, numPartitions=4).toDF("msg_offset")
    decoded_df = messages.decode(offsets_df.withColumn("value", lit(make_message("1"))))
    assert get_shuffle_row_counts(
        executed_plan(messages.deduplicate_messages(decoded_df))
    ) == [4]


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(COPIES).withColumn("key", least("id", lit(5)))
    joined_df = joins.join_lookup(
        skewed_df, session.range(9).toDF("key"), ["key"], spread_by=["id"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == COPIES
    assert max(partition_sizes) < COPIES / 5


def test_growth_summary_prunes_columns_and_pushes_down_filter(
    spark, hot_folder, executed_plan
):
    plan = executed_plan(catalog()["monthly_growth_summary"](spark, hot_folder))
    assert re.search(r"PushedFilters: .*In\(event_type", plan)
    assert (
        "struct<event_type:string,actor_login:string,event_created_at:timestamp_ntz>"
        in plan
    )


def test_filters_do_not_reparse_message_json(spark, folders, executed_plan):
    plan = executed_plan(
        messages.valid_messages(read_table(spark, folders["odd"], MESSAGES))
    )
    assert sum("from_json" in line for line in plan.splitlines()) == 1


def test_small_batch_lookup_does_not_shuffle_table(spark, hot_folder, executed_plan):
    probe = keys.Probe.of(make_df("event_id string", [("17",), ("18",)]), EVENTS.key)
    plan = executed_plan(probe.misses(read_table(spark, hot_folder, EVENTS)))
    assert get_shuffle_row_counts(plan) == []
    assert "In(event_id, [17,18])" in plan
    assert "ReadSchema: struct<event_id:string>" in plan


def test_large_batch_lookup_pushes_down_key_range(spark, hot_folder, executed_plan):
    batch_df = spark.range(10_000, 20_000).select(
        col("id").cast("string").alias("event_id")
    )
    probe = keys.Probe.of(batch_df, EVENTS.key)
    plan = executed_plan(probe.misses(read_table(spark, hot_folder, EVENTS)))
    assert "GreaterThanOrEqual(event_id,10000)" in plan


def test_sparse_user_lookup_reads_only_matching_parquet_pages(
    spark, log, context, warehouse
):
    login = format_string("user%06d", "id")
    event_time = lit("2024-01-01").cast("timestamp_ntz")
    columns = [
        col("id"),
        lit("PushEvent"),
        login,
        lit("org/lib"),
        event_time,
        event_time,
    ]
    warehouse.table(EVENTS).append(
        spark.range(600_000).select(*columns).toDF(*EVENTS.columns)
    )
    log.run(start_arrivals, context)
    await_all(start_summary(context))

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    users_df = (
        session.range(600_000).filter("id % 299990 < 6").select(login.alias("user_id"))
    )
    for spec in (CONTRIBUTOR_ARRIVALS, USER_MONTHS):
        table = replace(warehouse, spark=session).parquet_table(spec)
        matched_df = table.lookup(keys.Probe.of(users_df, ["user_id"]))
        assert len(matched_df.collect()) == 18
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert 18 <= scan.metrics().apply("numOutputRows").value() <= 100_000
