"""Define the three growth views for SQL users and tools.

The views are defined in SQL because a view created from a DataFrame keeps the file listing from
its creation time. A SQL view is resolved on every query, so it also includes events that other
applications have written since.
"""

from pyspark.sql import DataFrame, SparkSession

from growthflow.functions.events import IS_CONTRIBUTION_SQL
from growthflow.reporting import logger
from growthflow.schemas import EVENTS
from growthflow.sinks.warehouse import Warehouse

ACTIVITY_VIEW = "user_activity"
CLASSIFICATION_VIEW = "growth_classification"
SUMMARY_VIEW = "monthly_growth_summary"

_ACTIVITY_SQL = """
SELECT DISTINCT actor_login AS user_id, trunc(to_date(event_created_at), 'month') AS activity_month
FROM {events}
WHERE {is_contribution}
"""

# Collect each user's months into one row and explode the user-month grid from it, so the grid is
# never joined, sorted or shuffled. The span CTE references all columns so that it can reuse the
# scan and first shuffle of the rest of the query.
_CLASSIFICATION_SQL = f"""
WITH activity AS (SELECT * FROM {ACTIVITY_VIEW}),
span AS (
    SELECT min_by(struct(*), activity_month).activity_month AS first_month,
           int(months_between(max(activity_month), min(activity_month))) AS later_months
    FROM activity
),
contributors AS (
    SELECT user_id, collect_list(activity_month) AS months, min(activity_month) AS joined
    FROM activity
    GROUP BY user_id
),
grid AS (
    SELECT *, explode(
        (SELECT transform(sequence(0, later_months), n -> add_months(first_month, n)) FROM span)
    ) AS activity_month
    FROM contributors
),
flags AS (
    SELECT user_id, activity_month, joined,
           array_contains(months, activity_month) AS active,
           array_contains(months, add_months(activity_month, -1)) AS was_active
    FROM grid
)
SELECT user_id, activity_month, int(active) AS is_active,
       CASE WHEN was_active THEN if(active, 'retained', 'churned')
            WHEN active THEN if(activity_month = joined, 'new', 'resurrected')
       END AS status
FROM flags
"""

# Churn is the previous month's active users minus retained users, so it needs no per-user rows.
_SUMMARY_SQL = f"""
WITH returns AS (
    SELECT activity_month,
           add_months(lag(activity_month) OVER (PARTITION BY user_id ORDER BY activity_month), 1)
               AS expected_month
    FROM {ACTIVITY_VIEW}
),
active_months AS (
    SELECT activity_month,
           count_if(expected_month IS NULL) AS new_users,
           count_if(expected_month = activity_month) AS retained_users,
           count_if(expected_month < activity_month) AS resurrected_users,
           count(*) AS active_users,
           add_months(activity_month, 1) AS month_after
    FROM returns
    GROUP BY activity_month
),
linked_months AS (
    SELECT *,
           if(lag(month_after) OVER calendar = activity_month, lag(active_users) OVER calendar, 0)
               AS active_before,
           lead(activity_month) OVER calendar > month_after AS silence_follows
    FROM active_months
    WINDOW calendar AS (ORDER BY activity_month)
),
months AS (
    SELECT inline(array_compact(array(
        (activity_month, new_users, retained_users, resurrected_users,
         active_before - retained_users AS churned_users, active_users),
        if(silence_follows,
           (month_after AS activity_month, 0L AS new_users, 0L AS retained_users,
            0L AS resurrected_users, active_users AS churned_users, 0L AS active_users),
           NULL)
    )))
    FROM linked_months
)
SELECT *, try_divide(new_users + resurrected_users, churned_users) AS quick_ratio
FROM months
ORDER BY activity_month
"""

_DEPENDENT_VIEWS = {
    CLASSIFICATION_VIEW: _CLASSIFICATION_SQL,
    SUMMARY_VIEW: _SUMMARY_SQL,
}

_TRANSIENT_CATALOG_MESSAGE = (
    "The catalog is held in memory, so the views will not outlast this process."
    " Set spark.sql.catalogImplementation=hive to keep them in a metastore."
)


def install_views(warehouse: Warehouse, allow_transient: bool = False) -> None:
    """Create the event table if it does not exist and register its views in the catalog.

    Other sessions can then query current metrics by view name. Reinstalling preserves all rows.

    Raises:
        ValueError: If Spark uses its default in-memory catalog, which is lost when the process
            exits. With ``allow_transient``, a warning is logged instead.
    """
    if warehouse.spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        if not allow_transient:
            raise ValueError(_TRANSIENT_CATALOG_MESSAGE)
        logger.warning(_TRANSIENT_CATALOG_MESSAGE)
    define_views(
        warehouse.spark, warehouse.parquet_table(EVENTS).sql_relation(), permanent=True
    )


def define_views(
    spark: SparkSession, events_relation: str, permanent: bool = False
) -> None:
    """Create or replace all three views over ``events_relation``, a table name or SQL relation.

    Permanent views are registered in the current database and are visible to other applications.
    Temporary views are scoped to the session.
    """
    for name, query in {
        ACTIVITY_VIEW: _build_activity_sql(events_relation),
        **_DEPENDENT_VIEWS,
    }.items():
        _create_or_replace_view(spark, name, query, permanent)


def define_view(spark: SparkSession, events_relation: str, name: str) -> DataFrame:
    """Create or replace a temporary view, along with its upstream view, and return it."""
    _create_or_replace_view(spark, ACTIVITY_VIEW, _build_activity_sql(events_relation))
    if name != ACTIVITY_VIEW:
        _create_or_replace_view(spark, name, _DEPENDENT_VIEWS[name])
    return spark.table(name)


def _build_activity_sql(events_relation: str) -> str:
    return _ACTIVITY_SQL.format(
        events=events_relation, is_contribution=IS_CONTRIBUTION_SQL
    )


def _create_or_replace_view(
    spark: SparkSession, name: str, query: str, permanent: bool = False
) -> None:
    if permanent:
        # A temporary view with the same name would shadow the permanent one.
        spark.catalog.dropTempView(name)
    view_type = "VIEW" if permanent else "TEMPORARY VIEW"
    spark.sql(f"CREATE OR REPLACE {view_type} {name} AS {query}")
