"""Contributor segmentation, from occasional to core, by volume, frequency and recency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log,
    row_number,
    stddev_pop,
    struct,
)

from growthflow.operators.growth import aggregate_activity, last_period
from growthflow.operators.joins import join_lookup
from growthflow.reporting import Reporter, log_report
from growthflow.scratch import materialize

_FEATURE_COLUMNS = ("contributions", "active_months", "months_idle")
_MAX_ATTEMPTS = 10


def segment_contributors(
    events: DataFrame, num_segments: int = 4, report: Reporter = log_report
) -> DataFrame:
    """Assign each contributor a k-means ``segment``, numbered from 0 by ascending mean contributions.

    Many users have identical features, so the distinct feature vectors are clustered, weighted
    by user count. This solves the same problem on a much smaller input.
    """
    user_features = materialize(_build_user_features(events))
    weighted_points = materialize(
        user_features.groupBy(*_FEATURE_COLUMNS)
        .agg(count("*").alias("users"))
        .withColumn("point", _standardized_features(user_features))
    )
    clustered = _assign_clusters(weighted_points, num_segments)
    profiles = materialize(_profiles(clustered))
    for profile in profiles.orderBy("segment").collect():
        report(
            f"segment_{profile.segment}",
            {name: profile[name] for name in ("users", *_FEATURE_COLUMNS)},
        )
    segment_ids = profiles.select("cluster", "segment")
    segment_lookup = clustered.join(segment_ids, "cluster").select(
        *_FEATURE_COLUMNS, "segment"
    )
    user_segments = join_lookup(
        user_features, segment_lookup, _FEATURE_COLUMNS, spread_by=["user_id"]
    )
    return user_segments.select("user_id", *_FEATURE_COLUMNS, "segment")


def _build_user_features(events: DataFrame) -> DataFrame:
    activity = aggregate_activity(events, contributions=count("*"))
    return (
        activity.groupBy("user_id")
        .agg(
            F.sum("contributions").alias("contributions"),
            count("*").alias("active_months"),
            F.max("period").alias("last"),
        )
        .withColumn("months_idle", last_period(activity) - col("last"))
        .drop("last")
    )


def _standardized_features(users: DataFrame) -> Column:
    """Build a feature vector scaled to mean 0 and variance 1 across users, using log contributions."""
    features = [log("contributions"), col("active_months"), col("months_idle")]
    stats = users.agg(
        *[struct(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    scaled = [
        (feature - mean) / std if std else lit(0.0)
        for feature, (mean, std) in zip(features, stats)
    ]
    return array_to_vector(array(*scaled))


def _assign_clusters(points: DataFrame, num_clusters: int) -> DataFrame:
    """Add a ``cluster`` column, retrying with a new seed if k-means produces an empty cluster."""
    if points.count() <= num_clusters:
        return points.withColumn("cluster", struct(*_FEATURE_COLUMNS))
    estimator = KMeans(
        k=num_clusters,
        featuresCol="point",
        weightCol="users",
        predictionCol="cluster",
        maxIter=100,
    )
    for seed in range(_MAX_ATTEMPTS):
        model = estimator.setSeed(seed).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(points)
    raise RuntimeError(
        f"K-means found no {num_clusters} non-empty groups in {_MAX_ATTEMPTS} attempts."
    )


def _profiles(clustered: DataFrame) -> DataFrame:
    """Return the user count, feature means and ``segment`` number of each cluster."""
    means = [
        (F.sum(col(c) * col("users")) / F.sum("users")).alias(c)
        for c in _FEATURE_COLUMNS
    ]
    return (
        clustered.groupBy("cluster")
        .agg(F.sum("users").alias("users"), *means)
        .withColumn(
            "segment",
            row_number().over(Window.orderBy(*_FEATURE_COLUMNS, "cluster")) - 1,
        )
    )
