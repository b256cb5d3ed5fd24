"""Tests that results are unchanged when executor loss discards shuffle outputs and cached blocks."""

import pytest
from pyspark.sql import DataFrameWriter

from growthflow.llm import quality_classifier
from growthflow.llm.backoff import score_leave_one_out
from growthflow.llm.near_duplicates import find_near_duplicates
from tests.llm.corpus import make_docs, mutate_text, make_labels, prose
from tests.support.rows import collect_sorted_rows

NEAR_DUPLICATE_DOCS = [(n, mutate_text(prose(n % 10, 300), n, 1)) for n in range(90)]


@pytest.fixture
def lose_executors(spark):
    """Return a function that discards all shuffle outputs and cached blocks of the local session."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def simulate_executor_loss():
        host = spark_env.blockManager().blockManagerId().host()
        spark_env.mapOutputTracker().removeOutputsOnHost(host)
        for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    return simulate_executor_loss


def inject_failure(trigger_failure, func):
    def wrapper(*args, **kwargs):
        trigger_failure()
        return func(*args, **kwargs)

    return wrapper


def test_backoff_scores_are_unchanged_after_executor_loss(lose_executors):
    scores = score_leave_one_out(
        make_docs(NEAR_DUPLICATE_DOCS).repartition(3), block_bytes=20_000
    )
    expected = collect_sorted_rows(scores)
    lose_executors()
    assert collect_sorted_rows(scores) == expected


def test_near_duplicate_detection_recovers_from_executor_loss_before_each_write(
    monkeypatch, lose_executors
):
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        inject_failure(lose_executors, DataFrameWriter.parquet),
    )
    actual = collect_sorted_rows(
        find_near_duplicates(make_docs(NEAR_DUPLICATE_DOCS)), "doc_id", "component_id"
    )
    assert actual == [(n, n % 10) for n, _ in NEAR_DUPLICATE_DOCS]


def test_training_recovers_from_executor_loss_before_each_pass(
    monkeypatch, lose_executors
):
    def train():
        labels = make_labels((n, n % 2) for n, _ in NEAR_DUPLICATE_DOCS)
        return quality_classifier.train_quality_classifier(
            make_docs(NEAR_DUPLICATE_DOCS), labels, dimensions=8
        )

    baseline_model = train()
    monkeypatch.setattr(
        quality_classifier,
        "sum_over",
        inject_failure(lose_executors, quality_classifier.sum_over),
    )
    assert train().vectors == pytest.approx(baseline_model.vectors, abs=1e-5)
