"""Train, apply and evaluate logistic regression models.

Each example is a row with a numeric ``features`` array and a boolean ``label``.
"""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if

from growthflow.reporting import Metrics
from growthflow.scratch import cached

Model = GeneralizedLinearRegressionModel


def feature_array(features: list[Column]) -> Column:
    """Assemble numeric or boolean columns into a ``features`` array of doubles."""
    return array(*[feature.cast("double") for feature in features]).alias("features")


def fit(
    examples_df: DataFrame, num_features: int, regularization: float = 0.01
) -> Model:
    """Fit a logistic regression with Newton's method, which needs only a few passes over the data.

    Identical examples are deduplicated and weighted by their count. Four pseudo-observations are
    added (each label with all-zero and all-one features) to keep the fit well defined when the
    input is empty or contains only one class.
    """
    pseudo_examples_df = examples_df.sparkSession.range(4, numPartitions=1).select(
        feature_array([col("id") % 2] * num_features), (col("id") < 2).alias("label")
    )
    weighted_df = (
        examples_df.select(*pseudo_examples_df.columns)
        .union(pseudo_examples_df)
        .groupBy(*pseudo_examples_df.columns)
        .count()
    )
    vectors_df = weighted_df.select(
        array_to_vector("features").alias("vector"),
        col("label").cast("double"),
        "count",
    )
    estimator = GeneralizedLinearRegression(
        family="binomial",
        featuresCol="vector",
        weightCol="count",
        predictionCol="probability",
        regParam=regularization,
        tol=1e-3,
    )
    with cached(vectors_df):
        return estimator.fit(vectors_df)


def predict(model: Model, examples_df: DataFrame) -> DataFrame:
    """Score examples, replacing ``features`` with the positive-class ``probability``."""
    scored_df = model.transform(
        examples_df.withColumn("vector", array_to_vector("features"))
    )
    return scored_df.drop("features", "vector")


def evaluate_auc(scored_df: DataFrame) -> Metrics:
    """Compute the ROC AUC of the model's ``probability`` and of the simpler ``baseline`` ranking.

    Both are ``None`` unless both classes are present.
    """
    num_examples, num_positives = scored_df.agg(count("*"), count_if("label")).first()

    def compute_auc(score_col: str) -> float | None:
        if not 0 < num_positives < num_examples:
            return None
        predictions_df = scored_df.select(
            *[col(name).cast("double") for name in (score_col, "label")]
        )
        return BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(
            predictions_df
        )

    return {
        "examples": num_examples,
        "positives": num_positives,
        "auc": compute_auc("probability"),
        "baseline_auc": compute_auc("baseline"),
    }
