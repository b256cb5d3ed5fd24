"""Queries that run the operators on the tables in a data directory, with production settings."""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, floor, length, sha2, size

from growthflow.llm.backoff import score_leave_one_out
from growthflow.llm.bpe import Tokenizer
from growthflow.llm.decontamination import find_contamination
from growthflow.llm.language import train_language_identifier
from growthflow.llm.near_duplicates import find_near_duplicates
from growthflow.llm.quality_classifier import train_quality_classifier
from growthflow.llm.quality_rules import calibrate
from growthflow.llm.toxicity import train_on_documents

TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read ``doc_id`` and one column of the labels table, aliased as ``label``."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(column).alias("label")
    )


def load_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )


def get_reference_sql(name: str) -> str:
    """Return a query's reference SQL for DuckDB, which shares no logic with the operator."""
    return (files("growthflow.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out word trigram model."""
    return score_leave_one_out(read_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = load_tokenizer(spark)
    return docs.select("doc_id", tokenizer.round_trip().alias("both")).select(
        "doc_id",
        floor(length("both.packed_ids") / 4).alias("n_tokens"),
        sha2("both.packed_ids", 256).alias("ids_sha256"),
        sha2("both.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group based on word bigram similarity."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and verdict, using cutoffs calibrated per language."""
    docs = read_table(spark, data_dir, "documents")
    return calibrate(docs, read_labels(spark, data_dir, "quality")).judge(docs)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, with a count and digest of the matched items."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with the k-NN classifier, holding out 25% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(2, of=4)
    model = train_quality_classifier(
        docs, read_labels(spark, data_dir, "quality").filter(~is_holdout)
    )
    return _predict_held_out(docs, is_holdout, model.score(), threshold=0.7)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out 20% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(0, of=5)
    model = train_on_documents(
        docs, read_labels(spark, data_dir, "toxic").filter(~is_holdout)
    )
    return _predict_held_out(docs, is_holdout, model.score(), threshold=0.5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, holding out 20% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(0, of=5)
    model = train_language_identifier(docs.filter(~is_holdout))
    predictions = docs.select(
        "doc_id", is_holdout.alias("held_out"), model.predict().alias("found")
    )
    return predictions.select("doc_id", "held_out", "found.*")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _predict_held_out(
    docs: DataFrame, is_holdout: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", is_holdout.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
