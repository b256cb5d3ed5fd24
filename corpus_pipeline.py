"""Five-stage pipeline that turns raw documents into token IDs for language model training.

Each stage consumes the previous stage's output, and all but the last only filter rows. Stages that
fit a model do so on their own input. The data directory provides ``labels`` and ``benchmark``.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from growthflow.llm.decontamination import drop_contaminated
from growthflow.llm.language import train_language_identifier
from growthflow.llm.near_duplicates import drop_near_duplicates
from growthflow.llm.quality_rules import calibrate
from growthflow.llm.queries import load_tokenizer, read_labels, read_table
from growthflow.scratch import materialize_with_metrics
from growthflow.session import build_session

_LOG = logging.getLogger("growthflow")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return calibrate(docs, read_labels(spark, data_dir, "quality")).keep(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents with no letters or no confident match to one of the corpus languages.

    Prediction uses only the text, so a document with a null ``lang`` can pass. If no document has
    a ``lang``, there are no training labels and all documents are kept.
    """
    model = train_language_identifier(docs)
    return model.keep(docs) if len(model.languages) else docs


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest ID.

    Identical rows are kept once. Rows with no ID or no words are not clustered and pass through.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents in which benchmark passages make up 5% or more. Empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``n_tokens`` for every row. A null text has no tokens."""
    return load_tokenizer(spark).tokenize(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs, metrics = materialize_with_metrics(
            stage(spark, docs, data_dir), kept=count("*")
        )
        _LOG.info("%s: %d documents", name, metrics["kept"])
    return docs


def main() -> None:
    """Run the pipeline with the input and output directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    _LOG.setLevel(logging.INFO)
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
