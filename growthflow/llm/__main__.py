"""Run one operator on a data directory: ``python -m growthflow.llm QUERY DATA OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from growthflow.llm import queries
from growthflow.session import build_session

_QUERIES = (
    queries.quality_verdicts,
    queries.quality_scores,
    queries.document_languages,
    queries.toxicity_scores,
    queries.backoff_scores,
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.token_digests,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query specified on the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="python -m growthflow.llm")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "data", help="folder with documents, labels and benchmark as Parquet"
        )
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(spark or build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
