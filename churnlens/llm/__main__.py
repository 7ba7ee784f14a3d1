"""Run a corpus query from the command line: ``python -m churnlens.llm --help`` lists the available queries."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from churnlens.llm import queries
from churnlens.session import build_session

QUERIES = (
    queries.toxicity_scores,
    queries.secret_spans,
    queries.language_model_scores,
    queries.quality_verdicts,
    queries.url_verdicts,
    queries.perplexity_verdicts,
    queries.token_digests,
    queries.near_duplicate_groups,
    queries.repeated_passage_cuts,
    queries.benchmark_leaks,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="churnlens.llm", description="Score, filter and deduplicate a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder of NAME.parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(spark or build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
