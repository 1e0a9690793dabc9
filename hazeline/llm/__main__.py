"""Run a corpus operator over the tables of a data folder, and save or show its result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hazeline.llm import queries
from hazeline.session import build_session

COMMANDS = (
    queries.warc_round_trip,
    queries.quality_classifier,
    queries.line_dedup,
    queries.suffix_array_dedup,
    queries.simhash_near_dedup,
    queries.embedding_near_dedup,
    queries.exact_top_k,
    queries.source_mixing,
    queries.bpe_round_trip,
    queries.hash_tree_sharding,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the command-line arguments) and run the selected command."""
    parser = argparse.ArgumentParser(prog="python -m hazeline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in COMMANDS:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the whole result; without it, some rows are shown",
        )
    args = parser.parse_args(argv)
    result_df = args.query(
        SparkSession.getActiveSession() or build_session(), args.data
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=48)


if __name__ == "__main__":
    main()
