"""Apply one corpus operator to the tables in a folder, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from newsloom.llm import queries
from newsloom.session import build_session

COMMANDS = (
    queries.warc_round_trip,
    queries.page_main_text,
    queries.quality_scores,
    queries.language_model_scores,
    queries.simhash_groups,
    queries.embedding_groups,
    queries.bm25_neighbours,
    queries.source_mixture,
    queries.unigram_token_counts,
    queries.bpe_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. If the output directory already exists, fail without modifying it."""
    parser = argparse.ArgumentParser(prog="python -m newsloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for query in COMMANDS:
        help_text = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="folder with the input tables as <name>.parquet",
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.output)
