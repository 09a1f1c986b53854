"""Run a built-in corpus query. Use `python -m clickloom.llm --help` to list them."""

import argparse
import inspect
from collections.abc import Sequence

from clickloom.llm import queries
from clickloom.session import build_session

QUERIES = (
    queries.page_texts,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.nearest_neighbours,
    queries.token_counts,
    queries.curriculum_mix,
    queries.chat_perspectives,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m clickloom.llm", description="Prepare a corpus for training."
    )
    parser.add_argument(
        "--master",
        help="where to run, such as local[8] (default: as spark-submit says)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__,
            help=inspect.getdoc(query),
            description=inspect.getdoc(query),
        )
        subparser.add_argument(
            "--data-dir",
            required=True,
            help="the folder of the corpus's Parquet tables",
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"clickloom {args.query.__name__}", args.master)
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
