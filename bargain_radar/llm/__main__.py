"""Run a training-data query: `python -m bargain_radar.llm --help`."""

from argparse import ArgumentParser
from collections.abc import Sequence

from bargain_radar.llm import queries
from bargain_radar.session import build_session

QUERIES = (
    queries.toxicity_scores,
    queries.quality_scores,
    queries.license_matches,
    queries.benchmark_leaks,
    queries.simhash_groups,
    queries.texts_without_repeats,
    queries.nearest_neighbours,
    queries.packed_pieces,
    queries.token_file_round_trip,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m bargain_radar.llm")
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--tables", required=True, metavar="PATH", help="folder of the inputs"
        )
        subparser.add_argument(
            "--output", metavar="PATH", help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(build_session(), args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
