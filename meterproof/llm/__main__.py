"""Command-line entry point for the predefined queries: ``python -m meterproof.llm RUN --source FOLDER``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from meterproof.llm import queries
from meterproof.session import build_session

_QUERY_FUNCTIONS = (
    queries.page_texts,
    queries.document_languages,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.document_licences,
    queries.personal_data,
    queries.near_duplicates,
    queries.nearest_neighbours,
    queries.source_mix,
    queries.token_digests,
)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="python -m meterproof.llm",
        description="Prepare a text corpus for training.",
    )
    subparsers = parser.add_subparsers(metavar="RUN", required=True)
    for query in _QUERY_FUNCTIONS:
        subparser = subparsers.add_parser(
            query.__name__,
            help=query.__doc__.replace("%", "%%"),
            description=query.__doc__,
        )
        subparser.add_argument(
            "--source",
            required=True,
            help="folder that holds the tables as NAME.parquet",
        )
        subparser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.set_defaults(run=query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    result = args.run(build_session(), args.source)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
