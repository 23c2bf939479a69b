"""Command-line interface for the corpus reports."""

import argparse
from collections.abc import Sequence

from firstlight.llm.queries import REPORTS
from firstlight.session import build_session


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="firstlight.llm", description="Report on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.add_argument(
            "--inputs", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(report=report)
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    with build_session(f"firstlight {args.report.__name__}") as spark:
        args.report(spark, args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
