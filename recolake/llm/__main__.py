"""Command-line interface: ``python -m recolake.llm REPORT INPUT OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from recolake.llm import queries
from recolake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Write one of the whole-table reports as Parquet."""
    parser = argparse.ArgumentParser(prog="recolake.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(title="reports", metavar="REPORT", required=True)
    for name, report in inspect.getmembers(queries, inspect.isfunction):
        if report.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=report.__doc__.splitlines()[0])
            subparser.set_defaults(report=report)
            subparser.add_argument("data_dir", help="the folder of input tables")
            subparser.add_argument(
                "output_dir", help="a folder that does not exist yet"
            )
    args = parser.parse_args(argv)
    spark = build_session(f"recolake {args.report.__name__}")
    args.report(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
