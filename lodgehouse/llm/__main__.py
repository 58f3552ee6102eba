"""Run a corpus job on a folder of tables and write the full result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from lodgehouse.llm import queries
from lodgehouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from ``queries`` selected on the command line."""
    parser = ArgumentParser(prog="python -m lodgehouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            subparser.add_argument(
                "data", help="folder with documents.parquet and its siblings"
            )
            subparser.add_argument("output", help="new folder for the result")
            subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
