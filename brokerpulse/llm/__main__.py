"""Apply a corpus operator to a corpus folder, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from brokerpulse.llm import queries
from brokerpulse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="brokerpulse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            summary = query.__doc__.splitlines()[0]
            subparser = subparsers.add_parser(
                name, help=summary, description=query.__doc__
            )
            subparser.add_argument("--input", required=True, help="the corpus folder")
            subparser.add_argument(
                "--output", required=True, help="a folder that does not exist yet"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
