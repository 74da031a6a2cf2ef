"""Run one corpus operator on a folder of Parquet tables, and write its result to a new folder."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from lineloom.llm import plans
from lineloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="lineloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for name, plan in inspect.getmembers(plans, inspect.isfunction):
        if plan.__module__ == plans.__name__:
            summary = plan.__doc__.splitlines()[0].replace("%", "%%")
            subparser = subparsers.add_parser(
                name, help=summary, description=plan.__doc__
            )
            subparser.add_argument("tables", help="folder of the input tables")
            subparser.add_argument("output", help="new Parquet folder for the result")
            subparser.set_defaults(plan=plan)
    args = parser.parse_args(argv)
    args.plan(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
