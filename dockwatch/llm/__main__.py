"""Run a corpus query on a directory of tables: ``python -m dockwatch.llm <query> --folder ... --output ...``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from dockwatch.llm.queries import QUERIES
from dockwatch.scratch import scratch_scope
from dockwatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    parser = ArgumentParser(
        prog="python -m dockwatch.llm",
        description="Prepare a text corpus on Apache Spark.",
    )
    commands = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        command = commands.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        command.add_argument(
            "--folder", required=True, help="holds <table>.parquet for each table"
        )
        command.add_argument(
            "--output", required=True, help="a path that doesn't exist yet"
        )
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"dockwatch-{args.query.__name__}")
    with scratch_scope(spark):
        args.query(spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
