"""Subcommands that list and run queries."""

from __future__ import annotations

import inspect
from argparse import Namespace

from pyspark.sql import SparkSession

from dockwatch.cli.options import CommandRegistry
from dockwatch.queries.index import discover_queries
from dockwatch.sources.console import preview


def _list() -> None:
    """List the available queries."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name}: {inspect.getdoc(query)}")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a directory of exported tables, and show or save its result."""
    result = discover_queries()[args.name](spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        preview(result)


def register(commands: CommandRegistry) -> None:
    """Register the query subcommands."""
    commands.add("list", _list, needs_spark=False)
    query = commands.add("query", _query)
    query.add_argument(
        "name",
        choices=list(discover_queries()),
        metavar="name",
        help="see the list command",
    )
    query.add_argument(
        "--folder", required=True, help="holds <table>.parquet for each table"
    )
    query.add_argument("--output", help="a new Parquet path for the result")
