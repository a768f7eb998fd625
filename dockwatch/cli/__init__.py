"""Command-line interface with one subcommand per job, callable from any scheduler."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from dockwatch.cli import jobs, reports, streams
from dockwatch.cli.options import CommandRegistry
from dockwatch.scratch import scratch_scope
from dockwatch.session import build_session


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = ArgumentParser(
        prog="dockwatch",
        description="Bike-share availability analytics on Apache Spark.",
    )
    commands = CommandRegistry(parser)
    for module in (jobs, streams, reports):
        module.register(commands)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand."""
    args = build_parser().parse_args(argv)
    if not args.needs_spark:
        args.run()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dockwatch").setLevel(logging.INFO)
    spark = build_session(f"dockwatch-{args.command}")
    with scratch_scope(spark):
        args.run(spark, args)
