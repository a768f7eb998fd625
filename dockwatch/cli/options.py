"""Command-line options shared by subcommands."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from dockwatch import schemas
from dockwatch.functions.times import REPORT_END_HOUR
from dockwatch.operators.prediction import RainRule
from dockwatch.sources.locations import open_table
from dockwatch.sources.tables import Table

# Maps each table option to its table spec.
_TABLE_SPECS = {
    "registry": schemas.FEED_REGISTRY,
    "codes": schemas.CITY_CODES,
    "readings": schemas.STATION_READINGS,
    "hourly": schemas.STATION_HOURS,
    "archive": schemas.STATION_HOURS,
    "daily": schemas.STATION_DAYS,
    "state": schemas.STATION_STATE,
    "sessions": schemas.REPORTING_SESSIONS,
    "weather": schemas.WEATHER,
    "predictions": schemas.PREDICTIONS,
}

_OPTIONS = {
    **{
        name: {"required": True, "help": "a Parquet path or cassandra://keyspace/table"}
        for name in _TABLE_SPECS
    },
    "responses": {"required": True, "help": "the table of landed responses"},
    "raw-files": {
        "action": "store_true",
        "help": "the responses are a folder with one file each",
    },
    "topic": {"required": True, "help": "a folder or kafka://host:port/name"},
    "quarantine": {"required": True, "help": "the folder for rejected input"},
    "strict": {"action": "store_true", "help": "fail if any input is rejected"},
    "run-date": {"type": date.fromisoformat, "help": "default: today in UTC"},
    "end-hour": {
        "type": int,
        "default": REPORT_END_HOUR,
        "help": "when a day ends; 24 counts all of it",
    },
    "threshold": {
        "type": int,
        "default": RainRule.threshold,
        "help": "the chance of rain from which an hour is wet",
    },
    "dry-factor": {
        "type": float,
        "default": RainRule.dry_factor,
        "help": "the share of bikes left when it is dry",
    },
    "source": {
        "required": True,
        "help": "a folder into which Parquet files arrive, such as a live job's readings",
    },
    "output": {"required": True, "help": "where the result is kept"},
    "job-folder": {
        "required": True,
        "help": "for checkpoints and logs; give the same one to resume",
    },
    "every": {"help": "the time between batches, such as '5 minutes'; default: none"},
    "max-files": {
        "type": int,
        "help": "the most files in one batch, to pace a backlog",
    },
    "catch-up": {"action": "store_true", "help": "process what has arrived, then stop"},
}


class CommandRegistry:
    """Registers subcommands on an argument parser."""

    def __init__(self, parser: ArgumentParser) -> None:
        self._subparsers = parser.add_subparsers(
            dest="command", required=True, metavar="command"
        )

    def add(
        self,
        name: str,
        handler: Callable[..., None],
        *options: str,
        needs_spark: bool = True,
    ) -> ArgumentParser:
        """Add a subcommand with the given shared options, using the docstring of ``handler`` as its help text."""
        command = self._subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            command.add_argument(f"--{option}", **_OPTIONS[option])
        command.set_defaults(
            run=handler,
            needs_spark=needs_spark,
            run_date=datetime.now(timezone.utc).date(),
        )
        return command


def tables(spark: SparkSession, args: Namespace, *options: str) -> list[Table]:
    """Open the tables specified by the given options."""
    return [
        open_table(spark, getattr(args, option), _TABLE_SPECS[option])
        for option in options
    ]
