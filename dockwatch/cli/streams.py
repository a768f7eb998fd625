"""Subcommands for the streaming jobs. Each runs until stopped, or processes the available data and exits."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockwatch import schemas
from dockwatch.cli.options import CommandRegistry, tables
from dockwatch.operators.snapshots import require_arrival_order
from dockwatch.sources.locations import open_table, open_topic
from dockwatch.sources.logs import AppendOnlyLog
from dockwatch.sources.tables import Table
from dockwatch.streaming import monitors
from dockwatch.streaming.alerts import start_empty_alerts
from dockwatch.streaming.chain import MonitorPipeline
from dockwatch.streaming.control import drain, supervise
from dockwatch.streaming.gbfs import split_gbfs_streams, start_gbfs_join
from dockwatch.streaming.live import CATCH_UP_TRIGGERS, LiveJob, Triggers
from dockwatch.streaming.sessions import start_reporting_sessions
from dockwatch.streaming.weather import start_weather_history


def _await_queries(
    args: Namespace, queries: list[StreamingQuery], output: Table | AppendOnlyLog
) -> None:
    if not args.catch_up:
        supervise(queries)
        return
    drain(queries)
    if isinstance(output, Table):
        output.compact()


def _run(
    args: Namespace,
    start: Callable[..., StreamingQuery],
    *inputs: DataFrame | Table,
    output: Table | AppendOnlyLog,
) -> None:
    trigger = None if args.catch_up else args.every
    _await_queries(
        args, [start(*inputs, output, args.job_folder, trigger=trigger)], output
    )


def _read_source_stream(
    spark: SparkSession, args: Namespace, spec: schemas.TableSpec
) -> DataFrame:
    return AppendOnlyLog(spark, args.source, spec.schema).stream(args.max_files)


def _stream_readings(spark: SparkSession, args: Namespace) -> DataFrame:
    return require_arrival_order(
        _read_source_stream(spark, args, schemas.STATION_READINGS)
    )


def _stream_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_topic(spark, args.topic, args.max_files).stream()


def _live(spark: SparkSession, args: Namespace) -> None:
    """Keep the hourly and current state tables up to date from the topic."""
    job = LiveJob(
        *tables(spark, args, "hourly", "state"),
        args.job_folder,
        args.watermark,
        args.console,
    )
    triggers = (
        CATCH_UP_TRIGGERS
        if args.catch_up
        else Triggers(args.hourly_every, args.state_every)
    )
    _await_queries(args, job.start(_stream_messages(spark, args), triggers), job.hourly)


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Decode the topic once into a log that feeds the alerts (written to --output), sessions and state."""
    alerts = AppendOnlyLog(spark, args.output, schemas.ALERT_SCHEMA)
    pipeline = MonitorPipeline(
        alerts, *tables(spark, args, "sessions", "state"), args.job_folder
    )
    _await_queries(
        args,
        pipeline.start(
            _stream_messages(spark, args), None if args.catch_up else args.every
        ),
        pipeline.state,
    )


def _receipts(spark: SparkSession, args: Namespace) -> None:
    """Log a receipt for each message in the topic, for use by the lag command."""
    _run(
        args,
        monitors.start_receipts,
        _stream_messages(spark, args),
        output=AppendOnlyLog(spark, args.output, schemas.RECEIPT_SCHEMA),
    )


def _reports(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate station reports from the topic and append them to a log."""
    report_log = AppendOnlyLog(spark, args.output, schemas.REPORT_SCHEMA)
    _run(
        args,
        partial(monitors.start_distinct_reports, remember=args.remember),
        _stream_messages(spark, args),
        output=report_log,
    )


def _state(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest report for each station from the readings stream."""
    state = open_table(spark, args.output, schemas.STATION_STATE)
    _run(
        args, monitors.start_latest_status, _stream_readings(spark, args), output=state
    )


def _final_hours(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly averages that are finalized after an hour, and log late readings in the job folder."""
    hourly = open_table(spark, args.output, schemas.CUTOFF_HOURS)
    late_log = AppendOnlyLog(
        spark, f"{args.job_folder}/late-readings", schemas.STATION_READINGS.schema
    )
    trigger = None if args.catch_up else args.every
    _await_queries(
        args,
        monitors.start_final_hours(
            _stream_readings(spark, args), hourly, late_log, args.job_folder, trigger
        ),
        hourly,
    )


def _occupancy(spark: SparkSession, args: Namespace) -> None:
    """Maintain each city's occupancy over a one-hour sliding window from the readings stream."""
    windows = open_table(spark, args.output, schemas.CITY_WINDOWS)
    _run(
        args,
        monitors.start_city_occupancy,
        _stream_readings(spark, args),
        output=windows,
    )


def _sessions(spark: SparkSession, args: Namespace) -> None:
    """Sessionize the readings stream into the periods when each station is online."""
    sessions = open_table(spark, args.output, schemas.REPORTING_SESSIONS)
    _run(args, start_reporting_sessions, _stream_readings(spark, args), output=sessions)


def _alerts(spark: SparkSession, args: Namespace) -> None:
    """Monitor the readings stream and log alerts for stations that stay empty."""
    _run(
        args,
        start_empty_alerts,
        _stream_readings(spark, args),
        output=AppendOnlyLog(spark, args.output, schemas.ALERT_SCHEMA),
    )


def _predictions(spark: SparkSession, args: Namespace) -> None:
    """Track the error of the current predictions against the readings stream."""
    (predictions,) = tables(spark, args, "predictions")
    errors = open_table(spark, args.output, schemas.PREDICTION_ERRORS)
    _run(
        args,
        monitors.start_prediction_errors,
        _stream_readings(spark, args),
        predictions,
        output=errors,
    )


def _gbfs(spark: SparkSession, args: Namespace) -> None:
    """Enrich the GBFS status stream with the latest station information."""
    (registry,) = tables(spark, args, "registry")
    streams = split_gbfs_streams(
        _read_source_stream(spark, args, schemas.FEED_RESPONSES), registry.read()
    )
    _run(
        args,
        start_gbfs_join,
        *streams,
        output=open_table(spark, args.output, schemas.ENRICHED_STATUS),
    )


def _forecasts(spark: SparkSession, args: Namespace) -> None:
    """Build the weather history incrementally from the forecast response stream."""
    (codes,) = tables(spark, args, "codes")
    history = open_table(spark, args.output, schemas.SOURCED_WEATHER_HISTORY)
    _run(
        args,
        start_weather_history,
        _read_source_stream(spark, args, schemas.FORECAST_RESPONSES),
        codes.read(),
        output=history,
    )


def register(commands: CommandRegistry) -> None:
    """Register the streaming subcommands."""
    live = commands.add(
        "live", _live, "topic", "hourly", "state", "job-folder", "max-files", "catch-up"
    )
    live.add_argument(
        "--hourly-every", default=Triggers.hourly, help="default: %(default)s"
    )
    live.add_argument(
        "--state-every", default=Triggers.state, help="default: %(default)s"
    )
    live.add_argument(
        "--watermark", help="close hours this long after their end, such as '2 hours'"
    )
    live.add_argument("--console", action="store_true", help="also print the readings")

    shared_options = ("output", "job-folder", "every", "max-files", "catch-up")
    reports = commands.add("watch-reports", _reports, "topic", *shared_options)
    reports.add_argument(
        "--remember",
        help="catch repeats only this long after a report arrived, such as '1 day'",
    )
    commands.add("monitor", _monitor, "topic", "sessions", "state", *shared_options)
    commands.add("watch-receipts", _receipts, "topic", *shared_options)
    commands.add("watch-state", _state, "source", *shared_options)
    commands.add("watch-final-hours", _final_hours, "source", *shared_options)
    commands.add("watch-occupancy", _occupancy, "source", *shared_options)
    commands.add("watch-sessions", _sessions, "source", *shared_options)
    commands.add("watch-alerts", _alerts, "source", *shared_options)
    commands.add(
        "watch-predictions", _predictions, "source", "predictions", *shared_options
    )
    commands.add("watch-gbfs", _gbfs, "source", "registry", *shared_options)
    commands.add("watch-forecasts", _forecasts, "source", "codes", *shared_options)
