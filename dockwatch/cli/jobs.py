"""Subcommands for the batch jobs."""

from __future__ import annotations

from argparse import Namespace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch import schemas
from dockwatch.cli.options import CommandRegistry, tables
from dockwatch.functions.times import within
from dockwatch.operators.prediction import BASELINE_DAYS_BACK, RainRule
from dockwatch.operators.receipts import compute_consumer_lag
from dockwatch.operators.skew import repartition_if_skewed
from dockwatch.operators.snapshots import require_arrival_order
from dockwatch.plans import daily, maintenance, weather
from dockwatch.plans.backlog import process_backlog
from dockwatch.plans.ingest import MAX_POLL_DURATION, ingest_feeds, filter_polls_since
from dockwatch.plans.quarantine import Quarantine
from dockwatch.sources.landing import read_landing_files
from dockwatch.sources.locations import open_table, open_topic
from dockwatch.sources.logs import AppendOnlyLog
from dockwatch.sources.topics import FolderTopic


def _read_responses(
    spark: SparkSession,
    args: Namespace,
    spec: schemas.TableSpec,
    start: datetime | None = None,
) -> DataFrame:
    if args.raw_files:
        return read_landing_files(spark, args.responses, spec).filter(
            within(F.col(spec.time_column), start, None)
        )
    return open_table(spark, args.responses, spec).read(start)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Normalize landed feed responses and publish one message per city and poll."""
    responses = _read_responses(
        spark,
        args,
        schemas.FEED_RESPONSES,
        args.since and args.since - MAX_POLL_DURATION,
    )
    if args.since is not None:
        responses = filter_polls_since(responses, args.since)
    if args.from_poll is not None:
        responses = responses.filter(F.col("poll_id") >= args.from_poll)
    (registry,) = tables(spark, args, "registry")
    topic = open_topic(spark, args.topic)
    quarantine = Quarantine(spark, args.quarantine, args.strict)
    responses = repartition_if_skewed(responses, ["response_id"])
    ingest_feeds(responses, registry.read(), topic, quarantine, args.corrected)


def _backlog(spark: SparkSession, args: Namespace) -> None:
    """After an outage, publish the polls missing from a folder topic and consume its backlog with a rate limit."""
    (registry,) = tables(spark, args, "registry")
    inputs = _read_responses(spark, args, schemas.FEED_RESPONSES), registry.read()
    outputs = FolderTopic(spark, args.topic), Quarantine(
        spark, args.quarantine, args.strict
    )
    process_backlog(
        *inputs,
        *outputs,
        AppendOnlyLog(spark, args.output, schemas.CONSUMED_POLL_SCHEMA),
        args.max_messages,
    )


def _lag(spark: SparkSession, args: Namespace) -> None:
    """Write the per-city consumer lag for a folder topic. The output path must not exist."""
    receipts = AppendOnlyLog(spark, args.receipts, schemas.RECEIPT_SCHEMA).read()
    compute_consumer_lag(FolderTopic(spark, args.topic).read(), receipts).write.parquet(
        args.output
    )


def _to_utc(spark: SparkSession, args: Namespace) -> None:
    """Convert the hourly table from each city's local time to UTC and add the offset_minutes column."""
    (registry,) = tables(spark, args, "registry")
    hourly = open_table(spark, args.hourly, schemas.UTC_HOURS)
    maintenance.convert_history_to_utc(
        _read_responses(spark, args, schemas.FEED_RESPONSES), registry.read(), hourly
    )


def _daily_report(spark: SparkSession, args: Namespace) -> None:
    """Upsert the previous day's averages into the daily table."""
    daily.report_previous_day(
        *tables(spark, args, "hourly", "daily"), args.run_date, args.end_hour
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Upsert the daily averages for a date range into the daily table."""
    daily.backfill_days(
        *tables(spark, args, "hourly", "daily"), args.start, args.end, args.end_hour
    )


def _refresh_weather(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the weather table with the latest forecast run."""
    codes, weather_table = tables(spark, args, "codes", "weather")
    quarantine = Quarantine(spark, args.quarantine, args.strict)
    weather.reload_forecasts(
        _read_responses(spark, args, schemas.FORECAST_RESPONSES),
        codes.read(),
        weather_table,
        quarantine,
    )


def _predict(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the predictions from last week's hourly data and the weather table."""
    job_tables = tables(spark, args, "hourly", "weather", "predictions")
    weather.rebuild_predictions(
        *job_tables,
        args.run_date,
        RainRule(args.threshold, args.dry_factor),
        args.span_days,
    )


def _refresh_then_predict(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the weather table, then rebuild the predictions."""
    codes, *job_tables = tables(
        spark, args, "codes", "hourly", "weather", "predictions"
    )
    responses = _read_responses(spark, args, schemas.FORECAST_RESPONSES)
    quarantine = Quarantine(spark, args.quarantine, args.strict)
    weather.reload_and_predict(
        responses,
        codes.read(),
        *job_tables,
        quarantine,
        RainRule(args.threshold, args.dry_factor),
    )


def _seed(spark: SparkSession, args: Namespace) -> None:
    """Seed the hourly table with placeholder rows for every GBFS station."""
    responses = _read_responses(spark, args, schemas.FEED_RESPONSES)
    maintenance.seed_history(
        responses, *tables(spark, args, "hourly"), args.start, args.end, args.seed
    )


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Recompute aggregates in the hourly table from a reading log."""
    readings, hourly = tables(spark, args, "readings", "hourly")
    maintenance.repair_history(require_arrival_order(readings.read()), hourly)


def _merge_state(spark: SparkSession, args: Namespace) -> None:
    """Merge a reading log into the current state table."""
    readings, state = tables(spark, args, "readings", "state")
    maintenance.merge_readings_into_state(require_arrival_order(readings.read()), state)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Move days past the retention period from the hourly table to an archive."""
    maintenance.archive_history(
        *tables(spark, args, "hourly", "archive"), args.run_date, args.keep_days
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the live job's recent changes into the hourly table's daily partitions."""
    (hourly,) = tables(spark, args, "hourly")
    hourly.compact()


def register(commands: CommandRegistry) -> None:
    """Register the batch subcommands."""
    input_options = ("responses", "raw-files", "quarantine", "strict")
    rain_options = ("threshold", "dry-factor")

    ingest = commands.add("ingest", _ingest, *input_options, "registry", "topic")
    ingest.add_argument("--from-poll", type=int, help="skip earlier polls")
    ingest.add_argument(
        "--corrected",
        action="store_true",
        help="honour time offsets and publish true capacities",
    )
    ingest.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="don't read the polls that ended earlier",
    )

    backlog = commands.add(
        "backlog", _backlog, *input_options, "registry", "topic", "output"
    )
    backlog.add_argument(
        "--max-messages",
        type=int,
        help="the most in one batch; default: a quarter of the backlog",
    )
    lag = commands.add("lag", _lag, "topic", "output")
    lag.add_argument("--receipts", required=True, help="the output of watch-receipts")

    commands.add(
        "daily-report", _daily_report, "hourly", "daily", "run-date", "end-hour"
    )
    backfill = commands.add("backfill", _backfill, "hourly", "daily", "end-hour")
    backfill.add_argument("--start", type=date.fromisoformat, help="the first day")
    backfill.add_argument(
        "--end", type=date.fromisoformat, help="the day after the last"
    )

    commands.add(
        "refresh-weather", _refresh_weather, *input_options, "codes", "weather"
    )
    prediction_options = ("hourly", "weather", "predictions", *rain_options)
    predict = commands.add("predict", _predict, *prediction_options, "run-date")
    predict.add_argument(
        "--span-days", type=int, default=1, help="days in the baseline"
    )
    commands.add(
        "refresh-then-predict",
        _refresh_then_predict,
        *input_options,
        "codes",
        *prediction_options,
    )

    seed = commands.add("seed", _seed, "responses", "raw-files", "hourly")
    start, end = maintenance.get_default_seed_range(
        datetime.now(timezone.utc).replace(microsecond=0)
    )
    seed.add_argument(
        "--start",
        type=datetime.fromisoformat,
        default=start,
        help="default: three days ago",
    )
    seed.add_argument(
        "--end", type=datetime.fromisoformat, default=end, help="default: one day ago"
    )
    seed.add_argument(
        "--seed", type=int, default=0, help="the same seed gives the same counts"
    )

    commands.add("repair", _repair, "readings", "hourly")
    commands.add("merge-state", _merge_state, "readings", "state")
    archive = commands.add("archive", _archive, "hourly", "archive", "run-date")
    archive.add_argument(
        "--keep-days", type=int, default=BASELINE_DAYS_BACK, help="default: %(default)s"
    )
    commands.add("compact", _compact, "hourly")
    commands.add("to-utc", _to_utc, "responses", "raw-files", "registry", "hourly")
