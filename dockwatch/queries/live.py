"""Queries that run the streaming jobs by replaying a stored log in micro-batches."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch import schemas
from dockwatch.functions.times import (
    day_bounds,
    epoch_hour_to_timestamp,
    epoch_hour,
    hour_start,
)
from dockwatch.operators.feeds import filter_by_kind
from dockwatch.operators.prediction import BASELINE_DAYS_BACK, predict
from dockwatch.operators.snapshots import to_observations
from dockwatch.plans.daily import report_previous_day
from dockwatch.queries import defaults
from dockwatch.queries.intake import ingest_to_topic
from dockwatch.schemas import STATION_KEYS
from dockwatch.sources.dataset import Dataset
from dockwatch.sources.topics import FolderTopic
from dockwatch.streaming import monitors
from dockwatch.streaming.alerts import start_empty_alerts
from dockwatch.streaming.control import drain
from dockwatch.streaming.gbfs import split_gbfs_streams, start_gbfs_join
from dockwatch.streaming.live import CATCH_UP_TRIGGERS, LiveJob
from dockwatch.streaming.replay import Replay
from dockwatch.streaming.sessions import start_reporting_sessions
from dockwatch.streaming.sinks import stream_append
from dockwatch.streaming.weather import start_weather_history


def create_message_replay(data: Dataset) -> Replay:
    """Create a replay of the dataset's snapshot messages in arrival order."""
    return Replay.in_order(data.documents(schemas.SNAPSHOT_MESSAGES), "message_id")


def create_reading_replay(data: Dataset) -> Replay:
    """Create a replay of the dataset's reading log in arrival order."""
    return Replay.in_order(data.read(schemas.STATION_READINGS), "seq")


def live_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Run the live job on copies of the hourly and current state tables, and return their union."""
    data = Dataset(spark, folder)
    hourly = data.working_copy(schemas.STATION_HOURS)
    state = data.working_copy(schemas.STATION_STATE)
    replay = create_message_replay(data)
    replay.feed(
        *LiveJob(hourly, state, data.new_folder("live")).start(
            replay.stream(), CATCH_UP_TRIGGERS
        )
    )
    hourly_rows = hourly.read().select(F.lit("hourly").alias("target_table"), "*")
    return hourly_rows.unionByName(
        state.read().withColumn("target_table", F.lit("realtime"))
    )


def live_availability_restart(
    spark: SparkSession, folder: str, stop_at: datetime = defaults.RESTART_AT
) -> DataFrame:
    """Stop the live job mid-hour, restart it, and join the hourly rows to each station's current state."""
    data = Dataset(spark, folder)
    hourly = data.new_table(schemas.COUNTED_HOURS)
    state = data.new_table(schemas.STATION_STATE)
    job = LiveJob(hourly, state, data.new_folder("live"))
    replay = Replay.cut_at(
        data.documents(schemas.SNAPSHOT_MESSAGES), "published_at", [stop_at]
    )
    for _ in ("before the stop", "after the stop"):
        replay.release()
        drain(job.start(replay.stream(), CATCH_UP_TRIGGERS))
    current_state = state.read().select(
        *STATION_KEYS,
        F.col("updated_at").alias("current_at"),
        F.col("bikes").alias("current_bikes"),
    )
    return hourly.read().join(current_state, list(STATION_KEYS), "left")


def feeds_to_hourly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end pipeline from raw feed responses, through the topic, to the hourly table."""
    data = Dataset(spark, folder)
    topic = FolderTopic(spark, data.new_folder("topic"))
    ingest_to_topic(data, topic)
    hourly = data.new_table(schemas.COUNTED_HOURS)
    drain(
        [
            monitors.start_hourly_means(
                to_observations(topic.stream()), hourly, data.new_checkpoint()
            )
        ]
    )
    return hourly.read()


def messages_to_daily_report(
    spark: SparkSession, folder: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Update a copy of the hourly table from the message stream, then run the nightly report on it."""
    data = Dataset(spark, folder)
    hourly = data.working_copy(schemas.STATION_HOURS)
    daily = data.new_table(schemas.COUNTED_DAYS)
    replay = create_message_replay(data)
    replay.feed(
        monitors.start_hourly_means(
            to_observations(replay.stream()), hourly, data.new_checkpoint()
        )
    )
    report_previous_day(hourly, daily, run_date, preview_rows=0)
    return daily.read()


def stream_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Decode and flatten the message stream into a log of readings."""
    data = Dataset(spark, folder)
    replay = create_message_replay(data)
    log = data.new_log(schemas.OBSERVATION_SCHEMA)
    replay.feed(
        stream_append(to_observations(replay.stream()), log, data.new_checkpoint())
    )
    return log.read()


def stream_distinct_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate station reports across polls and append them to a log."""
    data = Dataset(spark, folder)
    replay = create_message_replay(data)
    log = data.new_log(schemas.REPORT_SCHEMA)
    replay.feed(
        monitors.start_distinct_reports(replay.stream(), log, data.new_checkpoint())
    )
    return log.read()


def stream_hourly_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain hourly means with watermark-bounded state, and count each hour's readings diverted as too early or late.

    ``closed`` marks hours that end at or before the watermark and can no longer change.
    """
    data = Dataset(spark, folder)
    hourly = data.new_table(schemas.COUNTED_HOURS)
    diverted_log = data.new_log(schemas.DIVERTED_OBSERVATION_SCHEMA)
    replay = create_message_replay(data)
    keys = list(hourly.spec.keys)
    reasons = ["too_early", "too_late"]
    query = monitors.start_watermarked_hours(
        to_observations(replay.stream()), hourly, diverted_log, data.new_checkpoint()
    )
    replay.feed(query)
    diverted_readings = diverted_log.read().filter(F.col("reason").isin(reasons))
    diverted_readings = diverted_readings.withColumn(
        "updated_at", hour_start("last_reported")
    )
    hourly_rows = hourly.read().join(
        diverted_readings.groupBy(keys).pivot("reason", reasons).count(), keys, "full"
    )
    watermark = (
        query.lastProgress.eventTime.get("watermark") if query.lastProgress else None
    )
    is_closed = epoch_hour_to_timestamp(epoch_hour("updated_at") + 1) <= F.lit(
        watermark
    ).cast("timestamp")
    return hourly_rows.fillna(0, ["readings", *reasons]).withColumn("closed", is_closed)


def stream_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each station's latest state by event time, so a late report never overwrites a newer one."""
    data = Dataset(spark, folder)
    replay = create_reading_replay(data)
    state = data.new_table(schemas.STATION_STATE)
    replay.feed(
        monitors.start_latest_status(replay.stream(), state, data.new_checkpoint())
    )
    return state.read()


def stream_hourly_late_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain hourly means with one hour of allowed lateness, and route later readings to a late-data log."""
    data = Dataset(spark, folder)
    hourly = data.new_table(schemas.CUTOFF_HOURS)
    late_log = data.new_log(schemas.STATION_READINGS.schema)
    replay = create_reading_replay(data)
    replay.feed(
        *monitors.start_final_hours(
            replay.stream(), hourly, late_log, data.new_checkpoint()
        )
    )
    return hourly.read()


def stream_sliding_city_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each city's occupancy over a one-hour window that slides every ten minutes."""
    data = Dataset(spark, folder)
    replay = create_reading_replay(data)
    windows = data.new_table(schemas.CITY_WINDOWS)
    replay.feed(
        monitors.start_city_occupancy(replay.stream(), windows, data.new_checkpoint())
    )
    return windows.read()


def stream_reporting_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group each station's readings into sessions, split by inactivity gaps longer than 30 minutes."""
    data = Dataset(spark, folder)
    replay = create_reading_replay(data)
    sessions = data.new_table(schemas.REPORTING_SESSIONS)
    replay.feed(
        start_reporting_sessions(replay.stream(), sessions, data.new_checkpoint())
    )
    return sessions.read()


def stream_empty_station_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Raise an alert when a station has been empty for 30 minutes, and clear it once restocked."""
    data = Dataset(spark, folder)
    replay = create_reading_replay(data)
    alerts = data.new_log(schemas.ALERT_SCHEMA)
    replay.feed(start_empty_alerts(replay.stream(), alerts, data.new_checkpoint()))
    return alerts.read()


def stream_gbfs_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join the GBFS status and information streams by time, so a failed information request doesn't drop the poll."""
    data = Dataset(spark, folder)
    responses = filter_by_kind(
        data.documents(schemas.FEED_RESPONSES), "information", "status"
    )
    replay = Replay.in_order(responses, "fetched_at")
    enriched_status = data.new_table(schemas.ENRICHED_STATUS)
    status_stream, information_stream = split_gbfs_streams(
        replay.stream(), data.read(schemas.FEED_REGISTRY)
    )
    replay.feed(
        start_gbfs_join(
            status_stream, information_stream, enriched_status, data.new_checkpoint()
        )
    )
    return enriched_status.read()


def stream_prediction_error(
    spark: SparkSession, folder: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Monitor prediction error by comparing incoming readings with the published predictions."""
    data = Dataset(spark, folder)
    baseline_hours = data.table(schemas.STATION_HOURS).read(
        *day_bounds(run_date, BASELINE_DAYS_BACK)
    )
    predictions = data.new_table(
        schemas.PREDICTIONS, predict(baseline_hours, data.read(schemas.WEATHER))
    )
    replay = create_reading_replay(data)
    errors = data.new_table(schemas.PREDICTION_ERRORS)
    replay.feed(
        monitors.start_prediction_errors(
            replay.stream(), predictions, errors, data.new_checkpoint()
        )
    )
    return errors.read()


def stream_forecast_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming forecasts into a copy of the weather history table."""
    data = Dataset(spark, folder)
    history = data.working_copy(
        schemas.WEATHER_HISTORY, extended=schemas.SOURCED_WEATHER_HISTORY
    )
    replay = Replay.in_order(data.documents(schemas.FORECAST_RESPONSES), "response_id")
    replay.feed(
        start_weather_history(
            replay.stream(),
            data.read(schemas.CITY_CODES),
            history,
            data.new_checkpoint(),
        )
    )
    return history.read().drop("response_id", "pos")
