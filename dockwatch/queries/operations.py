"""Operational queries: outage recovery, consumer monitoring and UTC conversion."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch import schemas
from dockwatch.functions.times import timestamp_literal
from dockwatch.operators import receipts
from dockwatch.operators.feeds import POLL_KEYS
from dockwatch.plans.backlog import process_backlog
from dockwatch.plans.ingest import ingest_feeds
from dockwatch.plans.maintenance import convert_history_to_utc
from dockwatch.plans.quarantine import Quarantine
from dockwatch.queries import defaults
from dockwatch.queries.live import create_message_replay
from dockwatch.schemas import STATION_KEYS
from dockwatch.sources.dataset import Dataset
from dockwatch.sources.topics import FolderTopic
from dockwatch.streaming.chain import MonitorPipeline
from dockwatch.streaming.control import drain
from dockwatch.streaming.monitors import start_receipts
from dockwatch.streaming.replay import Replay


def ingest_catch_up(
    spark: SparkSession, folder: str, outage_at: datetime = defaults.OUTAGE_AT
) -> DataFrame:
    """Publish the pre-outage polls, rerun ingestion on all polls, and consume the backlog in four batches."""
    data = Dataset(spark, folder)
    responses = data.documents(schemas.FEED_RESPONSES)
    registry = data.read(schemas.FEED_REGISTRY)
    sinks = FolderTopic(spark, data.new_folder("topic")), Quarantine(
        spark, data.new_folder("quarantine")
    )
    missed_poll_keys = (
        responses.filter(F.col("fetched_at") >= timestamp_literal(outage_at))
        .select(*POLL_KEYS)
        .distinct()
    )
    ingest_feeds(
        responses.join(missed_poll_keys, list(POLL_KEYS), "left_anti"), registry, *sinks
    )
    consumed_log = data.new_log(schemas.CONSUMED_POLL_SCHEMA)
    process_backlog(responses, registry, *sinks, consumed_log)
    return consumed_log.read()


def consumer_lag(
    spark: SparkSession, folder: str, stop_at: datetime = defaults.RESTART_AT
) -> DataFrame:
    """Stop a consumer partway through the message stream and compute its lag per city."""
    data = Dataset(spark, folder)
    replay = Replay.cut_at(
        data.documents(schemas.SNAPSHOT_MESSAGES), "published_at", [stop_at]
    )
    receipt_log = data.new_log(schemas.RECEIPT_SCHEMA)
    replay.release()
    drain([start_receipts(replay.stream(), receipt_log, data.new_checkpoint())])
    return receipts.compute_consumer_lag(
        data.read(schemas.SNAPSHOT_MESSAGES), receipt_log.read()
    )


def messages_to_monitors(spark: SparkSession, folder: str) -> DataFrame:
    """Update alerts, sessions and a copy of the current state from one decoded log, and summarise them per station."""
    data = Dataset(spark, folder)
    tables = data.new_table(schemas.REPORTING_SESSIONS), data.working_copy(
        schemas.STATION_STATE
    )
    replay = create_message_replay(data)
    pipeline = MonitorPipeline(
        data.new_log(schemas.ALERT_SCHEMA), *tables, data.new_folder("chain")
    )
    replay.feed(*pipeline.start(replay.stream()))
    alert_counts = [
        F.count_if(F.col("alert") == event).alias(event)
        for event in ("raised", "cleared")
    ]
    summaries = [
        pipeline.readings()
        .read()
        .groupBy(*STATION_KEYS)
        .agg(F.count("*").alias("readings")),
        pipeline.sessions.read()
        .groupBy(*STATION_KEYS)
        .agg(F.count("*").alias("sessions")),
        pipeline.alerts.read()
        .groupBy(*STATION_KEYS)
        .agg(*alert_counts, F.max_by("polled_at", "seq").alias("last_alert_at")),
    ]
    stations = reduce(
        lambda acc, summary: acc.join(summary, list(STATION_KEYS), "left"),
        summaries,
        pipeline.state.read(),
    )
    return stations.fillna(0, ["readings", "sessions", "raised", "cleared"])


def hourly_history_to_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Convert a copy of the hourly table from each city's local time to UTC, and return it."""
    data = Dataset(spark, folder)
    hourly = data.working_copy(schemas.STATION_HOURS, extended=schemas.UTC_HOURS)
    convert_history_to_utc(
        data.documents(schemas.FEED_RESPONSES), data.read(schemas.FEED_REGISTRY), hourly
    )
    return hourly.read()
