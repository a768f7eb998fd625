"""Queries for station feed ingestion and provider data quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.operators import feed_health, feeds, snapshots
from dockwatch.operators.availability import compute_hourly_means
from dockwatch.plans.ingest import ingest_feeds
from dockwatch.plans.quarantine import Quarantine
from dockwatch.schemas import (
    FEED_REGISTRY,
    FEED_RESPONSES,
    SNAPSHOT_MESSAGES,
    STATION_COLUMNS,
    STATION_READINGS,
)
from dockwatch.sources.dataset import Dataset
from dockwatch.sources.topics import FolderTopic


def load_routed_responses(data: Dataset) -> DataFrame:
    """Load all feed responses in the dataset with their route and layout."""
    return feeds.route_feeds(data.documents(FEED_RESPONSES), data.read(FEED_REGISTRY))


def load_feed_records(
    data: Dataset, columns: Sequence[str] = STATION_COLUMNS
) -> DataFrame:
    """Load all feed responses in the dataset and parse them into records."""
    return feeds.feed_records(
        data.documents(FEED_RESPONSES), data.read(FEED_REGISTRY), columns
    )


def ingest_to_topic(data: Dataset, topic: FolderTopic, corrected: bool = False) -> None:
    """Run the ingestion job on all feed responses in the dataset."""
    quarantine = Quarantine(data.spark, data.new_folder("quarantine"))
    ingest_feeds(
        data.documents(FEED_RESPONSES),
        data.read(FEED_REGISTRY),
        topic,
        quarantine,
        corrected,
    )


def ingest_station_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingestion job and explode the published messages into station rows."""
    data = Dataset(spark, folder)
    topic = FolderTopic(spark, data.new_folder("topic"))
    ingest_to_topic(data, topic)
    messages = snapshots.decode_snapshots(topic.read()).withColumn(
        "size", F.array_size("stations")
    )
    station_rows = snapshots.explode_stations(messages, keep_empty=True)
    return station_rows.select(
        "poll_id", "city", F.col("size").alias("stations"), *STATION_COLUMNS
    )


def feed_response_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed type and validation result for each raw response."""
    data = Dataset(spark, folder)
    routed_responses = feeds.route_feeds(
        data.documents(FEED_RESPONSES), data.read(FEED_REGISTRY)
    )
    record_count = F.array_size("records").alias("records")
    return feeds.validate_responses(routed_responses).select(
        "response_id", "poll_id", "city", "kind", "route", "verdict", record_count
    )


def conform_paged_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise all four paginated open-data formats to a common station schema."""
    records = feeds.parse_paged_records(load_routed_responses(Dataset(spark, folder)))
    return feeds.filter_records_by_kind(records, "page").select(*feeds.RECORD_COLUMNS)


def conform_gbfs_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich GBFS status records with name, location and capacity from the same poll's station information."""
    records = feeds.parse_gbfs_records(load_routed_responses(Dataset(spark, folder)))
    return feeds.enrich_status(records).select(*feeds.RECORD_COLUMNS)


def corrected_paged_hourly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly means from paginated feeds using corrected timestamps and capacities."""
    records = feeds.parse_paged_records(
        load_routed_responses(Dataset(spark, folder)),
        snapshots.OBSERVED_COLUMNS,
        corrected=True,
    )
    return compute_hourly_means(
        snapshots.with_report_time(feeds.filter_records_by_kind(records, "page"))
    )


def replay_city_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild snapshot messages from the reading log, publish them, then read back and summarise each one."""
    data = Dataset(spark, folder)
    topic = FolderTopic(spark, data.new_folder("topic"))
    topic.publish(snapshots.rebuild_messages(data.read(STATION_READINGS)))
    return snapshots.summarise_rebuilt_messages(topic.read()).select(
        "city",
        F.col("published_at").alias("polled_at"),
        F.col("payload").cast("string"),
        "stations",
        "total_bikes",
        "newest_report",
    )


def gbfs_unmatched_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Find station mismatches between each city's GBFS status and information documents."""
    return feed_health.find_gbfs_mismatches(
        feeds.parse_gbfs_records(
            load_routed_responses(Dataset(spark, folder)), ["station_id"]
        )
    )


def poll_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Find paginated polls that returned fewer stations than their declared total."""
    return feed_health.compute_poll_completeness(
        load_feed_records(Dataset(spark, folder), ["station_id"])
    )


def feed_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and JSON types sent by each provider to detect schema drift."""
    data = Dataset(spark, folder)
    return feed_health.profile_fields(
        data.documents(FEED_RESPONSES), data.read(FEED_REGISTRY)
    )


def snapshot_field_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count values that fail to parse with the message schema, per city and field."""
    return feed_health.compute_field_quality(
        Dataset(spark, folder).documents(SNAPSHOT_MESSAGES)
    )


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find the periods in which a city delivered no valid snapshot."""
    return feed_health.find_feed_outages(
        Dataset(spark, folder).documents(SNAPSHOT_MESSAGES)
    )
