"""Intermediate stages from raw feed responses to decoded readings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.functions.times import epoch_to_timestamp, iso_to_epoch
from dockwatch.operators import feeds, snapshots
from dockwatch.operators.feed_health import extract_raw_records
from dockwatch.queries.intake import (
    ingest_to_topic,
    load_feed_records,
    load_routed_responses,
)
from dockwatch.schemas import (
    FEED_REGISTRY,
    FEED_RESPONSES,
    SNAPSHOT_MESSAGES,
    STATION_COLUMNS,
)
from dockwatch.scratch import materialize
from dockwatch.sources.dataset import Dataset
from dockwatch.sources.topics import FolderTopic


def _load_paged_records(
    spark: SparkSession, folder: str, columns: Sequence[str] = STATION_COLUMNS
) -> DataFrame:
    return feeds.filter_records_by_kind(
        feeds.parse_paged_records(
            load_routed_responses(Dataset(spark, folder)), columns
        ),
        "page",
    )


def _load_gbfs_records(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.parse_gbfs_records(load_routed_responses(Dataset(spark, folder)))


def _load_dialect_stations(spark: SparkSession, folder: str, dialect: str) -> DataFrame:
    return (
        _load_paged_records(spark, folder)
        .filter(F.col("layout") == dialect)
        .select(*feeds.RECORD_COLUMNS)
    )


def _build_messages(data: Dataset) -> DataFrame:
    return snapshots.build_poll_messages(materialize(load_feed_records(data)))


def response_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed type and record layout used to parse each response."""
    return load_routed_responses(Dataset(spark, folder)).select(
        "response_id", "city", "kind", "route", "layout"
    )


def response_tallies(spark: SparkSession, folder: str) -> DataFrame:
    """Count accepted and rejected responses by city and kind."""
    is_accepted = feeds.is_accepted()
    grouped = feeds.validate_responses(
        load_routed_responses(Dataset(spark, folder))
    ).groupBy("city", "kind")
    return grouped.agg(
        F.count_if(is_accepted).alias("accepted"),
        F.count_if(~is_accepted).alias("rejected"),
    )


def raw_paged_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records of all accepted pages as JSON strings, preserving every source field."""
    data = Dataset(spark, folder)
    records = extract_raw_records(
        feeds.filter_by_kind(data.documents(FEED_RESPONSES), "page"),
        data.read(FEED_REGISTRY),
    )
    return records.select(
        "response_id", "pos", "city", "layout", F.to_json("record").alias("record")
    )


def gbfs_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parsed GBFS information and status records before they are joined."""
    return (
        _load_gbfs_records(spark, folder)
        .filter(F.col("pos").isNotNull())
        .select("kind", *feeds.RECORD_COLUMNS)
    )


def stationcode_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return conformed station records for the default ``stationcode`` dialect."""
    return _load_dialect_stations(spark, folder, "stationcode")


def libelle_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return conformed station records for the ``libelle`` dialect, where capacity actually holds free docks."""
    return _load_dialect_stations(spark, folder, "libelle")


def id_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return conformed station records for the ``id`` dialect, where the report time may be missing."""
    return _load_dialect_stations(spark, folder, "id")


def number_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return conformed station records for the ``number`` dialect, which uses integer IDs."""
    return _load_dialect_stations(spark, folder, "number")


def paged_report_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ISO timestamp in the paged feeds with its published (wall-clock) and offset-aware epochs."""
    raw_time_dialects = {
        name: replace(layout, iso_times=False)
        for name, layout in feeds.DIALECTS.items()
    }
    records = feeds.parse_paged_records(
        load_routed_responses(Dataset(spark, folder)),
        ["last_reported"],
        raw_time_dialects,
    )
    time_text = F.col("last_reported")
    return feeds.filter_records_by_kind(records, "page").select(
        "response_id",
        "pos",
        time_text.alias("time_text"),
        iso_to_epoch(time_text).alias("wall_clock_epoch"),
        iso_to_epoch(time_text, honour_offset=True).alias("true_epoch"),
    )


def station_information(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate GBFS information records, keeping the last one per station and poll."""
    return feeds.dedupe_information(_load_gbfs_records(spark, folder))


def status_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return all GBFS status records with a ``matched`` flag, enriching matches with station information."""
    records = materialize(_load_gbfs_records(spark, folder))
    matched = feeds.enrich_status(records).withColumn("matched", F.lit(True))
    unmatched = (
        feeds.unmatched_status(records)
        .drop(*feeds.INFORMATION_COLUMNS)
        .withColumn("matched", F.lit(False))
    )
    return feeds.union_feeds(matched, unmatched).select(
        *feeds.RECORD_COLUMNS, "matched"
    )


def all_feed_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Union the conformed station records of every page, poll and city, keeping duplicates."""
    return feeds.conform_stations(load_feed_records(Dataset(spark, folder))).select(
        *feeds.RECORD_COLUMNS
    )


def packed_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each poll's full station records (paged or GBFS) into a JSON snapshot with a station count."""
    stations = feeds.conform_stations(
        materialize(load_feed_records(Dataset(spark, folder)))
    )
    poll_snapshots = snapshots.pack_snapshots(stations, feeds.RECORD_KEYS)
    return poll_snapshots.select(
        *feeds.POLL_KEYS,
        F.size("stations").alias("stations"),
        F.to_json("stations").alias("snapshot"),
    )


def encoded_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the key and JSON payload of each poll's message without publishing it."""
    string_columns = [F.col(name).cast("string") for name in ("message_key", "payload")]
    return _build_messages(Dataset(spark, folder)).select("poll_id", *string_columns)


def published_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every poll's message and list the messages in the topic."""
    data = Dataset(spark, folder)
    topic = FolderTopic(spark, data.new_folder("topic"))
    topic.publish(_build_messages(data))
    return topic.read().select(
        F.col("message_key").cast("string").alias("city"), "poll_id", "published_at"
    )


def corrected_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingestion job with corrected timestamps and capacities, and return the published readings."""
    data = Dataset(spark, folder)
    topic = FolderTopic(spark, data.new_folder("topic"))
    ingest_to_topic(data, topic, corrected=True)
    return snapshots.to_observations(topic.read()).select(
        "city", *snapshots.OBSERVED_COLUMNS
    )


def decoded_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each message and return its city and station count."""
    decoded = snapshots.decode_snapshots(
        Dataset(spark, folder).documents(SNAPSHOT_MESSAGES), ["station_id"]
    )
    return decoded.select(
        "message_id", "city", F.array_size("stations").alias("stations")
    )


def message_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each message's stations into rows with all eleven schema fields."""
    return snapshots.decode_station_elements(
        Dataset(spark, folder).documents(SNAPSHOT_MESSAGES)
    )


def message_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the stored messages into flat readings in batch mode."""
    return snapshots.to_observations(
        Dataset(spark, folder).documents(SNAPSHOT_MESSAGES)
    )


def message_report_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct epoch string in the messages with its count and parsed timestamp."""
    elements = snapshots.decode_station_elements(
        Dataset(spark, folder).documents(SNAPSHOT_MESSAGES), ["last_reported"]
    )
    epoch_counts = elements.groupBy(F.col("last_reported").alias("epoch_text")).agg(
        F.count("*").alias("elements")
    )
    return epoch_counts.withColumn(
        "reported_at", epoch_to_timestamp(F.col("epoch_text"))
    )
