"""Factory functions that open tables and topics by URI."""

from __future__ import annotations

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import SparkSession

from dockwatch.schemas import TableSpec
from dockwatch.sources.cassandra import CassandraTable
from dockwatch.sources.parquet import ParquetTable
from dockwatch.sources.tables import Table
from dockwatch.sources.topics import FolderTopic, KafkaTopic, Topic


def open_table(spark: SparkSession, location: str, spec: TableSpec) -> Table:
    """Open ``cassandra://keyspace/table`` as a Cassandra table, or any other location as a Parquet table."""
    uri = urlsplit(location)
    if uri.scheme == "cassandra":
        return CassandraTable(spark, uri.netloc, uri.path.strip("/"), spec)
    return ParquetTable(spark, location, spec)


def open_topic(
    spark: SparkSession, location: str, max_files: int | None = None
) -> Topic:
    """Open ``kafka://host:port/name?option=value`` as a Kafka topic, or any other location as a folder topic.

    ``max_files`` limits a folder topic's files per micro-batch. For Kafka, use the ``maxOffsetsPerTrigger`` option.
    """
    uri = urlsplit(location)
    if uri.scheme == "kafka":
        return KafkaTopic(
            spark, uri.netloc, uri.path.strip("/"), **dict(parse_qsl(uri.query))
        )
    return FolderTopic(spark, location, max_files)
