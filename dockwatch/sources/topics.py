"""Topics for snapshot messages, backed by Kafka or a Parquet folder."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch import files
from dockwatch.functions.times import DAY, epoch_day, day_of
from dockwatch.schemas import PUBLISHED_MESSAGES, SNAPSHOT_MESSAGES
from dockwatch.scratch import staged
from dockwatch.sources.logs import create_file_stream_reader

_POLL_KEYS = ["poll_id", "message_key"]


class Topic(ABC):
    """A topic of messages keyed by city, where each poll of a city is published once."""

    def publish(self, messages: DataFrame) -> None:
        """Publish ``PUBLISHED_MESSAGES`` rows, skipping polls that are already in the topic."""
        with staged(PUBLISHED_MESSAGES.conform(messages)) as incoming_df:
            first_day = incoming_df.agg(F.min(epoch_day("published_at"))).first()[0]
            if first_day is not None:
                # Look back one day: a late-arriving response can move a poll's timestamp past midnight.
                published_polls = self.sent_polls(first_day - 1)
                self._send(
                    PUBLISHED_MESSAGES.conform(
                        incoming_df.join(published_polls, _POLL_KEYS, "left_anti")
                    )
                )

    @abstractmethod
    def sent_polls(self, first_day: int) -> DataFrame:
        """Return ``poll_id`` and ``message_key`` from epoch day ``first_day`` on, without scanning earlier messages."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Subscribe to the topic and return a stream with the ``SNAPSHOT_MESSAGES`` columns."""

    @abstractmethod
    def _send(self, messages: DataFrame) -> None:
        """Append messages to the topic."""


class FolderTopic(Topic):
    """An append-only folder of messages, partitioned by day. A micro-batch reads at most ``max_files`` files."""

    def __init__(
        self, spark: SparkSession, path: str, max_files: int | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.max_files = max_files

    def publish(self, messages: DataFrame) -> None:
        if files.list_data_names(self.spark, self.path):
            super().publish(messages)
        else:
            self._send(PUBLISHED_MESSAGES.conform(messages))

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self._scan().drop("day")

    def sent_polls(self, first_day: int) -> DataFrame:
        return self._scan().filter(F.unix_date("day") >= first_day).select(_POLL_KEYS)

    def stream(self) -> DataFrame:
        files.create_directory(self.spark, self.path)
        reader = create_file_stream_reader(
            self.spark, SNAPSHOT_MESSAGES.schema, self.max_files
        )
        return reader.parquet(self.path, recursiveFileLookup=True)

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(PUBLISHED_MESSAGES.schema).parquet(self.path)

    def _send(self, messages: DataFrame) -> None:
        messages.withColumn("day", day_of("published_at")).write.mode(
            "append"
        ).partitionBy("day").parquet(self.path)


class KafkaTopic(Topic):
    """A topic accessed through Spark's Kafka connector. Delivery is at-least-once: a task retry can send duplicates.

    A city's messages share a partition, so their offsets give the arrival order. The poll ID is stored in a header.
    """

    def __init__(
        self, spark: SparkSession, bootstrap_servers: str, name: str, **options: str
    ) -> None:
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **options}

    def sent_polls(self, first_day: int) -> DataFrame:
        start_millis = max(first_day, 0) * DAY * 1000
        start_options = {
            "startingTimestamp": str(start_millis),
            "startingOffsetsByTimestampStrategy": "latest",
        }
        options = {
            **self.options,
            "subscribe": self.name,
            "includeHeaders": "true",
            **start_options,
        }
        header_values = F.filter("headers", lambda header: header["key"] == "poll_id")[
            "value"
        ]
        poll_id = F.get(header_values, 0).cast("string").try_cast("long")
        return (
            self.spark.read.load(format="kafka", **options)
            .select(poll_id, "key")
            .toDF(*_POLL_KEYS)
        )

    def stream(self) -> DataFrame:
        options = {"subscribe": self.name, "startingOffsets": "latest", **self.options}
        return self.spark.readStream.load(format="kafka", **options).select(
            F.col("offset").alias("message_id"),
            F.col("timestamp").alias("published_at"),
            F.col("key").alias("message_key"),
            F.col("value").alias("payload"),
        )

    def _send(self, messages: DataFrame) -> None:
        header = F.struct(
            F.lit("poll_id").alias("key"),
            F.col("poll_id").cast("string").cast("binary").alias("value"),
        )
        records = messages.select("message_key", "payload", F.array(header)).toDF(
            "key", "value", "headers"
        )
        records.write.save(
            format="kafka", mode="append", topic=self.name, **self.options
        )
