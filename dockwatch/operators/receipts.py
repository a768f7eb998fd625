"""Track consumed messages and consumer lag for the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.times import seconds_between
from dockwatch.operators.snapshots import decode_snapshots, sum_station_bikes


def build_message_receipts(messages: DataFrame) -> DataFrame:
    """Replace each message's payload with its ``city``, ``readings`` count and ``total_bikes``."""
    summary_cols = {
        "readings": F.coalesce(F.array_size("stations"), F.lit(0)).cast("long"),
        "total_bikes": sum_station_bikes(),
    }
    return (
        decode_snapshots(messages, ["bikes"])
        .withColumns(summary_cols)
        .drop("payload", "stations")
    )


def compute_consumer_lag(messages: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute consumed and pending counts and the age of the oldest pending message, per message key.

    Age is relative to the topic's latest message. Keys that aren't valid UTF-8 are treated as null.
    """
    latest_published_at = F.timestamp_micros(
        F.lit(messages.agg(F.unix_micros(F.max("published_at"))).first()[0]).cast(
            "long"
        )
    )
    joined_df = messages.join(
        receipts.select("message_id", F.col("message_id").alias("receipt")),
        "message_id",
        "left",
    )
    is_pending = F.col("receipt").isNull()
    lag_seconds = seconds_between(
        F.min(F.when(is_pending, F.col("published_at"))), latest_published_at
    )
    return joined_df.groupBy(
        F.try_validate_utf8(F.col("message_key").cast("string")).alias("city")
    ).agg(
        F.count("receipt").alias("consumed"),
        F.count_if(is_pending).alias("pending"),
        F.max("receipt").alias("consumed_id"),
        F.max("message_id").alias("newest_id"),
        F.coalesce(lag_seconds, F.lit(0)).alias("lag_seconds"),
    )
