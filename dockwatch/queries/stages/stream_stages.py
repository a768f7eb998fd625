"""The single streams that the live job is made of."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch import schemas
from dockwatch.operators.availability import compute_hourly_means, latest_status
from dockwatch.operators.snapshots import ARRIVAL_ORDER, to_observations
from dockwatch.queries.live import create_message_replay, create_reading_replay
from dockwatch.sources.dataset import Dataset
from dockwatch.streaming.control import drain
from dockwatch.streaming.live import CATCH_UP_TRIGGERS, LiveJob
from dockwatch.streaming.monitors import start_hourly_means
from dockwatch.streaming.replay import Replay
from dockwatch.streaming.sinks import stream_append, stream_replace, stream_upsert


def received_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the message stream into a log, and list each message's key and size."""
    data = Dataset(spark, folder)
    replay = create_message_replay(data)
    log = data.new_log(schemas.SNAPSHOT_MESSAGES.schema)
    replay.feed(stream_append(replay.stream(), log, data.new_checkpoint()))
    size = F.octet_length("payload").alias("payload_bytes")
    return log.read().select(
        "message_id", "published_at", F.col("message_key").cast("string"), size
    )


def streamed_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the hourly means of the message stream in an empty hourly table."""
    data = Dataset(spark, folder)
    replay = create_message_replay(data)
    hourly = data.new_table(schemas.COUNTED_HOURS)
    replay.feed(
        start_hourly_means(
            to_observations(replay.stream()), hourly, data.new_checkpoint()
        )
    )
    return hourly.read()


def streamed_state(spark: SparkSession, folder: str) -> DataFrame:
    """Keep each station's last arrival in the message stream in an empty current state table."""
    data = Dataset(spark, folder)
    replay = create_message_replay(data)
    state = data.new_table(schemas.STATION_STATE)
    last_arrivals = latest_status(to_observations(replay.stream()), ARRIVAL_ORDER)
    replay.feed(stream_replace(last_arrivals, state, data.new_checkpoint()))
    return state.read()


def hours_extended_by_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the reading log into a copy of the hourly table, keeping the rows that it doesn't touch."""
    data = Dataset(spark, folder)
    replay = create_reading_replay(data)
    hourly = data.working_copy(schemas.STATION_HOURS)
    replay.feed(
        stream_upsert(
            compute_hourly_means(replay.stream()), hourly, data.new_checkpoint()
        )
    )
    return hourly.read()


def state_replaced_by_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the reading log over a copy of the current state table, leaving no earlier row."""
    data = Dataset(spark, folder)
    replay = create_reading_replay(data)
    state = data.working_copy(schemas.STATION_STATE)
    replay.feed(
        stream_replace(
            latest_status(replay.stream(), order=["seq"]), state, data.new_checkpoint()
        )
    )
    return state.read()


def hours_from_reversed_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the reading log newest first, as a backfill does. Readings of any age revise their hour."""
    data = Dataset(spark, folder)
    replay = Replay.in_order(data.read(schemas.STATION_READINGS), "seq", reverse=True)
    hourly = data.new_table(schemas.COUNTED_HOURS)
    replay.feed(start_hourly_means(replay.stream(), hourly, data.new_checkpoint()))
    return hourly.read()


def resumed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the decoding stream after its first batch, resume it from its checkpoint, and return its log."""
    data = Dataset(spark, folder)
    replay = create_message_replay(data)
    log = data.new_log(schemas.OBSERVATION_SCHEMA)
    checkpoint = data.new_checkpoint()
    replay.release()
    drain([stream_append(to_observations(replay.stream()), log, checkpoint)])
    replay.feed(stream_append(to_observations(replay.stream()), log, checkpoint))
    return log.read()


def live_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the live job's concurrent queries on empty tables, and count each city's rows in each output."""
    data = Dataset(spark, folder)
    hourly = data.new_table(schemas.STATION_HOURS)
    state = data.new_table(schemas.STATION_STATE)
    replay = create_message_replay(data)
    job = LiveJob(hourly, state, data.new_folder("live"))
    replay.feed(*job.start(replay.stream(), CATCH_UP_TRIGGERS))
    outputs = {
        "hourly": hourly,
        "state": state,
        "readings": job.log("readings"),
        "quarantine": job.log("quarantine"),
    }
    tagged = (
        output.read().select(F.lit(name).alias("output"), "city")
        for name, output in outputs.items()
    )
    return (
        reduce(DataFrame.unionByName, tagged)
        .groupBy("output", "city")
        .agg(F.count("*").alias("stored_rows"))
    )
