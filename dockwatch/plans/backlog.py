"""Outage recovery: publish missing messages, then consume the topic backlog in size-limited batches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch import files
from dockwatch.operators.receipts import build_message_receipts
from dockwatch.plans.ingest import ingest_feeds
from dockwatch.plans.quarantine import Quarantine
from dockwatch.scratch import materialize, new_scratch_path
from dockwatch.sources.logs import AppendOnlyLog
from dockwatch.sources.topics import FolderTopic
from dockwatch.streaming.replay import Replay
from dockwatch.streaming.sinks import for_each_batch

_POLL_KEYS = ["poll_id", "message_key"]
_DEFAULT_BATCHES = 4


def process_backlog(
    responses: DataFrame,
    registry: DataFrame,
    topic: FolderTopic,
    quarantine: Quarantine,
    consumed_log: AppendOnlyLog,
    max_messages: int | None = None,
) -> None:
    """Rerun ingestion, then append a ``CONSUMED_POLL_SCHEMA`` row for each message not yet in the log.

    ``publish_run`` is 1 for messages already in the topic and 2 for those published by this run. Batch size
    is capped at ``max_messages`` (default: a quarter of the backlog). Message order is preserved per city.
    """
    files.create_directory(topic.spark, topic.path)
    existing_polls = materialize(
        topic.read().select(*_POLL_KEYS, F.lit(1).alias("publish_run")), "earlier-polls"
    )
    ingest_feeds(responses, registry, topic, quarantine)

    consumed_polls = consumed_log.read().withColumn(
        "message_key", F.col("city").cast("binary")
    )
    backlog = (
        topic.read()
        .join(consumed_polls, _POLL_KEYS, "left_anti")
        .join(existing_polls, _POLL_KEYS, "left")
        .fillna(2, "publish_run")
    )
    if not (backlog_size := backlog.count()):
        return
    replay = Replay.paced(
        backlog,
        ["publish_run", *_POLL_KEYS],
        max_messages or math.ceil(backlog_size / _DEFAULT_BATCHES),
    )
    first_batch_no = (consumed_polls.agg(F.max("batch_no")).first()[0] or 0) + 1

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        consumed_log.write_batch(
            batch.withColumn("batch_no", F.lit(first_batch_no + batch_id)),
            first_batch_no + batch_id,
        )

    replay.feed(
        for_each_batch(
            build_message_receipts(replay.stream()),
            process_batch,
            new_scratch_path(topic.spark, "checkpoint"),
        )
    )
