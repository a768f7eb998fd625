"""As-of join of GBFS status to the latest GBFS information, matching by time rather than by poll."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockwatch.operators.feeds import (
    parse_gbfs_records,
    filter_records_by_kind,
    route_feeds,
    union_feeds,
)
from dockwatch.operators.keyed import get_latest_per_key
from dockwatch.operators.timeline import Timeline
from dockwatch.schemas import STATION_KEYS
from dockwatch.scratch import staged
from dockwatch.sources.tables import Table
from dockwatch.streaming.handover import BatchStateStore
from dockwatch.streaming.sinks import for_each_batch

# On equal timestamps "information" sorts before "status", so a status matches information fetched at the same time.
_ORDER_COLUMNS = ("fetched_at", "kind", "response_id", "pos")


def split_gbfs_streams(
    responses: DataFrame, registry: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split incoming responses into a stream of status records and a stream of information records."""
    routed_df = route_feeds(responses, registry)
    status = parse_gbfs_records(routed_df, ["station_id", "bikes"])
    information = parse_gbfs_records(
        routed_df, ["station_id", "station_name", "capacity"]
    )
    return filter_records_by_kind(status, "status"), filter_records_by_kind(
        information, "information"
    )


def _join_as_of(records: DataFrame, max_age_micros: int) -> DataFrame:
    """As-of join status records to information, keeping rows where either side is from the current batch."""
    info_struct = F.struct(
        F.col("fetched_at").alias("information_at"), "station_name", "capacity", "fresh"
    )
    info_or_null = F.when(F.col("kind") == "information", info_struct)
    status = (
        Timeline(records, STATION_KEYS, _ORDER_COLUMNS)
        .carried(records, match=info_or_null)
        .filter(F.col("kind") == "status")
    )
    age_micros = F.unix_micros("fetched_at") - F.unix_micros("match.information_at")
    return (
        status.withColumn("match", F.when(age_micros <= max_age_micros, F.col("match")))
        .filter(F.col("fresh") | F.col("match.fresh"))
        .withColumns(
            {
                name: F.col("match")[name]
                for name in ("information_at", "station_name", "capacity")
            }
        )
    )


def start_gbfs_join(
    status: DataFrame,
    information: DataFrame,
    enriched: Table,
    checkpoint: str,
    max_age_seconds: int = 600,
    trigger: str | None = None,
) -> StreamingQuery:
    """Enrich each status record with its station's latest information, if at most ``max_age_seconds`` old.

    The streams come from :func:`split_gbfs_streams` and advance together in ``fetched_at`` order. A
    stream-stream join would emit every match in range and buffer results until its watermark passes.
    Instead, the streams are unioned and information is forward-filled, so records are written immediately.

    The state is one recent information record per station, plus the status records with the latest
    timestamp, which are updated if information with that same timestamp arrives in a later batch.
    """
    state_store = BatchStateStore(checkpoint)
    max_age_micros = max_age_seconds * 1_000_000
    combined_df = union_feeds(
        status.select(*STATION_KEYS, *_ORDER_COLUMNS, "bikes"),
        information.select(*STATION_KEYS, *_ORDER_COLUMNS, "station_name", "capacity"),
    )
    fetched_micros = F.unix_micros("fetched_at")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(state_store.prepend(batch_df, batch_id)) as records:
            latest_micros = records.agg(F.max(fetched_micros)).first()[0] or 0
            enriched.upsert_increment(_join_as_of(records, max_age_micros))
            recent_info = records.filter(
                (F.col("kind") == "information")
                & (fetched_micros >= latest_micros - max_age_micros)
            )
            pending_status = records.filter(
                (F.col("kind") == "status") & (fetched_micros == latest_micros)
            )
            state_store.leave(
                get_latest_per_key(recent_info, STATION_KEYS, _ORDER_COLUMNS)
                .unionByName(pending_status)
                .drop("fresh"),
                batch_id,
            )

    enriched.prepare()
    return for_each_batch(
        combined_df.filter(F.col("station_id").isNotNull()),
        process_batch,
        checkpoint,
        trigger,
    )
