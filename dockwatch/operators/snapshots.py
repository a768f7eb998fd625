"""Encode stations as snapshot messages and decode messages into readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from dockwatch.functions.documents import (
    VARIANT_TYPE,
    with_columns_evaluated_once,
    with_parsed_document,
)
from dockwatch.functions.times import epoch_to_timestamp
from dockwatch.operators.feeds import (
    POLL_KEYS,
    RECORD_KEYS,
    get_accepted_responses,
    conform_stations,
    is_poll_delivered,
    union_feeds,
)
from dockwatch.schemas import (
    SNAPSHOT_STATION_SCHEMA,
    STATION_COLUMNS,
    STATION_FIELDS,
    TEXT,
    struct_of,
)

OBSERVED_COLUMNS = ("station_id", "bikes", "capacity", "last_reported")

# Sort columns that put decoded elements in arrival order.
ARRIVAL_ORDER = ("message_id", "pos")

# A reading's seq bit-packs its batch, task and row numbers, with room for 32 years of two-minute batches.
_TASKS_PER_BATCH = 1 << 10
_ROWS_PER_TASK = 1 << 30

_FIELD_TO_COLUMN = {
    field: column for column, field in STATION_FIELDS.items() if field != column
}


def pack_snapshots(
    stations: DataFrame, record_keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Collect the rows of each city and poll into a ``stations`` array, using the message field names.

    A row whose last ``record_keys`` column is null contributes only to ``aggregates``. Elements are sorted by
    ``record_keys``, so retries produce identical bytes. Each poll is one message, so it must fit in one task.
    """
    fields = [
        f"{column} AS {field}"
        for column, field in STATION_FIELDS.items()
        if column in stations.columns
    ]
    keyed_element = F.struct(
        *record_keys, F.expr(f"struct({', '.join(fields)})").alias("element")
    )
    elements = F.sort_array(
        F.collect_list(F.when(F.col(record_keys[-1]).isNotNull(), keyed_element))
    ).element
    return stations.groupBy(*POLL_KEYS).agg(elements.alias("stations"), *aggregates)


def encode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Replace ``city`` and ``stations`` with a UTF-8 ``message_key`` and a JSON ``payload``."""
    document = F.struct("stations", "city")
    encoded_columns = {
        "message_key": F.col("city").cast("binary"),
        "payload": F.to_json(document).cast("binary"),
    }
    return snapshots.withColumns(encoded_columns).drop("city", "stations")


def build_poll_messages(records: DataFrame) -> DataFrame:
    """Build one message per delivered poll from materialized feed records. A message may have no stations.

    The message id and timestamp come from the poll's last accepted response.
    """
    stations = conform_stations(records)
    responses = get_accepted_responses(records).select(
        *POLL_KEYS, "response_id", "kind", "fetched_at"
    )
    snapshots = pack_snapshots(
        union_feeds(stations, responses),
        RECORD_KEYS,
        F.max("response_id").alias("message_id"),
        F.max("fetched_at").alias("published_at"),
        (is_poll_delivered() | (F.count("pos") > 0)).alias("delivered"),
    )
    return encode_snapshots(snapshots.filter("delivered").drop("delivered"))


def rebuild_messages(readings: DataFrame) -> DataFrame:
    """Rebuild one message per city and poll time from a reading log, deduplicating the readings."""
    columns = {
        "poll_id": F.unix_micros("polled_at"),
        "last_reported": F.unix_seconds("last_reported").cast("string"),
    }
    stations = readings.filter(F.col("city").isNotNull()).withColumns(columns)
    snapshots = pack_snapshots(
        stations.repartition(*POLL_KEYS).distinct(),
        ["seq"],
        F.min("seq").alias("message_id"),
        F.min("polled_at").alias("published_at"),
    )
    return encode_snapshots(snapshots)


def decode_snapshots(
    messages: DataFrame,
    columns: Sequence[str] = STATION_COLUMNS,
    raw_fields: Sequence[str] = (),
) -> DataFrame:
    """Parse the payload into ``city`` and a ``stations`` array, keeping only the fields mapped to ``columns``.

    Both are null unless the payload is a single complete JSON object. ``raw_fields`` are also kept, as variants.
    """
    element_schema = StructType(
        [SNAPSHOT_STATION_SCHEMA[STATION_FIELDS[column]] for column in columns]
    )
    for name in raw_fields:
        element_schema.add(name, VARIANT_TYPE)
    schema = struct_of(stations=ArrayType(element_schema), city=TEXT)
    return (
        with_parsed_document(messages, F.col("payload").cast("string"), schema)
        .select("*", "document.*")
        .drop("document")
    )


def explode_stations(snapshots: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``stations`` into one row per element, with its ``pos`` and station columns.

    With ``keep_empty``, a snapshot without elements produces one row of nulls.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return (
        snapshots.select("*", explode("stations").alias("pos", "element"))
        .select("*", "element.*")
        .drop("message_key", "payload", "stations", "element")
        .withColumnsRenamed(_FIELD_TO_COLUMN)
    )


def decode_station_elements(
    messages: DataFrame, columns: Sequence[str] = STATION_COLUMNS
) -> DataFrame:
    """Decode and explode messages into ``message_id``, ``pos``, ``published_at``, ``city`` and ``columns``."""
    elements = explode_stations(decode_snapshots(messages, columns))
    return elements.select(*ARRIVAL_ORDER, "published_at", "city", *columns)


def decode_distinct_stations(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Decode messages, keeping the last element per message and non-null station id. Requires no shuffle."""
    snapshots = decode_snapshots(messages, ["station_id", *columns]).filter(
        F.col("city").isNotNull()
    )
    entries = F.expr(
        "transform(stations, (element, pos) -> struct(element.station_id AS id, pos, element AS element))"
    )
    with_sorted_entries = with_columns_evaluated_once(
        snapshots, {"entries": F.sort_array(entries)}
    )

    def is_last_for_id(entry: Column, index: Column) -> Column:
        return entry.id.isNotNull() & ~entry.id.eqNullSafe(
            F.get("entries", index + 1).id
        )

    last_by_id = F.inline(F.filter("entries", is_last_for_id).element)
    return with_sorted_entries.select(
        "message_id", "published_at", "city", last_by_id
    ).withColumnsRenamed(_FIELD_TO_COLUMN)


def with_report_time(stations: DataFrame) -> DataFrame:
    """Convert ``last_reported`` from an epoch string to a timestamp."""
    renamed = stations.withColumnRenamed("last_reported", "epoch_text")
    return with_columns_evaluated_once(
        renamed, {"last_reported": epoch_to_timestamp(F.col("epoch_text"))}
    ).drop("epoch_text")


def to_observations(messages: DataFrame) -> DataFrame:
    """Decode a batch or stream of messages into readings."""
    return with_report_time(decode_station_elements(messages, OBSERVED_COLUMNS))


def with_arrival_order(observations: DataFrame, batch_id: int) -> DataFrame:
    """Add ``seq`` and ``polled_at`` so that a batch of decoded readings can be appended to a reading log.

    ``seq`` increases by batch, then ``message_id``, then ``pos``, regardless of how large the ids are.
    """
    num_partitions = min(
        int(observations.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _TASKS_PER_BATCH,
    )
    sorted_observations = observations.repartitionByRange(
        num_partitions, *ARRIVAL_ORDER
    ).sortWithinPartitions(*ARRIVAL_ORDER)
    task_id = F.spark_partition_id().cast("long") + batch_id * _TASKS_PER_BATCH
    seq = task_id * _ROWS_PER_TASK + F.monotonically_increasing_id() % _ROWS_PER_TASK
    return sorted_observations.withColumns(
        {"seq": seq, "polled_at": F.date_trunc("second", "published_at")}
    )


def require_arrival_order(readings: DataFrame) -> DataFrame:
    """Fail if ``seq`` or ``polled_at`` is null. A column missing from a file would otherwise silently read as null."""
    has_arrival_order = F.col("seq").isNotNull() & F.col("polled_at").isNotNull()
    return readings.filter(
        F.assert_true(
            has_arrival_order,
            "The source isn't a reading log: it lacks seq or polled_at",
        ).isNull()
    )


def sum_station_bikes() -> Column:
    """Sum the non-null bike counts in a decoded ``stations`` array; null if there are none."""
    bikes = F.col("stations.num_bikes_available").cast("array<long>")
    return F.aggregate(
        bikes, F.lit(None).cast("long"), lambda acc, x: F.coalesce(acc + x, acc, x)
    )


def summarise_rebuilt_messages(messages: DataFrame) -> DataFrame:
    """Add ``city``, ``stations``, ``total_bikes`` and ``newest_report`` to the output of :func:`rebuild_messages`."""
    epochs = F.col("stations.last_reported").cast("array<long>")
    summary_columns = {
        "stations": F.array_size("stations"),
        "total_bikes": sum_station_bikes(),
        "newest_report": F.timestamp_seconds(F.array_max(epochs)),
    }
    return decode_snapshots(messages, ["bikes", "last_reported"]).withColumns(
        summary_columns
    )
