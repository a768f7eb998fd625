"""Normalization of raw responses from five feed layouts into a single station table.

Each body is parsed once, using the union of the dialect schemas for pages. Each column is then mapped
to its source field by the city's layout. To support another provider, add an entry to ``DIALECTS``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from dockwatch.functions.documents import (
    build_nested_struct,
    quote_field_path,
    with_columns_evaluated_once,
    with_parsed_document,
)
from dockwatch.functions.times import iso_to_epoch
from dockwatch.operators.keyed import get_latest_per_key
from dockwatch.schemas import (
    LONG,
    STATION_COLUMNS,
    STATION_FIELDS,
    STATION_TYPES,
    TEXT,
    struct_of,
)
from dockwatch.scratch import materialize

POLL_KEYS = ("city", "poll_id")
RECORD_KEYS = ("response_id", "pos")
RECORD_COLUMNS = (*RECORD_KEYS, "poll_id", "city", *STATION_COLUMNS)
INFORMATION_COLUMNS = ("station_name", "lat", "lon", "capacity")

# Placeholder schema for callers that only count records.
_PLACEHOLDER_RECORD_SCHEMA = struct_of(nothing=LONG)


@dataclass(frozen=True)
class RecordLayout:
    """Maps station columns to a provider's source fields. Columns not in ``renamed`` use GBFS field names."""

    renamed: Mapping[str, str]
    iso_times: bool = False
    capacity_is_free_docks: bool = False

    @property
    def fields(self) -> dict[str, str]:
        return STATION_FIELDS | dict(self.renamed)


GBFS_LAYOUT = RecordLayout({})

# Field mappings for the four paged open-data portal formats, keyed by the name of their station ID field.
DIALECTS = {
    "stationcode": RecordLayout(
        {
            "station_id": "stationcode",
            "lat": "coordonnees_geo.lat",
            "lon": "coordonnees_geo.lon",
            "bikes": "numbikesavailable",
            "last_reported": "duedate",
        },
        iso_times=True,
    ),
    "libelle": RecordLayout(
        {
            "station_id": "libelle",
            "station_name": "nom",
            "lat": "geo.lat",
            "lon": "geo.lon",
            "capacity": "nbplacesdispo",
            "bikes": "nbvelosdispo",
            "last_reported": "datemiseajour",
        },
        iso_times=True,
        capacity_is_free_docks=True,
    ),
    "number": RecordLayout(
        {
            "station_id": "number",
            "lat": "position.lat",
            "lon": "position.lon",
            "capacity": "bike_stands",
            "bikes": "available_bikes",
            "last_reported": "last_update",
        },
        iso_times=True,
    ),
    "id": RecordLayout(
        {
            "station_id": "id",
            "station_name": "na",
            "lat": "la",
            "lon": "lg",
            "capacity": "to",
            "bikes": "av",
        }
    ),
}
DEFAULT_DIALECT = "stationcode"


def is_accepted() -> Column:
    """Return a predicate that is true for rows that passed validation."""
    return F.col("verdict") == "accepted"


def filter_by_kind(rows: DataFrame, *kinds: str) -> DataFrame:
    """Filter responses, or their records, to the given response kinds."""
    return rows.filter(F.col("kind").isin(*kinds))


def route_feeds(
    responses: DataFrame,
    registry: DataFrame,
    dialects: Mapping[str, RecordLayout] = DIALECTS,
) -> DataFrame:
    """Add each response's ``route`` (``gbfs`` or ``paged``) and ``layout``; both are null if the city is unknown.

    The registry grows with the number of cities, so Spark decides from its size whether to broadcast it.
    """
    is_gbfs = F.col("url").contains(".json")
    dialect = F.when(F.col("dialect").isin(*dialects), F.col("dialect")).otherwise(
        DEFAULT_DIALECT
    )
    routes = registry.select(
        "city",
        F.when(is_gbfs, "gbfs").otherwise("paged").alias("route"),
        F.when(is_gbfs, "gbfs").otherwise(dialect).alias("layout"),
    )
    return responses.join(routes, "city", "left")


def _build_gbfs_schema(record_type: DataType) -> StructType:
    return struct_of(data=struct_of(stations=ArrayType(record_type)))


def _parse_and_validate(
    routed_responses: DataFrame,
    schema: StructType,
    records_expr: str,
    total_count: str = "NULL",
) -> DataFrame:
    verdict_expr = """CASE
        WHEN route IS NULL THEN 'unknown_city'
        WHEN document IS NULL THEN 'unreadable'
        WHEN records IS NULL THEN 'no_data'
        ELSE 'accepted'
    END"""
    validation_columns = {
        "verdict": F.expr(verdict_expr),
        "total_count": F.expr(
            f"if(records IS NULL, NULL, try_cast({total_count} AS INT))"
        ),
        "body": F.expr("if(records IS NULL, body, NULL)"),
    }
    documents = with_parsed_document(routed_responses, F.col("body"), schema)
    return (
        documents.withColumn("records", F.expr(records_expr))
        .withColumns(validation_columns)
        .drop("document")
    )


def _validate_paged_responses(
    routed_responses: DataFrame, record_type: DataType
) -> DataFrame:
    schema = struct_of(total_count=LONG, results=ArrayType(record_type))
    records_expr = "if(route = 'paged' AND document.total_count IS NOT NULL, document.results, NULL)"
    return _parse_and_validate(
        routed_responses.filter("kind = 'page'"),
        schema,
        records_expr,
        "document.total_count",
    )


def _validate_gbfs_responses(
    routed_responses: DataFrame, record_type: DataType
) -> DataFrame:
    records_expr = "if(route = 'gbfs' AND kind IN ('information', 'status'), document.data.stations, NULL)"
    return _parse_and_validate(
        routed_responses.filter("kind <> 'page'"),
        _build_gbfs_schema(record_type),
        records_expr,
    )


def validate_responses(
    routed_responses: DataFrame, record_type: DataType = _PLACEHOLDER_RECORD_SCHEMA
) -> DataFrame:
    """Add each routed response's ``verdict`` and, if it is accepted, its ``records`` and ``total_count``.

    The verdict is the first of ``unknown_city``, ``unreadable``, ``no_data`` and ``accepted``
    that applies. The raw ``body`` is retained only for rejected responses.
    """
    return union_feeds(
        _validate_paged_responses(routed_responses, record_type),
        _validate_gbfs_responses(routed_responses, record_type),
    )


def _build_record_schema(
    layouts: Iterable[RecordLayout], columns: Iterable[str]
) -> StructType:
    return build_nested_struct(
        (layout.fields[column], STATION_TYPES[column])
        for layout in layouts
        for column in columns
    )


def _explode_records(
    validated_responses: DataFrame, column_exprs: Mapping[str, Column]
) -> DataFrame:
    records = validated_responses.select(
        "*", F.posexplode_outer("records").alias("pos", "record")
    ).drop("records")
    return with_columns_evaluated_once(records, column_exprs).drop("record")


def _resolve_dialect_column(
    column: str, dialects: Mapping[str, RecordLayout]
) -> Column:
    """Resolve a station column to its source field in the row's dialect."""
    cases = (
        f"WHEN {name!r} THEN record.{quote_field_path(layout.fields[column])}"
        for name, layout in dialects.items()
    )
    return F.expr(f"CASE layout {' '.join(cases)} END")


def parse_paged_records(
    routed_responses: DataFrame,
    columns: Sequence[str] = STATION_COLUMNS,
    dialects: Mapping[str, RecordLayout] = DIALECTS,
    corrected: bool = False,
) -> DataFrame:
    """Parse routed page responses into records. See :func:`feed_records` for the output format."""
    column_exprs = {
        column: _resolve_dialect_column(column, dialects)
        for column in [*columns, "bikes"]
    }
    if "last_reported" in column_exprs:
        raw_timestamp = column_exprs["last_reported"]
        has_iso_times = F.col("layout").isin(
            [name for name, layout in dialects.items() if layout.iso_times]
        )
        column_exprs["last_reported"] = F.when(
            has_iso_times, iso_to_epoch(raw_timestamp, corrected)
        ).otherwise(raw_timestamp)
    if "capacity" in column_exprs and corrected:
        reports_free_docks = F.col("layout").isin(
            [name for name, layout in dialects.items() if layout.capacity_is_free_docks]
        )
        column_exprs["capacity"] = F.try_add(
            column_exprs["capacity"],
            F.when(reports_free_docks, column_exprs["bikes"]).otherwise(0),
        )
    validated_responses = _validate_paged_responses(
        routed_responses, _build_record_schema(dialects.values(), column_exprs)
    )
    return _explode_records(
        validated_responses, {column: column_exprs[column] for column in columns}
    )


def parse_gbfs_records(
    routed_responses: DataFrame, columns: Sequence[str] = STATION_COLUMNS
) -> DataFrame:
    """Parse routed non-page responses into GBFS records. See :func:`feed_records` for the output format."""
    validated_responses = _validate_gbfs_responses(
        routed_responses, _build_record_schema([GBFS_LAYOUT], columns)
    )
    return _explode_records(
        validated_responses,
        {column: F.col(f"record.{GBFS_LAYOUT.fields[column]}") for column in columns},
    )


def feed_records(
    responses: DataFrame,
    registry: DataFrame,
    columns: Sequence[str] = STATION_COLUMNS,
    dialects: Mapping[str, RecordLayout] = DIALECTS,
    corrected: bool = False,
) -> DataFrame:
    """Return one row per record, with its response's columns and ``verdict``, its ``pos`` and the station ``columns``.

    A rejected or empty response produces one row with a null ``pos``. With ``corrected``, UTC offsets in
    ISO timestamps are applied, and the bike count is added to capacities that only count free docks.
    """
    routed_responses = route_feeds(responses, registry, dialects)
    return union_feeds(
        parse_paged_records(routed_responses, columns, dialects, corrected),
        parse_gbfs_records(routed_responses, columns),
    )


def filter_records_by_kind(records: DataFrame, kind: str) -> DataFrame:
    """Filter :func:`feed_records` to one response kind, dropping placeholder rows for empty or rejected responses."""
    return filter_by_kind(records, kind).filter(F.col("pos").isNotNull())


def is_first_response_row() -> Column:
    """Return a predicate that is true for exactly one :func:`feed_records` row per response."""
    return F.col("pos").isNull() | (F.col("pos") == 0)


def dedupe_information(records: DataFrame) -> DataFrame:
    """Deduplicate information records by poll and station, keeping the last one received."""
    keys = [*POLL_KEYS, "station_id"]
    information = filter_records_by_kind(records, "information").filter(
        F.col("station_id").isNotNull()
    )
    candidates = information.select(*keys, *INFORMATION_COLUMNS, *RECORD_KEYS)
    return get_latest_per_key(candidates, keys, RECORD_KEYS).drop(*RECORD_KEYS)


def enrich_status(records: DataFrame) -> DataFrame:
    """Inner join status records to the same poll's information records to add name, location and capacity."""
    status = filter_records_by_kind(records, "status").drop(*INFORMATION_COLUMNS)
    return status.join(dedupe_information(records), [*POLL_KEYS, "station_id"])


def unmatched_status(records: DataFrame) -> DataFrame:
    """Return status records with no matching information record, which :func:`enrich_status` drops."""
    join_keys = [*POLL_KEYS, "station_id"]
    return filter_records_by_kind(records, "status").join(
        filter_records_by_kind(records, "information").select(join_keys),
        join_keys,
        "left_anti",
    )


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union feeds by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), feeds
    )


def conform_stations(records: DataFrame) -> DataFrame:
    """Union the paged records and enriched GBFS status records of all polls."""
    return union_feeds(filter_records_by_kind(records, "page"), enrich_status(records))


def get_accepted_responses(records: DataFrame) -> DataFrame:
    """Return one row per accepted response in the feed records."""
    return records.filter(is_accepted() & is_first_response_row())


def is_poll_delivered() -> Column:
    """Return an aggregate that is true if a poll's accepted responses include a page or both GBFS documents."""
    kind = F.col("kind")
    return F.bool_or(kind == "page") | (
        F.bool_or(kind == "information") & F.bool_or(kind == "status")
    )


def _station_lists(information: DataFrame) -> DataFrame:
    documents = with_parsed_document(
        information, F.col("body"), _build_gbfs_schema(struct_of(station_id=TEXT))
    )
    return documents.select(
        "city", "response_id", F.col("document.data.stations.station_id").alias("ids")
    )


def get_latest_listed_stations(responses: DataFrame) -> DataFrame:
    """Return the distinct stations in each city's latest parseable information document.

    A city's older documents are parsed only if its latest document fails to parse.
    """
    information = filter_by_kind(responses, "information")
    latest_response_ids = materialize(
        information.groupBy("city").agg(F.max("response_id").alias("response_id")),
        "newest",
    )
    latest_lists = materialize(
        _station_lists(
            information.join(
                latest_response_ids, latest_response_ids.columns, "left_semi"
            )
        ),
        "lists",
    )
    fallback_lists = _station_lists(
        information.join(
            latest_lists.filter(F.col("ids").isNull()), "city", "left_semi"
        )
    )
    station_lists = get_latest_per_key(
        latest_lists.unionByName(fallback_lists).filter(F.col("ids").isNotNull()),
        ["city"],
        ["response_id"],
    )
    return station_lists.select(
        "city", F.explode(F.array_distinct("ids")).alias("station_id")
    ).dropna()
