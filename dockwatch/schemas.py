"""The snapshot message schema, and the schema and keys of every stored table."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampType()
BYTES = BinaryType()

# Station IDs are not unique across cities, so stations need a composite key.
STATION_KEYS = ("city", "station_id")


def struct_of(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and key columns. Tables with a ``time_column`` are partitioned by day."""

    name: str
    schema: StructType
    keys: tuple[str, ...]
    time_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to their declared types."""
        return df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )

    def extended(self, name: str, **columns: DataType) -> TableSpec:
        """Return a renamed copy of this spec with extra columns appended."""
        return replace(
            self, name=name, schema=StructType([*self.schema, *struct_of(**columns)])
        )

    def counted(self, name: str, *count_columns: str) -> TableSpec:
        """Return a renamed copy of this spec with count columns inserted after the key columns."""
        fields = list(self.schema)
        fields[len(self.keys) : len(self.keys)] = [
            StructField(column, LONG) for column in count_columns
        ]
        return replace(self, name=name, schema=StructType(fields))


# One station in a snapshot message ``{"stations": [...], "city": ...}``, using GBFS field names.
SNAPSHOT_STATION_SCHEMA = struct_of(
    is_installed=INT,
    is_renting=INT,
    is_returning=INT,
    last_reported=TEXT,
    num_bikes_available=INT,
    num_docks_available=INT,
    station_id=TEXT,
    name=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
    capacity=INT,
)

# Maps the library's station column names to message field names.
STATION_FIELDS = {
    "station_id": "station_id",
    "station_name": "name",
    "lat": "lat",
    "lon": "lon",
    "capacity": "capacity",
    "bikes": "num_bikes_available",
    "docks": "num_docks_available",
    "is_installed": "is_installed",
    "is_renting": "is_renting",
    "is_returning": "is_returning",
    "last_reported": "last_reported",
}
STATION_COLUMNS = tuple(STATION_FIELDS)
STATION_TYPES = {
    column: SNAPSHOT_STATION_SCHEMA[field].dataType
    for column, field in STATION_FIELDS.items()
}

# Configuration

FEED_REGISTRY = TableSpec(
    "feed_registry", struct_of(city=TEXT, url=TEXT, dialect=TEXT), ("city",)
)
CITY_CODES = TableSpec(
    "city_codes", struct_of(city=TEXT, insee=TEXT, list_pos=LONG), ("city",)
)

# Raw input

FEED_RESPONSES = TableSpec(
    "feed_responses",
    struct_of(
        response_id=LONG,
        poll_id=LONG,
        city=TEXT,
        kind=TEXT,
        page_offset=INT,
        fetched_at=TIME,
        body=TEXT,
    ),
    keys=("response_id",),
    time_column="fetched_at",
)
FORECAST_RESPONSES = TableSpec(
    "forecast_responses",
    struct_of(response_id=LONG, run_at=TIME, city=TEXT, body=TEXT),
    keys=("response_id",),
    time_column="run_at",
)
SNAPSHOT_MESSAGES = TableSpec(
    "snapshot_messages",
    struct_of(message_id=LONG, published_at=TIME, message_key=BYTES, payload=BYTES),
    keys=("message_id",),
    time_column="published_at",
)
PUBLISHED_MESSAGES = SNAPSHOT_MESSAGES.extended("published_messages", poll_id=LONG)

# Stations

STATION_READINGS = TableSpec(
    "station_readings",
    struct_of(
        seq=LONG,
        city=TEXT,
        station_id=TEXT,
        bikes=INT,
        capacity=INT,
        last_reported=TIME,
        polled_at=TIME,
    ),
    keys=("seq",),
    time_column="polled_at",
)
STATION_HOURS = TableSpec(
    "station_hours",
    struct_of(
        city=TEXT, station_id=TEXT, updated_at=TIME, bikes=DOUBLE, capacity=DOUBLE
    ),
    keys=(*STATION_KEYS, "updated_at"),
    time_column="updated_at",
)
STATION_DAYS = TableSpec(
    "station_days",
    struct_of(
        city=TEXT,
        station_id=TEXT,
        updated_at=TIME,
        avg_bikes=DOUBLE,
        avg_occupancy_rate=DOUBLE,
    ),
    keys=(*STATION_KEYS, "updated_at"),
    time_column="updated_at",
)
STATION_STATE = TableSpec(
    "station_state",
    struct_of(city=TEXT, station_id=TEXT, updated_at=TIME, bikes=INT, capacity=INT),
    keys=STATION_KEYS,
)
STATION_VERSIONS = TableSpec(
    "station_versions",
    struct_of(
        city=TEXT,
        station_id=TEXT,
        version_no=INT,
        station_name=TEXT,
        lat=DOUBLE,
        lon=DOUBLE,
        capacity=INT,
        valid_from=TIME,
        valid_to=TIME,
    ),
    keys=(*STATION_KEYS, "version_no"),
)
COUNTED_HOURS = STATION_HOURS.counted("counted_hours", "readings")
UTC_HOURS = STATION_HOURS.extended("utc_hours", offset_minutes=INT)
COUNTED_DAYS = STATION_DAYS.counted("counted_days", "hourly_rows")
MERGED_STATE = STATION_STATE.extended("merged_state", outcome=TEXT)
READING_CHANGES = TableSpec(
    "reading_changes",
    struct_of(
        seq=LONG,
        city=TEXT,
        station_id=TEXT,
        polled_at=TIME,
        bikes=INT,
        capacity=INT,
        previous_bikes=INT,
        readings=LONG,
    ),
    keys=("seq",),
    time_column="polled_at",
)
STATION_SKETCHES = TableSpec(
    "station_sketches",
    struct_of(
        report_day=DateType(), samples=LONG, stations=BYTES, empty_stations=BYTES
    ),
    keys=("report_day",),
)

# Weather and predictions

WEATHER = TableSpec(
    "weather",
    struct_of(city=TEXT, forecast_at=TIME, proba_rain=INT),
    keys=("city", "forecast_at"),
)
WEATHER_HISTORY = replace(WEATHER, name="weather_history", time_column="forecast_at")
SOURCED_WEATHER_HISTORY = WEATHER_HISTORY.extended(
    "sourced_weather_history", run_at=TIME, response_id=LONG, pos=INT
)
PREDICTIONS = TableSpec(
    "predictions",
    struct_of(
        city=TEXT, station_id=TEXT, forecast_at=TIME, proba_rain=INT, prediction=DOUBLE
    ),
    keys=(*STATION_KEYS, "forecast_at"),
)

# Quarantine tables

REJECTED_RESPONSES = FEED_RESPONSES.extended("rejected_responses", verdict=TEXT)
REJECTED_READINGS = STATION_READINGS.extended("rejected_readings", reason=TEXT)
UNMATCHED_STATUS = TableSpec(
    "unmatched_status",
    struct_of(
        response_id=LONG,
        pos=INT,
        poll_id=LONG,
        fetched_at=TIME,
        city=TEXT,
        station_id=TEXT,
        bikes=INT,
        docks=INT,
        last_reported=TEXT,
    ),
    keys=("response_id", "pos"),
    time_column="fetched_at",
)
REJECTED_FORECASTS = TableSpec(
    "rejected_forecasts",
    struct_of(
        response_id=LONG,
        pos=INT,
        run_at=TIME,
        insee=TEXT,
        city=TEXT,
        forecast_at=TIME,
        proba_rain=INT,
        verdict=TEXT,
    ),
    keys=("response_id", "pos"),
    time_column="run_at",
)

# Append-only logs

OBSERVATION_SCHEMA = struct_of(
    message_id=LONG,
    pos=INT,
    published_at=TIME,
    city=TEXT,
    station_id=TEXT,
    bikes=INT,
    capacity=INT,
    last_reported=TIME,
)
ORDERED_OBSERVATION_SCHEMA = StructType(
    [*OBSERVATION_SCHEMA, *struct_of(seq=LONG, polled_at=TIME)]
)
DIVERTED_OBSERVATION_SCHEMA = StructType([*OBSERVATION_SCHEMA, *struct_of(reason=TEXT)])
REPORT_SCHEMA = struct_of(
    city=TEXT, station_id=TEXT, last_reported=TIME, bikes=INT, capacity=INT
)
RECEIPT_SCHEMA = struct_of(message_id=LONG, message_key=BYTES, readings=LONG)
CONSUMED_POLL_SCHEMA = struct_of(
    city=TEXT,
    poll_id=LONG,
    publish_run=INT,
    readings=LONG,
    total_bikes=LONG,
    batch_no=INT,
)
ALERT_SCHEMA = struct_of(
    seq=LONG, city=TEXT, station_id=TEXT, alert=TEXT, polled_at=TIME, bikes=INT
)

# Live monitors

CUTOFF_HOURS = STATION_HOURS.counted("cutoff_hours", "on_time", "late")
REPORTING_SESSIONS = TableSpec(
    "reporting_sessions",
    struct_of(
        city=TEXT, station_id=TEXT, started_at=TIME, ended_at=TIME, readings=LONG
    ),
    keys=(*STATION_KEYS, "started_at"),
    time_column="started_at",
)
CITY_WINDOWS = TableSpec(
    "city_windows",
    struct_of(
        city=TEXT,
        window_start=TIME,
        readings=LONG,
        empty_readings=LONG,
        occupancy_rate=DOUBLE,
    ),
    keys=("city", "window_start"),
    time_column="window_start",
)
PREDICTION_ERRORS = TableSpec(
    "prediction_errors",
    struct_of(
        city=TEXT,
        forecast_at=TIME,
        readings=LONG,
        avg_bikes=DOUBLE,
        avg_prediction=DOUBLE,
        mae=DOUBLE,
    ),
    keys=("city", "forecast_at"),
    time_column="forecast_at",
)
ENRICHED_STATUS = TableSpec(
    "enriched_status",
    struct_of(
        response_id=LONG,
        pos=INT,
        city=TEXT,
        station_id=TEXT,
        fetched_at=TIME,
        bikes=INT,
        information_at=TIME,
        station_name=TEXT,
        capacity=INT,
    ),
    keys=("response_id", "pos"),
    time_column="fetched_at",
)
