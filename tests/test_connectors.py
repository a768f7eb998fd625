"""Tests for the library's calls to the Kafka and Cassandra connectors, and for reading landing files.

Spark's load and save calls are stubbed, so no broker or database is required.
"""

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from dockwatch import schemas
from dockwatch.sources.landing import read_landing_files
from dockwatch.sources.locations import open_table, open_topic
from dockwatch.sources.logs import AppendOnlyLog
from dockwatch.streaming.control import drain
from dockwatch.streaming.sinks import stream_append
from tests.support.rows import assert_rows, at, make_df, collect_tuples

HOURLY_ROWS = [("a", "1", at("10:00", 14), 1.0, 9.0), ("a", "1", at("10:00"), 2.0, 9.0)]
CASSANDRA_OPTIONS = {
    "format": "org.apache.spark.sql.cassandra",
    "keyspace": "bikes",
    "table": "hours",
}
KAFKA_OPTIONS = {
    "format": "kafka",
    "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
}


@pytest.fixture
def saved(monkeypatch):
    calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: calls.append((collect_tuples(writer._df), options)),
    )
    return calls


def stub_reader(monkeypatch, reader_cls, df):
    calls = []
    monkeypatch.setattr(
        reader_cls, "load", lambda _, **options: calls.append(options) or df
    )
    return calls


def test_cassandra_upserts_by_appending_and_replaces_by_truncating(spark, saved):
    table = open_table(spark, "cassandra://bikes/hours", schemas.STATION_HOURS)
    table.upsert_increment(make_df(spark, schemas.STATION_HOURS, HOURLY_ROWS))
    table.replace(make_df(spark, schemas.STATION_HOURS, HOURLY_ROWS[:1]))
    assert saved == [
        (HOURLY_ROWS, CASSANDRA_OPTIONS | {"mode": "append"}),
        (
            HOURLY_ROWS[:1],
            CASSANDRA_OPTIONS | {"mode": "overwrite", "confirm.truncate": "true"},
        ),
    ]


def test_cassandra_reads_time_range(spark, monkeypatch):
    calls = stub_reader(
        monkeypatch, DataFrameReader, make_df(spark, schemas.STATION_HOURS, HOURLY_ROWS)
    )
    assert_rows(
        open_table(spark, "cassandra://bikes/hours", schemas.STATION_HOURS).read(
            at("00:00")
        ),
        HOURLY_ROWS[1:],
    )
    assert calls == [CASSANDRA_OPTIONS]


def test_kafka_publishes_each_poll_once_keyed_by_city(spark, monkeypatch, saved):
    existing_records = [
        (b"a", [("other", b"7"), ("poll_id", b"6")]),
        (b"b", [("poll_id", b"7")]),
        (b"a", None),
    ]
    record_schema = "key binary, headers array<struct<key: string, value: binary>>"
    calls = stub_reader(
        monkeypatch,
        DataFrameReader,
        spark.createDataFrame(existing_records, record_schema),
    )
    topic = open_topic(spark, "kafka://one.example:9092,two.example:9092/stations")
    topic.publish(
        make_df(
            spark,
            schemas.PUBLISHED_MESSAGES,
            [(poll, at("10:00"), b"a", b"{}", poll) for poll in (6, 7)],
        )
    )
    expected_records = [(b"a", b"{}", [{"key": "poll_id", "value": b"7"}])]
    assert saved == [
        (expected_records, KAFKA_OPTIONS | {"mode": "append", "topic": "stations"})
    ]
    assert [call["startingTimestamp"] for call in calls] == ["1705190400000"]


def test_max_files_limits_micro_batch_size_for_file_backlog(spark, tmp_path):
    topic = open_topic(spark, f"{tmp_path}/topic", max_files=1)
    messages = [(day, at("10:00", day), b"a", b"{}", day) for day in (1, 2, 3)]
    topic.publish(make_df(spark, schemas.PUBLISHED_MESSAGES, messages))
    log = AppendOnlyLog(spark, f"{tmp_path}/log", schemas.SNAPSHOT_MESSAGES.schema)
    query = stream_append(topic.stream(), log, f"{tmp_path}/job")
    drain([query])
    assert [
        progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    ] == [1, 1, 1]


@pytest.mark.parametrize(
    ("query", "offsets"), [("", "latest"), ("?startingOffsets=earliest", "earliest")]
)
def test_kafka_offsets_define_arrival_order(spark, monkeypatch, query, offsets):
    record_schema = schemas.struct_of(
        key=schemas.BYTES,
        value=schemas.BYTES,
        offset=schemas.LONG,
        timestamp=schemas.TIME,
    )
    calls = stub_reader(
        monkeypatch,
        DataStreamReader,
        make_df(spark, record_schema, [(b"a", b"{}", 41, at("10:00"))]),
    )
    messages = open_topic(
        spark, f"kafka://one.example:9092,two.example:9092/stations{query}"
    ).stream()
    assert messages.schema == schemas.SNAPSHOT_MESSAGES.schema
    assert_rows(messages, [(41, at("10:00"), b"a", b"{}")])
    assert calls == [
        KAFKA_OPTIONS | {"subscribe": "stations", "startingOffsets": offsets}
    ]


def test_reads_whole_landing_files_in_batch_and_streaming_modes(spark, tmp_path):
    landing_dir = tmp_path / "landed"
    body = '{\n  "forecast": []\n}'
    for city, response_id in (("01", 17), ("l%27été", 18)):
        partition_dir = landing_dir / "run_at=1705320000" / f"city={city}"
        partition_dir.mkdir(parents=True)
        (partition_dir / f"{response_id}.json").write_text(body)
    expected = [(17, at("12:00"), "01", body), (18, at("12:00"), "l'été", body)]
    assert_rows(
        read_landing_files(spark, str(landing_dir), schemas.FORECAST_RESPONSES),
        expected,
    )

    log = AppendOnlyLog(spark, f"{tmp_path}/log", schemas.FORECAST_RESPONSES.schema)
    stream = read_landing_files(
        spark, str(landing_dir), schemas.FORECAST_RESPONSES, streaming=True
    )
    drain([stream_append(stream, log, f"{tmp_path}/checkpoint")])
    assert_rows(log.read(), expected)
