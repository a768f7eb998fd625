"""Tests for feed ingestion: message serialisation, idempotency, quarantine and large polls."""

import json

import pytest
from pyspark.sql import functions as F

from dockwatch import schemas
from dockwatch.operators import feeds, forecasts, snapshots
from dockwatch.plans.ingest import ingest_feeds
from dockwatch.plans.quarantine import Quarantine, RejectedInputError
from dockwatch.queries import intake
from dockwatch.queries.stages import feed_stages
from dockwatch.sources.dataset import Dataset
from dockwatch.sources.topics import FolderTopic
from tests.support.rows import assert_rows, at, make_df, run_sql, collect_tuples

REPLAYED_READINGS_SQL = """
    SELECT city, polled_at, station_id, bikes, capacity, CAST(CAST(epoch(last_reported) AS BIGINT) AS VARCHAR) AS epoch
    FROM (SELECT DISTINCT * FROM result WHERE city IS NOT NULL)
"""
REPLAYED_TOTALS_SQL = """
    SELECT city, polled_at, count(*) AS stations, CAST(sum(bikes) AS BIGINT) AS bikes, max(last_reported) AS newest
    FROM (SELECT DISTINCT * FROM result WHERE city IS NOT NULL) GROUP BY ALL
"""


def parse_payload_stations(payload, city, fields):
    document = json.loads(payload)
    assert document.keys() == {"stations", "city"} and document["city"] == city
    assert all(station.keys() <= set(fields) for station in document["stations"])
    return [
        tuple(station.get(field) for field in fields)
        for station in document["stations"]
    ]


def assert_contains_all_stations(messages, folder):
    fields = schemas.STATION_FIELDS
    actual = [
        (poll_id, city, *row)
        for poll_id, city, payload in messages
        for row in parse_payload_stations(payload, city, fields.values())
    ]
    assert_rows(
        actual,
        collect_tuples(
            run_sql(folder, "all_feed_stations"), "poll_id", "city", *fields
        ),
    )


@pytest.fixture
def run_intake(spark, awkward, tmp_path):
    data = Dataset(spark, awkward)

    def run(poll_filter="true", strict=False):
        topic = FolderTopic(spark, f"{tmp_path}/topic")
        quarantine = Quarantine(spark, f"{tmp_path}/rejects", strict)
        responses_df = data.read(schemas.FEED_RESPONSES).filter(poll_filter)
        ingest_feeds(responses_df, data.read(schemas.FEED_REGISTRY), topic, quarantine)
        messages = collect_tuples(topic.read(), "poll_id", "message_key", "payload")
        return [
            (poll_id, key.decode(), payload.decode())
            for poll_id, key, payload in messages
        ], quarantine

    return run


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_readings_round_trip_through_replayed_messages(spark, request, tables):
    folder = request.getfixturevalue(tables)
    messages = collect_tuples(intake.replay_city_snapshots(spark, folder))
    fields = ("station_id", "num_bikes_available", "capacity", "last_reported")
    decoded = [
        (city, ts, *row)
        for city, ts, payload, *_ in messages
        for row in parse_payload_stations(payload, city, fields)
    ]
    assert_rows(
        decoded,
        collect_tuples(run_sql(folder, "logged_readings", REPLAYED_READINGS_SQL)),
    )
    assert_rows(
        [row[:2] + row[3:] for row in messages],
        collect_tuples(run_sql(folder, "logged_readings", REPLAYED_TOTALS_SQL)),
    )


def test_raw_records_preserve_all_fields(spark, awkward):
    actual = collect_tuples(
        feed_stages.raw_paged_records(spark, awkward), "response_id", "pos", "record"
    )
    expected = collect_tuples(
        run_sql(
            awkward,
            "response_items",
            "SELECT response_id, pos, item FROM result WHERE kind = 'page'",
        )
    )
    assert [(*key, json.loads(text)) for *key, text in actual] == [
        (*key, json.loads(text)) for *key, text in expected
    ]


def test_large_poll_is_replayed_as_single_message(spark):
    log_df = (
        spark.range(200_001)
        .toDF("seq")
        .withColumns({"city": F.lit("a"), "polled_at": F.lit(at("10:00"))})
    )
    messages_df = snapshots.rebuild_messages(
        log_df.withColumns({"bikes": F.lit(1), "last_reported": F.col("polled_at")})
    )
    ((payload,),) = collect_tuples(messages_df, "payload")
    assert len(json.loads(payload)["stations"]) == 200_001


def test_large_gbfs_poll_publishes_single_message_across_reruns(spark, tmp_path):
    body = json.dumps(
        {"data": {"stations": [{"station_id": str(i)} for i in range(100_001)]}}
    )
    rows = [
        (i, 1, "a", kind, None, at("10:00"), body)
        for i, kind in enumerate(["information", "status"])
    ]
    registry_df = make_df(
        spark, schemas.FEED_REGISTRY, [("a", "https://a.example/gbfs.json", None)]
    )
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    for _ in range(2):
        responses_df = make_df(spark, schemas.FEED_RESPONSES, rows)
        ingest_feeds(
            responses_df, registry_df, topic, Quarantine(spark, f"{tmp_path}/rejects")
        )
    ((payload,),) = collect_tuples(topic.read(), "payload")
    assert len(json.loads(payload)["stations"]) == 100_001


@pytest.mark.parametrize("tail", [',{"_end":1}]} <html>', '],"values":[{}'])
def test_body_with_spoofed_document_terminator_is_rejected(spark, tail):
    # The bodies are intentionally malformed.
    page_rows = [
        (1, 1, "a", "page", 0, at("10:00"), '{"total_count": 0, "results": []}' + tail)
    ]
    registry_df = make_df(
        spark, schemas.FEED_REGISTRY, [("a", "https://a.example/records", None)]
    )
    routed_df = feeds.route_feeds(
        make_df(spark, schemas.FEED_RESPONSES, page_rows), registry_df
    )
    assert collect_tuples(feeds.validate_responses(routed_df), "verdict") == [
        ("unreadable",)
    ]

    messages = [
        (
            1,
            at("10:00"),
            b"a",
            ('{"city": "a", "stations": [{"station_id": "1"}]}' + tail).encode(),
        )
    ]
    assert collect_tuples(
        snapshots.decode_snapshots(make_df(spark, schemas.SNAPSHOT_MESSAGES, messages)),
        "city",
    ) == [(None,)]

    body = '{"forecast": [{"insee": "1"}]}' + tail
    forecast_df = make_df(
        spark, schemas.FORECAST_RESPONSES, [(1, at("10:00"), "a", body)]
    )
    assert collect_tuples(forecasts.explode_forecasts(forecast_df)) == []


def test_strict_ingestion_publishes_nothing_if_any_input_is_rejected(
    run_intake, tmp_path
):
    with pytest.raises(RejectedInputError):
        run_intake(strict=True)
    assert not (tmp_path / "topic").exists()


def test_new_provider_requires_only_a_record_layout(spark):
    dialects = feeds.DIALECTS | {
        "nested": feeds.RecordLayout(
            {"station_id": "dock-id", "bikes": "counts.free bikes"}
        )
    }
    body = json.dumps(
        {
            "total_count": 1,
            "results": [{"dock-id": 5, "counts": {"free bikes": 3}, "capacity": 9}],
        }
    )
    responses_df = make_df(
        spark, schemas.FEED_RESPONSES, [(1, 1, "a", "page", 0, at("10:00"), body)]
    )
    registry_df = make_df(
        spark, schemas.FEED_REGISTRY, [("a", "https://a.example/records", "nested")]
    )
    records_df = feeds.feed_records(
        responses_df, registry_df, snapshots.OBSERVED_COLUMNS, dialects
    )
    assert collect_tuples(records_df, *snapshots.OBSERVED_COLUMNS) == [
        ("5", 3, 9, None)
    ]
