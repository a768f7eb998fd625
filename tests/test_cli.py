"""End-to-end tests that chain jobs through the CLI, as a scheduler would run them."""

import json
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from dockwatch import schemas
from dockwatch.cli import main
from dockwatch.sources.parquet import ParquetTable
from tests.support.rows import (
    assert_matches_sql,
    assert_rows,
    at,
    make_df,
    run_sql,
    collect_tuples,
)


@pytest.fixture
def run(spark, awkward, tmp_path):
    """Run a CLI command, expanding ``@name`` to an exported table and ``+name`` to a path under ``tmp_path``."""
    templates = {"@": f"{awkward}/{{}}.parquet", "+": f"{tmp_path}/{{}}"}
    return lambda cmd: main(
        [
            templates[arg[0]].format(arg[1:]) if arg[0] in templates else arg
            for arg in cmd.split()
        ]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name, spec: ParquetTable(spark, f"{tmp_path}/{name}", spec).read()


def test_pipeline_from_feed_responses_through_live_log_to_alerts(
    spark, run, stored, tmp_path
):
    polls = [("10:00", 0), ("10:29", 0), ("10:30", 0), ("10:40", 2), ("10:50", 3)]
    pages = [
        json.dumps({"total_count": 1, "results": [{"id": "7", "av": bikes}]})
        for _, bikes in polls
    ]
    responses = [
        (poll, poll, "a", "page", 0, at(polls[poll][0]), page)
        for poll, page in enumerate(pages)
    ]
    make_df(spark, schemas.FEED_RESPONSES, responses).write.parquet(
        f"{tmp_path}/responses"
    )
    registry = [("a", "https://a.example/records", "id")]
    make_df(spark, schemas.FEED_REGISTRY, registry).write.parquet(
        f"{tmp_path}/registry"
    )
    run(
        "ingest --responses +responses --registry +registry --topic +topic --quarantine +rejects"
    )
    run(
        "live --topic +topic --hourly +hourly --state +state --job-folder +live --catch-up"
    )
    run(
        "watch-alerts --source +live/readings --output +alerts --job-folder +alerting --catch-up"
    )
    alerts = collect_tuples(
        spark.read.parquet(f"{tmp_path}/alerts"), "station_id", "polled_at", "alert"
    )
    assert alerts == [("7", at("10:30"), "raised"), ("7", at("10:50"), "cleared")]

    run("merge-state --readings +live/readings --state +merged")
    assert_rows(stored("merged", schemas.STATION_STATE), [("a", "7", None, 3, None)])


def test_weather_commands(run, stored, awkward):
    refresh_args = "--responses @forecast_responses --codes @city_codes --weather +weather --quarantine +rejects"
    run(f"refresh-weather {refresh_args}")
    assert_matches_sql(stored("weather", schemas.WEATHER), awkward, "refresh_weather")
    run(
        "predict --hourly @station_hours --weather @weather --predictions +predictions --run-date 2024-01-17"
    )
    assert_matches_sql(
        stored("predictions", schemas.PREDICTIONS), awkward, "predict_availability"
    )
    run(
        f"refresh-then-predict {refresh_args} --hourly @station_hours --predictions +predictions"
    )
    assert_matches_sql(
        stored("predictions", schemas.PREDICTIONS), awkward, "refresh_then_predict"
    )


def test_maintenance_commands(run, stored, awkward):
    run("merge-state --readings @station_readings --state +state")
    assert_matches_sql(stored("state", schemas.STATION_STATE), awkward, "latest_status")
    run("repair --readings @station_readings --hourly +hourly")
    run("compact --hourly +hourly")
    assert_rows(
        stored("hourly", schemas.STATION_HOURS),
        collect_tuples(run_sql(awkward, "logged_hours").drop("readings")),
    )
    run(
        "seed --responses @feed_responses --hourly +hourly --start 2024-03-01T10:00 --end 2024-03-02T10:00 --seed 7"
    )
    run("backfill --hourly +hourly --daily +daily --start 2024-02-01")
    days = {
        time.isoformat()
        for (time,) in collect_tuples(
            stored("daily", schemas.STATION_DAYS), "updated_at"
        )
    }
    assert days == {"2024-03-01T23:00:00", "2024-03-02T23:00:00"}


@pytest.fixture
def watch(run, awkward, tmp_path):
    """Run a streaming command on an input directory containing one exported table, until all data is processed."""

    def run_stream(command, table_name):
        (tmp_path / "inbox").mkdir()
        shutil.copy(f"{awkward}/{table_name}.parquet", tmp_path / "inbox")
        run(f"{command} +inbox --output +output --job-folder +job --catch-up")

    return run_stream


def test_rejects_source_without_seq_column(watch):
    with pytest.raises(StreamingQueryException, match="lacks seq"):
        watch("watch-alerts --source", "station_state")


def test_all_late_readings_are_written_to_side_output(spark, watch, stored, tmp_path):
    watch("watch-final-hours --source", "station_readings")
    late_count = sum(
        late
        for (late,) in collect_tuples(stored("output", schemas.CUTOFF_HOURS), "late")
    )
    assert spark.read.parquet(f"{tmp_path}/job/late-readings").count() == late_count > 0


def test_lists_queries_and_saves_query_result(spark, run, awkward, tmp_path, capsys):
    run("list")
    assert "stale_stations: List the stations" in capsys.readouterr().out
    run(f"query stale_stations --folder {awkward} --output +result")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), awkward, "stale_stations"
    )
