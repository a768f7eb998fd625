"""Test Parquet table upserts and replacements, including recovery from partial writes."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from dockwatch import scratch
from dockwatch.schemas import STATION_HOURS, WEATHER, WEATHER_HISTORY
from dockwatch.sources.parquet import ParquetTable
from tests.support.failures import SimulatedCrash
from tests.support.rows import assert_rows, at, make_df

STORED = [("a", at("10:00", 14), 1), ("a", at("10:00"), 2), ("A", at("10:00"), 3)]
UPDATES = [("a", at("10:00"), None), ("a", at("10:00", 16), 5)]
MERGED = [STORED[0], STORED[2], *UPDATES]

parametrize_layouts = pytest.mark.parametrize(
    "spec", [WEATHER, WEATHER_HISTORY], ids=["single partition", "by day"]
)


def list_data_files(table, pattern="**"):
    return set(Path(table.path).glob(f"{pattern}/*.parquet"))


@parametrize_layouts
def test_upsert_replaces_only_matching_rows_and_is_idempotent(spark, table, spec):
    target = table(spec, STORED)
    for rows in (UPDATES, UPDATES, []):
        target.upsert(make_df(spark, spec, rows))
        assert_rows(target.read(), MERGED)


@parametrize_layouts
def test_replace_overwrites_all_rows_even_with_empty_input(spark, table, spec):
    target = table(spec, STORED)
    for rows in (UPDATES, [], STORED):
        target.replace(make_df(spark, spec, rows))
        assert_rows(target.read(), rows)


@parametrize_layouts
@pytest.mark.parametrize("write", ["upsert", "upsert_increment", "replace"])
def test_input_evaluation_failure_leaves_table_unchanged(spark, table, spec, write):
    target = table(spec, STORED)
    failing_df = (
        make_df(spark, spec, UPDATES)
        .repartition(2)
        .withColumn("proba_rain", F.raise_error("lost executor"))
    )
    with pytest.raises(Exception, match="lost executor"):
        getattr(target, write)(failing_df)
    assert_rows(target.read(), STORED)
    target.upsert_increment(make_df(spark, spec, UPDATES))
    assert_rows(target.read(), MERGED)


@parametrize_layouts
@pytest.mark.parametrize("single_file", [False, True])
def test_upsert_supports_plain_parquet_files(spark, tmp_path, spec, single_file):
    make_df(spark, spec, STORED).coalesce(1).write.parquet(f"{tmp_path}/plain")
    path = next(tmp_path.glob("plain/*.parquet")) if single_file else tmp_path / "plain"
    target = ParquetTable(spark, str(path), spec)
    target.upsert_increment(make_df(spark, spec, UPDATES))
    assert_rows(target.read(), MERGED)


def test_upsert_rewrites_only_affected_partitions(spark, table):
    target = table(WEATHER_HISTORY, STORED)
    files_before = list_data_files(target)
    target.upsert(make_df(spark, WEATHER_HISTORY, UPDATES))
    assert (
        files_before & list_data_files(target)
        == list_data_files(target, "day=2024-01-14")
        != set()
    )


def test_increments_are_merged_on_read_and_compacted_into_partitions(spark, table):
    target = table(WEATHER_HISTORY, STORED)
    target.compact_every = 3
    files_before = list_data_files(target)
    for rows in ([("a", at("10:00"), 9)], UPDATES):
        target.upsert_increment(make_df(spark, WEATHER_HISTORY, rows))
    assert list_data_files(target, "day=*") == files_before
    assert_rows(target.read(), MERGED)
    assert_rows(target.read(start=date(2024, 1, 16)), UPDATES[1:])

    target.upsert_increment(make_df(spark, WEATHER_HISTORY, UPDATES))
    assert_rows(spark.read.parquet(target.path).drop("day"), MERGED)


def test_change_directory_count_stays_bounded_across_compactions(spark, table):
    target = table(WEATHER_HISTORY, STORED)
    target.compact_every = 2
    for value in range(7):
        target.upsert_increment(
            make_df(spark, WEATHER_HISTORY, [("a", at("10:00"), value)])
        )
    assert sorted(
        version_dir.name for version_dir in Path(target.path, "_changes").iterdir()
    ) == ["version=1", "version=2"]
    assert_rows(target.read(), [STORED[0], STORED[2], ("a", at("10:00"), 6)])


@pytest.mark.parametrize("write", ["upsert", "replace"])
def test_recovers_from_crash_between_partition_delete_and_rewrite(
    spark, table, monkeypatch, tmp_path, write
):
    target = table(WEATHER_HISTORY, STORED)

    def clear_partition_and_crash(_):
        target._empty(["2024-01-15"])
        raise SimulatedCrash(write)

    monkeypatch.setattr(target, "_write", clear_partition_and_crash)
    with pytest.raises(SimulatedCrash):
        getattr(target, write)(
            make_df(spark, WEATHER_HISTORY, UPDATES if write == "upsert" else MERGED)
        )

    monkeypatch.setattr(scratch, "scratch_root", lambda _: f"{tmp_path}/next-process")
    reopened = ParquetTable(spark, target.path, WEATHER_HISTORY)
    reopened.prepare()
    assert_rows(reopened.read(), MERGED)


def test_supersede_can_empty_partition_without_rewriting_others(spark, table):
    target = table(WEATHER_HISTORY, STORED)
    unaffected_files = list_data_files(target, "day=2024-01-15")
    target.supersede(
        make_df(spark, WEATHER_HISTORY, STORED[:1]),
        make_df(spark, WEATHER_HISTORY, UPDATES[1:]),
    )
    assert_rows(target.read(), STORED[1:] + UPDATES[1:])
    assert unaffected_files <= list_data_files(target)


def test_upsert_overrides_earlier_increments(spark, table):
    target = table(WEATHER_HISTORY, STORED)
    target.upsert_increment(make_df(spark, WEATHER_HISTORY, [("a", at("10:00"), 9)]))
    target.upsert(make_df(spark, WEATHER_HISTORY, UPDATES))
    assert_rows(target.read(), MERGED)


def test_read_range_is_start_inclusive_and_end_exclusive(table):
    target = table(WEATHER_HISTORY, MERGED)
    assert_rows(target.read(at("10:00"), at("10:00", 16)), [STORED[2], UPDATES[0]])
    assert_rows(target.read(end=date(2024, 1, 15)), STORED[:1])


def test_replace_rejects_path_with_unrelated_data(spark, table, tmp_path):
    hourly = table(STATION_HOURS, [("a", "1", at("10:00"), 1.0, 2.0)])
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (hourly.path, str(tmp_path)):
        with pytest.raises(ValueError, match="something other"):
            ParquetTable(spark, path, WEATHER_HISTORY).replace(
                make_df(spark, WEATHER_HISTORY, STORED)
            )
    assert hourly.read().count() == 1 and (tmp_path / "notes.txt").exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_read_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ParquetTable(spark, f"{tmp_path}/typo", STATION_HOURS).read()


def test_staging_scope_cleans_up_only_its_own_scratch_directories(spark):
    materialized_df = scratch.materialize(spark.range(3), "scope/kept")
    with scratch.staged(spark.range(5), "scope/passing") as staged_df:
        assert staged_df.count() == 5
    assert [
        path.name.split("-")[0]
        for path in Path(scratch.scratch_root(spark), "scope").iterdir()
    ] == ["kept"]
    assert materialized_df.count() == 3
