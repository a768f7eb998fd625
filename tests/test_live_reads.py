"""Tests for merge-on-read of a base table and its incremental streaming upserts."""

import pytest
from pyspark.sql import functions as F

from dockwatch.operators import keyed
from dockwatch.schemas import STATION_HOURS, WEATHER_HISTORY
from tests.support.rows import assert_rows, at, make_df, collect_tuples
from tests.test_task_sizes import make_single_city_df


def count_operator_output_rows(df, operator):
    """Execute the DataFrame and sum numOutputRows over plan nodes whose name starts with `operator`."""

    def count_rows(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_rows(node.plan())
        node_rows = (
            node.metrics().apply("numOutputRows").value()
            if node.nodeName().startswith(operator)
            else 0
        )
        return node_rows + sum(
            count_rows(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return count_rows(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def live(spark, settings, table):
    """Return a 24,000-row hourly table and its expected merged rows.

    Incremental upserts change three keys on each earlier day and 203 on the latest day.
    """
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    base_df = make_single_city_df(spark, 200, 120)
    hourly = table(STATION_HOURS)
    hour = F.unix_seconds("updated_at") / 3600
    is_stale = F.col("station_id").isin("1", "2", "3") & (hour % 24 == 0)
    is_latest_hour = hour == 119
    merged_df = base_df.withColumn(
        "bikes", F.when(~is_stale & ~is_latest_hour, F.col("bikes"))
    )
    hourly.replace(base_df)
    hourly.upsert_increment(base_df.filter(is_stale))
    hourly.upsert_increment(merged_df.filter(is_stale | is_latest_hour))
    return hourly, collect_tuples(merged_df)


@pytest.mark.parametrize("cells", [10_000, 100], ids=["all days quiet", "one day busy"])
def test_read_scans_each_stored_row_once(live, monkeypatch, cells):
    hourly, expected = live
    monkeypatch.setattr(keyed, "_CELLS_PER_DAY", cells)
    assert 24_000 < count_operator_output_rows(hourly.read(), "Scan parquet") < 25_000
    assert_rows(hourly.read(), expected)


def test_partitions_affected_by_batch_are_scanned_once(spark, live):
    hourly, _ = live
    assert (
        4800
        < count_operator_output_rows(
            hourly.read_days_of(make_single_city_df(spark, 1, 1)), "Scan parquet"
        )
        < 5800
    )


def test_keys_over_broadcast_limit_fall_back_to_cell_filtering(live, monkeypatch):
    hourly, expected = live
    monkeypatch.setattr(keyed, "_CELLS_PER_DAY", 10)
    monkeypatch.setattr(keyed, "_BROADCAST_KEYS", 7)
    num_keys, num_cells = 2 * 3, 4 * 3 + 10
    assert (
        count_operator_output_rows(hourly.read(), "BroadcastExchange")
        <= num_keys + num_cells
    )
    assert (
        8 * 4800 < count_operator_output_rows(hourly.read(), "Scan parquet") < 9 * 4800
    )
    assert_rows(hourly.read(), expected)


@pytest.mark.parametrize("cells", [10_000, 1], ids=["quiet", "busy"])
def test_upsert_preserves_null_key_rows_and_replaces_all_matching_duplicates(
    spark, table, monkeypatch, cells
):
    monkeypatch.setattr(keyed, "_CELLS_PER_DAY", cells)
    unchanged_rows = [
        (None, at("10:00"), 1),
        ("a", None, 2),
        ("a", at("10:00", 14), 3),
        ("a", at("10:00", 14), 3),
    ]
    replaced_rows = [("a", at("10:00"), 4), ("a", at("10:00"), 5)]
    updates = [
        (None, at("10:00"), 6),
        ("a", None, 7),
        ("a", at("10:00"), None),
        ("a", at("10:00", 16), 8),
    ]
    target = table(WEATHER_HISTORY, unchanged_rows + replaced_rows)
    target.upsert_increment(make_df(spark, WEATHER_HISTORY, []))
    assert_rows(target.read(), unchanged_rows + replaced_rows)
    target.upsert_increment(make_df(spark, WEATHER_HISTORY, updates))
    assert_rows(target.read(), unchanged_rows + updates)
