"""Test that partition sizes stay bounded as input grows and that unaffected rows are not shuffled."""

import pytest
from pyspark.sql import functions as F

from dockwatch.operators.activity import empty_full_episodes
from dockwatch.operators.clocks import convert_to_utc
from dockwatch.operators.history import build_repair_report
from dockwatch.operators.reports import daily_station_summary
from dockwatch.operators.skew import ROWS_PER_TASK_SETTING
from dockwatch.schemas import STATION_HOURS
from tests.support.rows import assert_rows, collect_tuples


def make_single_city_df(spark, num_stations, num_hours):
    """Build an hourly DataFrame in which all stations belong to one city."""
    return spark.range(num_stations * num_hours).select(
        F.when(F.col("id") >= 0, "a").alias("city"),
        (F.col("id") % num_stations).cast("string").alias("station_id"),
        F.timestamp_seconds(F.floor(F.col("id") / num_stations) * 3600).alias(
            "updated_at"
        ),
        F.lit(1.0).alias("bikes"),
        F.lit(2.0).alias("capacity"),
    )


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def scattered(spark, settings):
    """Disable auto-broadcast and return 24,000 hourly rows, one update per day for one station, and the merged result."""
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    stored_df = make_single_city_df(spark, 200, 120)
    is_updated_station = F.col("station_id") == "7"
    merged_df = stored_df.withColumn(
        "bikes",
        F.when(~is_updated_station | (F.hour("updated_at") > 0), F.col("bikes")),
    )
    return stored_df, merged_df.filter(F.col("bikes").isNull()), merged_df


def test_utc_conversion_bounds_partition_size_for_large_city(spark, settings):
    settings({ROWS_PER_TASK_SETTING: 100, "spark.sql.autoBroadcastJoinThreshold": -1})
    hourly_df = make_single_city_df(spark, 2000, 2).withColumn(
        "offset_minutes", F.lit(None).cast("int")
    )
    sizes = get_partition_sizes(
        convert_to_utc(hourly_df, spark.sql("SELECT 'a' AS city, 60 AS offset_minutes"))
    )
    assert sum(sizes) == 4000 and max(sizes) <= 200


def test_upsert_shuffles_only_rows_near_updated_keys(table, scattered, monkeypatch):
    stored_df, updates_df, merged_df = scattered
    hourly, shuffle_counts = table(STATION_HOURS), []
    hourly.replace(stored_df)
    original_overwrite = hourly._overwrite

    def overwrite_spy(df):
        shuffle_counts.append(count_shuffled_rows(df))
        original_overwrite(df)

    monkeypatch.setattr(hourly, "_overwrite", overwrite_spy)
    hourly.upsert(updates_df)
    assert 0 < sum(shuffle_counts) < 1000
    assert_rows(hourly.read(), collect_tuples(merged_df))


def test_repair_report_shuffles_only_rows_near_repaired_keys(scattered):
    stored_df, updates_df, merged_df = scattered
    report_df = build_repair_report(
        updates_df, stored_df.coalesce(2), merged_df.coalesce(2)
    )
    assert 0 < count_shuffled_rows(report_df) < 2000
    assert_rows(
        report_df,
        [(*row, "replaced", 1.0, 2.0, 120) for row in collect_tuples(updates_df)],
    )


def test_merge_on_read_shuffles_only_rows_near_updated_keys(table, scattered):
    stored_df, updates_df, merged_df = scattered
    hourly = table(STATION_HOURS)
    hourly.replace(stored_df)
    hourly.upsert_increment(updates_df)
    assert 0 < count_shuffled_rows(hourly.read()) < 1000
    assert_rows(hourly.read(), collect_tuples(merged_df))


def test_write_to_few_batch_partitions_avoids_sort(spark, tmp_path):
    create_table_sql = f"CREATE TABLE batches USING parquet PARTITIONED BY (batch) LOCATION '{tmp_path}'"
    spark.sql(f"{create_table_sql} AS SELECT 'x' AS payload, 0L AS batch")
    (plan,) = spark.sql(
        "EXPLAIN INSERT INTO batches SELECT string(id), id % 3 FROM range(9)"
    ).first()
    spark.sql("DROP TABLE batches")
    assert "WriteFiles" in plan and "Sort" not in plan


def test_episode_detection_bounds_partition_size_for_large_input(spark, settings):
    settings({ROWS_PER_TASK_SETTING: 100})
    empty_station_columns = {
        "bikes": F.lit(0),
        "seq": F.col("station_id").cast("long"),
        "polled_at": F.col("updated_at"),
    }
    sizes = get_partition_sizes(
        empty_full_episodes(
            make_single_city_df(spark, 4000, 1).withColumns(empty_station_columns)
        )
    )
    assert sum(sizes) == 4000 and max(sizes) <= 200


def test_daily_summary_finds_earliest_peak_without_sorting(spark):
    epoch_hours = F.unix_seconds("updated_at") / 3600
    hourly_df = make_single_city_df(spark, 1, 72).withColumn(
        "bikes", F.when(epoch_hours.isin(5, 17, 47), -1.0).otherwise(-2.0)
    )
    summary_df = daily_station_summary(hourly_df)
    assert "Sort" not in summary_df._jdf.queryExecution().executedPlan().toString()
    assert [
        peak_hour
        for _, peak_hour in collect_tuples(summary_df, "report_day", "peak_hour")
    ] == [5, 23, 0]
