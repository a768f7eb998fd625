"""Tests that approximate aggregates stay within their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from dockwatch.operators import sketches
from dockwatch.queries import occupancy, readings
from tests.support.rows import run_sql, collect_tuples

EXACT_COUNTS_SQL = """
    SELECT grain, CAST(CASE grain WHEN 'week' THEN date_trunc('week', min(day)) ELSE min(day) END AS DATE) AS start,
        count(*) AS samples, count(DISTINCT (city, station_id)) AS stations,
        count(DISTINCT (city, station_id)) FILTER (bikes < 1) AS empty_stations
    FROM (SELECT *, CAST(updated_at AS DATE) AS day, unnest(['day', 'week', 'all']) AS grain FROM result)
    WHERE bikes IS NOT NULL
    GROUP BY grain, CASE grain WHEN 'day' THEN day WHEN 'week' THEN date_trunc('week', day) END
"""
SORTED_RATES_SQL = """
    SELECT city, hour(updated_at) AS hour, list_sort(list(bikes / capacity)) AS rates
    FROM result WHERE bikes IS NOT NULL AND capacity > 0 GROUP BY ALL
"""
SORTED_DELAYS_SQL = """
    SELECT city, list_sort(list(delay)) AS delays
    FROM (
        SELECT city, date_diff('second', last_reported, min(polled_at)) AS delay
        FROM result WHERE last_reported IS NOT NULL GROUP BY city, station_id, last_reported
    )
    GROUP BY city
"""


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, values, probabilities, slack):
    def get_value_at_rank(rank):
        return values[min(max(rank, 1), len(values)) - 1]

    assert list(estimates) == sorted(estimates)
    for estimate, prob in zip(estimates, probabilities, strict=True):
        min_rank = math.floor((prob - slack) * len(values))
        max_rank = math.ceil((prob + slack) * len(values)) + 1
        assert get_value_at_rank(min_rank) <= estimate <= get_value_at_rank(max_rank)


def test_station_counts(spark, folder):
    estimated = collect_tuples(occupancy.approx_station_counts(spark, folder))
    for estimate, exact in zip(
        estimated,
        collect_tuples(run_sql(folder, "stored_hours", EXACT_COUNTS_SQL)),
        strict=True,
    ):
        assert estimate[:3] == exact[:3]
        for approx_count, exact_count in zip(estimate[3:], exact[3:]):
            assert abs(approx_count - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def test_station_counts_are_distinct_per_week_for_large_network(spark):
    hourly_df = spark.range(200_000).select(
        (F.col("id") % 100).cast("string").alias("city"),
        (F.floor(F.col("id") / 100) % 1000).cast("string").alias("station_id"),
        F.timestamp_seconds(F.floor(F.col("id") / 100_000) * 86_400).alias(
            "updated_at"
        ),
        F.lit(5.0).alias("bikes"),
    )
    counts = collect_tuples(
        sketches.estimate_station_counts(
            sketches.build_daily_station_sketches(hourly_df)
        )
    )
    assert [row[0] for row in counts] == ["all", "day", "day", "week"]
    assert all(
        row[3] == pytest.approx(100_000, rel=0.05) and row[4] == 0 for row in counts
    )


def test_occupancy_quantiles(spark, folder):
    estimated = collect_tuples(occupancy.approx_occupancy_quantiles(spark, folder))
    for row, (city, hour, rates) in zip(
        estimated,
        collect_tuples(run_sql(folder, "stored_hours", SORTED_RATES_SQL)),
        strict=True,
    ):
        assert row[:3] == (city, hour, len(rates))
        assert_quantiles(row[3:], rates, (0.1, 0.5, 0.9), slack=0.01)


def test_report_delays(spark, folder):
    estimated = collect_tuples(readings.approx_report_delay(spark, folder))
    for row, (city, delays) in zip(
        estimated,
        collect_tuples(run_sql(folder, "keyed_readings", SORTED_DELAYS_SQL)),
        strict=True,
    ):
        assert row[:4] == (city, len(delays), delays[0], delays[-1])
        assert_quantiles(row[4:], delays, (0.5, 0.95, 0.99), slack=0.002)
