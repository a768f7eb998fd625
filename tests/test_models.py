"""Tests for the trained models: holdout accuracy, data leakage and sparse input."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockwatch.functions.times import timestamp_literal
from dockwatch.models import day_ahead, empty_risk
from dockwatch.models.usage_types import cluster_stations_by_usage
from dockwatch.queries import occupancy, weather
from dockwatch.schemas import STATION_HOURS, WEATHER_HISTORY
from dockwatch.sources.dataset import Dataset
from tests.support.rows import (
    assert_rows,
    at,
    make_df,
    normalize_arrow_table,
    run_sql,
    collect_tuples,
)

SPLIT_DATE = date(2024, 1, 10)

FORECAST_ROWS_SQL = """
    SELECT city, station_id, updated_at, bikes,
        avg(bikes) FILTER (updated_at < '2024-01-10') OVER (PARTITION BY city, station_id) AS baseline
    FROM result WHERE bikes >= 0
    QUALIFY updated_at >= '2024-01-10' AND baseline IS NOT NULL
"""
RISK_EXAMPLES_SQL = """
    SELECT city, station_id, a.updated_at, a.bikes < 1 AS empty_now, b.bikes < 1 AS empty_later
    FROM result AS a JOIN result AS b USING (city, station_id)
    WHERE a.bikes >= 0 AND b.bikes >= 0 AND b.updated_at = a.updated_at + INTERVAL 3 HOUR
"""
WEEKDAY_RATES_SQL = """
    SELECT city, station_id, CAST(sum(n) AS BIGINT) AS samples, list(rate ORDER BY hour) AS rates
    FROM (
        SELECT city, station_id, hour(updated_at) AS hour, count(*) AS n,
            avg(least(greatest(bikes / capacity, 0), 1)) AS rate
        FROM result WHERE capacity > 0 AND isodow(updated_at) <= 5 GROUP BY ALL
    )
    GROUP BY ALL HAVING count(*) = 24
"""


def test_day_ahead_model_outperforms_station_mean(spark, sample):
    result = normalize_arrow_table(
        weather.learn_availability_forecast(spark, sample).toArrow()
    )
    assert_rows(
        result.drop("prediction"),
        collect_tuples(run_sql(sample, "observed_hours", FORECAST_ROWS_SQL)),
    )
    bikes, baseline, prediction = (
        result[name].to_numpy() for name in ("bikes", "baseline", "prediction")
    )
    assert np.isfinite(prediction).all() and prediction.min() >= 0
    assert np.abs(prediction - bikes).mean() <= 0.85 * np.abs(baseline - bikes).mean()


def test_empty_risk_model_outperforms_persistence_and_base_rate(spark, sample):
    result = normalize_arrow_table(weather.learn_empty_risk(spark, sample).toArrow())
    examples = collect_tuples(run_sql(sample, "observed_hours", RISK_EXAMPLES_SQL))
    assert_rows(
        result.drop("risk"), [row for row in examples if row[2] >= at("00:00", 10)]
    )
    base_rate = np.mean([row[4] for row in examples if row[2] < at("21:00", 9)])
    empty_now, label, risk = (
        result[name].to_numpy().astype(float)
        for name in ("empty_now", "empty_later", "risk")
    )
    assert risk.min() >= 0 and risk.max() <= 1
    assert np.mean((risk - label) ** 2) <= 0.85 * min(
        np.mean((baseline - label) ** 2) for baseline in (empty_now, base_rate)
    )


@pytest.mark.parametrize(
    ("run", "output", "blind_hours", "weather_lead_hours"),
    [
        (day_ahead.train_and_forecast, "prediction", 24, 0),
        (empty_risk.train_and_score, "risk", 0, 3),
    ],
)
def test_future_data_does_not_leak(
    spark, awkward, tmp_path, run, output, blind_hours, weather_lead_hours
):
    data = Dataset(spark, awkward)
    hourly_df = data.read(STATION_HOURS)
    weather_df = data.read(WEATHER_HISTORY)
    cutoff = at("00:00", 11)

    def perturb(df, ts_col, column, since):
        return df.withColumn(
            column,
            F.col(column)
            * F.when(F.col(ts_col) >= timestamp_literal(since), 7).otherwise(1),
        )

    perturbed_hourly_df = perturb(
        hourly_df, "updated_at", "bikes", cutoff - timedelta(hours=blind_hours)
    )
    perturbed_weather_df = perturb(
        weather_df,
        "forecast_at",
        "proba_rain",
        cutoff + timedelta(hours=weather_lead_hours),
    )
    columns = ("updated_at", "city", "station_id", output)
    original = collect_tuples(
        run(hourly_df, weather_df, SPLIT_DATE, f"{tmp_path}/real"), *columns
    )
    perturbed = collect_tuples(
        run(perturbed_hourly_df, perturbed_weather_df, SPLIT_DATE, f"{tmp_path}/other"),
        *columns,
    )
    assert_rows(
        [row for row in perturbed if row[0] < cutoff],
        [row for row in original if row[0] < cutoff],
    )
    assert max(abs(a[3] - b[3]) for a, b in zip(original, perturbed)) > 0.01
    assert (tmp_path / "real" / "metadata").exists()


@pytest.mark.parametrize("bikes", [0.0, 4.0])
def test_models_handle_constant_series_and_missing_weather(spark, tmp_path, bikes):
    rows = [
        ("a", "1", at("00:00", 9) + timedelta(hours=hour), bikes, None)
        for hour in range(36)
    ]
    hourly_df = make_df(spark, STATION_HOURS, rows)
    empty_weather_df = make_df(spark, WEATHER_HISTORY, [])
    forecast_df = day_ahead.train_and_forecast(
        hourly_df, empty_weather_df, SPLIT_DATE, f"{tmp_path}/forecast"
    )
    assert_rows(forecast_df.select("prediction"), [(bikes,)] * 12)
    risk_df = empty_risk.train_and_score(
        hourly_df, empty_weather_df, SPLIT_DATE, f"{tmp_path}/risk"
    )
    assert [risk for (risk,) in collect_tuples(risk_df, "risk")] == pytest.approx(
        [float(bikes == 0)] * 9, abs=0.05
    )


def test_usage_clusters_are_compact_and_converged(spark, sample):
    result = collect_tuples(occupancy.station_usage_clusters(spark, sample))
    stations = collect_tuples(run_sql(sample, "observed_hours", WEEKDAY_RATES_SQL))
    assert [row[:3] for row in result] == [row[:3] for row in stations]
    rates = np.array([row[3] for row in stations])
    labels = np.array([row[3] for row in result])
    profiles = rates - rates.mean(axis=1, keepdims=True)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert [row[4] for row in result] == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.99
    assert np.sum(assigned_distances**2) <= 0.2 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    peak_hours = {"1": 8, "2": 8, "3": 18}
    slots = product(peak_hours, range(24))
    rows = [
        ("a", station, at(f"{hour:02}:00"), 9.0 * (hour == peak_hours[station]), 9.0)
        for station, hour in slots
    ]
    first, second, third = collect_tuples(
        cluster_stations_by_usage(make_df(spark, STATION_HOURS, rows))
    )
    assert first[3] == second[3] != third[3]
    assert [first[4], second[4], third[4]] == pytest.approx([0, 0, 0], abs=1e-9)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_seasonal_smoothing_matches_python_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    series = defaultdict(list)
    for city, station_id, updated_at, bikes, _ in collect_tuples(
        run_sql(folder, "observed_hours")
    ):
        series[city, station_id].append((updated_at.hour, bikes))
    expected = []
    for station, points in series.items():
        level, seasonal_terms = points[0][1], [0.0] * 24
        for hour, bikes in points[1:]:
            error = bikes - level - seasonal_terms[hour]
            level += 0.2 * error
            seasonal_terms[hour] += 0.1 * error
        expected += [
            (*station, hour, len(points), level, level + term)
            for hour, term in enumerate(seasonal_terms)
        ]
    assert_rows(occupancy.seasonal_smoothing_forecast(spark, folder), expected)


@pytest.mark.parametrize(
    "query",
    [
        weather.learn_availability_forecast,
        weather.learn_empty_risk,
        occupancy.station_usage_clusters,
        occupancy.seasonal_smoothing_forecast,
    ],
)
def test_empty_history_returns_no_rows(spark, empty, query):
    assert collect_tuples(query(spark, empty)) == []
