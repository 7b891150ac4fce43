"""Test the models for holdout accuracy, look-ahead leakage and handling of degenerate input."""

import math
from datetime import datetime

import numpy as np
import pytest

from skygauge.models.forecasts import forecast_temperature, predict_rain_next_hour
from skygauge.models.imputation import fill_missing_weather_codes
from skygauge.models.regimes import FEATURES, weather_regimes
from skygauge.operators.readings_sql import hourly_readings_sql
from tests.building import HOUR, NAN, START, make_document, read_rows, write_tables
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql

TRAIN_CUTOFF = datetime(2023, 12, 29)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_hourly_values(data_dir: str, measure: str) -> dict:
    sql = f"SELECT station_id, hour, {measure} FROM {hourly_readings_sql('weather_docs', 'doc_id')}"
    rows = to_sorted_rows(run_sql(sql, data_dir))
    return {
        (station, hour): value for station, hour, value in rows if value is not None
    }


def test_temperature_forecast_beats_persistence_baseline(spark, data_dir):
    observed = {
        key: t
        for key, t in read_hourly_values(data_dir, "temperature_2m").items()
        if -90 <= t <= 60
    }
    result = to_sorted_rows(forecast_temperature(spark, data_dir))

    expected = [
        (s, h, t, observed.get((s, h + 6 * HOUR)))
        for (s, h), t in observed.items()
        if h >= TRAIN_CUTOFF
    ]
    assert_same_rows([row[:4] for row in result], expected)
    assert all(math.isfinite(row[4]) for row in result)
    labeled_rows = np.array([row[2:] for row in result if row[3] is not None])
    if len(labeled_rows) >= 1000:
        current, actual, predicted = labeled_rows.T
        assert abs(predicted - actual).mean() <= 0.5 * abs(current - actual).mean()


def test_rain_forecast_beats_base_rate(spark, data_dir):
    rain_flags = {
        key: rain > 0
        for key, rain in read_hourly_values(data_dir, "rain").items()
        if 0 <= rain < math.inf
    }
    result = to_sorted_rows(predict_rain_next_hour(spark, data_dir))

    expected = [
        (s, hour, rain_flags.get((s, hour + HOUR)))
        for s, hour in rain_flags
        if hour >= TRAIN_CUTOFF
    ]
    assert_same_rows([row[:3] for row in result], expected)
    assert all(0 <= row[3] <= 1 for row in result)
    labeled_rows = np.array(
        [row[2:] for row in result if row[2] is not None], dtype=float
    )
    if len(labeled_rows) >= 1000:
        actual, probability = labeled_rows.T
        base_rate = np.mean(
            [is_wet for (_, hour), is_wet in rain_flags.items() if hour < TRAIN_CUTOFF]
        )
        assert ((probability - actual) ** 2).mean() <= 0.5 * (
            (base_rate - actual) ** 2
        ).mean()


@pytest.mark.parametrize("forecast", [forecast_temperature, predict_rain_next_hour])
def test_forecast_has_no_lookahead_leakage(spark, sample_dir, folder, forecast):
    cutoff = TRAIN_CUTOFF + 30 * HOUR
    overrides = {"temperature_2m": 40.0, "rain": 9.0, "cloud_cover": 0.0}
    documents = read_rows(sample_dir, "weather_docs")
    documents = [d | overrides if d["date"] >= cutoff else d for d in documents]
    write_tables(
        folder, weather_docs=documents, stations=read_rows(sample_dir, "stations")
    )

    def forecast_before_cutoff(data_dir):
        return [
            (*row[:2], row[-1])
            for row in to_sorted_rows(forecast(spark, data_dir))
            if row[1] < cutoff
        ]

    assert forecast_before_cutoff(folder) == forecast_before_cutoff(sample_dir) != []


def test_models_handle_empty_training_set(spark, folder):
    write_tables(
        folder, weather_docs=[make_document(1, 1, START, rain=1.0, cloud_cover=NAN)]
    )
    assert to_sorted_rows(forecast_temperature(spark, folder)) == [
        (1, START, 10, None, 10)
    ]
    assert to_sorted_rows(predict_rain_next_hour(spark, folder)) == [
        (1, START, None, 0)
    ]
    assert to_sorted_rows(fill_missing_weather_codes(spark, folder)) == [
        (1, None, None)
    ]


def test_weather_code_imputation_meets_accuracy_threshold(spark, data_dir):
    documents = read_rows(data_dir, "weather_docs")
    training_codes = {
        d["weather_code"] for d in documents if d["date"] < TRAIN_CUTOFF
    } - {None}
    result = to_sorted_rows(fill_missing_weather_codes(spark, data_dir))

    inference_docs = [
        d for d in documents if d["weather_code"] is None or d["date"] >= TRAIN_CUTOFF
    ]
    expected = [(d["doc_id"], d["weather_code"]) for d in inference_docs]
    assert_same_rows([row[:2] for row in result], expected)
    assert {row[2] for row in result} <= training_codes
    is_correct = [
        code == predicted for _, code, predicted in result if code is not None
    ]
    assert len(is_correct) < 1000 or np.mean(is_correct) >= 0.8


def test_imputation_learns_all_high_cardinality_codes(spark, folder):
    codes = [*range(100)] * 12 + [*range(100, 120)] * 10
    samples = [(TRAIN_CUTOFF - HOUR, code) for code in codes] + [
        (TRAIN_CUTOFF, code) for code in range(120)
    ]
    documents = [
        make_document(doc_id, 1, timestamp, weather_code=code, rain=float(code))
        for doc_id, (timestamp, code) in enumerate(samples)
    ]
    result = fill_missing_weather_codes(
        spark, write_tables(folder, weather_docs=documents)
    )
    assert sorted(row[1:] for row in to_sorted_rows(result)) == [
        (code, code) for code in range(120)
    ]


def best_kmeans_cost(points: np.ndarray, runs: int) -> float:
    rng, costs = np.random.default_rng(1), []
    for _ in range(runs):
        centroids, labels = (
            rng.choice(np.unique(points, axis=0), 6, replace=False),
            None,
        )
        while not np.array_equal(labels, labels := assign_clusters(points, centroids)):
            centroids = np.array(
                [points[labels == k].mean(axis=0) for k in np.unique(labels)]
            )
        costs.append(((points - centroids[labels]) ** 2).sum())
    return min(costs)


def assign_clusters(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_regime_cost_is_close_to_best_of_ten_kmeans_runs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    valid_ranges = [(-90, 60), (0, 100), (0, 100)]
    features_by_id = {
        d["doc_id"]: [d[name] for name in FEATURES]
        for d in read_rows(data_dir, "weather_docs")
        if all(
            d[f] is not None and low <= d[f] <= high
            for f, (low, high) in zip(FEATURES, valid_ranges)
        )
    }
    ids, labels, distances = map(
        np.array, zip(*to_sorted_rows(weather_regimes(spark, data_dir)))
    )
    assert sorted(ids) == sorted(features_by_id) and set(labels) == set(range(6))

    points = np.array([features_by_id[doc_id] for doc_id in ids])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[labels == k].mean(axis=0) for k in range(6)])
    assert distances == pytest.approx(
        np.linalg.norm(points - centroids[labels], axis=1), abs=1e-9
    )
    assert (assign_clusters(points, centroids) == labels).mean() >= 0.99
    assert (distances**2).sum() <= 1.02 * best_kmeans_cost(points, runs=10)


@pytest.mark.parametrize(
    "temperatures",
    [
        [],
        [7.3] * 3,
        [1, 1, 2, 3],
        [-80, 10, 10.001, 10.002, 10.003, 10.004, 10.004, 10.1],
    ],
)
def test_regimes_handle_few_or_near_duplicate_points(spark, folder, temperatures):
    documents = [
        make_document(doc_id, 1, START, temperature_2m=temperature, cloud_cover=0.1)
        for doc_id, temperature in enumerate(temperatures)
    ]
    result = to_sorted_rows(
        weather_regimes(spark, write_tables(folder, weather_docs=documents))
    )
    assert len(result) == len(temperatures)
    assert len({regime for _, regime, _ in result}) == min(6, len(set(temperatures)))
    assert len({(temperatures[doc_id], regime) for doc_id, regime, _ in result}) == len(
        set(temperatures)
    )
