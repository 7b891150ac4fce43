"""Test sketch-based approximations against exact results computed in Python."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from skygauge.plans import estimates
from tests.building import START, make_document, make_message, read_rows, write_tables
from tests.comparing import to_sorted_rows


@pytest.fixture(scope="module")
def overflowing_dir(tmp_path_factory):
    """Write a dataset whose cardinality exceeds the capacity of the sketches."""
    rng = random.Random(6)
    documents = [
        make_document(
            doc_id,
            rng.randrange(30_000),
            START + timedelta(days=rng.randrange(-20, 40)),
            temperature_2m=rng.expovariate(0.1),
        )
        for doc_id in range(60_000)
    ]
    senders = (
        [1] * 20_000 + [2] * 600 + [3] * 479 + list(range(100, 39_021)) + [None] * 900
    )
    rng.shuffle(senders)
    messages = [
        make_message(message_id, None, station=sender)
        for message_id, sender in enumerate(senders)
    ]
    folder = tmp_path_factory.mktemp("overflowing")
    return write_tables(folder, weather_docs=documents, weather_messages=messages)


@pytest.fixture(params=["overflowing_dir", "sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    temps_by_month = defaultdict(list)
    for row in read_rows(data_dir, "weather_docs"):
        if math.isfinite(row["temperature_2m"]):
            temps_by_month[row["date"].date().replace(day=1)].append(
                row["temperature_2m"]
            )
    result = to_sorted_rows(estimates.approx_temperature_percentiles(spark, data_dir))

    assert {row[:2] for row in result} == {
        (m, p) for m in temps_by_month for p in estimates.PERCENTS
    }
    for month, percent, count, estimate in result:
        values = sorted(temps_by_month[month])
        assert count == len(values) and values[0] <= estimate <= values[-1]
        assert bisect_left(values, estimate) <= (percent / 100 + 0.005) * count + 1
        assert bisect_right(values, estimate) >= (percent / 100 - 0.005) * count - 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    keys_by_period = defaultdict(list)
    for row in read_rows(data_dir, "weather_docs"):
        if row["station_id"] is not None:
            for period in (f"{row['date']:%Y-%m}", f"{row['date']:%Y}", "all"):
                keys_by_period[period].append((row["station_id"], row["date"]))
    result = to_sorted_rows(estimates.approx_distinct_readings(spark, data_dir))

    assert sorted(row[0] for row in result) == sorted(keys_by_period)
    for period, count, station_count, reading_count in result:
        assert count == len(keys_by_period[period])
        assert station_count == pytest.approx(
            len({s for s, _ in keys_by_period[period]}), rel=0.05, abs=2
        )
        assert reading_count == pytest.approx(
            len(set(keys_by_period[period])), rel=0.05, abs=2
        )


def test_busiest_senders_include_all_heavy_hitters_and_no_low_volume_stations(
    spark, data_dir
):
    message_counts = Counter(
        row["station_id"] for row in read_rows(data_dir, "weather_messages")
    )
    del message_counts[None]
    total = message_counts.total()
    result = to_sorted_rows(estimates.approx_busiest_senders(spark, data_dir))

    assert {s for s, count in message_counts.items() if count * 100 >= total} <= {
        row[0] for row in result
    }
    for station, estimate, reported_total in result:
        assert reported_total == total and message_counts[station] >= 0.008 * total
        assert abs(estimate - message_counts[station]) <= 0.002 * total
