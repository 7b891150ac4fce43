"""Tests that compare job output with hand-calculated results. All data is synthetic."""

import math
from datetime import date, datetime, timedelta

import pytest

from skygauge.plans import archive, diagnosis, fetching, lag, quality, trends
from skygauge.plans.user_searches import Search, run_user_searches
from skygauge.schema import MEASURES
from skygauge.sources.tables import read_table
from tests.building import (
    HOUR,
    NAN,
    START,
    make_document,
    make_message,
    record,
    make_response,
    make_sink_commit,
    write_tables,
)
from tests.comparing import assert_same_rows, to_sorted_rows


def at(hours: float) -> datetime:
    return START + hours * HOUR


def make_table_rows(*readings: tuple) -> list[dict]:
    """Build rows from (station ID, hours after START, temperature), with IDs in argument order."""
    return [
        {
            "id": row_id,
            "station_id": station_id,
            "date": at(hours),
            "temperature_2m": temperature,
        }
        for row_id, (station_id, hours, temperature) in enumerate(readings)
    ]


@pytest.fixture
def result(spark, folder):
    return lambda query, **tables: to_sorted_rows(
        query(spark, write_tables(folder, **tables))
    )


def test_dead_letters_include_raw_payload_status_and_reason(spark, folder):
    payloads = [
        record(),
        None,
        b"\xff",
        b'{"date"',
        b"[]",
        record(rain="1"),
        record(date="soon"),
    ]
    write_tables(
        folder, weather_messages=[make_message(*pair) for pair in enumerate(payloads)]
    )
    diagnosis.write_validation_results(
        read_table(spark, folder, "weather_messages"), f"{folder}/out"
    )
    dead_letters_df = spark.read.parquet(f"{folder}/out/verdict=dead_letter")
    assert to_sorted_rows(
        dead_letters_df.select("message_id", "value", "status", "reason")
    ) == [
        (1, None, "processing_error", "the value is missing or not UTF-8"),
        (2, b"\xff", "processing_error", "the value is missing or not UTF-8"),
        (3, b'{"date"', "decode_error", "the value is not exactly one JSON value"),
        (4, b"[]", "validation_error", "the value does not match the record schema"),
        (
            5,
            record(rain="1"),
            "validation_error",
            "rain does not match the record schema",
        ),
    ]


def test_sender_error_report(result):
    payloads = [record(), record(rain=None), record(rain="1"), record(date="soon")]
    messages = [make_message(n, payload, at(n)) for n, payload in enumerate(payloads)]
    messages += [
        make_message(8, record(), station=2),
        make_message(9, b"?", station=None),
    ]
    assert result(diagnosis.sender_error_report, weather_messages=messages) == [
        (1, "index_error", "date", 1, at(3), at(3), 3, 0.25),
        (1, "validation_error", "rain", 2, at(1), at(2), 2, 0.5),
        (None, "decode_error", None, 1, START, START, 9, 1.0),
    ]


def test_pending_requests(result):
    dst_start_day = date(2023, 3, 12)
    last_day = date(2024, 1, 1)
    days = [last_day - timedelta(days_ago) for days_ago in range(1, 1462)]
    responses = [
        make_response(n, day, hours=int(day != dst_start_day))
        for n, day in enumerate(days)
    ]
    stations = [
        {"station_id": 1, "feed": "api", "latitude": 4.0, "longitude": 5.0},
        {"station_id": 2, "feed": "device"},
    ]
    assert result(
        fetching.pending_requests, api_responses=responses, stations=stations
    ) == [
        (
            1,
            4,
            5,
            dst_start_day,
            datetime(2023, 3, 12, 5),
            datetime(2023, 3, 13, 4),
            23,
        ),
        (1, 4, 5, last_day, datetime(2024, 1, 1, 5), datetime(2024, 1, 2, 5), 24),
    ]


def test_refetch_revisions(result):
    def make_rain_response(response_id, rain, **overrides):
        measures = dict.fromkeys(MEASURES, [0.0] * len(rain)) | {"rain": rain}
        return make_response(
            response_id,
            hours=len(rain),
            fetched_at=at(-response_id),
            **measures,
            **overrides,
        )

    responses = [
        make_rain_response(3, [1.0, 1.0, None, 2.0, 7.0]),
        make_rain_response(2, [9.0] * 4),
        make_rain_response(1, [1.5, 4.0, 0.0, NAN]),
        *[make_rain_response(4, [5.0], station_id=2)] * 2,
    ]
    unchanged_rows = [
        (name, 4, 0, 0, 0, None, None) for name in MEASURES if name != "rain"
    ]
    actual = result(fetching.refetch_revisions, api_responses=responses)
    assert_same_rows(actual, [("rain", 4, 2, 1, 1, 1.75, 3.0), *unchanged_rows])


def test_archive_coverage(result):
    csv_lines = [f"{at(hours)}{',' * 12}" for hours in (0, 0, 5, -1)] + [f"{at(1)},cut"]
    archive_rows = [
        {"file_id": 1, "line_no": n, "station_id": 1, "line": line}
        for n, line in enumerate(csv_lines)
    ]
    rows = make_table_rows(
        (1, 0, 1.0), (1, 1, 1.0), (1, 1, 2.0), (1, 2, 1.0), (None, 3, 1.0)
    )
    assert result(
        archive.archive_coverage, archive_lines=archive_rows, weather_rows=rows
    ) == [
        (1, date(2023, 12, 1), 0, 0, 1),
        (1, date(2024, 1, 1), 1, 2, 1),
    ]


def test_station_coverage(result):
    readings = [(1, 0), (1, 0.5), (1, 1), (1, 5), (3, 2)]
    documents = [
        make_document(n, station_id, at(hours))
        for n, (station_id, hours) in enumerate(readings)
    ]
    stations = [{"station_id": 1}, {"station_id": 2}]
    assert result(
        quality.station_coverage, weather_docs=documents, stations=stations
    ) == [
        (1, True, 4, 3, at(0), at(5), 0.5, 3),
        (2, True, 0, 0, None, None, None, None),
        (3, False, 1, 1, at(2), at(2), 1.0, 0),
    ]


def test_sensor_fault_flags(result):
    rows = make_table_rows(
        *[
            (1, 0, 5.0),
            (1, 2, 85.0),
            (1, 3, 6.0),
            (1, 4, 16.0),
            (1, 5, 5.0),
            (1, 7.5, 60.0),
        ],
        *[
            (2, 0, 3.0),
            (2, 2, 3.0),
            (2, 3, NAN),
            (2, 4, 3.0),
            (2, 5, 3.0),
            (2, 7.5, 3.0),
        ],
        *[(3, 0, -127.0), (3, 0, 1.0), (None, 0, -127.0)],
    )
    expected = [(1, at(2), "range"), (1, at(2), "spike")]
    expected += [(2, at(hours), "stuck") for hours in (0, 2, 4, 5)]
    assert_same_rows(result(quality.sensor_fault_flags, weather_rows=rows), expected)


def test_hourly_series_fill(result):
    rows = make_table_rows(
        (1, 0, 9), (1, 0, 1), (1, 0.5, 3), (1, 1, NAN), (1, 3, 8), (1, 17, 0)
    )
    expected = [
        (0, 2.0, False),
        (1, 4.0, True),
        (2, 6.0, True),
        (3, 8.0, False),
        (17, 0.0, False),
    ]
    actual = result(trends.hourly_series_fill, weather_rows=rows)
    assert_same_rows(actual, [(1, at(hours), *rest) for hours, *rest in expected])


def test_temperature_anomalies(result):
    # 24 zeros and one 25 give a mean of 1 and a sample stddev of 5. Station 2 has too few readings.
    baseline_readings = [
        (station_id, hour, 0.0)
        for station_id in (1, 2)
        for hour in range(26 - 2 * station_id)
    ]
    rows = make_table_rows(
        *baseline_readings, (1, -365 * 24, 25.0), (1, 30, math.inf), (2, 30, 25.0)
    )
    actual = result(quality.temperature_anomalies, weather_rows=rows)
    assert_same_rows(actual, [(1, datetime(2023, 1, 1), 25.0, 1.0, 4.8)])


def test_sink_lag(result):
    messages = [
        make_message(0, None, at(3)),
        make_message(3, None, at(1)),
        make_message(6, None, at(2)),
    ]
    committed_offsets = [
        ("csv", 0, 42),
        ("csv", 0, 21),
        ("index", 0, 99),
        ("old", 5, None),
    ]
    commits = [
        make_sink_commit(n, *position) for n, position in enumerate(committed_offsets)
    ]
    assert result(lag.sink_lag, weather_messages=messages, sink_commits=commits) == [
        ("csv", 0, 21, at(0), 42, 1, at(2), 3600),
        ("csv", 5, None, None, None, 0, None, 0),
        ("index", 0, 99, at(1), 42, 0, None, 0),
        ("index", 5, None, None, None, 0, None, 0),
        ("old", 0, None, None, 42, 3, at(1), 7200),
        ("old", 5, None, at(1), None, 0, None, 0),
        ("table", 0, None, None, 42, 3, at(1), 7200),
        ("table", 5, None, None, None, 0, None, 0),
    ]


def test_run_user_searches(result):
    readings = [(10.0, 3), (20.0, 3), (80.0, 0), (80.0, None), (NAN, 0), (81.0, 0)]
    documents = [
        make_document(n, 1, START, cloud_cover=cloud_cover, weather_code=weather_code)
        for n, (cloud_cover, weather_code) in enumerate(readings)
    ]
    searches = [
        Search("sky", "cloud_cover", high=80, width=40, size=1),
        Search("none", "rain"),
    ]
    actual = result(
        lambda *args: run_user_searches(*args, searches), weather_docs=documents
    )
    assert actual == [
        ("sky", "codes", 1, 3, 2, 15),
        ("sky", "histogram", 1, None, 2, 0),
        ("sky", "histogram", 2, None, 0, 40),
        ("sky", "histogram", 3, None, 2, 80),
        ("sky", "top", 1, 2, 1, 80),
    ]
