"""Builders for small test tables. All values, including the corrupted text, are synthetic."""

import json
import os
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from skygauge.schema import MEASURES, MESSAGE, INTEGER_MEASURES, Schema
from skygauge.sources.tables import SCHEMAS, table_path

NAN, INF = float("nan"), float("inf")
START = datetime(2024, 1, 1)
HOUR = timedelta(hours=1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(rows: list[dict], schema: Schema) -> pa.Table:
    """Build an Arrow table from rows, filling missing columns with null."""
    fields = [(name, _ARROW_TYPES[sql_type]) for name, sql_type in schema.items()]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def write_tables(folder, **tables: list[dict]) -> str:
    """Write the given tables to a data directory and return its path. Other tables are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), table_path(folder, name)
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def append_messages(topic_dir: str, messages: list[dict]) -> None:
    """Append one Parquet file of messages to a file-based topic."""
    topic_path = Path(topic_dir)
    topic_path.mkdir(parents=True, exist_ok=True)
    file_index = len(list(topic_path.iterdir()))
    file_path = topic_path / f"{file_index}.parquet"
    pq.write_table(make_arrow_table(messages, MESSAGE), file_path)
    # Spark reads files in modification time order, so set the times explicitly to avoid ties.
    os.utime(file_path, (START.timestamp() + file_index,) * 2)


def crash(*_, **__) -> None:
    """Raise an error. Patch this over any step to simulate a job failure there."""
    raise RuntimeError("crash")


def record(timestamp: datetime = START, temperature: float = 1.5, **fields) -> bytes:
    required_fields = {
        "date": str(timestamp),
        "temperature_2m": temperature,
        "relative_humidity_2m": 80,
    }
    return json.dumps(required_fields | fields).encode()


def make_message(
    number: int, value: bytes | None, received_at: datetime = START, station=1
) -> dict:
    return {
        "message_id": number,
        "topic_partition": number % 3,
        "topic_offset": number * 7,
        "received_at": received_at,
        "station_id": station,
        "value": value,
    }


def make_document(number: int, station, timestamp: datetime, **measures) -> dict:
    required_fields = {"temperature_2m": 10.0, "relative_humidity_2m": 50.0}
    return (
        {"doc_id": number, "station_id": station, "date": timestamp}
        | required_fields
        | measures
    )


def make_response(
    number: int, day: date = date(2023, 5, 1), hours: int = 3, **overrides
) -> dict:
    start_seconds = (day - date(1970, 1, 1)).days * 86_400 + 5 * 3600
    return {
        "response_id": number,
        "station_id": 1,
        "request_date": day,
        "fetched_at": START,
        "time_start": start_seconds,
        "time_end": start_seconds + hours * 3600,
        "interval_s": 3600,
        **{name: [number + hour / 2 for hour in range(hours)] for name in MEASURES},
        **overrides,
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    readings = _make_edge_case_readings(rng)
    return {
        "weather_messages": _make_edge_case_messages(rng),
        "api_responses": _make_edge_case_responses(),
        "weather_docs": _simulate_stored_rows(
            rng, readings, "doc_id", INTEGER_MEASURES
        ),
        "weather_rows": _simulate_stored_rows(rng, readings, "id", ("weather_code",)),
        "archive_lines": _make_edge_case_lines(rng, readings),
        "stations": _make_edge_case_stations(),
        "sink_commits": _make_edge_case_commits(),
        "weather_codes": [
            {"weather_code": 0, "label": "clear", "condition_group": "dry"},
            {"weather_code": 3, "label": "overcast", "condition_group": "dry"},
            {"weather_code": 61, "label": "light rain", "condition_group": "rain"},
        ],
    }


def make_sink_commit(
    number: int, sink: str, partition: int, offset: int | None
) -> dict:
    position = {"sink": sink, "topic_partition": partition, "topic_offset": offset}
    return {"commit_id": number, "committed_at": START + number // 2 * HOUR} | position


def _make_edge_case_commits() -> list[dict]:
    committed_offsets = [
        *[("csv", 0, 2100), ("csv", 0, 2100), ("csv", 1, 10**9), ("csv", 2, -5)],
        *[
            ("index", 0, 3000),
            ("index", 0, 700),
            ("index", 1, 1400),
            ("index", 1, None),
        ],
        *[("Index", 2, 2000), ("table ", 0, 21), ("table", 9, 3)],
    ]
    return [
        make_sink_commit(commit_id, *position)
        for commit_id, position in enumerate(committed_offsets)
    ]


def _make_edge_case_stations() -> list[dict]:
    stations = [
        (1, " North ", "api", 10.0, 179.95),
        (2, "NORTH", "api", 10.0, -179.95),
        (3, "", "API", NAN, 5.0),
        (-4, "Süd", "device", 10.1, 179.9),
        (6, None, "api", None, None),
    ]
    return [
        dict(zip(("station_id", "region", "feed", "latitude", "longitude"), row))
        for row in stations
    ]


def _make_edge_case_readings(rng: random.Random) -> list[dict]:
    """Generate time series around a DST transition, the Unix epoch and a year boundary."""
    gap_minutes = [
        0,
        0.5,
        20,
        60,
        60,
        60,
        60,
        60,
        60,
        120,
        121,
        13 * 60,
        14 * 60,
        24 * 60,
    ]
    readings = []
    for station in (1, 2, 3, -4, 5, None):
        start_times = [
            datetime(2023, 3, 9),
            datetime(2023, 11, 26),
            datetime(2023, 12, 24),
        ]
        for timestamp in start_times + [datetime(1969, 12, 28)] * (station == 1):
            temperature = 5.0
            for _ in range(70):
                timestamp += timedelta(minutes=rng.choice(gap_minutes))
                if rng.random() < 0.35:
                    temperature = rng.choice(
                        [-5.0, -0.125, 0.0, 4.5, 5.0, 15.0, 20.0, 30.0]
                    )
                reading = {
                    name: rng.choice([0, 12.5, 348.75, 360, 999, None])
                    for name in MEASURES
                }
                reading |= {
                    "station_id": station,
                    "date": timestamp,
                    "temperature_2m": rng.choice(
                        [temperature] * 40 + [85.0, -127.0, NAN, -INF]
                    ),
                    "relative_humidity_2m": rng.choice([0, 40, 70, 100, 255, NAN]),
                    "rain": rng.choice(
                        [0, 0, 0.25, 0.25, 1.5, 4, 4, -1, None, NAN, INF]
                    ),
                    "snowfall": 0.1,
                    "weather_code": rng.choice([*range(12), 0, 3, 61, 61, None]),
                }
                readings.append(reading)
    return readings


def _simulate_stored_rows(
    rng: random.Random, readings: list[dict], id_column: str, integer_columns
) -> list[dict]:
    """Simulate a store in which some readings are missing, duplicated or revised."""
    revised_readings = [reading | {"rain": 2.0} for reading in rng.sample(readings, 60)]
    rows = (
        rng.sample(readings, len(readings) - 60)
        + rng.sample(readings, 60)
        + revised_readings
    )
    rng.shuffle(rows)
    return [
        row
        | {id_column: 3 * i - 100}
        | {name: int(row[name]) for name in integer_columns if row[name] is not None}
        for i, row in enumerate(rows)
    ]


def _make_edge_case_lines(rng: random.Random, readings: list[dict]) -> list[dict]:
    numeric_values = [
        "",
        "1.5",
        "-2",
        "3E2",
        '"4.5"',
        '""',
        "NaN",
        "-Infinity",
    ] * 12 + ["n/a", "1d", " 1"]
    code_values = ["", "3", "61", "-1", "3000000000", "3.0", "9223372036854775808"]
    lines = []
    for line_no, reading in enumerate(rng.choices(readings, k=300)):
        timestamp = reading["date"] + rng.choice([0, 1]) * timedelta(seconds=1)
        date_field = rng.choice(
            [f"{timestamp}"] * 4
            + [f'"{timestamp}"', timestamp.isoformat(), '"a, ""b"""', ""]
        )
        fields = [
            rng.choice(code_values if name == "weather_code" else numeric_values)
            for name in MEASURES
        ]
        line = ",".join([date_field, *fields])
        line = rng.choice(
            [line] * 12 + ["", line + ",1", line[:25], "," * 12, f'"{line}']
        )
        position = {"file_id": line_no % 4, "line_no": line_no}
        lines.append(position | {"station_id": reading["station_id"], "line": line})
    return lines


def _make_edge_case_messages(rng: random.Random) -> list[dict]:
    delay_seconds = [
        0,
        0,
        0,
        0.25,
        300,
        300.001,
        3 * 3600,
        172_800,
        172_800.5,
        -1,
        90 * 86_400,
    ]
    edge_case_fields = [
        {"rain": None},
        {"rain": "1.5"},
        {"rain": NAN},
        {"snowfall": 1e39},
        {"weather_code": 3e9},
        {"temperature_2m": None},
        {"cloud_cover": True},
        {"date": "2024-01-02T03:00:00Z"},
        {"date": None},
        {"date": 17},
        {"note": {"date": [1, "x"]}, "Rain": "wet"},
    ]
    malformed_payloads = [
        None,
        b"",
        b"\xff\xfe{}",
        b"[1]",
        b"{}",
        b"null",
        b'{"date": ',
        b'{"a": 1,}',
    ]
    messages = []
    for station in (1, 2, 3, 5, None):
        timestamp = datetime(2024, 1, 8)
        for _ in range(110):
            timestamp += timedelta(minutes=rng.choice([0, 10, 60, 60, 180, 181, 900]))
            rain = rng.choice([0, 0.5, 2])
            code = rng.choice([*range(12), 60.5])
            fields = {"rain": rain, "weather_code": code} | rng.choice(
                [{}] * 40 + edge_case_fields
            )
            value = record(
                timestamp,
                rng.choice([-127, -6, -3, -1.5, 0, 0, 1, 1.9, 2, 7]),
                **fields,
            )
            value = rng.choice([value] * 80 + malformed_payloads)
            for _ in range(rng.choice([1, 1, 1, 1, 2])):
                messages.append(
                    (
                        timestamp + timedelta(seconds=rng.choice(delay_seconds)),
                        station,
                        value,
                    )
                )
    rng.shuffle(messages)
    return [
        make_message(i, value, received_at, station)
        for i, (received_at, station, value) in enumerate(messages)
    ]


def _make_edge_case_responses() -> list[dict]:
    empty_measures = dict.fromkeys(MEASURES, [])
    return [
        make_response(1),
        make_response(1),
        make_response(2, fetched_at=START - HOUR),
        make_response(3, hours=2, rain=[None, NAN], weather_code=[2.5, -2.5]),
        make_response(4, date(2023, 5, 2), hours=25, station_id=2),
        make_response(5, date(2019, 12, 31)),
        make_response(
            6, date(2020, 1, 1), snowfall=[INF, 1e39, -0.0], weather_code=[1, 2, 3e9]
        ),
        make_response(7, date(2024, 1, 1), interval_s=4000),
        make_response(8, date(2024, 1, 2)),
        make_response(9, date(2023, 5, 3), interval_s=0),
        make_response(10, interval_s=-3600),
        make_response(11, time_start=None),
        make_response(12, date(2023, 5, 4), time_end=0, **empty_measures),
        make_response(13, time_end=0),
        make_response(14, date(2023, 5, 5), temperature_2m=None),
        make_response(15, date(2023, 5, 6), cloud_cover=[1.0]),
        make_response(16, date(2023, 6, 1), station_id=3),
    ]
