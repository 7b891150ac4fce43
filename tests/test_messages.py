"""Test message decoding and validation against handwritten cases and Python's JSON parser.

All messages, including the corrupted ones, are synthetic test data.
"""

import json
import random
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from skygauge.functions.json_text import to_json_object
from skygauge.operators import messages
from skygauge.plans.diagnosis import profile_payload_fields
from skygauge.schema import (
    MEASURES,
    MESSAGE,
    RECORD,
    RECORD_FIELDS,
    REQUIRED_FIELDS,
    to_ddl,
)
from tests.building import HOUR, INF, NAN, START, make_arrow_table, make_message, record
from tests.comparing import assert_same_rows, to_sorted_rows

VALID_JSON_FIELDS = (
    b'"date":"2020-01-01 00:00:00","temperature_2m":1.5,"relative_humidity_2m":80'
)
LONG_KEY = b'"%s"' % (b'k\\"' * 27_500)
EXTREME_VALUES = [
    b"[" * 25_000 + b'NaN,"] \\""' + b"]" * 25_000,
    b'{"a":' * 1200 + b"NaN" + b"}" * 1200,
    b"{%s:NaN}" % LONG_KEY,
]


@pytest.fixture
def check(spark):
    """Return a helper that asserts an operator's output columns for each message value."""

    def assert_operator_output(operator, columns: list[str], expected: dict):
        rows = [
            make_message(message_id, value) for message_id, value in enumerate(expected)
        ]
        result = operator(spark.createDataFrame(make_arrow_table(rows, MESSAGE)))
        actual = {
            value: rest
            for value, *rest in to_sorted_rows(result.select("value", *columns))
        }
        for value, expected_row in expected.items():
            assert_same_rows([(value, *actual[value])], [(value, *expected_row)])

    return assert_operator_output


def test_validate_reports_status_and_bad_field(check):
    ok = ("ok", None)
    decode_error = ("decode_error", None)
    non_object_error = ("validation_error", None)
    check(
        messages.validate,
        ["status", "bad_field"],
        {
            b"{%s}" % VALID_JSON_FIELDS: ok,
            b" \n{%s}\t\r\n" % VALID_JSON_FIELDS: ok,
            b'{%s,"rain":NaN,"snowfall":-Infinity,"cloud_cover":1e400}'
            % VALID_JSON_FIELDS: ok,
            b'{%s,"extra":{"rain":"x","rain":null},"":1,"end":0}'
            % VALID_JSON_FIELDS: ok,
            b'{"temperature_2m":"off",%s}' % VALID_JSON_FIELDS: ok,
            b'{%s,"note":"%s"}' % (VALID_JSON_FIELDS, b'\\"x' * 40_000): ok,
            b'{%s,"log":[%s1]}' % (VALID_JSON_FIELDS, b"1," * 40_000): ok,
            b'{%s,"rain":%s}' % (VALID_JSON_FIELDS, b"9" * 2000): ok,
            b'{"rain":%s,%s}' % (b"9" * 2000, VALID_JSON_FIELDS): ok,
            record(date="soon"): ok,
            None: ("processing_error", None),
            b'{%s,"unit":"\xb0C"}' % VALID_JSON_FIELDS: ("processing_error", None),
            b"": decode_error,
            b"  ": decode_error,
            b"{%s" % VALID_JSON_FIELDS: decode_error,
            b"{%s,}" % VALID_JSON_FIELDS: decode_error,
            b"{%s}}" % VALID_JSON_FIELDS: decode_error,
            b"{%s} ok" % VALID_JSON_FIELDS: decode_error,
            b"{%s}{%s}" % (VALID_JSON_FIELDS, VALID_JSON_FIELDS): decode_error,
            b'{%s},{"end":0}' % VALID_JSON_FIELDS: decode_error,
            b'{%s},{"end":0}]}' % VALID_JSON_FIELDS: decode_error,
            b'{%s}],"items":[{%s}'
            % (VALID_JSON_FIELDS, VALID_JSON_FIELDS): decode_error,
            b'1,"a":2': decode_error,
            b"{%s},null" % VALID_JSON_FIELDS: decode_error,
            b"{%s},null]}" % VALID_JSON_FIELDS: decode_error,
            b'{%s},""]}' % VALID_JSON_FIELDS: decode_error,
            b"{%s},1]}" % VALID_JSON_FIELDS: decode_error,
            b'{%s},[]],"x":[1' % VALID_JSON_FIELDS: decode_error,
            b'{%s}],"object":[{%s}'
            % (VALID_JSON_FIELDS, VALID_JSON_FIELDS): decode_error,
            b"1,null]}": decode_error,
            b"{%s,null:1}" % VALID_JSON_FIELDS: decode_error,
            b"{%s,1 :1}" % VALID_JSON_FIELDS: decode_error,
            b'"unfinished': decode_error,
            b'"%s' % (b'\\"' * 100_000): decode_error,
            b"\xef\xbb\xbf{%s}" % VALID_JSON_FIELDS: decode_error,
            b"{%s}" % VALID_JSON_FIELDS.replace(b'"', b"'"): decode_error,
            b'{%s,"rain":+INF}' % VALID_JSON_FIELDS: decode_error,
            b'{%s,"rain":01}' % VALID_JSON_FIELDS: decode_error,
            b'{%s,"a":[1,,2]}' % VALID_JSON_FIELDS: decode_error,
            b"[{%s}]" % VALID_JSON_FIELDS: non_object_error,
            b"null": non_object_error,
            b"NaN": non_object_error,
            b'"{}"': non_object_error,
            b"{}": ("validation_error", "date"),
            record(date=5, rain=None): ("validation_error", "date"),
            record(temperature="NaN"): ("validation_error", "temperature_2m"),
            b'{%s,"temperature_2m":true}'
            % VALID_JSON_FIELDS: ("validation_error", "temperature_2m"),
            b"{%s}"
            % VALID_JSON_FIELDS.replace(b"rel", b"Rel"): (
                "validation_error",
                "relative_humidity_2m",
            ),
            b'{%s,"r\\u0061in":[1]}' % VALID_JSON_FIELDS: ("validation_error", "rain"),
            record(snowfall="1", rain=None): ("validation_error", "rain"),
        },
    )


def test_rejected_messages_include_reason(check):
    check(
        lambda df: messages.with_rejection_reason(messages.validate_for_index(df)),
        ["reason"],
        {
            record(): (None,),
            None: ("the value is missing or not UTF-8",),
            b"{": ("the value is not exactly one JSON value",),
            b"[]": ("the value does not match the record schema",),
            record(rain="1"): ("rain does not match the record schema",),
            record(date="soon"): ("date cannot be stored in the index",),
        },
    )


def test_index_validation_rejects_invalid_dates(check):
    valid_dates = {
        "2020-1-2 3:4:5": datetime(2020, 1, 2, 3, 4, 5),
        "2020-02-29 23:59:59": datetime(2020, 2, 29, 23, 59, 59),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
        "0001-01-01 00:00:00": datetime.min,
    }
    invalid_dates = [
        *(
            "2021-02-29 00:00:00",
            "2020-01-01 24:00:00",
            "2020-01-01 00:00:60",
            "2020-01-01",
        ),
        *("0000-01-01 00:00:00", "20-01-01 00:00:00", "2020-01-01T00:00:00", ""),
        *("2020-01-01 00:00:00 ", "2020-01-01 00:00:00\n", "2020-01-01 00:00:00.5"),
        *("2020-01-01  0:00:00", "２０２０-01-01 00:00:00"),
    ]
    expected = {
        record(date=text): ("ok", timestamp) for text, timestamp in valid_dates.items()
    }
    expected |= {record(date=text): ("index_error", None) for text in invalid_dates}
    check(messages.validate_for_index, ["status", "date"], expected)


def test_index_validation_rejects_out_of_range_numbers(check):
    check(
        messages.validate_for_index,
        ["status", "bad_field"],
        {
            record(rain=3.4028235e38, weather_code=2147483647.9): ("ok", None),
            record(wind_direction_10m=-2147483648.9): ("ok", None),
            record(rain=3.5e38): ("index_error", "rain"),
            record(temperature=NAN): ("index_error", "temperature_2m"),
            record(weather_code=2147483648): ("index_error", "weather_code"),
            record(wind_direction_100m=-INF): ("index_error", "wind_direction_100m"),
        },
    )


def test_table_validation_is_more_lenient_than_index_validation(check):
    check(
        messages.validate_for_table,
        ["status", "temperature_2m"],
        {
            record(temperature=None): ("ok", None),
            record(temperature="-1.25e1"): ("ok", -12.5),
            record(temperature=NAN, rain=1e300): ("ok", NAN),
            record(weather_code=2147483647.4): ("ok", 1.5),
            record(weather_code=2147483647.5): ("table_error", 1.5),
            record(weather_code=NAN): ("table_error", 1.5),
            record(date="soon"): ("table_error", 1.5),
            b'{"date":"2020-01-01 00:00:00","temperature_2m":1.5}': (
                "validation_error",
                1.5,
            ),
            **{
                record(temperature=text): ("validation_error", None)
                for text in (
                    "NaN",
                    " 1",
                    "1\n",
                    "01",
                    "1.",
                    "+1",
                    "1,5",
                    "",
                    "null",
                    True,
                )
            },
        },
    )


def test_repair_normalizes_dates_and_optional_measures(check):
    timestamp = datetime(2020, 1, 2, 3)
    check(
        messages.repair_for_index,
        ["status", "date", "rain"],
        {
            record(date="2020-01-02T03:00:00Z", rain="0.5", snowfall=None): (
                "ok",
                timestamp,
                0.5,
            ),
            record(date="2020-01-02 03:00:00Z", rain=None): ("ok", timestamp, None),
            record(date="2020-01-02T03:00:00ZZ"): ("index_error", None, None),
            record(timestamp, temperature=None): ("validation_error", timestamp, None),
            record(timestamp, rain="1e99"): ("index_error", timestamp, 1e99),
        },
    )


def test_archive_decoding_keeps_parseable_fields(check):
    check(
        messages.decode_for_archive,
        ["date", "temperature_2m", "weather_code"],
        {
            record(date=" soon ", weather_code=3.0): ("soon", 1.5, 3),
            record(date=17, temperature="1", weather_code=3.5): ("17", None, None),
            record(date=None, temperature=-INF, weather_code=NAN): (None, -INF, None),
            record(date="null", weather_code=2**63 - 1): ("null", 1.5, 2**63 - 1),
            record(date=" ", weather_code=2**63): (None, 1.5, None),
            record(date={"a": ["~b", True]}): ('{"a":["~b",true]}', 1.5, None),
            record(date=["1~", None], weather_code=-1e18): (
                '["1~",null]',
                1.5,
                -(10**18),
            ),
            record(weather_code=3) + b"x": (None, None, None),
        },
    )


def test_archive_decoding_keeps_only_exact_integer_codes(check):
    codes = {
        b"9007199254740993.5": None,
        b"9007199254740993.0": 9007199254740993,
        b"3.00000000000000000001": None,
        b"1e-400": None,
        b"0e-400": 0,
        b"-1.25e2": -125,
        b"6100E-2": 61,
    }
    expected = {b'{"weather_code":%s}' % text: (code,) for text, code in codes.items()}
    check(messages.decode_for_archive, ["weather_code"], expected)


@pytest.mark.parametrize(
    "operator",
    [messages.validate, messages.validate_for_index, messages.validate_for_table],
)
def test_validation_handles_deep_nesting_and_long_keys(check, operator):
    ok = ("ok", None, 1.5)
    decode_error = ("decode_error", None, None)
    expected = {
        b'{%s:"x",%s}' % (LONG_KEY, VALID_JSON_FIELDS): ok,
        b"{%s,%s}" % (VALID_JSON_FIELDS, LONG_KEY): decode_error,
        b'{%s,"a":[%s:1]}' % (VALID_JSON_FIELDS, LONG_KEY): decode_error,
    }
    for value in EXTREME_VALUES:
        expected |= {
            b'{"extra": %s, %s}' % (value, VALID_JSON_FIELDS): ok,
            b'{"rain":%s,%s,"rain":0}' % (value, VALID_JSON_FIELDS): ok,
            b'{%s,"rain":%s}'
            % (VALID_JSON_FIELDS, value): ("validation_error", "rain", 1.5),
            b"[%s]" % value: ("validation_error", None, None),
            b'{%s,"extra":%s}' % (VALID_JSON_FIELDS, value[:-1]): decode_error,
            b'{%s,"extra":%s}'
            % (VALID_JSON_FIELDS, value.replace(b"NaN", b"NaN 1")): decode_error,
            b'{%s,"extra":%s}]' % (VALID_JSON_FIELDS, value): decode_error,
        }
    check(operator, ["status", "bad_field", "temperature_2m"], expected)


def test_archive_decoding_keeps_deeply_nested_values(check):
    expected = {
        b'{"date":%s,"rain":%s,"snowfall":2}'
        % (value, value): (value.decode(), None, 2.0)
        for value in EXTREME_VALUES
    }
    check(messages.decode_for_archive, ["date", "rain", "snowfall"], expected)


def test_payload_profiling_handles_deep_nesting_and_long_keys(spark):
    deep_array, deep_object, _ = EXTREME_VALUES
    value = b'{%s:1,"key":%s,"value":%s,%s:null}' % (
        LONG_KEY,
        deep_array,
        deep_object,
        LONG_KEY,
    )
    profile_df = profile_payload_fields(
        spark.createDataFrame(make_arrow_table([make_message(1, value)], MESSAGE))
    )
    expected = [(json.loads(LONG_KEY), "null"), ("key", "array"), ("value", "object")]
    assert_same_rows(to_sorted_rows(profile_df.select("field", "json_type")), expected)


def _make_corrupted_messages(count: int) -> list[bytes]:
    rng = random.Random(1)
    fragments = [bytes([c]) for c in b'{}[]:,"\\ \n\t-+.0eE~']
    fragments += [b"null", b"NaN", b"Infinity", b"\xc3"]
    fragments += [
        b'"rain":',
        b',"rain":2',
        b',"x":{"date":[1]}',
        b"true",
        b"\\u0041",
        b"\xc3\xa9",
    ]
    values = set()
    while len(values) < count:
        fields = {
            name: rng.choice([0, -1.5, 2e-7, 13.550000190734863])
            for name in MEASURES[2:4]
        }
        value = record(**fields, **rng.choice([{}, {"x": [{"y": 'a"b'}, None]}]))
        for _ in range(rng.randrange(3)):
            positions = [
                pos + rng.randrange(2)
                for pos, byte in enumerate(value)
                if byte in b'{}[]:,"'
            ]
            pos = rng.choice(positions)
            value = (
                value[:pos]
                + rng.choice([b"", *fragments])
                + value[pos + rng.choice([0, 0, 1, 4]) :]
            )
        values.add(value)
    return sorted(values)


def _validate_in_python(value: bytes) -> tuple:
    null_measures = [None] * len(MEASURES)
    try:
        parsed = json.loads(value.decode(), parse_int=float)
    except UnicodeDecodeError:
        return "processing_error", None, *null_measures
    except json.JSONDecodeError:
        return "decode_error", None, *null_measures
    if not isinstance(parsed, dict):
        return "validation_error", None, *null_measures
    invalid_fields = [
        name
        for name in RECORD_FIELDS
        if (name in parsed or name in REQUIRED_FIELDS)
        and not isinstance(parsed.get(name), str if name == "date" else float)
    ]
    measures = [
        value if isinstance(value, float) else None
        for value in map(parsed.get, MEASURES)
    ]
    return (
        ("validation_error", invalid_fields[0], *measures)
        if invalid_fields
        else ("ok", None, *measures)
    )


def test_validation_matches_python_on_corrupted_messages(check):
    expected = {
        value: _validate_in_python(value) for value in _make_corrupted_messages(20_000)
    }
    assert min(Counter(row[0] for row in expected.values()).values()) > 300
    check(messages.validate, ["status", "bad_field", *MEASURES], expected)


def test_validation_matches_python_on_long_corrupted_messages(check):
    padded_values = (b" " * 2000 + value for value in _make_corrupted_messages(5000))
    expected = {value: _validate_in_python(value) for value in padded_values}
    check(messages.validate, ["status", "bad_field", *MEASURES], expected)


_TIMES = st.datetimes().map(lambda timestamp: timestamp.replace(microsecond=0, fold=0))
_RECORDS = st.one_of(
    st.tuples(_TIMES, *[strategy] * len(MEASURES))
    for strategy in (st.floats(), st.floats(1, 1e6))
)


# Skip shrinking: each example runs a Spark job, so shrinking a failure takes minutes.
@settings(max_examples=5, deadline=None, derandomize=True, phases=[Phase.generate])
@given(records=st.lists(_RECORDS, min_size=10, max_size=30))
def test_records_round_trip_through_json(spark, records):
    input_df = spark.createDataFrame(
        [(str(timestamp), *rest) for timestamp, *rest in records], to_ddl(RECORD)
    )
    encoded_df = input_df.select(
        to_json_object("date", MEASURES).cast("binary").alias("value")
    )
    decoded_df = (
        messages.validate(encoded_df)
        .filter(messages.is_accepted())
        .select(*RECORD_FIELDS)
    )
    assert sorted(map(repr, to_sorted_rows(decoded_df))) == sorted(map(repr, records))


def test_payload_profiling_uses_last_value_of_duplicate_key(spark):
    values = [
        b'{"a":1,"A":[],"a":"x","":null,"b":{"c":NaN},"b ":false}',
        record(),
        b"[1]",
        None,
    ]
    rows = [make_message(n, value, START + n * HOUR) for n, value in enumerate(values)]
    profile_df = profile_payload_fields(spark.createDataFrame(rows, to_ddl(MESSAGE)))
    unknown_fields = {
        "a": "string",
        "A": "array",
        "": "null",
        "b": "object",
        "b ": "boolean",
    }
    schema_fields = {
        "date": "string",
        "temperature_2m": "number",
        "relative_humidity_2m": "number",
    }
    expected = [(*pair, False, 1, START, START) for pair in unknown_fields.items()]
    expected += [
        (*pair, True, 1, START + HOUR, START + HOUR) for pair in schema_fields.items()
    ]
    assert_same_rows(to_sorted_rows(profile_df), expected)
