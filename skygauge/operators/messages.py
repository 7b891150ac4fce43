"""Decoding, validation and type conversion of topic messages.

Unless noted otherwise, functions preserve the input rows and columns and add new columns. None
shuffles or raises on bad input, and all support both batch and streaming DataFrames. A message's
``status`` is one of:

``ok``
    Accepted.
``processing_error``
    The value is null or not UTF-8.
``decode_error``
    The value is not exactly one JSON value.
``validation_error``
    The value is not an object, or ``bad_field`` is required but missing, or has the wrong type.
``index_error``, ``table_error``
    The record is valid, but that sink can't store ``bad_field``.

Most messages match the fast-path layout, which guarantees that their measures fit every sink.
Only the others are validated field by field, and a measure is converted only if a job reads it.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    get,
    is_valid_utf8,
    lit,
    map_from_arrays,
    nullif,
    regexp_replace,
    split,
    when,
    zip_with,
)

from skygauge.functions import json_text
from skygauge.functions.columns import evaluate_once, name_array
from skygauge.functions.numbers import fits_type, round_to_int
from skygauge.functions.times import parse_date
from skygauge.schema import MEASURES, RECORD_FIELDS, REQUIRED_FIELDS, INTEGER_MEASURES

# Takes the name of a record field and its token.
FieldRule = Callable[[Column, Column], Column]

# Error text per status. It follows the invalid field's name, or "the value" if there is none.
_REJECTION_REASONS = {
    "processing_error": "is missing or not UTF-8",
    "decode_error": "is not exactly one JSON value",
    "validation_error": "does not match the record schema",
    "index_error": "cannot be stored in the index",
    "table_error": "cannot be stored in the table",
    "no_station": "came from no known station",
}


def is_accepted() -> Column:
    return col("status") == "ok"


def validate(messages: DataFrame) -> DataFrame:
    """Validate messages against the record schema, which covers types but not dates or ranges.

    Adds ``status``, ``bad_field``, the ``date`` parsed from ``date_text``, and the measures.
    """
    return _validate_messages(messages, _has_schema_type)


def validate_for_index(messages: DataFrame) -> DataFrame:
    """Like :func:`validate`, but also require a valid date and measures that fit the index."""
    return _validate_messages(messages, _has_schema_type, _INDEX_RULES)


def get_valid_readings(messages: DataFrame) -> DataFrame:
    """Return only the messages that the index would accept, with measures still as doubles."""
    return validate_for_index(messages).filter(is_accepted())


def validate_for_table(messages: DataFrame) -> DataFrame:
    """Like :func:`validate`, but apply the rules of the relational table.

    The table accepts nulls, quoted decimals, NaN and infinities. It requires a valid date and a
    ``weather_code`` that rounds to a 32-bit integer.
    """
    return _validate_messages(
        messages, _has_table_type, _TABLE_RULES, mend=_unquote_numeric_field
    )


def repair_for_index(messages: DataFrame) -> DataFrame:
    """Like :func:`validate_for_index`, but first repair the three most common producer errors.

    These are a null in place of an absent measure, a quoted number, and an ISO 8601 date.
    """
    return _validate_messages(
        messages, _has_schema_type, _INDEX_RULES, mend=_repair_common_errors
    )


def decode_for_archive(messages: DataFrame) -> DataFrame:
    """Add the record fields without validation; unparseable values become null.

    ``date`` remains a string and is trimmed. ``weather_code`` is kept only if it is an integer.
    """
    date = btrim(json_text.to_display_text(_field_token("date")), lit(" \t\r\n"))
    code = json_text.to_bigint(_field_token("weather_code"), col("weather_code"))
    return (
        _tokenize_messages(messages)
        .withColumns({"date": nullif(date, lit("")), **_parse_measures()})
        .withColumn("weather_code", code)
        .select(*messages.columns, *RECORD_FIELDS)
    )


def with_rejection_reason(validated_df: DataFrame) -> DataFrame:
    """Add a human-readable ``reason``, which is null for accepted messages."""
    reason_map = map_from_arrays(
        lit(list(_REJECTION_REASONS)), lit(list(_REJECTION_REASONS.values()))
    )
    prefix = coalesce("bad_field", lit("the value"))
    return validated_df.withColumn(
        "reason", concat(prefix, lit(" "), reason_map[col("status")])
    )


def with_parsed_json(messages: DataFrame, all_members: bool = False) -> DataFrame:
    """Add fast-path tokens as ``plain`` and, for other UTF-8 values, a full parse as ``parse``."""
    text = col("value").cast("string")
    fast_path_tokens = json_text.extract_fast_path_tokens(
        text, RECORD_FIELDS, REQUIRED_FIELDS
    )
    needs_full_parse = ~json_text.matches_fast_path(col("plain")) & is_valid_utf8(text)
    parsed = json_text.parse_json(text, None if all_members else RECORD_FIELDS)
    return messages.withColumn("plain", fast_path_tokens).withColumn(
        "parse", when(needs_full_parse, parsed)
    )


def _has_schema_type(name: Column, token: Column) -> Column:
    return (
        when(name == "date", json_text.is_string(token))
        .when(token == json_text.ABSENT, ~name.isin(*REQUIRED_FIELDS))
        .otherwise(json_text.is_number(token))
    )


def _has_table_type(name: Column, token: Column) -> Column:
    return _has_schema_type(name, token) | (
        (name != "date") & (token == json_text.NULL)
    )


def _fits_index(name: Column, token: Column) -> Column:
    number = json_text.to_double(token)
    return when(name.isin(*INTEGER_MEASURES), fits_type(number, "int")).otherwise(
        fits_type(number, "float")
    )


def _fits_table(name: Column, token: Column) -> Column:
    return (name != "weather_code") | round_to_int(
        json_text.to_double(token)
    ).isNotNull()


def _unquote_numeric_field(name: Column, token: Column) -> Column:
    return when(name == "date", token).otherwise(json_text.unquote_number(token))


def _repair_common_errors(name: Column, token: Column) -> Column:
    spaced_date = regexp_replace(token, "(?<=[0-9])T(?=[0-9])", " ")
    return (
        when(name == "date", regexp_replace(spaced_date, r"Z\z", ""))
        .when(token == json_text.NULL, json_text.ABSENT)
        .otherwise(json_text.unquote_number(token))
    )


@dataclass(frozen=True)
class _SinkRules:
    """A sink's numeric range check, and its error status for out-of-range values or bad dates."""

    holds: FieldRule
    refusal: str

    def first_misfit(self) -> Column:
        def is_storable(name: Column, token: Column) -> Column:
            return ~json_text.is_number(token) | self.holds(name, token)

        return when(col("date").isNull(), "date").otherwise(
            _first_invalid_field(is_storable)
        )


_INDEX_RULES = _SinkRules(_fits_index, "index_error")
_TABLE_RULES = _SinkRules(_fits_table, "table_error")


def _validate_messages(
    messages: DataFrame,
    type_check: FieldRule,
    sink_rules: _SinkRules | None = None,
    mend: FieldRule | None = None,
) -> DataFrame:
    invalid_fields = {"validation_error": _first_invalid_field(type_check)}
    if sink_rules:
        invalid_fields[sink_rules.refusal] = sink_rules.first_misfit()
    error_statuses = (when(col(error).isNotNull(), error) for error in invalid_fields)
    status = coalesce("failure", *error_statuses, lit("ok"))
    bad_field = when(col("failure").isNull(), coalesce(*invalid_fields))
    date_text = json_text.text_of(_field_token("date"))
    result_cols = evaluate_once(
        "tokens", "date", status.alias("status"), bad_field.alias("bad_field")
    )
    return (
        _tokenize_messages(messages, mend)
        .withColumn("date", parse_date(date_text))
        .withColumns(invalid_fields)
        .select(*messages.columns, result_cols)
        .withColumns({"date_text": date_text, **_parse_measures()})
        .drop("tokens")
    )


def _tokenize_messages(messages: DataFrame, mend: FieldRule | None = None) -> DataFrame:
    """Add ``tokens``, one per record field, and a ``failure`` status for non-object values.

    ``unchecked`` holds the same tokens for objects that don't match the fast path.
    """
    fast_path_tokens = col("plain")
    parsed = col("parse")
    is_fast_path = json_text.matches_fast_path(fast_path_tokens)
    is_object = json_text.is_object(parsed)
    unchecked_tokens = json_text.field_tokens(parsed, RECORD_FIELDS)
    if mend:
        unchecked_tokens = zip_with(name_array(RECORD_FIELDS), unchecked_tokens, mend)
    failure = (
        when(is_fast_path | is_object, None)
        .when(parsed.isNull(), "processing_error")
        .when(json_text.is_non_object(parsed), "validation_error")
        .otherwise("decode_error")
    )
    return (
        with_parsed_json(messages)
        .withColumns(
            {"unchecked": when(is_object, unchecked_tokens), "failure": failure}
        )
        .withColumn(
            "tokens",
            when(is_fast_path, split(fast_path_tokens, ",")).otherwise(
                col("unchecked")
            ),
        )
    )


def _first_invalid_field(rule: FieldRule) -> Column:
    """Return the name of the first ``unchecked`` field that violates the rule, or null."""
    names = name_array(RECORD_FIELDS)
    position = array_position(zip_with(names, "unchecked", rule), False)
    return get(names, position.cast("int") - 1)


def _field_token(name: str) -> Column:
    return col("tokens")[RECORD_FIELDS.index(name)]


def _parse_measures() -> dict[str, Column]:
    return {name: json_text.to_double(_field_token(name)) for name in MEASURES}
