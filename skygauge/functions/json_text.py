"""Strict, type-preserving JSON parsing on top of ``from_json``.

With a typed schema ``from_json`` can't validate a message: it ignores trailing text, and reads a
missing key, a null and a quoted number all as null. Values are therefore decoded to *tokens*:

==========  ===========================================  ===========
value       token                                        example
==========  ===========================================  ===========
string      content prefixed with :data:`STRING_MARKER`  ``~12.5``
any other   its JSON text                                ``12.5``
absent      :data:`ABSENT`
==========  ===========================================  ===========

Unquoted ``NaN``, ``Infinity`` and ``-Infinity`` count as numbers, and duplicate keys resolve to
the last value. There is no limit on nesting depth or key length.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    greatest,
    length,
    lit,
    map_entries,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rint,
    rtrim,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from skygauge.functions.columns import let

STRING_MARKER = "~"
ABSENT = ""
NULL = "null"

# Regex fragments for the JSON grammar. Possessive quantifiers keep matching linear and avoid stack
# overflows on long input.
_WHITESPACE = r"[ \t\r\n]*+"
_PUNCTUATION = r"[ \t\r\n{}\[\]:,]*+"
_STRING_CONTENT = r'(?:[^"\\]+|\\.)*+'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_BARE_VALUE = rf"(?:{_NUMBER}|true|false|null|NaN|-?Infinity)(?!{_WHITESPACE}:)"
_NUMBER_BELOW_A_BILLION = r"-?+(?:0|[1-9][0-9]{0,8}+)(?:\.[0-9]+)?+"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
    "maxNestingDepth": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}

# Regardless of options, the parser can't return a value nested 1,000 levels deep or read a key of
# 50,000 characters. Input below this size can't hit either limit.
_MAX_SAFE_BYTES = 1900
# Placeholders for a key too long to be a field name, even when escaped. They can't collide with
# real keys, which carry the string marker.
_LONG_KEY, _LONG_KEYS_VALUE = "key", "value"


def extract_fast_path_tokens(
    text: Column, fields: Sequence[str], required: Collection[str]
) -> Column:
    """Extract the comma-separated tokens of ``fields`` from JSON in the layout most senders use.

    That layout is a flat object with the fields in order: a date-like string, then numbers below
    a billion, which are optional unless listed in ``required``. A single regex validates and splits
    it, much faster than :func:`parse_json`. The result is valid only if :func:`matches_fast_path`.
    """
    date_field, *numeric_fields = fields
    members_pattern = "".join(
        f'(?:, ?+"{name}": ?+({_NUMBER_BELOW_A_BILLION})){"" if name in required else "?+"}'
        for name in numeric_fields
    )
    pattern = rf'\A(?:\{{"{date_field}": ?+"([-0-9 :]+)"{members_pattern}\}}\z|(?s:.*))'
    group_refs = ",".join(f"${group}" for group in range(1, len(fields) + 1))
    return regexp_replace(text, pattern, STRING_MARKER + group_refs)


def matches_fast_path(joined_tokens: Column) -> Column:
    """Check whether :func:`extract_fast_path_tokens` matched the input."""
    return ~joined_tokens.startswith(f"{STRING_MARKER},")


def parse_json(text: Column, fields: Sequence[str] | None = None) -> Column:
    """Parse arbitrary text, keeping an object's given ``fields`` or, by default, all its members.

    Every string is first prefixed with the marker, and every unquoted value is quoted and suffixed
    with it. The text is then wrapped in an array, followed by a null sentinel. It has no unquoted
    nulls of its own left, so a null second element proves that it was one complete value.
    """
    value_pattern = rf'\G({_PUNCTUATION})(?:({_BARE_VALUE})|"({_STRING_CONTENT})")'
    marked = regexp_replace(text, value_pattern, f'$1"$2{STRING_MARKER}$3"')
    envelope_body = when(
        octet_length(text) < _MAX_SAFE_BYTES, concat(marked, lit(",null]}"))
    )
    envelope_body = envelope_body.otherwise(let(marked, _build_safe_envelope))
    envelope_prefix = when(text.rlike(rf"\A{_WHITESPACE}\{{"), '{"object":[').otherwise(
        '{"other":['
    )
    object_schema = "map<string, string>"
    if fields:
        object_schema = "struct<{}>".format(
            ", ".join(f"`{STRING_MARKER}{name}`: string" for name in fields)
        )
    envelope_schema = (
        f"object array<{object_schema}>, other array<string>, damage string"
    )
    return from_json(
        concat(envelope_prefix, envelope_body), envelope_schema, _STRICT_JSON_OPTIONS
    )


def is_object(parsed: Column) -> Column:
    """Check whether the input to :func:`parse_json` was exactly one JSON object."""
    return _is_single_value(parsed, "object")


def is_non_object(parsed: Column) -> Column:
    """Whether the :func:`parsed` text was exactly one JSON value, but not an object."""
    return _is_single_value(parsed, "other")


def field_tokens(parsed: Column, fields: Sequence[str]) -> Column:
    """Return the tokens of an object that :func:`parse_json` parsed with the same ``fields``."""
    members = get(parsed["object"], 0)
    return transform(
        array(*(members[STRING_MARKER + name] for name in fields)), _to_token
    )


def member_types(parsed: Column) -> Column:
    """Return ``field``, ``position`` and ``json_type`` for each member of a parsed object.

    The result is sorted, and duplicate keys appear once per occurrence in the input.
    """

    def describe_members(members: Column) -> Column:
        def describe_member(member: Column, position: Column) -> Column:
            long_key = when(
                member["key"] == _LONG_KEYS_VALUE, members[position - 1]["value"]
            )
            return struct(
                text_of(long_key.otherwise(member["key"])).alias("field"),
                position.alias("position"),
                get_json_type(member["value"]).alias("json_type"),
            )

        return F.filter(
            transform(members, describe_member),
            lambda member: member["field"].isNotNull(),
        )

    return sort_array(let(map_entries(get(parsed["object"], 0)), describe_members))


def is_string(token: Column) -> Column:
    return token.startswith(STRING_MARKER)


def is_number(token: Column) -> Column:
    return token.rlike(r"\A[-0-9NI]")


def get_json_type(token: Column) -> Column:
    """Return the token's JSON type name, or null if the value is absent."""
    return (
        when(is_string(token), "string")
        .when(is_number(token), "number")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.startswith(NULL), "null")
        .when(token != ABSENT, "boolean")
    )


def text_of(token: Column) -> Column:
    """Return the content of a string token, or null for other types."""
    return when(is_string(token), substr(token, lit(2)))


def to_display_text(token: Column) -> Column:
    """Return a string's content, null for a JSON null, or the JSON text of any other value."""
    marked_value_pattern = f'("){STRING_MARKER}({_STRING_CONTENT}")|"([^"{STRING_MARKER}]++){STRING_MARKER}"'
    unmarked = regexp_replace(token, marked_value_pattern, "$1$2$3")
    return when(token != NULL, coalesce(text_of(token), unmarked))


def to_double(token: Column) -> Column:
    """Cast a numeric token to ``double``, returning null for other types."""
    # Skip absent values: they are common, and failed casts are slow.
    return when(token != ABSENT, token.try_cast("double"))


def to_bigint(token: Column, double_value: Column) -> Column:
    """Cast a 64-bit integer token to ``bigint``, else null. ``double_value`` is it as a double."""
    return (
        when((double_value != rint(double_value)) | _has_fraction(token), None)
        .when(F.abs(double_value) < 2.0**53, double_value.cast("bigint"))
        .when(
            F.abs(double_value) <= 2.0**63,
            token.try_cast("decimal(20)").try_cast("bigint"),
        )
    )


def unquote_number(token: Column) -> Column:
    """Convert a quoted decimal number to a numeric token, leaving other tokens unchanged."""
    return when(
        token.rlike(rf"\A{STRING_MARKER}{_NUMBER}\z"), text_of(token)
    ).otherwise(token)


def to_json_object(text_field: str, number_fields: Sequence[str]) -> Column:
    """Serialise the named columns as a JSON object. Values must not be null or need escaping.

    Unlike ``to_json`` this leaves NaN and infinities unquoted, so they stay numbers.
    """
    parts = [lit(f'{{"{text_field}":"'), col(text_field).cast("string"), lit('"')]
    for name in number_fields:
        parts += [lit(f',"{name}":'), col(name).cast("string")]
    return concat(*parts, lit("}"))


def _build_safe_envelope(marked: Column) -> Column:
    """Build the envelope body for input that may exceed the parser's depth or key length limits.

    Members are read from a flattened copy. The full text follows under a key that the parser only
    validates and skips. A member with a long key is split into a key member and a value member.
    """
    envelope_body = concat(
        _stringify_nested(marked), lit(',null],"unread":['), marked, lit("]}")
    )
    string_pattern = f'"{_STRING_CONTENT}"'
    short_string_pattern = r'"(?:[^"\\]|\\.){0,999}+"'
    long_key_pattern = rf'\G((?:[^"]++|{short_string_pattern}|{string_pattern}(?!{_WHITESPACE}:))*+)({string_pattern}){_WHITESPACE}:'
    return regexp_replace(
        envelope_body, long_key_pattern, f'$1"{_LONG_KEY}":$2,"{_LONG_KEYS_VALUE}":'
    )


def _stringify_nested(marked: Column) -> Column:
    """Encode each array or object nested inside the top-level value as a JSON string."""

    def scan_fragment(acc: Column, fragment: Column) -> Column:
        depth_delta = (
            when(fragment.isin("[", "{"), 1)
            .when(fragment.isin("]", "}"), -1)
            .otherwise(0)
        )
        depth = acc["depth"] + depth_delta
        position = acc["seen"]
        split_points = acc["cuts"]
        return struct(
            depth.alias("depth"),
            (position + 1).alias("seen"),
            when(
                (depth_delta == 1) & (depth == 2), array_append(split_points, position)
            )
            .when(
                (depth_delta == -1) & (depth == 1),
                array_append(split_points, position + 1),
            )
            .otherwise(split_points)
            .alias("cuts"),
        )

    def join_segments(fragments: Column, split_points: Column) -> Column:
        def build_segment(start: Column, index: Column) -> Column:
            end = coalesce(get(split_points, index + 1), array_size(fragments))
            text = array_join(F.slice(fragments, start + 1, end - start), "")
            return when(index % 2 == 0, text).otherwise(_quote_json(text))

        return array_join(transform(split_points, build_segment), "")

    def flatten(fragments: Column) -> Column:
        initial_state = expr("named_struct('depth', 0, 'seen', 0, 'cuts', array(0))")
        return aggregate(
            fragments,
            initial_state,
            scan_fragment,
            lambda acc: join_segments(fragments, acc["cuts"]),
        )

    # A fragment is a bracket, the text between two brackets, or everything after an unclosed quote.
    fragment_pattern = rf'[\[\]{{}}]|(?:[^"\[\]{{}}]++|"{_STRING_CONTENT}")++|(?s:.+)'
    return let(regexp_extract_all(marked, lit(fragment_pattern), 0), flatten)


def _quote_json(text: Column) -> Column:
    minified = regexp_replace(
        text, rf'\G{_WHITESPACE}("{_STRING_CONTENT}"|[^" \t\r\n]++)', "$1"
    )
    return concat(lit('"'), regexp_replace(minified, r'["\\]', r"\\$0"), lit('"'))


def _has_fraction(token: Column) -> Column:
    """Check a number's text for a fractional part, which casting to double may have lost."""
    integer_part, fraction_part, exponent = (
        regexp_extract(token, r"([0-9]++)\.?+([0-9]*+)[eE]?+(.*)", group)
        for group in (1, 2, 3)
    )
    num_digits = length(rtrim(concat(integer_part, fraction_part), lit("0")))
    decimal_position = length(integer_part) + zeroifnull(exponent.try_cast("double"))
    return token.rlike(r"\.0*+[1-9]|[eE]-") & (
        num_digits > greatest(decimal_position, lit(0))
    )


def _is_single_value(parsed: Column, kind: str) -> Column:
    values = parsed[kind]
    return (
        parsed["damage"].isNull() & (array_size(values) == 2) & get(values, 1).isNull()
    )


def _to_token(marked: Column) -> Column:
    unmarked = coalesce(rtrim(marked, lit(STRING_MARKER)), lit(ABSENT))
    return when(is_string(marked), marked).otherwise(unmarked)
