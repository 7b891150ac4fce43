"""CSV archive I/O. Files are headerless, with the 13 record fields in order and nulls left empty."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, isnull, when
from pyspark.sql.streaming import DataStreamWriter

from skygauge.functions.columns import evaluate_once, first_match
from skygauge.functions.times import parse_date
from skygauge.schema import (
    ARCHIVE_RECORD,
    ARCHIVE_TYPES,
    MEASURES,
    TOPIC_POSITION,
    conform_to_schema,
    to_ddl,
)

# New archives also store each record's source station and topic position.
ARCHIVE_COLUMNS = ARCHIVE_RECORD | {"station_id": "bigint"} | TOPIC_POSITION

# Multiline CSV files are not splittable, so cap each file at about 100 MB.
_RECORDS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": False,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A valid line has a text field, then a numeric or empty field per measure. Quoting is optional.
_TEXT_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_NUMBER_PATTERNS = {
    "bigint": r"(?:[+-]?[0-9]++)?",
    "double": r"(?:[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity)?",
}
_NUMBER_FIELD_PATTERNS = {
    sql_type: f'(?>"{pattern}"|{pattern})'
    for sql_type, pattern in _NUMBER_PATTERNS.items()
}
_VALID_LINE_PATTERN = ",".join(
    [
        _TEXT_FIELD_PATTERN,
        *(_NUMBER_FIELD_PATTERNS[sql_type] for sql_type in ARCHIVE_TYPES.values()),
    ]
)


def create_archive_writer(records_df: DataFrame, path: str) -> DataStreamWriter:
    """Create a stream writer that appends records to the archive with exactly-once semantics."""
    writer = conform_to_schema(records_df, ARCHIVE_COLUMNS).writeStream
    return writer.format("csv").options(
        path=path, maxRecordsPerFile=_RECORDS_PER_FILE, **_CSV_OPTIONS
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive's committed records. The date field is free text, so it may span lines."""
    return (
        spark.read.schema(to_ddl(ARCHIVE_COLUMNS))
        .options(multiLine=True, **_CSV_OPTIONS)
        .csv(path)
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` of legacy archive files into typed record columns and a ``status``.

    A line is 'malformed', with all record columns null, unless it has 13 fields and every measure
    is empty or numeric. Otherwise it is 'ok', or 'no_date' if its date cannot be parsed. Lines are
    validated with a regex first because the CSV parser accepts '1d' and 'Inf' as numbers.
    """
    options = {"escape": '"', "columnNameOfCorruptRecord": "damage"}
    parsed_fields = from_csv(
        "line", f"{to_ddl(ARCHIVE_RECORD)}, damage string", options
    )
    error_conditions = {"malformed": isnull("record"), "no_date": isnull("date")}
    status = first_match(error_conditions).otherwise("ok").alias("status")
    return (
        lines_df.withColumn(
            "fields",
            when(col("line").rlike(rf"\A{_VALID_LINE_PATTERN}\z"), parsed_fields),
        )
        .withColumn("record", when(isnull("fields.damage"), col("fields")))
        .select(
            *lines_df.columns,
            evaluate_once("record", parse_date("record.date").alias("date")),
        )
        .select(
            *lines_df.columns, status, "date", *(f"record.{name}" for name in MEASURES)
        )
    )
