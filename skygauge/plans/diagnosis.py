"""Message diagnostics: validation failures, payload profiling and dead-letter recovery."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    inline,
    isnotnull,
    lit,
    regexp_replace,
    split,
    struct,
    when,
    zip_with,
)

from skygauge.functions import json_text
from skygauge.functions.columns import name_array
from skygauge.operators.messages import (
    is_accepted,
    repair_for_index,
    validate,
    validate_for_index,
    with_parsed_json,
    with_rejection_reason,
)
from skygauge.schema import DEAD_LETTER, MESSAGE, RECORD_FIELDS
from skygauge.session import new_work_folder
from skygauge.sources.stores import new_commit_name
from skygauge.sources.tables import read_for_parsing, read_parquet
from skygauge.sources.topics import open_message_topic
from skygauge.streaming.ingest import ingest_into_new_index
from skygauge.streaming.sinks import (
    IndexSink,
    with_index_metadata,
    clear_accepted_values,
)


def write_validation_results(messages: DataFrame, folder: str) -> DataFrame:
    """Validate messages against the record schema, write the results and read them back.

    A single pass writes two partitions to the new ``folder``. ``verdict=dead_letter`` holds the
    failed messages with raw bytes, status and reason; ``verdict=valid`` lists the rest.
    """
    verdict = when(is_accepted(), "valid").otherwise("dead_letter").alias("verdict")
    validated = clear_accepted_values(with_rejection_reason(validate(messages)))
    validated.select(*DEAD_LETTER, verdict).write.partitionBy("verdict").parquet(folder)
    return read_parquet(messages.sparkSession, DEAD_LETTER, folder)


def summarize_rejections_by_sender(messages: DataFrame) -> DataFrame:
    """Count the messages rejected by the index, per station, ``status`` and ``bad_field``.

    ``share`` is their fraction of the station's messages, and ``last_message_id`` identifies the
    latest one for dead-letter lookup. Messages without a station are grouped as one sender.
    """
    return (
        validate_for_index(messages)
        .groupBy("station_id", "status", "bad_field")
        .agg(*_occurrence_aggregates(), F.max("message_id").alias("last_message_id"))
        .withColumn("sent", F.sum("messages").over(Window.partitionBy("station_id")))
        .withColumn("share", col("messages") / col("sent"))
        .filter(~is_accepted())
        .drop("sent")
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Count JSON objects per top-level ``field`` and ``json_type``, with first and last seen times.

    Messages are grouped by payload schema first, so only the few distinct schemas are exploded.
    """
    parse_result = col("parse")
    schema_counts = (
        with_parsed_json(messages, all_members=True)
        .groupBy(
            regexp_replace("plain", "[-0-9][^,]*+", "0").alias("plain"),
            when(
                json_text.is_object(parse_result), json_text.member_types(parse_result)
            ).alias("members"),
        )
        .agg(*_occurrence_aggregates())
    )
    fast_path_members = zip_with(
        name_array(RECORD_FIELDS), split("plain", ","), _build_member_struct
    )
    deduplicated_members = F.filter(
        "members",
        lambda member, i: ~member["field"].eqNullSafe(get("members", i + 1)["field"]),
    )
    members = when(
        json_text.matches_fast_path(col("plain")), fast_path_members
    ).otherwise(deduplicated_members)
    return (
        schema_counts.select("messages", "first_seen", "last_seen", inline(members))
        .filter(isnotnull("json_type"))
        .groupBy(
            "field", "json_type", col("field").isin(*RECORD_FIELDS).alias("declared")
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def get_unresolved_dead_letters(index: IndexSink) -> DataFrame:
    """Return the index's dead letters that have not been recovered, with their original bytes."""
    recovered_ids = index.documents.read().filter("repaired").select("message_id")
    return index.dead_letters.read().join(recovered_ids, "message_id", "left_anti")


def recover_dead_letters(index: IndexSink) -> DataFrame:
    """Index the unresolved dead letters that are valid after repair, and return their documents."""
    commit = new_commit_name("recovery")
    repaired = repair_for_index(
        get_unresolved_dead_letters(index).select(*MESSAGE)
    ).filter(is_accepted())
    index.documents.append(with_index_metadata(repaired, repaired=True), commit)
    return index.documents.read(commit)


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's schema validation status and its first invalid field."""
    messages = read_for_parsing(spark, data_dir, "weather_messages")
    results = write_validation_results(messages, new_work_folder(spark, "verdicts"))
    return results.select("message_id", "status", "bad_field")


def sender_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stations send messages that the index rejects, and why, so they can be fixed."""
    return summarize_rejections_by_sender(
        read_for_parsing(spark, data_dir, "weather_messages")
    )


def infer_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed top-level fields and JSON types, with counts and first/last seen times."""
    return profile_payload_fields(read_for_parsing(spark, data_dir, "weather_messages"))


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index a data folder's messages, then recover the dead letters that can be repaired."""
    recovered = recover_dead_letters(
        ingest_into_new_index(open_message_topic(spark, data_dir))
    )
    return recovered.select("message_id", "station_id", *RECORD_FIELDS)


def _occurrence_aggregates() -> list[Column]:
    return [
        count("*").alias("messages"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    ]


def _build_member_struct(name: Column, token: Column) -> Column:
    json_type = json_text.get_json_type(token).alias("json_type")
    return struct(name.alias("field"), lit(0).alias("position"), json_type)
