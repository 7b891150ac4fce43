"""Load raw weather API responses, either through a topic or directly into a table."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    from_json,
    isnotnull,
    isnull,
    lit,
    when,
)

from skygauge.functions.columns import all_of
from skygauge.functions.json_text import to_json_object
from skygauge.functions.numbers import finite_or_null, round_to_int
from skygauge.functions.times import month_of
from skygauge.operators.readings import get_latest_per_key
from skygauge.operators.responses import (
    FIRST_DAY,
    LAST_DAY,
    is_aligned,
    explode_to_records,
    deduplicate_responses,
)
from skygauge.plans.search import compute_temperature_trend
from skygauge.schema import (
    FETCH_ORDER,
    MEASURES,
    READING_KEY,
    RECORD,
    RESPONSE,
    TABLE_TYPES,
    to_ddl,
)
from skygauge.session import IntermediateTables, run_concurrently, new_work_folder
from skygauge.sources.keyed import KeyedTable
from skygauge.sources.stores import AppendTable, new_commit_name
from skygauge.sources.tables import read_for_parsing
from skygauge.sources.topics import FolderTopic, Topic
from skygauge.streaming.ingest import ingest_into_new_index

logger = logging.getLogger(__name__)

# Columns included in each published message in addition to its station ID and value.
PASSTHROUGH_COLUMNS = {"response_id": "bigint"}

RECEIPT = {
    "response_id": "bigint",
    "date": "string",
    "station_id": "bigint",
    "outcome": "string",
    "topic": "string",
    "topic_partition": "int",
    "topic_offset": "bigint",
}


@dataclass(frozen=True)
class PublishReport:
    published_records: int = 0
    refused_records: int = 0
    skipped_responses: int = 0
    partition_messages: Mapping[int, int] = field(default_factory=dict)


def publish(
    responses: DataFrame, first_day: date, last_day: date, topic: Topic
) -> PublishReport:
    """Publish one JSON message per valid record in the responses for the given request dates.

    A response whose arrays don't match its time axis is skipped entirely. The counts are observed
    during the write, so they need no extra pass over the data.
    """
    response_metrics = Observation()
    record_metrics = Observation()
    commit = new_commit_name("publish")
    skipped_count = count_if(~is_aligned()).alias("skipped_responses")
    responses_in_range = _get_responses_in_range(
        responses, first_day, last_day
    ).observe(response_metrics, skipped_count)
    records = _with_message_values(responses_in_range).observe(
        record_metrics,
        count("value").alias("published_records"),
        count_if(isnull("value")).alias("refused_records"),
    )
    topic.send(records.filter(isnotnull("value")).drop("date"), commit)
    partition_counts = topic.partition_counts(commit)
    report = PublishReport(
        **record_metrics.get,
        **response_metrics.get,
        partition_messages=partition_counts,
    )
    logger.info("%s to %s: %s", first_day, last_day, report)
    return report


def publish_receipted(
    responses: DataFrame,
    first_day: date,
    last_day: date,
    topic: FolderTopic,
    receipts: AppendTable,
) -> DataFrame:
    """Publish like :func:`publish` and store a 'delivered' or 'invalid' receipt for each record.

    Messages are partitioned by response rather than by station, and ordered by date within each
    response. Delivery receipts get their partition and offset by reading the topic back. Returns
    the new receipts, each with ``partition_messages``, the number of messages this run delivered
    to its partition.
    """
    commit = new_commit_name("publish")
    with IntermediateTables() as intermediates:
        records = intermediates.write(
            _with_message_values(
                _get_responses_in_range(responses, first_day, last_day)
            )
        )
        topic.send_in_order(
            records.filter(isnotnull("value")), commit, "response_id", "date"
        )
        delivered = topic.read(commit).withColumns(
            {
                "date": from_json(col("value").cast("string"), "date string")["date"],
                "outcome": lit("delivered"),
                "topic": lit(topic.name),
            }
        )
        invalid = records.filter(isnull("value")).withColumn("outcome", lit("invalid"))
        receipts.append(
            delivered.unionByName(invalid, allowMissingColumns=True), commit
        )
    partition_counts = topic.read(commit).groupBy("topic_partition").count()
    # Safe to broadcast: there is only one row per topic partition.
    receipts_with_counts = receipts.read(commit).join(
        broadcast(partition_counts), "topic_partition", "left"
    )
    return receipts_with_counts.select(
        *RECEIPT, col("count").alias("partition_messages")
    )


def _get_responses_in_range(
    responses: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    return deduplicate_responses(
        responses.filter(col("request_date").between(first_day, last_day))
    )


def _with_message_values(responses: DataFrame) -> DataFrame:
    """Explode responses into records and serialize each as JSON in ``value`` (null if invalid)."""
    # The columns are already typed, so a null is the only possible schema violation.
    is_valid = all_of(map(isnotnull, RECORD))
    value = (
        when(is_valid, to_json_object("date", MEASURES)).cast("binary").alias("value")
    )
    records = explode_to_records(responses, *PASSTHROUGH_COLUMNS, "station_id")
    return records.select(
        *PASSTHROUGH_COLUMNS, "station_id", col("date").cast("string"), value
    )


class Backfill:
    """Upserts responses directly into a readings table, keeping the latest fetch of each reading.

    Loads are idempotent and independent of batching and order. Responses whose arrays don't match
    their time axis are quarantined in ``skipped``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.readings = KeyedTable(
            spark,
            f"{folder}/readings",
            READING_KEY | FETCH_ORDER | TABLE_TYPES,
            keys=READING_KEY,
            period=month_of("date"),
            precedence=FETCH_ORDER,
        )
        self.skipped = KeyedTable(spark, f"{folder}/skipped", RESPONSE, ["response_id"])

    def load(self, responses: DataFrame) -> None:
        measures = {
            name: round_to_int(name) if sql_type == "int" else finite_or_null(name)
            for name, sql_type in TABLE_TYPES.items()
        }
        records = explode_to_records(responses, "station_id", *FETCH_ORDER).filter(
            isnotnull("date")
        )
        latest_records = get_latest_per_key(
            records, READING_KEY, list(FETCH_ORDER)
        ).withColumns(measures)
        skipped = responses.filter(~is_aligned()).dropDuplicates(["response_id"])
        run_concurrently(
            self.spark,
            lambda: self.readings.merge(latest_records),
            lambda: self.skipped.merge(skipped),
        )


def publish_hourly_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the responses in ``data_dir`` to a new topic and return the decoded messages."""
    record = from_json(col("value").cast("string"), to_ddl(RECORD))
    published = (
        _publish_to_new_topic(spark, data_dir).read().withColumn("record", record)
    )
    return published.select(*PASSTHROUGH_COLUMNS, "station_id", "record.*")


def publish_with_receipts(
    spark: SparkSession, data_dir: str, name: str = "WEATHER", partitions: int = 8
) -> DataFrame:
    """Publish the responses in ``data_dir`` to a new topic and return one receipt per record."""
    folder = new_work_folder(spark, "receipts")
    topic = FolderTopic(
        spark, f"{folder}/topics/{name}", PASSTHROUGH_COLUMNS, partitions
    )
    receipts = AppendTable(spark, f"{folder}/receipts.parquet", RECEIPT)
    responses = read_for_parsing(spark, data_dir, "api_responses")
    return publish_receipted(responses, FIRST_DAY, LAST_DAY, topic, receipts)


def responses_to_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: publish responses, index them and compute the daily trend."""
    index = ingest_into_new_index(_publish_to_new_topic(spark, data_dir))
    return compute_temperature_trend(index.documents.read())


def backfill_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all responses in ``data_dir`` into a new readings table and return its contents."""
    backfill = Backfill(spark, new_work_folder(spark, "backfill"))
    backfill.load(read_for_parsing(spark, data_dir, "api_responses"))
    return backfill.readings.read().drop("fetched_at")


def _publish_to_new_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    topic = FolderTopic(spark, new_work_folder(spark, "topic"), PASSTHROUGH_COLUMNS)
    publish(
        read_for_parsing(spark, data_dir, "api_responses"), FIRST_DAY, LAST_DAY, topic
    )
    return topic
