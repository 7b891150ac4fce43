"""Tests for failure recovery and reruns of jobs that span several stores. All messages are synthetic."""

import json
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from skygauge.plans import lag, maintenance, responses, warehouse
from skygauge.plans.warehouse_sql import DAILY_REPORT_SQL
from skygauge.schema import SINK_COMMIT
from skygauge.sources.stores import AppendTable, SerialTable, Snapshots
from skygauge.sources.tables import read_table, read_tables
from skygauge.sources.topics import FolderTopic
from skygauge.streaming import ingest, ingest_sql
from skygauge.streaming.catch_up import catch_up
from skygauge.streaming.load_log import LoggedLoad
from skygauge.streaming.runner import await_all_queries
from skygauge.streaming.sinks import IndexSink, TableSink
from tests.building import (
    HOUR,
    NAN,
    START,
    append_messages,
    crash,
    make_document,
    read_rows,
    make_response,
    write_tables,
)
from tests.comparing import assert_matches_sql, to_sorted_rows


@pytest.fixture
def topic(spark, folder, odd_dir):
    """Return a topic with the edge-case messages in two batches, higher offsets first."""
    messages = read_rows(odd_dir, "weather_messages")
    for batch in (messages[300:], messages[:300]):
        append_messages(f"{folder}/topic", batch)
    return FolderTopic(spark, f"{folder}/topic", files_per_batch=1)


def test_catch_up_commits_offsets_only_after_successful_writes(
    spark, folder, topic, odd_dir
):
    commits = SerialTable(spark, f"{folder}/commits", SINK_COMMIT)
    commits.seed(read_table(spark, odd_dir, "sink_commits"))
    count_before = commits.read().count()
    failing_sinks = ingest.FanOut.at(topic, folder)
    failing_sinks.table.rows.publish = crash
    with pytest.raises(StreamingQueryException, match="crash"):
        catch_up(failing_sinks, commits)
    assert commits.read().count() == count_before

    sinks = ingest.FanOut.at(topic, folder)
    catch_up(sinks, commits)
    assert_matches_sql(sinks.handled(), ingest_sql.CAUGHT_UP_MESSAGES_SQL, odd_dir)
    lagging_df = lag.compute_sink_lag(topic.read(), commits.read()).filter(
        "lag_messages > 0"
    )
    assert {row.sink for row in lagging_df.collect()} == {"Index", "table "}

    count_after = commits.read().count()
    fresh_sinks = ingest.FanOut.at(topic, f"{folder}/elsewhere")
    catch_up(fresh_sinks, commits)
    assert fresh_sinks.handled().isEmpty() and commits.read().count() == count_after


def test_load_log_records_each_message_once_and_prints_full_entries(
    spark, folder, topic, odd_dir, capsys
):
    failing_sink = LoggedLoad.at(TableSink.at(spark, folder), folder)
    failing_sink.log.publish = crash
    with pytest.raises(StreamingQueryException, match="crash"):
        await_all_queries(
            ingest.start_ingest(topic, failing_sink, f"{folder}/checkpoint")
        )
    sink = LoggedLoad.at(TableSink.at(spark, folder), folder, echo=True)
    await_all_queries(
        ingest.start_ingest(topic, sink, f"{folder}/checkpoint", merge_every=2)
    )

    log_df = sink.log.read()
    assert_matches_sql(log_df.drop("reason"), ingest_sql.LOAD_LOG_SQL, odd_dir)
    entries = sorted((row.asDict() for row in log_df.collect()), key=str)
    assert all(
        bool(entry["reason"]) == (entry["outcome"] == "error") for entry in entries
    )
    assert sink.table.rows.read().count() == sum(
        not entry["reason"] for entry in entries
    )
    assert (
        sorted(map(json.loads, capsys.readouterr().out.splitlines()), key=str)
        == entries
    )
    assert len(sink.log.folder.names("commit=")) == 1


def test_daily_report_pipeline_is_idempotent(spark, folder, topic, odd_dir):
    tables = read_tables(spark, odd_dir, "weather_rows", "stations", "weather_codes")
    row_counts = set()
    for _ in range(2):
        report_df = warehouse.run_daily_report_pipeline(topic, *tables, folder)
        row_counts.add(TableSink.at(spark, folder).rows.read().count())
    assert_matches_sql(report_df, DAILY_REPORT_SQL, odd_dir)
    assert len(row_counts) == 1


def test_sync_resumes_after_failure_between_store_writes(spark, folder):
    readings = [
        (1, {"rain": 1.0}),
        (1, {"rain": NAN}),
        (2, {"wind_direction_10m": 359.9}),
    ]
    rows = [
        make_document(0, 1, START + hours * HOUR, **values)
        for hours, values in readings
    ]
    rows = [row | {"id": 70 + i} for i, row in enumerate(rows)]
    write_tables(
        f"{folder}/data", weather_docs=[make_document(50, 1, START)], weather_rows=rows
    )
    index = IndexSink.at(spark, folder).documents
    table = TableSink.at(spark, folder).rows
    index.seed(read_table(spark, f"{folder}/data", "weather_docs"))
    table.seed(read_table(spark, f"{folder}/data", "weather_rows"))
    rejected_store = Snapshots(spark, f"{folder}/refused")
    failing_index = IndexSink.at(spark, folder)
    failing_index.documents.publish = crash
    with pytest.raises(RuntimeError, match="crash"):
        maintenance.sync_missing_readings(
            failing_index.documents, table, rejected_store
        )

    (inserted,) = maintenance.sync_missing_readings(
        index, table, rejected_store
    ).collect()
    assert (inserted.target, inserted.source_id, inserted.wind_direction_10m) == (
        "index",
        72,
        359,
    )
    assert inserted.new_id > 50 and table.last_id() > 72
    assert maintenance.sync_missing_readings(index, table, rejected_store).isEmpty()
    assert (index.read().count(), table.read().count()) == (2, 4)
    reasons_df = rejected_store.read(maintenance.REJECTED_ROW).select("id", "reason")
    assert to_sorted_rows(reasons_df) == [(71, "rain cannot be stored in the index")]


def test_receipts_record_contiguous_offsets_across_runs(spark, folder):
    days = [date(2023, 5, 1) + timedelta(i % 2) for i in range(200)]
    api_responses = [
        make_response(i, day, rain=[1.0, None, 2.0]) for i, day in enumerate(days)
    ]
    api_responses = read_table(
        spark, write_tables(folder, api_responses=api_responses * 2), "api_responses"
    )
    topic = FolderTopic(
        spark, f"{folder}/readings", responses.PASSTHROUGH_COLUMNS, partitions=5
    )
    receipts_table = AppendTable(spark, f"{folder}/receipts", responses.RECEIPT)
    for day in days[:2]:
        new_receipts = responses.publish_receipted(
            api_responses, day, day, topic, receipts_table
        ).collect()
        counts = Counter(
            row.topic_partition for row in new_receipts if row.outcome == "delivered"
        )
        assert len(new_receipts) == 300 and counts.total() == 200
        assert all(
            row.partition_messages == counts.get(row.topic_partition)
            for row in new_receipts
        )

    key_columns = ("topic_partition", "topic_offset", "response_id")
    receipts = sorted(
        to_sorted_rows(
            receipts_table.read()
            .filter("topic = 'readings'")
            .select(*key_columns, "date")
        )
    )
    published = to_sorted_rows(topic.read().select(*key_columns, "value"))
    assert receipts == sorted(
        (*row[:3], json.loads(row[3])["date"]) for row in published
    )
    for partition in range(5):
        offsets = [
            offset
            for receipt_partition, offset, *_ in receipts
            if receipt_partition == partition
        ]
        assert offsets and offsets == list(range(len(offsets)))
    by_response = sorted((row[2:] for row in receipts), key=lambda row: row[0])
    assert by_response == sorted(by_response)
