"""Test the ingest jobs across micro-batches, restarts and crashes. All messages are synthetic."""

import random
import signal
import threading
import time
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from skygauge.plans import diagnosis, diagnosis_sql, search
from skygauge.schema import RECORD_FIELDS
from skygauge.sources import topics
from skygauge.sources.csv_archive import read_archive
from skygauge.sources.files import Location
from skygauge.sources.stores import AppendTable
from skygauge.sources.tables import read_table
from skygauge.sources.topics import FolderTopic
from skygauge.streaming import ingest, ingest_sql
from skygauge.streaming.runner import await_all_queries, start, start_foreach_batch
from skygauge.streaming.sinks import IndexSink
from skygauge.streaming.upsert import UpsertSink
from tests.building import (
    INF,
    NAN,
    append_messages,
    crash,
    make_message,
    read_rows,
    record,
)
from tests.comparing import assert_matches_sql, assert_same_rows, to_sorted_rows


@pytest.fixture
def topic(spark, folder):
    return FolderTopic(spark, f"{folder}/topic", files_per_batch=1).create()


@pytest.fixture
def checkpoint(folder):
    return f"{folder}/checkpoint"


@pytest.fixture
def odd_messages(odd_dir):
    return read_rows(odd_dir, "weather_messages")


@pytest.mark.parametrize("failing", ["dead_letters", "documents", "deliveries"])
def test_ingest_is_exactly_once_after_crash_between_writes(
    spark, folder, topic, checkpoint, odd_dir, odd_messages, failing
):
    append_messages(topic.path, odd_messages[:200])
    await_all_queries(
        ingest.start_ingest(topic, IndexSink.at(spark, folder, report=True), checkpoint)
    )
    append_messages(topic.path, odd_messages[200:400])
    faulty_sink = IndexSink.at(spark, folder, report=True)
    getattr(faulty_sink, failing).publish = crash
    with pytest.raises(StreamingQueryException, match="crash"):
        await_all_queries(ingest.start_ingest(topic, faulty_sink, checkpoint))
    append_messages(topic.path, odd_messages[400:])

    index = IndexSink.at(spark, folder, report=True)
    for _ in range(2):
        await_all_queries(ingest.start_ingest(topic, index, checkpoint))

    documents_df = index.documents.read().select(
        "message_id", "station_id", *RECORD_FIELDS
    )
    assert_matches_sql(documents_df, ingest_sql.INDEXED_DOCUMENTS_SQL, odd_dir)
    deliveries_df = index.deliveries.read()
    assert_matches_sql(
        ingest.sum_delivery_reports(deliveries_df),
        ingest_sql.DELIVERY_TOTALS_SQL,
        odd_dir,
    )
    assert deliveries_df.select("batch").distinct().count() == 3
    offset_summary = ingest.summarize_partition_offsets(index).collect()
    assert all(
        row.stored + row.refused == row.distinct_offsets for row in offset_summary
    )
    assert sum(row.distinct_offsets for row in offset_summary) == len(odd_messages)
    payloads_by_id = {row["message_id"]: row["value"] for row in odd_messages}
    dead_letters = to_sorted_rows(
        index.dead_letters.read().select("message_id", "value")
    )
    assert dead_letters and all(
        value == payloads_by_id[message_id] for message_id, value in dead_letters
    )


def test_index_folder_is_searchable_and_accepts_a_second_stream(spark, folder, topic):
    append_messages(
        topic.path,
        [
            make_message(1, record(temperature=25)),
            make_message(2, record(temperature=5)),
        ],
    )
    for checkpoint in (f"{folder}/one", f"{folder}/two"):
        await_all_queries(
            ingest.start_ingest(topic, IndexSink.at(spark, folder), checkpoint)
        )
    matches_df = search.temperature_range_search(spark, folder)
    assert matches_df.select("doc_id").distinct().count() == 2


def test_fan_out_sinks_checkpoint_independently(folder, topic, odd_dir, odd_messages):
    fan_out = ingest.FanOut.at(topic, folder)
    append_messages(topic.path, odd_messages[:300])
    await_all_queries(*fan_out.start(["csv", "table"]))
    append_messages(topic.path, odd_messages[300:])
    await_all_queries(*ingest.FanOut.at(topic, folder).start())

    assert_matches_sql(fan_out.summary(), ingest_sql.SINK_SUMMARY_SQL, odd_dir)
    rows = sorted(to_sorted_rows(fan_out.table.rows.read().select("id", "message_id")))
    assert rows[0][0] > 0 and len({row_id for row_id, _ in rows}) == len(rows)
    in_second_run = [message_id >= 300 for _, message_id in rows]
    assert in_second_run == sorted(in_second_run)


@pytest.mark.parametrize("backlog", [[], [9, 1]])
def test_archive_skips_backlog_only_on_first_start(
    spark, folder, topic, checkpoint, backlog
):
    archive_dir = f"{folder}/archive"
    for message_ids in (backlog, [5], [], [2, 7]):
        for message_id in message_ids:
            append_messages(topic.path, [make_message(message_id, record())])
        await_all_queries(
            ingest.start_archive(topic, archive_dir, checkpoint, from_latest=True)
        )
    assert to_sorted_rows(read_archive(spark, archive_dir).select("message_id")) == [
        (2,),
        (5,),
        (7,),
    ]


@pytest.mark.parametrize(
    "moment", ["before the skip", "during the skip", "after the skip"]
)
def test_crash_on_first_start_does_not_lose_later_messages(
    spark, folder, topic, checkpoint, monkeypatch, moment
):
    def run_archive():
        await_all_queries(
            ingest.start_archive(
                topic, f"{folder}/archive", checkpoint, from_latest=True
            )
        )

    def fail_after_one_batch(writer, checkpoint, every):
        query = start(writer, checkpoint, every="1000 days")
        while query.lastProgress is None:
            query.awaitTermination(0.1)
        query.stop()
        crash()

    def fail_on_attached_marker(file, text):
        return crash() if file.name == "attached" else file.write_bytes(text.encode())

    failure_patches = {
        "before the skip": (ingest, "start", crash),
        "during the skip": (ingest, "start", fail_after_one_batch),
        "after the skip": (Location, "write_text", fail_on_attached_marker),
    }
    for message_id in (9, 1, 4):
        append_messages(topic.path, [make_message(message_id, record())])
    with monkeypatch.context() as patch, pytest.raises(Exception, match="crash"):
        patch.setattr(*failure_patches[moment])
        run_archive()
    for message_id in (2, 3):
        append_messages(topic.path, [make_message(message_id, record())])
        run_archive()
    assert to_sorted_rows(
        read_archive(spark, f"{folder}/archive").select("message_id")
    ) == [(2,), (3,)]


def test_archive_round_trips_edge_case_strings_and_numbers(
    spark, folder, topic, checkpoint
):
    texts = [
        "#1",
        'a,"b"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        '"',
        "\\",
        '\\"',
        "霜",
        "a\0b",
        "x" * 70_000,
    ]
    temperatures = [NAN, INF, -INF, 1e-320, 0.1 + 0.2, *range(6)]
    payloads = [
        record(date=text, temperature=t) for text, t in zip(texts, temperatures)
    ]
    messages = [make_message(*pair) for pair in enumerate(payloads)]
    append_messages(topic.path, [*messages, make_message(99, b"x", station=None)])
    archive_dir = f"{folder}/archive"
    await_all_queries(ingest.start_archive(topic, archive_dir, checkpoint))

    archived_df = read_archive(spark, archive_dir).select("date", "temperature_2m")
    assert_same_rows(
        to_sorted_rows(archived_df),
        [*zip(texts, map(float, temperatures)), (None, None)],
    )
    (file,) = Path(archive_dir).glob("*.csv")
    assert file.read_text().startswith("#1,NaN,80.0,,") or file.read_text().startswith(
        '"#1",NaN'
    )
    assert file.read_text().endswith("\n" + "," * 14 + "99,0,693\n")


def test_upsert_is_order_independent_and_idempotent(
    spark, folder, topic, odd_dir, odd_messages
):
    random.Random(5).shuffle(odd_messages)
    for batch in (odd_messages[:300], odd_messages[300:], odd_messages[100:400]):
        append_messages(topic.path, batch)
        sink = UpsertSink.at(spark, folder)
        sink.seed(read_table(spark, odd_dir, "weather_rows"))
        await_all_queries(ingest.start_ingest(topic, sink, f"{folder}/checkpoint"))
    readings_df = sink.readings.read().drop("received_at")
    assert_matches_sql(readings_df, ingest_sql.UPSERTED_READINGS_SQL, odd_dir)
    assert sink.dead_letters.read().filter("status = 'no_station'").count() > 0


def test_dead_letter_recovery_is_idempotent(spark, odd_dir, odd_messages):
    index = ingest.ingest_into_new_index(topics.open_message_topic(spark, odd_dir))
    recovered_count = diagnosis.recover_dead_letters(index).count()
    assert recovered_count > 0 and diagnosis.recover_dead_letters(index).count() == 0

    documents_df = index.documents.read()
    repaired_df = documents_df.filter("repaired").select(
        "message_id", "station_id", *RECORD_FIELDS
    )
    assert_matches_sql(repaired_df, diagnosis_sql.RECOVERED_DOCUMENTS_SQL, odd_dir)
    assert documents_df.count() + diagnosis.get_unresolved_dead_letters(
        index
    ).count() == len(odd_messages)
    offset_summary = ingest.summarize_partition_offsets(index).collect()
    assert all(
        row.stored + row.refused == row.distinct_offsets for row in offset_summary
    )


def test_running_query_consumes_new_messages(spark, folder, topic, checkpoint):
    output_table = AppendTable(spark, f"{folder}/seen", {"message_id": "bigint"})
    query = start_foreach_batch(
        topic.stream(), output_table.append, checkpoint, every="100 milliseconds"
    )
    try:
        topic.send(
            spark.sql("SELECT 1L AS station_id, X'00' AS value FROM range(3)"), "first"
        )
        deadline = time.monotonic() + 60
        while output_table.read().count() < 3 and time.monotonic() < deadline:
            time.sleep(0.2)
    finally:
        query.stop()
    assert output_table.read().distinct().count() == 3


def test_query_failure_stops_other_queries(folder, topic):
    append_messages(topic.path, [make_message(1, record())])
    healthy_query = start_foreach_batch(
        topic.stream(), lambda *_: None, f"{folder}/a", every="1 second"
    )
    with pytest.raises(StreamingQueryException, match="crash"):
        await_all_queries(
            healthy_query, start_foreach_batch(topic.stream(), crash, f"{folder}/b")
        )
    assert not healthy_query.isActive


def test_keyboard_interrupt_stops_query_before_propagating(topic, checkpoint):
    query = start_foreach_batch(
        topic.stream(), lambda *_: None, checkpoint, every="1 second"
    )
    threading.Timer(1, signal.raise_signal, [signal.SIGINT]).start()
    with pytest.raises(KeyboardInterrupt):
        await_all_queries(query)
    assert not query.isActive and query.exception() is None


def test_missing_topic_raises_file_not_found(spark, folder):
    with pytest.raises(FileNotFoundError):
        FolderTopic(spark, f"{folder}/typo").stream()


def test_broker_records_convert_to_and_from_messages(spark):
    records_df = spark.createDataFrame(
        [
            (b"12", b"v", 3, 40, datetime(2024, 1, 1, 6, tzinfo=UTC)),
            (None, None, 4, 40, None),
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    messages_df = topics.from_broker_records(records_df)
    first, second = to_sorted_rows(messages_df)
    assert first[1:] == (3, 40, datetime(2024, 1, 1, 6), 12, b"v")
    assert second[0] != first[0] and second[4:] == (None, None)

    outgoing_df = topics.to_broker_records(
        messages_df.select("station_id", "value", "topic_offset")
    )
    assert to_sorted_rows(outgoing_df)[1] == (
        b"12",
        b"v",
        [{"key": "topic_offset", "value": b"40"}],
    )
    assert (
        to_sorted_rows(
            topics.to_broker_records(messages_df.select("station_id", "value"))
        )[1][2]
        == []
    )


def test_kafka_url_is_parsed_into_read_options(spark):
    topic = topics.open_topic(
        spark, "kafka://one.invalid:9092,two.invalid:9092/readings"
    )
    options = topic.read_options(after=topic.end())
    assert options["kafka.bootstrap.servers"] == "one.invalid:9092,two.invalid:9092"
    assert (options["subscribe"], options["startingOffsets"]) == ("readings", "latest")
    assert topic.read_options()["startingOffsets"] == "earliest"
