"""Test the JDBC sink against the embedded in-memory Derby database that ships with Spark."""

import uuid
from datetime import datetime

import pytest
from pyspark import TaskContext

from skygauge import cli
from skygauge.schema import ROW
from skygauge.sources.jdbc import JdbcTable, get_credentials_from_env
from skygauge.sources.stores import Snapshots
from skygauge.sources.topics import FolderTopic
from skygauge.streaming.ingest import start_ingest
from skygauge.streaming.runner import await_all_queries
from skygauge.streaming.sinks import LOADED_ROW_SCHEMA, TableSink
from tests.building import append_messages, make_message, record
from tests.comparing import to_sorted_rows

NUMBERS_SCHEMA = {"id": "bigint", "n": "bigint"}


@pytest.fixture
def url(spark, folder):
    spark._jvm.System.setProperty("derby.stream.error.file", f"{folder}/derby.log")
    return f"jdbc:derby:memory:db{uuid.uuid4().hex};create=true"


def test_stream_loads_database_across_restarts(spark, folder, url):
    topic = FolderTopic(spark, f"{folder}/topic")
    noon = datetime(2023, 7, 1, 12)
    batches = [
        [make_message(1, record(noon, weather_code=2.5)), make_message(2, b"not json")],
        [make_message(3, record(noon, temperature="7.25"), station=None)],
        [],
    ]
    for batch in batches:
        append_messages(topic.path, batch)
        sink = TableSink.at(
            spark, folder, JdbcTable(spark, url, "readings", LOADED_ROW_SCHEMA, {})
        )
        await_all_queries(start_ingest(topic, sink, f"{folder}/checkpoint"))

    loaded_df = sink.rows.read()
    assert dict(loaded_df.dtypes) == LOADED_ROW_SCHEMA
    assert to_sorted_rows(
        loaded_df.select("id", "station_id", "date", "temperature_2m", "weather_code")
    ) == [
        (1, 1, noon, 1.5, 3),
        (2, None, noon, 7.25, None),
    ]
    assert to_sorted_rows(sink.dead_letters.read().select("message_id", "status")) == [
        (2, "decode_error")
    ]


def test_cli_loads_and_extracts_database(spark, folder, url):
    append_messages(
        f"{folder}/topic", [make_message(n, record(temperature=n)) for n in range(40)]
    )
    cli.main(
        ["fan-out", f"--topic={folder}/topic", f"--folder={folder}", "--jdbc-url", url],
        spark,
    )
    cli.main(
        ["extract-database", f"--folder={folder}/staging", "--jdbc-url", url], spark
    )
    staged_df = Snapshots(spark, f"{folder}/staging").read(ROW)
    assert sorted(to_sorted_rows(staged_df.select("temperature_2m"))) == [
        (n,) for n in range(40)
    ]


def test_repeated_commits_and_task_retries_do_not_duplicate_rows(spark, url):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    table = JdbcTable(spark, url, "numbers", NUMBERS_SCHEMA, {}, connections=2)
    assert table.read().count() == 0
    for _ in range(2):
        table.append(
            spark.range(100).toDF("n").mapInArrow(fail_first_attempt, "n bigint"),
            "only",
        )
    assert sorted(n for _, n in to_sorted_rows(table.read())) == list(range(100))


def test_rejects_invalid_table_identifier(spark, url):
    with pytest.raises(ValueError, match="identifier"):
        JdbcTable(spark, url, "t; DROP TABLE u", NUMBERS_SCHEMA, {})


def test_reads_credentials_from_environment(monkeypatch):
    # Dummy credentials used only by this test.
    monkeypatch.setenv("SKYGAUGE_DB_USER", "someone")
    monkeypatch.delenv("SKYGAUGE_DB_PASSWORD", raising=False)
    assert get_credentials_from_env() == {"user": "someone"}
