"""Audit log for the table load, recording every raw message and its outcome."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_validate_utf8, when

from skygauge.operators.messages import is_accepted
from skygauge.schema import TOPIC_POSITION
from skygauge.session import new_work_folder
from skygauge.sources.stores import AppendTable
from skygauge.sources.topics import open_message_topic
from skygauge.streaming.ingest import start_ingest
from skygauge.streaming.relay import print_messages
from skygauge.streaming.runner import await_all_queries
from skygauge.streaming.sinks import TableSink

LOG_ENTRY = TOPIC_POSITION | {
    "received_text": "string",
    "outcome": "string",
    "date_text": "string",
    "reason": "string",
}


@dataclass(frozen=True)
class LoggedLoad:
    """A sink that writes to the table, then logs each message as 'inserted' or 'error'.

    ``received_text`` holds the full payload, and is null only if the payload is missing or not
    valid UTF-8. With ``echo``, entries are also printed, and printed again if a batch is replayed.
    """

    table: TableSink
    log: AppendTable
    echo: bool = False

    @classmethod
    def at(cls, table: TableSink, folder: str, echo: bool = False) -> Self:
        """Return a sink that logs to ``folder``, creating the log if missing."""
        log = AppendTable(table.rows.spark, f"{folder}/load_log.parquet", LOG_ENTRY)
        return cls(table, log, echo)

    def check(self, messages: DataFrame) -> DataFrame:
        return self.table.check(messages)

    def store(self, validated: DataFrame, commit: str) -> None:
        log_columns = {
            "received_text": try_validate_utf8(col("value").cast("string")),
            "outcome": when(is_accepted(), "inserted").otherwise("error"),
            "date_text": when(is_accepted(), col("date_text")),
        }
        # Each write re-reads the batch from the topic. Caching would hold all of a task's messages
        # in one uncompressed block, many times the size of the source files.
        self.table.store(validated, commit)
        self.log.append(validated.withColumns(log_columns), commit)
        if self.echo:
            print_messages(self.log.read(commit))

    def merge_commits(self) -> None:
        self.table.merge_commits()
        self.log.merge_commits()


def log_every_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages in ``data_dir`` into a new table and return the load log."""
    folder = new_work_folder(spark, "logged-table")
    sink = LoggedLoad.at(TableSink.at(spark, folder), folder)
    await_all_queries(
        start_ingest(open_message_topic(spark, data_dir), sink, f"{folder}/checkpoint")
    )
    return sink.log.read()
