"""Test rate-limited replay, deduplication and console output using synthetic messages."""

import json
import random
import subprocess
import sys
import time
from collections import Counter
from dataclasses import dataclass, field
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from skygauge.session import session_settings
from skygauge.sources.topics import FolderTopic
from skygauge.streaming import relay
from skygauge.streaming.runner import await_all_queries
from tests.building import append_messages, make_message, record
from tests.comparing import to_sorted_rows


@dataclass
class RecordingTopic:
    """Fake target topic that records batches. Like a broker, it does not deduplicate retries."""

    fails_at: int | None = None
    batches: list[list[tuple]] = field(default_factory=list)
    spans: list[tuple[float, float]] = field(default_factory=list)
    files: list[list[str]] = field(default_factory=list)

    def send(self, messages, commit):
        if len(self.batches) == self.fails_at:
            self.fails_at = None
            raise RuntimeError("broker down")
        start_time = time.monotonic()
        columns = ("batch_no", "topic_partition", "topic_offset", "message_id")
        self.batches.append(to_sorted_rows(messages.select(*columns)))
        self.files.append(messages.inputFiles())
        self.spans.append((start_time, time.monotonic()))


def assert_in_offset_order(rows):
    for partition in {row[1] for row in rows}:
        batch_numbers = [
            row[0]
            for row in sorted(rows, key=lambda row: row[2])
            if row[1] == partition
        ]
        assert batch_numbers == sorted(batch_numbers)


def test_replay_respects_rate_limit_and_order_and_resumes_without_duplicates(
    spark, folder
):
    source = FolderTopic(spark, f"{folder}/topic", files_per_batch=1)
    target = RecordingTopic(fails_at=2)
    messages = [make_message(n**3, None) for n in range(45)]
    random.Random(2).shuffle(messages)
    append_messages(source.path, messages[:20])
    append_messages(source.path, messages[20:])

    def run_replay():
        # Disable AQE coalescing so that batches must be split across several sorted partitions.
        with session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            await_all_queries(
                relay.start_paced_replay(
                    source, target, f"{folder}/checkpoint", 10, 0.5
                )
            )

    with pytest.raises(StreamingQueryException, match="broker down"):
        run_replay()
    append_messages(source.path, [make_message(10**6, None)])
    run_replay()

    assert [len(batch) for batch in target.batches] == [10, 10, 10, 10, 5, 1]
    rows = [row for batch in target.batches for row in batch]
    assert len({row[3] for row in rows}) == 46
    assert [batch[0][0] for batch in target.batches] == list(range(6))
    assert_in_offset_order(rows)
    assert target.spans[4][0] - target.spans[3][1] >= 0.5


def test_each_replay_batch_reads_only_its_own_files(spark, folder):
    source = FolderTopic(spark, f"{folder}/topic")
    target = RecordingTopic()
    append_messages(
        source.path,
        [make_message(message_id, None) for message_id in reversed(range(14_000))],
    )
    await_all_queries(
        relay.start_paced_replay(source, target, f"{folder}/checkpoint", 700, 0)
    )
    assert [len(batch) for batch in target.batches] == [700] * 20
    assert max(map(len, target.files)) == 2 and len(set().union(*target.files)) == 14
    assert_in_offset_order([row for batch in target.batches for row in batch])


def test_paced_topic_replay_sends_four_batches(spark, odd_dir):
    replayed_df = relay.paced_topic_replay(spark, odd_dir)
    rows = to_sorted_rows(
        replayed_df.select("batch_no", "topic_partition", "topic_offset")
    )
    batch_sizes = Counter(row[0] for row in rows)
    assert len(batch_sizes) == 4 and max(batch_sizes.values()) == -(-len(rows) // 4)
    assert_in_offset_order(rows)


def test_deduplicates_across_batches_and_restarts(spark, folder):
    source = FolderTopic(spark, f"{folder}/in")
    target = FolderTopic(spark, f"{folder}/out")
    duplicates = [
        make_message(message_id, b"same") for message_id in range(100, 25_000)
    ]
    near_duplicates = [
        make_message(5, b"same "),
        make_message(6, b"same", station=2),
        make_message(7, b""),
    ]
    batches = [
        [
            *duplicates,
            make_message(1, b"\xff"),
            make_message(2, None),
            make_message(3, b"same", station=None),
        ],
        [make_message(4, b"same"), *near_duplicates],
    ]
    for batch in batches:
        append_messages(source.path, batch)
        await_all_queries(
            relay.start_deduplication(source, target, f"{folder}/checkpoint")
        )
    output_rows = to_sorted_rows(
        target.read().select("station_id", "value", "message_id")
    )
    assert sorted(row[:2] for row in output_rows) == [
        *((1, value) for value in (b"", b"same", b"same ", b"\xff")),
        (2, b"same"),
    ]
    input_rows = {
        (m["station_id"], m["value"], m["message_id"])
        for batch in batches
        for m in batch
    }
    assert input_rows.issuperset(output_rows)


def test_retried_batch_updates_deduplication_state(spark, folder):
    class FailAfterSendTopic(FolderTopic):
        def send(self, messages, commit):
            super().send(messages, commit)
            raise RuntimeError("crash")

    source = FolderTopic(spark, f"{folder}/in", files_per_batch=1)
    output_path = f"{folder}/out"
    checkpoint = f"{folder}/checkpoint"
    append_messages(source.path, [make_message(1, b"first")])
    with pytest.raises(StreamingQueryException, match="crash"):
        await_all_queries(
            relay.start_deduplication(
                source, FailAfterSendTopic(spark, output_path), checkpoint
            )
        )
    append_messages(
        source.path, [make_message(2, b"first"), make_message(3, b"second")]
    )
    target = FolderTopic(spark, output_path)
    await_all_queries(relay.start_deduplication(source, target, checkpoint))
    assert to_sorted_rows(target.read().select("message_id")) == [(1,), (3,)]


@pytest.mark.parametrize(("newest", "shown"), [(None, range(100)), (2, [98, 99])])
def test_console_prints_messages_and_partition_counts(
    spark, folder, capsys, newest, shown
):
    values = [b"\xff", None, *(record(note="x" * 1000 * n) for n in range(98))]
    input_messages = [
        make_message(n, value) | {"topic_partition": n % 30}
        for n, value in enumerate(values)
    ]
    topic = FolderTopic(spark, f"{folder}/topic")
    append_messages(topic.path, input_messages)
    await_all_queries(relay.start_console(topic, f"{folder}/checkpoint", newest=newest))

    _, *lines = capsys.readouterr().out.splitlines()
    printed_rows = list(map(json.loads, lines))
    expected_texts = ["\ufffd", None, *(value.decode() for value in values[2:])]
    printed_messages = sorted(
        (row["message_id"], row["value"]) for row in printed_rows[:-30]
    )
    assert printed_messages == [
        (message_id, expected_texts[message_id]) for message_id in shown
    ]
    assert [row["topic_partition"] for row in printed_rows[-30:]] == list(range(30))
    assert sum(row["messages"] for row in printed_rows[-30:]) == 100


CONSOLE_SCRIPT = """
import sys
from skygauge.session import build_session
from skygauge.streaming.relay import print_stream_to_console

spark = build_session("local[4]", {"spark.sql.shuffle.partitions": "4", "spark.log.level": "OFF"})
print_stream_to_console(spark, sys.argv[1])
spark.stop()
"""


def test_large_batch_is_printed_in_full_by_executors(folder):
    texts = [f"é {number}\n" * 1000 for number in range(3000)]
    input_messages = [
        make_message(message_id, text.encode()) for message_id, text in enumerate(texts)
    ]
    for file_index in range(4):
        append_messages(
            f"{folder}/weather_messages.parquet", input_messages[file_index::4]
        )
    command = [sys.executable, "-c", CONSOLE_SCRIPT, folder]
    repo_root = Path(__file__).parents[1]
    process = subprocess.run(
        command, cwd=repo_root, capture_output=True, check=True, timeout=300
    )

    partition_stats = list(map(json.loads, process.stdout.splitlines()[1:]))
    assert sum(row["messages"] for row in partition_stats) == len(texts)
    printed_rows = [
        json.loads(line)
        for line in process.stderr.splitlines()
        if line.startswith(b"{")
    ]
    assert sorted((row["message_id"], row["value"]) for row in printed_rows) == list(
        enumerate(texts)
    )
