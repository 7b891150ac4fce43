"""Test the table load log on a large batch. All messages are synthetic."""

from skygauge.streaming.load_log import log_every_message
from tests.building import append_messages, make_message, record
from tests.comparing import to_sorted_rows


def test_logged_batch_is_not_materialized_uncompressed(spark, folder, stage_total):
    payloads = [record(note=f"{n} " * 2000) for n in range(1000)]
    append_messages(
        f"{folder}/weather_messages.parquet",
        [make_message(*pair) for pair in enumerate(payloads)],
    )
    log_dfs = []
    input_bytes = stage_total(
        "inputBytes", lambda: log_dfs.append(log_every_message(spark, folder))
    )
    assert input_bytes < sum(map(len, payloads)) / 2
    entries = to_sorted_rows(
        log_dfs[0].select("message_id", "received_text", "outcome")
    )
    assert sorted(entries) == [
        (n, payload.decode(), "inserted") for n, payload in enumerate(payloads)
    ]
