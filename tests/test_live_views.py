"""Test that live views are independent of read order, batch sizes, restarts and replays."""

from datetime import timedelta
from itertools import batched

import pytest
from pyspark.errors import StreamingQueryException

from skygauge.sources.topics import FolderTopic
from skygauge.streaming import live_sql, monitors
from skygauge.streaming.frost import FrostAlerts
from skygauge.streaming.runner import await_all_queries
from skygauge.streaming.sessions import StationSessions
from skygauge.streaming.windows import RegionHourly, SlidingRain
from tests.building import HOUR, START, append_messages, make_message, read_rows, record
from tests.comparing import assert_matches_sql, to_sorted_rows

EXPECTED_SQL_BY_VIEW = {
    monitors.DailyTemperature: live_sql.DAILY_TEMPERATURE_SQL,
    monitors.TopWeatherCodes: live_sql.CODE_RANKING_SQL,
    monitors.CurrentConditions: live_sql.CURRENT_CONDITIONS_SQL,
    monitors.ErrorRates: live_sql.ERROR_RATES_SQL,
    monitors.ArrivalDelays: live_sql.ARRIVAL_DELAYS_SQL,
    SlidingRain: live_sql.SLIDING_RAIN_SQL,
    RegionHourly: live_sql.REGION_HOURLY_SQL,
    StationSessions: live_sql.STATION_SESSIONS_SQL,
    FrostAlerts: live_sql.FROST_ALERTS_SQL,
}


@pytest.mark.parametrize(
    "kind", EXPECTED_SQL_BY_VIEW, ids=lambda view_cls: view_cls.__name__
)
def test_view_handles_out_of_order_batches_and_crash_after_write(
    spark, folder, odd_dir, kind
):
    messages = read_rows(odd_dir, "weather_messages")
    topic = FolderTopic(spark, f"{folder}/topic", files_per_batch=1)
    for chunk in (messages[:300], messages[300:-25], messages[-25:]):
        append_messages(topic.path, chunk)

    class CrashingView(kind):
        def store(self, batch, commit):
            super().store(batch, commit)
            if commit.endswith("1"):
                raise RuntimeError("crash")

    with pytest.raises(StreamingQueryException, match="crash"):
        await_all_queries(CrashingView.at(spark, folder, odd_dir).start(topic))
    view = kind.at(spark, folder, odd_dir)
    assert not view.read().isEmpty()
    await_all_queries(view.start(topic))
    assert_matches_sql(view.read(), EXPECTED_SQL_BY_VIEW[kind], odd_dir)


@pytest.mark.parametrize(
    "kind", [SlidingRain, RegionHourly, StationSessions, FrostAlerts]
)
def test_in_order_input_evicts_old_state_without_data_loss(
    spark, folder, odd_dir, kind
):
    messages = sorted(
        read_rows(odd_dir, "weather_messages"), key=lambda row: row["received_at"]
    )
    topic = FolderTopic(
        spark, f"{folder}/topic", files_per_batch=1, max_disorder=timedelta(0)
    )
    for start in range(0, len(messages), 190):
        append_messages(topic.path, messages[start : start + 190])
    view = kind.at(spark, folder, odd_dir)
    query = view.start(topic)
    await_all_queries(query)

    assert_matches_sql(view.read(), EXPECTED_SQL_BY_VIEW[kind], odd_dir)
    state_operators = [
        op for progress in query.recentProgress for op in progress.stateOperators
    ]
    assert not state_operators or sum(op.numRowsRemoved for op in state_operators) > 0


@pytest.mark.parametrize("kind", [StationSessions, FrostAlerts])
def test_deleted_rows_stay_deleted_after_layer_compaction(spark, folder, odd_dir, kind):
    messages = read_rows(odd_dir, "weather_messages")
    topic = FolderTopic(spark, f"{folder}/topic", files_per_batch=1)
    for chunk in (messages[40:], *batched(messages[:40], 10)):
        append_messages(topic.path, list(chunk))
    view = kind(spark, folder)
    view.table.max_layers = 2
    await_all_queries(view.start(topic))

    assert view.table.unused_folders()
    assert_matches_sql(view.read(), EXPECTED_SQL_BY_VIEW[kind], odd_dir)


def collect_view_snapshots(view, folder, batches):
    """Yield the view's sorted rows, without the first column, after each batch."""
    topic = FolderTopic(view.spark, f"{folder}/topic")
    for batch in batches:
        append_messages(topic.path, batch)
        await_all_queries(view.start(topic))
        yield sorted(row[1:] for row in to_sorted_rows(view.read()))


def test_late_message_merges_two_sessions(spark, folder):
    def at_hour(hours):
        return START + hours * HOUR

    arrival_hours = [[21, 27, 30.001], [24]]
    batches = [
        [make_message(int(hours), None, at_hour(hours)) for hours in batch]
        for batch in arrival_hours
    ]
    before_merge, after_merge = collect_view_snapshots(
        StationSessions(spark, folder), folder, batches
    )
    assert before_merge == [
        (at_hour(hours), at_hour(hours), 1) for hours in arrival_hours[0]
    ]
    assert after_merge == [
        (at_hour(21), at_hour(27), 3),
        (at_hour(30.001), at_hour(30.001), 1),
    ]


def test_revised_readings_update_and_split_multi_day_frost_alert(spark, folder):
    def day(offset):
        return START + timedelta(days=offset)

    revisions = [{0: -1, 1: -4, 2: 1, 3: -9, 4: 5}, {3: -2}, {2: 2, 4: 0}]
    batches = [
        [
            make_message(10 * step + n, record(day(n), temp), day(n))
            for n, temp in readings.items()
        ]
        for step, readings in enumerate(revisions)
    ]
    initial, updated, split = collect_view_snapshots(
        FrostAlerts(spark, folder), folder, batches
    )
    assert initial == [(day(0), day(4), -9)]
    assert updated == [(day(0), day(4), -4)]
    assert split == [(day(0), day(2), -4), (day(3), None, -2)]
