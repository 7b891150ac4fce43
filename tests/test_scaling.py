"""Query plan and scalability tests for large and skewed tables."""

import re
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from skygauge.operators import messages
from skygauge.operators.buckets import fill_gaps
from skygauge.operators.responses import find_overlapping_responses
from skygauge.plans import (
    fetching,
    maintenance,
    quality,
    reports,
    search,
    trends,
    warehouse,
)
from skygauge.session import (
    IntermediateTables,
    session_settings,
    get_shared_folder,
    new_work_folder,
)
from skygauge.sources.tables import read_table
from skygauge.sources.topics import FolderTopic, open_message_topic
from skygauge.streaming.frost import FrostAlerts
from skygauge.streaming.ingest import start_ingest
from skygauge.streaming.monitors import ArrivalDelays, DailyTemperature
from skygauge.streaming.runner import await_all_queries, start_foreach_batch
from skygauge.streaming.sinks import IndexSink
from skygauge.streaming.upsert import UpsertSink
from skygauge.streaming.windows import RegionHourly
from tests.building import (
    HOUR,
    START,
    append_messages,
    make_document,
    make_message,
    record,
    make_response,
    write_tables,
)
from tests.comparing import to_sorted_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (search.temperature_range_search, "LessThanOrEqual(temperature_2m,30.0)"),
        (search.rainy_readings_search, "GreaterThan(rain,0.0)"),
        (search.last_30_days_search, "GreaterThanOrEqual(date,2023-11-30T00:00)"),
        (reports.recent_rain_by_region, "LessThan(date,2023-12-31T00:00)"),
        (fetching.missing_request_days, "LessThanOrEqual(request_date,2024-01-01)"),
    ],
)
def test_filters_are_pushed_down(spark, odd_dir, plan, query, pushed):
    assert pushed in plan(query(spark, odd_dir))


@pytest.mark.parametrize(
    ("query", "columns", "shuffles"),
    [
        (search.temperature_histogram, 1, 3),
        (search.daily_temperature_trend, 2, 2),
        (search.top_weather_codes, 1, 2),
        (search.top_rain_readings, 15, 0),
        (reports.station_temperature_histograms, 2, 3),
        (trends.rolling_24h_trend, 4, 2),
        (trends.rain_spells, 4, 2),
        (quality.measure_profile, 12, 1),
        (quality.sensor_fault_flags, 6, 2),
    ],
)
def test_single_scan_with_expected_column_and_shuffle_counts(
    spark, odd_dir, plan, query, columns, shuffles
):
    executed_plan = plan(query(spark, odd_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", executed_plan)
    assert (len(read_schema.split(",")), executed_plan.count("- Exchange")) == (
        columns,
        shuffles,
    )


def test_temperature_anomalies_scans_table_once(spark, odd_dir, plan):
    with session_settings(spark, NO_BROADCAST_CONF):
        assert (
            plan(quality.temperature_anomalies(spark, odd_dir)).count("FileScan") == 1
        )


def test_reconciliation_uses_one_shuffle(spark, odd_dir, plan):
    assert (
        plan(maintenance.reconcile_index_and_table(spark, odd_dir)).count("- Exchange")
        == 1
    )


def test_filtering_decoded_messages_does_not_reparse_json(spark, odd_dir, plan):
    readings_df = messages.get_valid_readings(
        read_table(spark, odd_dir, "weather_messages")
    )
    executed_plan = plan(readings_df.filter("rain > 0 AND date < received_at"))
    assert executed_plan.count("from_json(") == executed_plan.count('"date": ?+') == 1
    assert "Exchange" not in executed_plan and "Python" not in executed_plan


def test_star_join_splits_skewed_station_partition(spark, folder, plan):
    rows = [
        {"id": n, "station_id": 1 if n % 4 else n, "date": START + timedelta(seconds=n)}
        for n in range(20_000)
    ]
    data_dir = write_tables(folder, weather_rows=rows)
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with session_settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        executed_plan = plan(warehouse.warehouse_star_load(spark, data_dir))
    assert re.search(r"Join\(skew=true\) \[station_id", executed_plan)


def test_rolling_window_handles_per_second_readings(spark, folder):
    values = np.random.default_rng(0).normal(size=100_000)
    rows = [
        {
            "id": n,
            "station_id": 1,
            "date": START + timedelta(seconds=n),
            "temperature_2m": value,
        }
        for n, value in enumerate(values)
    ]
    result = trends.rolling_24h_trend(spark, write_tables(folder, weather_rows=rows))
    result = result.toArrow().sort_by("date")
    for n in (0, 50_000, 86_399, 86_400, 99_999):
        window = values[max(0, n - 86_399) : n + 1]
        expected = (len(window), window.mean(), window.min(), window.max())
        assert to_sorted_rows(result.slice(n, 1))[0][2:] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("kind", "partitions"), [(DailyTemperature, 4), (ArrivalDelays, 6)]
)
def test_state_partition_count_depends_on_state_growth(
    spark, folder, odd_dir, kind, partitions
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "6"}):
        original_conf = spark.conf.getAll
        query = kind(spark, folder).start(open_message_topic(spark, odd_dir))
        await_all_queries(query)
        assert spark.conf.getAll == original_conf
    assert query.lastProgress.stateOperators[0].numShufflePartitions == partitions


def test_fill_gaps_fills_every_bucket_in_wide_gap(spark):
    endpoints_df = spark.sql(
        "SELECT * FROM VALUES (-5L, 2L), (25000L, 3L) AS t(bucket, doc_count)"
    )
    counts_by_bucket = dict(to_sorted_rows(fill_gaps(endpoints_df, "bucket")))
    assert counts_by_bucket == dict.fromkeys(range(-5, 25_001), 0) | {-5: 2, 25_000: 3}


@pytest.mark.parametrize(
    "query", [search.temperature_histogram, reports.station_temperature_histograms]
)
def test_outlier_gap_filling_is_distributed_across_partitions(spark, folder, query):
    documents = [
        make_document(n, 1, START, temperature_2m=t) for n, t in enumerate([0.0, 1e7])
    ]
    buckets_df = query(spark, write_tables(folder, weather_docs=documents))
    partition_sizes = [
        size
        for _, size in to_sorted_rows(buckets_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 2_000_001 and max(partition_sizes) < 0.4 * sum(
        partition_sizes
    )


def test_find_overlapping_responses_excludes_disjoint_responses(spark, folder):
    daily_responses = [
        make_response(n, date(2023, 5, 1) + timedelta(n), hours=24) for n in range(30)
    ]
    refetches = [
        make_response(100, date(2023, 5, 11), hours=2),
        make_response(101, station_id=2),
    ]
    write_tables(folder, api_responses=daily_responses + refetches)
    responses_df = read_table(spark, folder, "api_responses")
    assert sorted(
        row.response_id for row in find_overlapping_responses(responses_df).collect()
    ) == [9, 10, 100]


@pytest.mark.parametrize("job", ["region map", "frost alerts", "upsert"])
def test_late_message_does_not_reshuffle_stored_rows(
    spark, folder, odd_dir, shuffled_rows, job
):
    topic = FolderTopic(spark, f"{folder}/topic")
    upsert_sink = UpsertSink.at(spark, folder)
    view = (RegionHourly if job == "region map" else FrostAlerts).at(
        spark, folder, odd_dir
    )

    def update_and_read():
        if job == "upsert":
            await_all_queries(start_ingest(topic, upsert_sink, f"{folder}/checkpoint"))
            return upsert_sink.readings.read().collect()
        await_all_queries(view.start(topic))
        return view.read().collect()

    timestamps = [START + n // 500 * HOUR for n in range(10_000)]
    append_messages(
        topic.path,
        [make_message(n, record(t, -1), t, n % 500) for n, t in enumerate(timestamps)],
    )
    update_and_read()
    append_messages(
        topic.path, [make_message(10_000, record(START + HOUR, 5), START + 30 * HOUR)]
    )
    assert 0 < shuffled_rows(update_and_read) < 200


def test_large_batch_uses_all_cores_after_small_first_batch(spark, folder):
    def make_random_messages(seed):
        return [make_message(seed, np.random.default_rng(seed).bytes(600_000))]

    partition_counts = []

    def record_partition_count(batch_df, commit_id):
        partition_counts.append(
            batch_df.select(spark_partition_id()).distinct().count()
        )

    topic = FolderTopic(spark, f"{folder}/topic")
    append_messages(topic.path, make_random_messages(0))
    for seed in range(1, 25):
        append_messages(f"{folder}/large", make_random_messages(seed))
    query = start_foreach_batch(
        topic.stream(),
        record_partition_count,
        f"{folder}/checkpoint",
        "100 milliseconds",
    )
    try:
        query.processAllAvailable()
        Path(folder, "large").rename(f"{topic.path}/large")
        query.processAllAvailable()
    finally:
        query.stop()
    assert partition_counts == [1, spark.sparkContext.defaultParallelism]


def test_search_on_ingested_index_prunes_month_partitions(spark, folder, plan):
    days = [START - timedelta(n) for n in range(0, 400, 10)]
    append_messages(
        f"{folder}/topic", [make_message(n, record(day)) for n, day in enumerate(days)]
    )
    topic = FolderTopic(spark, f"{folder}/topic")
    index_sink = IndexSink.at(spark, folder)
    await_all_queries(start_ingest(topic, index_sink, f"{folder}/checkpoint"))
    for file in Path(index_sink.documents.folder.path).glob(
        "*/month=2023-0*/*.parquet"
    ):
        # Deliberately corrupt the file so that the test fails if it is read.
        file.write_bytes(b"not parquet")
    hits_df = search.last_30_days_search(spark, folder)
    assert re.search(r"PartitionFilters: \[.*month#\d+ >= 2023-11-01", plan(hits_df))
    assert hits_df.count() == 3


def test_intermediate_tables_are_deleted_unless_kept(spark):
    with IntermediateTables() as tables:
        temp_df = tables.write(spark.range(5))
        result_df = tables.keep(tables.write(temp_df.distinct()))
        temp_files = [Path(urlparse(file).path) for file in temp_df.inputFiles()]
        assert all(map(Path.exists, temp_files))
    assert result_df.count() == 5 and not any(map(Path.exists, temp_files))


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in get_shared_folder(spark)
    assert new_work_folder(spark, "job").startswith(get_shared_folder(spark))
    assert new_work_folder(spark, "job") != new_work_folder(spark, "job")


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)
