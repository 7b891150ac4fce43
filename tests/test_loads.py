"""Test batch write jobs: reported counts, rejected records and rerun behavior."""

import json
from datetime import date

import pytest

from skygauge.plans import (
    archive,
    catalog,
    maintenance,
    responses,
    responses_sql,
    warehouse,
)
from skygauge.plans.warehouse_sql import STAR_READINGS_SQL
from skygauge.schema import DOCUMENT, RECORD_FIELDS, ROW
from skygauge.sources.stores import SerialTable, Snapshots
from skygauge.sources.tables import read_table, table_path
from skygauge.sources.topics import FolderTopic
from tests.building import HOUR, INF, NAN, START, make_response, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, to_sorted_rows


@pytest.fixture
def odd(spark, odd_dir):
    return lambda name: read_table(spark, odd_dir, name)


def publish_and_collect(spark, folder, rows):
    data_dir = write_tables(f"{folder}/data", api_responses=rows)
    topic = FolderTopic(spark, f"{folder}/topic")
    responses_df = read_table(spark, data_dir, "api_responses")
    report = responses.publish(responses_df, date(2023, 5, 1), date(2023, 5, 2), topic)
    return report, sorted(
        value for (value,) in to_sorted_rows(topic.read().select("value"))
    )


def test_publish_reports_counts_and_writes_unquoted_numbers(spark, folder):
    rows = [
        *[make_response(1, rain=[NAN, None, -INF], snowfall=[1e-7, 0, 1e21])] * 2,
        make_response(2, interval_s=0),
        make_response(3, date(2023, 5, 3)),
        make_response(4, time_start=2**63 - 7202, time_end=2**63 - 1),
        make_response(5, time_start=-(2**63), time_end=2**63 - 1),
    ]
    report, payloads = publish_and_collect(spark, folder, rows)
    (partition,) = to_sorted_rows(
        spark.read.parquet(f"{folder}/topic").select("topic_partition")
    )[0]
    assert report == responses.PublishReport(2, 4, 2, partition_messages={partition: 2})
    assert b'"rain":NaN' in payloads[0] and b'"rain":-Infinity' in payloads[1]
    first, last = map(json.loads, payloads)
    assert tuple(first) == RECORD_FIELDS
    assert first["date"] == "2023-05-01 05:00:00"
    assert (first["snowfall"], last["snowfall"]) == (1e-7, 1e21)


def test_publish_returns_report_when_no_messages_are_sent(spark, folder):
    report, payloads = publish_and_collect(spark, folder, [make_response(1, rain=None)])
    assert (report, payloads) == (responses.PublishReport(0, 0, 1), [])


def test_backfill_is_order_independent_and_idempotent(spark, folder, odd, odd_dir):
    backfill = responses.Backfill(spark, folder)
    responses_df = odd("api_responses")
    for predicate in ("response_id >= 3", "response_id < 3", "response_id IN (2, 9)"):
        backfill.load(responses_df.filter(predicate))
    readings_df = backfill.readings.read().drop("fetched_at")
    assert_matches_sql(readings_df, responses_sql.BACKFILLED_READINGS_SQL, odd_dir)
    skipped_ids = sorted(row.response_id for row in backfill.skipped.read().collect())
    assert skipped_ids == [9, 10, 11, 13, 14, 15]


def test_restore_appends_higher_ids_once_and_preserves_existing_rows(
    spark, folder, odd
):
    table = SerialTable(spark, f"{folder}/t", ROW)
    rejected_store = Snapshots(spark, f"{folder}/u")
    table.append(odd("weather_rows"), "copy")
    last_id = table.last_id()

    ids = [
        row.id
        for row in archive.restore_from_archive(
            odd("archive_lines"), table, rejected_store
        ).collect()
    ]
    assert min(ids) > last_id and len(set(ids)) == len(ids)
    assert (
        archive.restore_from_archive(
            odd("archive_lines"), table, rejected_store
        ).count()
        == 0
    )
    assert_same_rows(
        to_sorted_rows(table.read().filter(f"id <= {last_id}")),
        to_sorted_rows(odd("weather_rows")),
    )
    rejected_df = rejected_store.read(archive.REJECTED_LINE)
    assert {row.status for row in rejected_df.collect()} == {
        "malformed",
        "no_date",
        "no_station",
    }
    assert rejected_df.count() == rejected_df.distinct().count()


def test_index_compaction_is_idempotent(folder, odd):
    compacted_df = maintenance.compact_index(odd("weather_docs"), f"{folder}/once")
    recompacted_df = maintenance.compact_index(compacted_df, f"{folder}/twice")
    assert (
        compacted_df.selectExpr("sum(copies)").first()[0]
        == odd("weather_docs").count()
        > compacted_df.count()
    )
    assert_same_rows(
        to_sorted_rows(recompacted_df.select(*DOCUMENT)),
        to_sorted_rows(compacted_df.select(*DOCUMENT)),
    )


def test_extract_overwrites_previous_snapshot(spark, folder, odd):
    staging = Snapshots(spark, folder)
    subset_df = odd("weather_rows").filter("station_id = 2")
    warehouse.extract_to_staging(odd("weather_rows"), staging)
    assert_same_rows(
        to_sorted_rows(warehouse.extract_to_staging(subset_df, staging)),
        to_sorted_rows(subset_df),
    )
    assert_same_rows(
        to_sorted_rows(spark.read.parquet(folder).select(*ROW)),
        to_sorted_rows(subset_df),
    )


def test_star_schema_load_is_idempotent(spark, folder, odd, odd_dir):
    star_schema = warehouse.StarSchema(spark, folder)
    for _ in range(2):
        star_schema.load(odd("weather_rows"), odd("stations"), odd("weather_codes"))
    assert_matches_sql(star_schema.readings(), STAR_READINGS_SQL, odd_dir)
    tables = star_schema.tables()
    null_station_sql = "SELECT * FROM weather_rows WHERE station_id IS NULL"
    assert_matches_sql(tables["rows_without_station"], null_station_sql, odd_dir)
    assert sorted(row.station_id for row in tables["dim_station"].collect()) == [
        -4,
        1,
        2,
        3,
        5,
        6,
    ]


def test_incremental_refresh_matches_full_load(spark, folder, odd):
    weather_df = odd("weather_rows")
    full_summary = warehouse.DailySummary(spark, f"{folder}/whole")
    full_summary.refresh(weather_df)
    for last_id in (-1000, -50, 2000, 2000, 10_000):
        summary = warehouse.DailySummary(spark, f"{folder}/parts")
        summary.refresh(weather_df.filter(f"id <= {last_id}"))
    assert_same_rows(
        to_sorted_rows(summary.read()), to_sorted_rows(full_summary.read())
    )

    files_before = summary.read().inputFiles()
    summary.refresh(weather_df)
    assert sorted(summary.read().inputFiles()) == sorted(files_before)


def test_late_arriving_row_replaces_hourly_reading_only_if_newer(spark, folder):
    readings = [
        (0.5, 10.0, 1.0),
        (1, 20.0, NAN),
        (0.25, 99.0, 9.0),
        (1, 4.0, 2.0),
        (2, INF, None),
    ]
    rows = [
        {
            "id": n,
            "station_id": 1,
            "date": START + hours * HOUR,
            "temperature_2m": t,
            "rain": rain,
        }
        for n, (hours, t, rain) in enumerate(readings)
    ]
    weather_df = read_table(
        spark, write_tables(f"{folder}/data", weather_rows=rows), "weather_rows"
    )
    summary = warehouse.DailySummary(spark, f"{folder}/summary")
    summary.refresh(weather_df.filter("id < 2"))
    assert to_sorted_rows(summary.read()) == [
        (1, START.date(), 2, 10, 20, 15, None, 1, None)
    ]
    summary.refresh(weather_df.filter("id >= 2"))
    assert to_sorted_rows(summary.read()) == [
        (1, START.date(), 3, 4, 10, 7, None, 3, None)
    ]


def test_create_stores_is_idempotent_and_drop_preserves_data_files(spark, odd, odd_dir):
    namespace, _ = catalog.create_temp_namespace(spark)
    assert catalog.describe_stores(spark, namespace).count() == 0
    for _ in range(2):
        catalog.create_stores(spark, namespace, odd_dir)
        catalog.drop_store(spark, f"{namespace}.never_there")
    catalog.drop_store(spark, f"{namespace}.table_store")
    stores_df = catalog.describe_stores(spark, namespace).select("store", "row_count")
    expected_counts = {
        "archive_store": 300,
        "documents_store": odd("weather_docs").count(),
    }
    assert dict(to_sorted_rows(stores_df)) == expected_counts
    assert odd("weather_rows").count() > 0


def test_drop_store_rejects_managed_table(spark):
    namespace, _ = catalog.create_temp_namespace(spark)
    spark.range(1).write.saveAsTable(f"{namespace}.precious")
    with pytest.raises(ValueError, match="external"):
        catalog.drop_store(spark, f"{namespace}.precious")


def test_recreate_index_is_idempotent_and_applies_declared_mapping(spark, odd, odd_dir):
    namespace, folder = catalog.create_temp_namespace(spark)
    index_table = f"{namespace}.index"
    catalog.create_store(spark, index_table, ROW, table_path(odd_dir, "weather_rows"))
    mapping_before = catalog.describe_mapping(spark.table(index_table)).collect()
    assert mapping_before[1].mapped_type == "double"

    for _ in range(2):
        catalog.recreate_index(odd("weather_docs"), index_table, folder)
    assert_same_rows(
        to_sorted_rows(spark.table(index_table)), to_sorted_rows(odd("weather_docs"))
    )
    mapping_after = catalog.describe_mapping(spark.table(index_table)).collect()
    assert [row.field for row in mapping_after] == list(RECORD_FIELDS)
    assert [row.mapped_type for row in mapping_after[:6]] == [
        "date",
        *["float"] * 4,
        "integer",
    ]
    assert (
        mapping_after[3].doc_count
        == odd("weather_docs").filter("rain IS NOT NULL").count()
    )
