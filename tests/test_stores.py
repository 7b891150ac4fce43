"""Tests for Parquet store consistency after replayed commits, failures and task retries."""

import random
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, explode, expr, lit

from skygauge.session import session_settings
from skygauge.sources.files import Journal, Location
from skygauge.sources.keyed import KeyedTable
from skygauge.sources.stores import AppendTable, SerialTable, Snapshots
from tests.building import crash
from tests.comparing import to_sorted_rows

NUMBERS_SCHEMA = {"n": "bigint"}
DATED_SCHEMA = NUMBERS_SCHEMA | {"date": "date"}
KEY_VALUE_SCHEMA = {"key": "int", "version": "int", "value": "int"}
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def make_numbers_df(spark, start, end):
    return spark.range(start, end, numPartitions=3).toDF("n")


def failing(df):
    return df.filter(f"assert_true({df.columns[0]} != 7) IS NULL")


def make_key_value_df(spark, rows):
    values = ", ".join(str(row).replace("None", "NULL") for row in rows)
    return spark.sql(
        f"SELECT * FROM VALUES {values} AS t({', '.join(KEY_VALUE_SCHEMA)})"
    )


def test_duplicate_commit_is_skipped(spark, folder):
    table = AppendTable(spark, folder, NUMBERS_SCHEMA)
    assert table.read().count() == 0
    for commit_id in ("a", "b", "a"):
        table.append(make_numbers_df(spark, 0, 5), commit_id)
    assert (table.read().count(), table.read("b").count()) == (10, 5)


def test_failed_commit_leaves_no_rows_and_can_be_retried(spark, folder):
    table = AppendTable(spark, folder, NUMBERS_SCHEMA)
    with pytest.raises(PySparkException):
        table.append(failing(make_numbers_df(spark, 0, 9)), "a")
    assert table.read().count() == 0
    table.append(make_numbers_df(spark, 0, 9), "a")
    assert table.read().count() == spark.read.parquet(folder).count() == 9


def test_ids_are_unique_and_increasing_across_commits_and_writers(spark, folder):
    writers = [
        SerialTable(spark, folder, {"id": "bigint"} | NUMBERS_SCHEMA) for _ in range(2)
    ]
    for i, (start, end) in enumerate([(0, 50), (50, 50), (50, 100), (100, 150)]):
        writers[i % 2].append(make_numbers_df(spark, start, end), f"c{i}")
    rows = sorted(to_sorted_rows(writers[0].read()))
    assert rows[0][0] > 0 and len({row_id for row_id, _ in rows}) == 150
    assert [n // 50 for _, n in rows] == [0] * 50 + [1] * 50 + [2] * 50


def test_last_id_after_restart_reads_only_latest_commit(spark, folder):
    def open_table():
        return SerialTable(spark, folder, {"id": "bigint"} | NUMBERS_SCHEMA)

    for commit_id in ("old", "new"):
        open_table().append(make_numbers_df(spark, 0, 10), commit_id)
    max_id = max(row_id for row_id, _ in to_sorted_rows(open_table().read()))
    for file in Path(folder, "commit=old").glob("*.parquet"):
        # Deliberately corrupt the file so that the test fails if it is read.
        file.write_bytes(b"not parquet")
    assert open_table().last_id() == max_id


def test_generated_ids_exceed_explicit_ids(spark, folder):
    table = SerialTable(spark, folder, {"id": "bigint"} | NUMBERS_SCHEMA)
    table.append(make_numbers_df(spark, 0, 3), "first")
    for commit_id, explicit_id in (("high", 10**12), ("low", -5)):
        table.append(
            make_numbers_df(spark, 0, 1).withColumn("id", lit(explicit_id)), commit_id
        )
    table.append(make_numbers_df(spark, 0, 3), "last")
    assert min(row_id for row_id, _ in to_sorted_rows(table.read("last"))) > 10**12


def test_id_generation_does_not_scan_stored_rows(spark, folder, scanned_rows):
    def open_table():
        return SerialTable(spark, folder, {"id": "bigint"} | NUMBERS_SCHEMA)

    open_table().seed(make_numbers_df(spark, 0, 500).withColumn("id", col("n") * 2))
    assert (
        scanned_rows(
            lambda: open_table().append(make_numbers_df(spark, 0, 10), "first")
        )
        == 10
    )
    assert (
        scanned_rows(
            lambda: open_table().append(make_numbers_df(spark, 0, 3), "second")
        )
        == 3
    )
    ids = [row_id for row_id, _ in to_sorted_rows(open_table().read())]
    assert len(set(ids)) == 513 and open_table().last_id() == max(ids)


@pytest.mark.parametrize(
    ("own_ids", "highest"),
    [([], 0), ([None], 0), ([-3, None], 0), ([7, None, 7, 2], 7)],
)
def test_id_sequence_continues_after_null_negative_and_duplicate_ids(
    spark, folder, own_ids, highest
):
    table = SerialTable(spark, folder, {"id": "bigint"} | NUMBERS_SCHEMA)
    id_col = explode(lit(own_ids).cast("array<bigint>")).alias("id")
    table.seed(spark.range(1).select(id_col))
    table.append(make_numbers_df(spark, 0, 5).limit(0), "empty")
    assert table.last_id() == highest
    table.append(spark.sql("SELECT 0 AS n"), "next")
    assert to_sorted_rows(table.read("next")) == [(highest + 1, 0)]


def test_last_id_ignores_unpublished_commit(spark, folder):
    table, failing_writer = (
        SerialTable(spark, folder, {"id": "bigint"} | NUMBERS_SCHEMA) for _ in range(2)
    )
    table.seed(spark.range(5))
    failing_writer.publish = crash
    with pytest.raises(RuntimeError, match="crash"):
        failing_writer.append(make_numbers_df(spark, 0, 9), "lost")
    assert table.last_id() == 4


@pytest.mark.parametrize("noted", [{}, {"commit": "old", "above": 0}])
def test_last_id_falls_back_to_stored_rows_when_journal_is_incomplete(
    spark, folder, noted
):
    schema = {"id": "bigint"} | NUMBERS_SCHEMA
    AppendTable(spark, folder, schema).append(
        spark.sql("SELECT 90 AS id, 0 AS n"), "old"
    )
    Journal(Location(spark, folder) / "_ids").record(**noted)
    table = SerialTable(spark, folder, schema)
    table.append(spark.sql("SELECT 5 AS id, 0 AS n"), "lower")
    assert table.last_id() == 90


@pytest.mark.parametrize("limit", [0, 4, 10])
def test_append_routes_valid_and_rejected_rows_to_separate_tables(spark, folder, limit):
    valid_table = AppendTable(
        spark, f"{folder}/kept", NUMBERS_SCHEMA | {"small": "tinyint"}
    )
    rejected_table = AppendTable(
        spark, f"{folder}/refused", NUMBERS_SCHEMA | {"reason": "string"}
    )
    df = make_numbers_df(spark, 0, 10).selectExpr(
        "n", f"IF(n < {limit}, n, 1000) AS small", "'large' AS reason"
    )
    for _ in range(2):
        valid_table.append_or_set_aside(
            df, expr("IF(small < 100, true, NULL)"), rejected_table, "only"
        )
    assert to_sorted_rows(valid_table.read("only")) == [(n, n) for n in range(limit)]
    assert to_sorted_rows(rejected_table.read()) == [
        (n, "large") for n in range(limit, 10)
    ]


def test_task_retries_do_not_duplicate_rows_or_ids(spark, folder):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    table = SerialTable(spark, folder, {"id": "bigint"} | NUMBERS_SCHEMA)
    table.append(
        make_numbers_df(spark, 0, 300).mapInArrow(fail_first_attempt, "n bigint"), "a"
    )
    ids, values = zip(*to_sorted_rows(table.read()))
    assert sorted(values) == list(range(300)) and len(set(ids)) == 300


@pytest.mark.parametrize("renames_done", range(7))
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, folder, monkeypatch, renames_done
):
    def open_table():
        return SerialTable(
            spark, folder, {"id": "bigint"} | DATED_SCHEMA, by_month=True
        )

    def make_dated_df(start, end):
        return make_numbers_df(spark, start, end).selectExpr(
            "n", "date_from_unix_date(n) AS date"
        )

    for i in range(3):
        open_table().append(make_dated_df(20 * i, 20 * i + 20), f"c{i}")
    original_rows = to_sorted_rows(open_table().read())
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="crash"):
        side_effects = iter([Location.move_to] * renames_done + [crash])
        patch.setattr(Location, "move_to", lambda *args: next(side_effects)(*args))
        open_table().merge_commits()
    open_table().append(make_dated_df(0, 20), "c0")
    assert to_sorted_rows(open_table().read()) == original_rows

    open_table().merge_commits()
    open_table().append(make_dated_df(40, 60), "c2")
    assert (
        to_sorted_rows(open_table().read()) == original_rows
        and len(spark.read.parquet(folder).inputFiles()) == 3
    )
    open_table().append(make_dated_df(60, 61), "next")
    assert open_table().read("next").first().id > max(row[0] for row in original_rows)


def test_compaction_scans_batches_once_and_preserves_seed_files(
    spark, folder, scanned_rows
):
    table = AppendTable(spark, folder, DATED_SCHEMA, by_month=True)
    table.seed(
        make_numbers_df(spark, 0, 90).selectExpr("n", "date_from_unix_date(n) AS date")
    )
    seed_files = set(table.read().inputFiles())
    batch_df = spark.sql(
        "SELECT * FROM VALUES (1, DATE '1970-01-02'), (NULL, NULL) AS t(n, date)"
    )
    for commit_id in ("a", "b", "c"):
        table.append(batch_df, commit_id)
    original_rows = to_sorted_rows(table.read())

    assert scanned_rows(table.merge_commits) == 6
    files = set(table.read().inputFiles())
    assert seed_files <= files and len(files - seed_files) == 2
    table.append(batch_df, "b")
    assert to_sorted_rows(table.read()) == original_rows


@pytest.mark.parametrize("by_month", [True, False])
def test_compacting_empty_batches_retains_commit_ids(spark, folder, by_month):
    table = AppendTable(spark, folder, DATED_SCHEMA, by_month)
    batch_df = spark.sql("SELECT 1 AS n, DATE '1970-01-02' AS date")
    for commit_id in ("a", "b"):
        table.append(batch_df.limit(0), commit_id)
    table.merge_commits()
    assert to_sorted_rows(table.read()) == to_sorted_rows(table.read("a")) == []
    for commit_id in ("a", "b", "c"):
        table.append(batch_df, commit_id)
    assert table.read().count() == 1


def test_snapshot_is_replaced_only_after_successful_write(spark, folder):
    store = Snapshots(spark, f"{folder}/new")
    assert store.read(NUMBERS_SCHEMA).count() == 0
    store.replace(make_numbers_df(spark, 0, 2))
    store.replace(make_numbers_df(spark, 2, 5))
    with pytest.raises(PySparkException):
        store.replace(failing(make_numbers_df(spark, 0, 9)))
    parquet_df = spark.read.parquet(store.folder.path).select("n")
    assert (
        to_sorted_rows(store.read(NUMBERS_SCHEMA))
        == to_sorted_rows(parquet_df)
        == [(2,), (3,), (4,)]
    )


@pytest.mark.parametrize("can_move_back", [True, False])
def test_failed_swap_preserves_previous_snapshot(
    spark, folder, monkeypatch, can_move_back
):
    store = Snapshots(spark, folder)
    store.replace(make_numbers_df(spark, 0, 1))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="crash"):
        side_effects = iter(
            [Location.move_to, crash, Location.move_to if can_move_back else crash]
        )
        patch.setattr(Location, "move_to", lambda *args: next(side_effects)(*args))
        store.replace(make_numbers_df(spark, 1, 2))
    assert to_sorted_rows(store.read(NUMBERS_SCHEMA)) == [(0,)]
    assert len(store.folder.names("version=")) == can_move_back
    store.replace(make_numbers_df(spark, 2, 3))
    assert to_sorted_rows(spark.read.parquet(folder).select("n")) == [(2,)]


def test_keyed_table_matches_dict_model_across_upserts_deletes_and_compactions(
    spark, folder
):
    rng, expected = random.Random(3), {}
    for step in range(7):
        table = KeyedTable(
            spark, folder, KEY_VALUE_SCHEMA, ["key"], expr("key DIV 5"), max_layers=2
        )
        rows = [
            (key, step, rng.choice([None, 1, 2])) for key in rng.sample(range(20), 4)
        ]
        if step % 2:
            deleted_rows = [
                expected.pop(key) for key in rng.sample(sorted(expected), 3)
            ]
            table.exchange(
                make_key_value_df(spark, deleted_rows),
                make_key_value_df(spark, rows),
                step=step,
            )
        else:
            table.merge(make_key_value_df(spark, rows), step=step)
        expected |= {row[0]: row for row in rows}
        assert sorted(to_sorted_rows(table.read())) == sorted(expected.values())
    assert table.progress == {"step": 6}
    assert {row[0] for row in to_sorted_rows(table.read(["1", "9"]))} == set(
        expected
    ) & set(range(5, 10))

    unused_dirs = table.unused_folders()
    active_files = table.read().inputFiles()
    assert unused_dirs and not any(
        f"{path}/" in file for path in unused_dirs for file in active_files
    )


def test_small_changes_do_not_rewrite_large_layer_or_restore_deleted_rows(
    spark, folder
):
    table = KeyedTable(spark, folder, KEY_VALUE_SCHEMA, ["key"], max_layers=2)
    large_df = make_numbers_df(spark, 0, 20_000).selectExpr(
        *(f"n AS {name}" for name in KEY_VALUE_SCHEMA)
    )
    large_layer_files = set(table.merge(large_df).rows.inputFiles())
    for step in range(4):
        table.exchange(
            make_key_value_df(spark, [(step, 0, 0)]),
            make_key_value_df(spark, [(10, step, None)]),
        )

    assert (
        large_layer_files <= set(table.read().inputFiles()) and table.unused_folders()
    )
    assert table.read().count() == 20_000 - 4
    assert to_sorted_rows(table.read().filter("key < 4 OR key = 10")) == [(10, 3, None)]


def test_precedence_columns_override_merge_order(spark, folder):
    table = KeyedTable(spark, folder, KEY_VALUE_SCHEMA, ["key"], precedence=["version"])
    reader = KeyedTable(
        spark, folder, KEY_VALUE_SCHEMA, ["key"], precedence=["version"]
    )
    table.merge(make_key_value_df(spark, [(1, 5, 10), (2, None, 20)]))
    table.merge(make_key_value_df(spark, [(1, 4, 11), (2, 0, None)]))
    assert to_sorted_rows(reader.read()) == [(1, 5, 10), (2, 0, None)]


def test_read_after_large_upsert_scans_once_and_shuffles_only_affected_partitions(
    spark, folder, scanned_rows, shuffled_rows
):
    table = KeyedTable(spark, folder, KEY_VALUE_SCHEMA, ["key"], expr("key DIV 1000"))
    for start, end in ((0, 3000), (2000, 2400)):
        table.merge(
            make_numbers_df(spark, start, end).selectExpr(
                *(f"n AS {name}" for name in KEY_VALUE_SCHEMA)
            )
        )
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "100"}):
        assert scanned_rows(lambda: table.read().collect()) == 3000 + 400
        assert shuffled_rows(lambda: table.read().collect()) == 1000 + 400


def test_read_after_small_upsert_does_not_rescan_unaffected_partitions(
    spark, folder, scanned_rows
):
    table = KeyedTable(spark, folder, KEY_VALUE_SCHEMA, ["key"], expr("key DIV 1000"))
    table.merge(
        make_numbers_df(spark, 0, 3000).selectExpr(
            *(f"n AS {name}" for name in KEY_VALUE_SCHEMA)
        )
    )
    table.merge(make_key_value_df(spark, [(2500, 0, 0)]))
    assert scanned_rows(lambda: table.read().collect()) < 3000 + 1000 + 10


@pytest.mark.parametrize("limit", ["-1", "10m"])
def test_nulls_replays_and_deletes_resolve_identically_with_and_without_broadcast(
    spark, folder, limit
):
    table = KeyedTable(
        spark, folder, KEY_VALUE_SCHEMA, ["key"], expr("key DIV 10"), ["version"], 3
    )
    updates_df = make_key_value_df(
        spark, [(None, 1, None), (1, 4, 11), (2, None, 21), (4, 0, 40)]
    )
    expected = [
        (1, 5, 10),
        (2, None, 21),
        (4, 0, 40),
        (50, None, None),
        (None, 1, None),
    ]
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        table.merge(updates_df.limit(0))
        assert to_sorted_rows(table.read()) == []
        table.merge(
            make_key_value_df(
                spark, [(None, None, 0), (1, 5, 10), (2, None, 20), (3, 0, 30)]
            )
        )
        table.merge(make_key_value_df(spark, [(50, None, None)]))
        for _ in range(3):
            table.exchange(make_key_value_df(spark, [(3, 0, 30)]), updates_df)
            assert to_sorted_rows(table.read()) == expected
        table.merge(updates_df)
        lookup_keys_df = updates_df.select("key").filter("key IS NULL OR key = 1")
        assert to_sorted_rows(table.read(matching=lookup_keys_df)) == [
            (1, 5, 10),
            (None, 1, None),
        ]


def test_failed_merge_leaves_rows_and_progress_unchanged(spark, folder):
    table = KeyedTable(spark, folder, KEY_VALUE_SCHEMA, ["key"])
    table.merge(make_key_value_df(spark, [(1, 0, 0)]), step=1)
    with pytest.raises(PySparkException):
        table.merge(
            failing(make_numbers_df(spark, 0, 9)).selectExpr(
                *(f"n AS {c}" for c in KEY_VALUE_SCHEMA)
            ),
            step=2,
        )
    assert (to_sorted_rows(table.read()), table.progress) == ([(1, 0, 0)], {"step": 1})


def test_journal_returns_latest_record_to_new_and_lagging_readers(spark, folder):
    writer, reader = (Journal(Location(spark, folder) / "journal") for _ in range(2))
    assert (reader.count(), reader.latest()) == (0, {})
    for number in range(1, 20):
        writer.record(number=number)
        assert Journal(writer.folder).latest() == {"number": number}
        if number % 6 == 0:
            assert (reader.count(), reader.latest()) == (number, {"number": number})


def test_location_handles_special_characters_and_rejects_overwrites(spark, folder):
    location = Location(spark, f"{folder}/a b, c")
    for name in ("x-1,2", "x-ü", "y"):
        (location / name).write_text(name)
    assert location.names("x-") == ["1,2", "ü"]
    with pytest.raises(FileExistsError):
        (location / "y").write_text("other")
    assert (location / "y").read_text() == Path(location.path, "y").read_text() == "y"
