"""Store maintenance jobs: compact the index and reconcile it with the table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from skygauge.functions.columns import first_match
from skygauge.functions.numbers import narrowed
from skygauge.operators.readings import has_station
from skygauge.schema import (
    DOCUMENT,
    INDEX_TYPES,
    MEASURES,
    READING_KEY,
    REQUIRED_FIELDS,
    ROW,
    TABLE_TYPES,
    conform_to_schema,
)
from skygauge.session import run_concurrently, new_work_folder, materialize_to_parquet
from skygauge.sources.stores import SerialTable, Snapshots, new_commit_name
from skygauge.sources.tables import read_parquet, read_table, read_tables

COMPACTED_DOCUMENT = DOCUMENT | {"copies": "bigint", "revised": "boolean"}
REJECTED_ROW = ROW | {"reason": "string"}
HEALED_READING = (
    READING_KEY
    | {"target": "string", "source_id": "bigint", "new_id": "bigint"}
    | TABLE_TYPES
)


def compact_index(documents: DataFrame, output_path: str) -> DataFrame:
    """Write the latest document per station and date to the new ``output_path``, and read it back.

    ``copies`` counts the documents with that key, and ``revised`` flags whether their measures
    differed. Documents without a station can't be identified as duplicates, so all are kept.
    """
    fallback_key = when(~has_station(), col("doc_id"))
    compacted = (
        documents.withColumn("measures", struct(*MEASURES))
        .groupBy(*READING_KEY, fallback_key)
        .agg(
            F.max("doc_id").alias("doc_id"),
            max_by("measures", "doc_id").alias("kept"),
            count("*").alias("copies"),
            (F.min("measures") != F.max("measures")).alias("revised"),
        )
        .select("doc_id", *READING_KEY, "kept.*", "copies", "revised")
    )
    # Sort by date so that Parquet min/max statistics let date filters skip most of each file.
    compacted.sortWithinPartitions("date").write.parquet(output_path)
    return read_parquet(documents.sparkSession, COMPACTED_DOCUMENT, output_path)


def reconcile_stores(documents: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the readings that exist in only one store, or whose latest versions differ.

    Values are cast to index types for comparison. One aggregation over the union of both stores
    selects and pairs their latest versions, so there is a single shuffle and no join.
    """
    measures = struct(
        *(
            narrowed(name, data_type).alias(name)
            for name, data_type in INDEX_TYPES.items()
        )
    )
    reading_columns = (*READING_KEY, measures.alias("measures"))
    combined = documents.select(*reading_columns, "doc_id").unionByName(
        rows.select(*reading_columns, col("id").alias("row_id")),
        allowMissingColumns=True,
    )
    index_values = col("indexed")
    table_values = col("tabled")
    finding = first_match(
        {"only_index": table_values.isNull(), "only_table": index_values.isNull()}
    )
    mismatched_fields = (
        when(~index_values[name].eqNullSafe(table_values[name]), name)
        for name in MEASURES
    )
    return (
        combined.filter(has_station())
        .groupBy(*READING_KEY)
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("row_id").alias("row_id"),
            max_by("measures", "doc_id").alias("indexed"),
            max_by("measures", "row_id").alias("tabled"),
        )
        .filter(~index_values.eqNullSafe(table_values))
        .select(
            *READING_KEY,
            finding.otherwise("differs").alias("finding"),
            "doc_id",
            "row_id",
            when(finding.isNull(), concat_ws(",", *mismatched_fields)).alias("fields"),
        )
    )


def sync_missing_readings(
    index: SerialTable, table: SerialTable, rejected_store: Snapshots
) -> DataFrame:
    """Backfill each store with the latest version of the readings that exist only in the other.

    Returns the inserted rows with their ``target``, ``source_id`` and ``new_id``. Rows that the
    index can't store go to ``rejected_store``. Missing readings are recomputed from keys alone on
    each run, so an interrupted run is safe to retry.
    """
    documents = index.read()
    rows = table.read()
    commit = new_commit_name("heal")
    unmatched_keys = materialize_to_parquet(
        documents.select(*READING_KEY, "doc_id")
        .unionByName(rows.select(*READING_KEY, "id"), allowMissingColumns=True)
        .filter(has_station())
        .groupBy(*READING_KEY)
        .agg(F.max("doc_id").alias("doc_id"), F.max("id").alias("id"))
        .filter(isnull("doc_id") | isnull("id"))
    )

    def select_unmatched(records: DataFrame, id_column: str) -> DataFrame:
        unmatched = records.join(unmatched_keys.select(id_column), id_column, "semi")
        return unmatched.select(id_column, *READING_KEY, *MEASURES)

    def read_inserted(store: SerialTable, target: str) -> DataFrame:
        inserted = store.read(commit).withColumnRenamed(store.id_columns[0], "new_id")
        lineage_columns = {"target": lit(target), "source_id": coalesce("doc_id", "id")}
        return conform_to_schema(
            inserted.join(unmatched_keys, list(READING_KEY)).withColumns(
                lineage_columns
            ),
            HEALED_READING,
        )

    validated = materialize_to_parquet(
        select_unmatched(rows, "id").withColumn("reason", _index_rejection_reason())
    )
    run_concurrently(
        index.spark,
        lambda: rejected_store.replace(validated.filter(isnotnull("reason"))),
        lambda: index.append(
            index.with_empty_columns(validated.filter(isnull("reason"))), commit
        ),
        lambda: table.append(
            table.with_empty_columns(select_unmatched(documents, "doc_id")), commit
        ),
    )
    return read_inserted(index, "index").union(read_inserted(table, "table"))


def _index_rejection_reason() -> Column:
    """Return the reason a table row can't be stored in the index, or null if it can."""
    required_measures = (name for name in MEASURES if name in REQUIRED_FIELDS)
    null_checks = {f"{name} is missing": isnull(name) for name in required_measures}
    type_checks = {
        f"{name} cannot be stored in the index": isnotnull(name)
        & narrowed(name, data_type).isNull()
        for name, data_type in INDEX_TYPES.items()
    }
    return first_match(null_checks | type_checks)


def compact_index_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of a data folder's index without the duplicates from replays and revisions."""
    return compact_index(
        read_table(spark, data_dir, "weather_docs"), new_work_folder(spark, "compacted")
    )


def reconcile_index_and_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the discrepancies between a data folder's index and relational table."""
    return reconcile_stores(
        *read_tables(spark, data_dir, "weather_docs", "weather_rows")
    )


def heal_index_and_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill copies of a data folder's index and table from each other, and return the inserts."""
    folder = new_work_folder(spark, "heal")
    index = SerialTable(spark, f"{folder}/weather_docs.parquet", DOCUMENT)
    table = SerialTable(spark, f"{folder}/weather_rows.parquet", ROW)
    index.seed(read_table(spark, data_dir, "weather_docs"))
    table.seed(read_table(spark, data_dir, "weather_rows"))
    return sync_missing_readings(
        index, table, Snapshots(spark, f"{folder}/unindexable_rows")
    )
