"""Create, list, describe and drop named stores in the Spark catalog.

Stores are external tables. Dropping one removes its catalog entry but keeps its data files.
"""

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StructType

from skygauge.schema import DOCUMENT, RECORD_FIELDS, Schema, conform_to_schema, to_ddl
from skygauge.session import new_work_folder
from skygauge.sources.files import Location
from skygauge.sources.tables import SCHEMAS, create_empty_dataframe, table_path

# Spark type names and their equivalents in an index mapping.
_SPARK_TO_INDEX_TYPES = {
    "timestamp_ntz": "date",
    "int": "integer",
    "bigint": "long",
    "string": "text",
}

_STORE_LISTING_SCHEMA = {
    "store": "string",
    "present": "boolean",
    "row_count": "bigint",
    "column_count": "int",
}
_STORE_TABLES = {
    "documents_store": "weather_docs",
    "table_store": "weather_rows",
    "archive_store": "archive_lines",
}


def create_namespace(spark: SparkSession, namespace: str, folder: str) -> None:
    """Create the namespace if it does not exist."""
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) LOCATION '{location}'",
        args={"name": namespace},
    )


def create_temp_namespace(spark: SparkSession) -> tuple[str, str]:
    """Create an empty namespace in the shared work folder, and return its name and folder."""
    namespace = f"skygauge_{uuid.uuid4().hex}"
    folder = new_work_folder(spark, "namespace")
    create_namespace(spark, namespace, folder)
    return namespace, folder


def create_store(spark: SparkSession, name: str, schema: Schema, path: str) -> None:
    """Register the Parquet data at ``path`` as external table ``name``, if it does not exist."""
    if not spark.catalog.tableExists(name):
        spark_schema = StructType.fromDDL(to_ddl(schema))
        spark.catalog.createTable(
            name, path, "parquet", spark_schema, recursiveFileLookup="true"
        )


def drop_store(spark: SparkSession, name: str) -> None:
    """Drop the store if it exists."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table; dropping it could delete data"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})


def describe_stores(
    spark: SparkSession, namespace: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Return row and column counts for all stores in a namespace, or for ``names``, even if absent."""
    tables = spark.sql("SHOW TABLES IN IDENTIFIER(:name)", args={"name": namespace})
    existing_names = [row.tableName for row in tables.collect() if not row.isTemporary]

    def describe_store(name: str) -> DataFrame:
        if name.lower() in existing_names:
            store = spark.table(f"{namespace}.{name}")
            return store.agg(lit(name), lit(True), count("*"), lit(len(store.columns)))
        return spark.sql("SELECT :name, false, NULL, NULL", args={"name": name})

    return reduce(
        DataFrame.union,
        map(describe_store, names or existing_names),
        create_empty_dataframe(spark, _STORE_LISTING_SCHEMA),
    )


def create_stores(
    spark: SparkSession,
    namespace: str,
    data_dir: str,
    tables: Mapping[str, str] = _STORE_TABLES,
) -> None:
    """Register a data folder's tables as stores, without copying the data."""
    for store, table in tables.items():
        path = Location(spark, table_path(data_dir, table)).qualified()
        create_store(spark, f"{namespace}.{store}", SCHEMAS[table], path)


def list_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a data folder's three stores, then describe them along with a nonexistent one."""
    namespace, _ = create_temp_namespace(spark)
    create_stores(spark, namespace, data_dir)
    return describe_stores(spark, namespace, [*_STORE_TABLES, "absent_store"])


def recreate_index(documents: DataFrame, name: str, folder: str) -> None:
    """Drop the index ``name``, recreate it with the declared mapping and load the documents.

    Files are written to a new subfolder of ``folder``, so ``documents`` may read from the old index.
    """
    spark = documents.sparkSession
    location = Location(spark, folder) / f"index-{uuid.uuid4().hex}"
    location.make_folder()
    drop_store(spark, name)
    create_store(spark, name, DOCUMENT, location.qualified())
    conform_to_schema(documents, DOCUMENT).write.insertInto(name)


def describe_mapping(index: DataFrame) -> DataFrame:
    """Return each record field's mapped type in the index and its count of non-null values."""
    column_types = dict(index.dtypes)

    def describe_field(position: int, name: str) -> Column:
        mapped_type = _SPARK_TO_INDEX_TYPES.get(column_types[name], column_types[name])
        return struct(lit(name), lit(position), lit(mapped_type), count(name))

    fields = array(
        *(describe_field(*field) for field in enumerate(RECORD_FIELDS, start=1))
    )
    field_stats = index.agg(fields.alias("fields")).select(inline("fields"))
    return field_stats.toDF("field", "position", "mapped_type", "doc_count")
