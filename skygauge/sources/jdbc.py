"""JDBC tables with partitioned reads and exactly-once writes per commit."""

import os
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession

from skygauge.schema import Schema, conform_to_schema
from skygauge.session import cached
from skygauge.sources.stores import AppendTable

_COLUMN_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "timestamp_ntz": "TIMESTAMP",
}
_CREDENTIAL_ENV_VARS = {"user": "SKYGAUGE_DB_USER", "password": "SKYGAUGE_DB_PASSWORD"}

# Default limit on the number of tasks connected to the database concurrently.
_MAX_CONNECTIONS = 16


def get_credentials_from_env() -> dict[str, str]:
    """Return the connection properties set in ``SKYGAUGE_DB_USER`` and ``SKYGAUGE_DB_PASSWORD``."""
    return {
        key: os.environ[env_var]
        for key, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }


def create_database(
    spark: SparkSession, name: str, admin_url: str, properties: Mapping[str, str]
) -> None:
    """Create a database if it doesn't exist, connecting through another on the same server."""
    with _open_connection(spark, admin_url, properties) as connection:
        if name not in _fetch_strings(
            connection.getMetaData().getCatalogs(), "TABLE_CAT"
        ):
            connection.createStatement().execute(
                f'CREATE DATABASE "{_validate_identifier(name)}"'
            )


def read_database_table(
    spark: SparkSession,
    url: str,
    name: str,
    schema: Schema,
    properties: Mapping[str, str],
    connections: int = _MAX_CONNECTIONS,
) -> DataFrame:
    """Read a table in parallel, range-partitioned on the schema's first column, a numeric key."""
    table = _validate_identifier(name)
    key = next(iter(schema))
    properties = dict(properties)
    bounds_query = (
        f"(SELECT min({key}) AS lowest, max({key}) AS highest FROM {table}) bounds"
    )
    min_key, max_key = spark.read.jdbc(url, bounds_query, properties=properties).first()
    df = spark.read.options(preferTimestampNTZ=True, fetchsize=10_000).jdbc(
        url,
        table,
        column=key,
        lowerBound=min_key or 0,
        upperBound=(max_key or 0) + 1,
        numPartitions=connections,
        properties=properties,
    )
    return conform_to_schema(df, schema)


class JdbcTable:
    """The JDBC equivalent of a ``SerialTable``, created if it doesn't exist.

    The first column is a database-generated identity. Each batch is written in parallel to a
    staging table, then a single transaction inserts it into the target and records the commit
    name. Rows within a batch must be distinct, which their message id ensures: identical rows are
    treated as the result of a task retry and deduplicated.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        schema: Schema,
        properties: Mapping[str, str],
        connections: int = _MAX_CONNECTIONS,
    ):
        self.spark = spark
        self.url = url
        self.name = _validate_identifier(name)
        self.schema = schema
        self.connections = connections
        self._properties = dict(properties)
        id_column, *value_columns = schema
        self._values = {column: schema[column] for column in value_columns}
        self._commits = f"{name}_commits"
        key_ddl = f"{id_column} BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY"
        self._create_if_missing(self.name, f"{key_ddl}, {self._value_columns()}")
        self._create_if_missing(self._commits, "commit_name VARCHAR(200) PRIMARY KEY")

    def append(self, df: DataFrame, commit: str) -> None:
        """Append rows that have no id yet. Do nothing if the commit already exists."""
        if self.has(commit):
            return
        columns = ", ".join(self._values)
        with self._staging_table() as staging:
            writer = conform_to_schema(df, self._values).write
            writer = writer.options(numPartitions=self.connections, batchsize=10_000)
            writer.jdbc(self.url, staging, "append", self._properties)
            with self._transaction() as connection:
                _prepare_statement(
                    connection, f"INSERT INTO {self._commits} VALUES (?)", commit
                ).execute()
                connection.createStatement().execute(
                    f"INSERT INTO {self.name} ({columns}) SELECT DISTINCT {columns} FROM {staging}"
                )

    def append_or_set_aside(
        self,
        df: DataFrame,
        is_accepted: Column,
        rejected_table: AppendTable,
        commit: str,
    ) -> None:
        """Append rows matching ``is_accepted`` to this table and the rest to ``rejected_table``."""
        with cached(df):
            # Write rejects first so the cache is populated on all cores, not by the few JDBC tasks.
            rejected_table.append(df.filter(~is_accepted.eqNullSafe(True)), commit)
            self.append(df.filter(is_accepted), commit)

    def read(self) -> DataFrame:
        return read_database_table(
            self.spark,
            self.url,
            self.name,
            self.schema,
            self._properties,
            self.connections,
        )

    def has(self, commit: str) -> bool:
        query = f"SELECT 1 FROM {self._commits} WHERE commit_name = ?"
        with self._transaction() as connection:
            return _prepare_statement(connection, query, commit).executeQuery().next()

    def _value_columns(self) -> str:
        return ", ".join(
            f"{name} {_COLUMN_TYPES[dtype]}" for name, dtype in self._values.items()
        )

    def _create_if_missing(self, table: str, columns_ddl: str) -> None:
        with self._transaction() as connection:
            tables = connection.getMetaData().getTables(
                None, connection.getSchema(), "%", None
            )
            if table.lower() not in (
                name.lower() for name in _fetch_strings(tables, "TABLE_NAME")
            ):
                connection.createStatement().execute(
                    f"CREATE TABLE {table} ({columns_ddl})"
                )

    @contextmanager
    def _staging_table(self) -> Iterator[str]:
        table = f"staging_{uuid.uuid4().hex}"
        self._create_if_missing(table, self._value_columns())
        try:
            yield table
        finally:
            with self._transaction() as connection:
                connection.createStatement().execute(f"DROP TABLE {table}")

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        with _open_connection(self.spark, self.url, self._properties) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


@contextmanager
def _open_connection(
    spark: SparkSession, url: str, properties: Mapping[str, str]
) -> Iterator[JavaObject]:
    java_properties = spark._jvm.java.util.Properties()
    for key, value in properties.items():
        java_properties.setProperty(key, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(url, java_properties)
    try:
        yield connection
    finally:
        connection.close()


def _prepare_statement(connection: JavaObject, sql: str, parameter: str) -> JavaObject:
    statement = connection.prepareStatement(sql)
    statement.setString(1, parameter)
    return statement


def _fetch_strings(result_set: JavaObject, column: str) -> list[str]:
    values = []
    while result_set.next():
        values.append(result_set.getString(column))
    return values


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain SQL identifier")
    return name
