"""Warehouse loads from the relational table: staging extract, star schema and daily summary."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    day,
    inline,
    lit,
    month,
    struct,
    try_divide,
    weekday,
    year,
)

from skygauge.functions.numbers import finite_or_null
from skygauge.functions.times import day_of, month_of
from skygauge.operators.readings import (
    UNKNOWN,
    has_station,
    get_hourly_readings,
    get_latest_per_key,
    normalize_region,
)
from skygauge.schema import (
    ARRIVAL_ORDER,
    MEASURES,
    READING_KEY,
    ROW,
    STATION,
    TABLE_TYPES,
    conform_to_schema,
    to_ddl,
)
from skygauge.session import cached, run_concurrently, new_work_folder
from skygauge.sources.keyed import KeyedTable
from skygauge.sources.stores import Snapshots
from skygauge.sources.tables import read_parquet, read_table, read_tables
from skygauge.sources.topics import Topic, open_message_topic
from skygauge.streaming.ingest import start_ingest
from skygauge.streaming.runner import await_all_queries
from skygauge.streaming.sinks import TableSink

_FACT_KEYS = {
    "source_id": "bigint",
    "message_id": "bigint",
    "day_key": "int",
    "condition_key": "bigint",
}

STAR_TABLES = {
    "fact_reading": READING_KEY | _FACT_KEYS | TABLE_TYPES | {"year": "int"},
    "dim_station": STATION,
    "dim_day": {
        "day_key": "int",
        "day": "date",
        "year": "int",
        "month": "int",
        "weekday": "int",
    },
    "dim_condition": {
        "condition_key": "bigint",
        "label": "string",
        "condition_group": "string",
    },
    "rows_without_station": ROW,
}

# Sentinel key for readings with a null weather code. Other readings use the code as their key.
UNKNOWN_CONDITION_KEY = -(2**63)

# Daily summary metrics as (aggregate function, measure). Only finite values are aggregated.
_DAILY_AGGREGATES = {
    "min_temperature": (F.min, "temperature_2m"),
    "max_temperature": (F.max, "temperature_2m"),
    "avg_temperature": (avg, "temperature_2m"),
    "avg_humidity": (avg, "relative_humidity_2m"),
    "total_rain": (F.sum, "rain"),
    "total_snowfall": (F.sum, "snowfall"),
}
_DAILY_MEASURES = {measure: ROW[measure] for _, measure in _DAILY_AGGREGATES.values()}
_RETAINED_READING = {"date": ROW["date"], "id": ROW["id"]} | _DAILY_MEASURES

DAILY_SUMMARY = {
    "station_id": "bigint",
    "day": "date",
    "hours": "int",
    **dict.fromkeys(_DAILY_AGGREGATES, "double"),
    "kept": f"array<struct<{to_ddl(_RETAINED_READING)}>>",
}


def extract_to_staging(rows_df: DataFrame, staging: Snapshots) -> DataFrame:
    """Replace the staging snapshot and read it back. A failed run leaves the old snapshot intact."""
    staging.replace(conform_to_schema(rows_df, ROW))
    return staging.read(ROW)


class StarSchema:
    """A star schema with one fact per station and date, and station, day and condition dimensions.

    Each load publishes all tables atomically as one version. Stations and codes that appear only in
    the facts get an inferred dimension row, so each fact matches exactly one row per dimension and
    writing the facts needs no join. Duplicate rows are resolved by latest message arrival or, among
    rows without a message, by highest id.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.snapshots = Snapshots(spark, folder)

    def load(
        self, rows_df: DataFrame, stations: DataFrame, codes_df: DataFrame
    ) -> None:
        with self.snapshots.next_version() as version_path:
            facts_df = _build_fact_table(rows_df).sortWithinPartitions(
                "year", "day_key"
            )
            facts_df.write.partitionBy("year").parquet(f"{version_path}/fact_reading")
            with cached(
                _get_distinct_dimension_keys(self._read(version_path, "fact_reading"))
            ) as keys_df:
                tables = {
                    "dim_station": _build_station_dimension(keys_df, stations),
                    "dim_day": _build_day_dimension(keys_df),
                    "dim_condition": _build_condition_dimension(keys_df, codes_df),
                    "rows_without_station": rows_df.filter(~has_station()),
                }
                write_actions = (
                    partial(table.write.parquet, f"{version_path}/{name}")
                    for name, table in tables.items()
                )
                run_concurrently(self.spark, *write_actions)

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables of the latest load, keyed by name."""
        version_path = self.snapshots.current().path
        return {name: self._read(version_path, name) for name in STAR_TABLES}

    def readings(self) -> DataFrame:
        """Join the facts to their dimensions. Adaptive query execution handles station skew."""
        tables = self.tables()
        return (
            tables["fact_reading"]
            .join(tables["dim_day"].select("day_key"), "day_key")
            .join(tables["dim_condition"], "condition_key")
            .join(tables["dim_station"], "station_id")
            .select(
                *READING_KEY,
                "source_id",
                "day_key",
                "region",
                "condition_group",
                *MEASURES,
            )
        )

    def daily_report(self) -> DataFrame:
        """Aggregate counts and weather metrics by ``region``, ``day`` and ``condition_group``.

        Facts are pre-aggregated per station before the dimension joins to avoid skew.
        """
        tables = self.tables()
        temperature_col = "temperature_2m"
        humidity_col = "relative_humidity_2m"

        def mean_from_partials(name: str) -> Column:
            return try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}"))

        return (
            tables["fact_reading"]
            .groupBy("station_id", "day_key", "condition_key")
            .agg(
                count("*").alias("facts"),
                count("message_id").alias("from_topic"),
                *(
                    F.sum(name).alias(f"sum_{name}")
                    for name in (temperature_col, humidity_col)
                ),
                *(
                    count(name).alias(f"count_{name}")
                    for name in (temperature_col, humidity_col)
                ),
                F.max("rain").alias("max_rain"),
            )
            .join(tables["dim_day"], "day_key")
            .join(tables["dim_condition"], "condition_key")
            .join(tables["dim_station"], "station_id")
            .groupBy("region", "day", "condition_group")
            .agg(
                F.sum("facts").alias("facts"),
                F.sum("from_topic").alias("from_topic"),
                count_distinct("station_id").alias("stations"),
                mean_from_partials(temperature_col).alias("avg_temperature"),
                mean_from_partials(humidity_col).alias("avg_humidity"),
                F.max("max_rain").alias("max_rain"),
            )
        )

    def _read(self, version_path: str, name: str) -> DataFrame:
        return read_parquet(self.spark, STAR_TABLES[name], f"{version_path}/{name}")


def run_daily_report_pipeline(
    topic: Topic,
    rows_df: DataFrame,
    stations: DataFrame,
    codes_df: DataFrame,
    folder: str,
) -> DataFrame:
    """Run the end-to-end pipeline in ``folder``: topic -> table -> star schema -> daily report.

    The first run seeds the table and the star schema from ``rows_df``. Every run then ingests new
    messages into the table and reloads the star schema.
    """
    sink = TableSink.at(topic.spark, folder)
    star_schema = StarSchema(topic.spark, f"{folder}/star")
    sink.rows.seed(rows_df)
    if star_schema.snapshots.current() is None:
        star_schema.load(rows_df, stations, codes_df)
    await_all_queries(start_ingest(topic, sink, f"{folder}/checkpoints/table"))
    star_schema.load(sink.rows.read(), stations, codes_df)
    return star_schema.daily_report()


def _build_fact_table(rows_df: DataFrame) -> DataFrame:
    order_cols = [name for name in (*ARRIVAL_ORDER, "id") if name in rows_df.columns]
    valid_df = rows_df.filter(has_station()).select(
        *READING_KEY, *order_cols, *MEASURES
    )
    message_id = (
        col("message_id") if "message_id" in order_cols else lit(None).cast("bigint")
    )
    return get_latest_per_key(valid_df, READING_KEY, order_cols).select(
        *READING_KEY,
        col("id").alias("source_id"),
        message_id.alias("message_id"),
        _day_key("date"),
        coalesce("weather_code", lit(UNKNOWN_CONDITION_KEY)).alias("condition_key"),
        *(finite_or_null(name).alias(name) for name in MEASURES),
        year("date").alias("year"),
    )


def _day_key(date_col: str) -> Column:
    return (year(date_col) * 10_000 + month(date_col) * 100 + day(date_col)).alias(
        "day_key"
    )


def _get_distinct_dimension_keys(facts_df: DataFrame) -> DataFrame:
    """Return a row per distinct station, day or condition (other two keys null), in one scan."""
    key_cols = ["station_id", "day", "condition_key"]
    grouped = facts_df.withColumn("day", day_of("date")).groupingSets(
        [[key] for key in key_cols], *key_cols
    )
    return grouped.count().select(*key_cols)


def _build_station_dimension(keys_df: DataFrame, stations: DataFrame) -> DataFrame:
    all_stations_df = stations.join(
        keys_df.select("station_id").dropna(), "station_id", "full"
    )
    return all_stations_df.withColumn("region", normalize_region())


def _build_day_dimension(keys_df: DataFrame) -> DataFrame:
    days_df = keys_df.select(_day_key("day"), "day").dropna()
    return days_df.withColumns(
        {"year": year("day"), "month": month("day"), "weekday": weekday("day") + 1}
    )


def _build_condition_dimension(keys_df: DataFrame, codes_df: DataFrame) -> DataFrame:
    lookup_df = codes_df.withColumnRenamed("weather_code", "condition_key")
    all_codes_df = lookup_df.join(
        keys_df.select("condition_key").dropna(), "condition_key", "full"
    )
    return all_codes_df.fillna(UNKNOWN, ["label", "condition_group"])


class DailySummary:
    """Incremental aggregates per station and UTC day, over the latest reading of each hour.

    Each row retains its underlying readings (at most 24), so late-arriving rows can be merged
    exactly without rereading previously loaded source rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        key_cols = ["station_id", "day"]
        self.table = KeyedTable(
            spark, folder, DAILY_SUMMARY, key_cols, period=month_of("day")
        )

    def refresh(self, rows_df: DataFrame) -> None:
        """Merge in the rows whose id is above the high-water mark (the highest id loaded so far).

        The mark is committed together with the aggregates, so an interrupted run is safe to retry.
        """
        last_id = self.table.progress.get("last_id")
        new_df = rows_df if last_id is None else rows_df.filter(col("id") > last_id)
        distinct_months = collect_set(month_of("date")).cast("array<string>")
        max_id, months = new_df.agg(F.max("id"), distinct_months).first()
        if max_id is None:
            return
        new_df = new_df.filter(col("id") <= max_id).select(
            "station_id", *_RETAINED_READING
        )
        affected_keys_df = new_df.select(
            "station_id", day_of("date").alias("day")
        ).distinct()
        existing_df = self.table.read(months, affected_keys_df).select(
            "station_id", inline("kept")
        )
        self.table.merge(_aggregate_daily(new_df.union(existing_df)), last_id=max_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("kept")


def _aggregate_daily(rows_df: DataFrame) -> DataFrame:
    hourly_df = get_hourly_readings(rows_df, "id", *_DAILY_MEASURES)
    return hourly_df.groupBy("station_id", day_of("date").alias("day")).agg(
        count("*").alias("hours"),
        *(
            agg_func(finite_or_null(measure)).alias(name)
            for name, (agg_func, measure) in _DAILY_AGGREGATES.items()
        ),
        collect_list(struct(*_RETAINED_READING)).alias("kept"),
    )


def extract_relational_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full extract of ``weather_rows`` to staging files and read them back."""
    staging = Snapshots(spark, new_work_folder(spark, "staging"))
    return extract_to_staging(read_table(spark, data_dir, "weather_rows"), staging)


def warehouse_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``weather_rows`` into a new star schema and return the joined facts."""
    star_schema = StarSchema(spark, new_work_folder(spark, "warehouse"))
    star_schema.load(
        *read_tables(spark, data_dir, "weather_rows", "stations", "weather_codes")
    )
    return star_schema.readings()


def topic_to_warehouse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message topic into a copy of ``weather_rows`` and return the daily report."""
    tables = read_tables(spark, data_dir, "weather_rows", "stations", "weather_codes")
    return run_daily_report_pipeline(
        open_message_topic(spark, data_dir), *tables, new_work_folder(spark, "chain")
    )
