"""Plan weather API requests by finding data that is missing, malformed or still being revised."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    convert_timezone,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from skygauge.functions.columns import name_array
from skygauge.functions.numbers import finite_or_null
from skygauge.functions.times import epoch_hour, start_of_day
from skygauge.operators.responses import (
    FIRST_DAY,
    LAST_DAY,
    REQUEST_ZONE,
    audit_responses,
    find_overlapping_responses,
    explode_to_records,
)
from skygauge.schema import FETCH_ORDER, MEASURES, READING_KEY
from skygauge.session import get_parallelism
from skygauge.sources.tables import read_for_parsing, read_table, read_tables

# Station columns required to build a request.
_STATION_LOCATION_COLUMNS = ("station_id", "latitude", "longitude")


def find_unfetched_ranges(
    responses: DataFrame,
    stations: DataFrame,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return one row per API-fed station and contiguous range of unfetched days.

    Ranges are the gaps between fetched days, which avoids building a calendar of all station-days.
    The size of each station's array of fetched days is bounded by the requested date range.
    """
    fetched_days = (
        responses.filter(col("request_date").between(first_day, last_day))
        .filter(array_size("temperature_2m") > 0)
        .groupBy("station_id")
        .agg(collect_set("request_date").alias("fetched"))
    )
    sentinel_days = array(lit(first_day) - 1, lit(last_day) + 1)
    boundaries = sort_array(concat(coalesce("fetched", array()), sentinel_days))

    def gap_after(day: Column, index: Column) -> Column:
        next_boundary = get("fences", index + 1)
        return struct(
            (day + 1).alias("first_day"), (next_boundary - 1).alias("last_day")
        )

    return (
        stations.filter(col("feed") == "api")
        .join(fetched_days, "station_id", "left")
        .withColumn("fences", boundaries)
        .select(*stations.columns, inline(transform("fences", gap_after)))
        .withColumn("days", datediff("last_day", "first_day") + 1)
        .filter(col("days") > 0)
    )


def build_request_calendar(
    spark: SparkSession,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    zone: str = REQUEST_ZONE,
) -> DataFrame:
    """Return each ``request_date`` in a range, with the UTC interval its response should cover.

    ``starts_at`` (inclusive) and ``ends_at`` (exclusive) bound the local day in ``zone``. They are
    23 or 25 ``hours`` apart on daylight saving time transitions.
    """

    def day_start_utc(day: Column) -> Column:
        return convert_timezone(lit(zone), lit("UTC"), start_of_day(day))

    day = col("request_date")
    return (
        spark.range((last_day - first_day).days + 1, numPartitions=1)
        .select(date_add(lit(first_day), col("id").cast("int")).alias("request_date"))
        .withColumns(
            {"starts_at": day_start_utc(day), "ends_at": day_start_utc(day + 1)}
        )
        .withColumn(
            "hours", (epoch_hour("ends_at") - epoch_hour("starts_at")).cast("int")
        )
    )


def build_requests(date_ranges: DataFrame, calendar: DataFrame) -> DataFrame:
    """Explode :func:`find_unfetched_ranges` by day and join :func:`build_request_calendar`."""
    request_date = explode(sequence("first_day", "last_day")).alias("request_date")
    # Repartition before exploding: a range can span years, so even a few ranges need many tasks.
    return (
        date_ranges.repartition(get_parallelism(date_ranges.sparkSession), "station_id")
        .select(*_STATION_LOCATION_COLUMNS, request_date)
        .join(calendar, "request_date", "left")
        .select(*_STATION_LOCATION_COLUMNS, *calendar.columns)
    )


def summarize_revisions(responses: DataFrame) -> DataFrame:
    """Summarize, per ``measure``, how the latest fetch of each reading differs from the first.

    Among ``refetched`` readings, counts the values that were ``changed``, ``filled`` or ``lost``.
    Null and non-finite values count as missing. The result is empty if nothing was refetched.
    """
    version = struct(*FETCH_ORDER, array(*MEASURES).alias("values"))
    refetched = (
        explode_to_records(
            find_overlapping_responses(responses), "station_id", *FETCH_ORDER
        )
        .filter(isnotnull("date"))
        .groupBy(*READING_KEY)
        .agg(F.min(version).alias("first"), F.max(version).alias("newest"))
        .filter(col("first.response_id") != col("newest.response_id"))
    )
    value_pairs = arrays_zip(name_array(MEASURES), "first.values", "newest.values")
    old = finite_or_null("old")
    new = finite_or_null("new")
    abs_change = when(new != old, F.abs(new - old))
    return (
        refetched.select(inline(value_pairs).alias("measure", "old", "new"))
        .groupBy("measure")
        .agg(
            count("*").alias("refetched"),
            count(abs_change).alias("changed"),
            count_if(old.isNull() & new.isNotNull()).alias("filled"),
            count_if(old.isNotNull() & new.isNull()).alias("lost"),
            avg(abs_change).alias("avg_change"),
            F.max(abs_change).alias("max_change"),
        )
    )


def audit_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each response for a valid time axis and complete arrays, to decide what to refetch."""
    return audit_responses(read_for_parsing(spark, data_dir, "api_responses"))


def missing_request_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges that still have to be fetched for each API-fed station."""
    date_ranges = find_unfetched_ranges(
        *read_tables(spark, data_dir, "api_responses", "stations")
    )
    return date_ranges.select("station_id", "first_day", "last_day", "days")


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station-day the fetcher has yet to request, with coordinates and UTC interval."""
    date_ranges = find_unfetched_ranges(
        *read_tables(spark, data_dir, "api_responses", "stations")
    )
    return build_requests(date_ranges, build_request_calendar(spark))


def refetch_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much the API revises each measure, to assess whether refetching is worthwhile."""
    return summarize_revisions(read_table(spark, data_dir, "api_responses"))
