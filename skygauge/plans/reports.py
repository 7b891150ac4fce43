"""Reports by station and region.

Regional reports pre-aggregate by station before looking up the region, which keeps the join with
the stations table small and avoids skew from high-volume stations.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    convert_timezone,
    count,
    count_distinct,
    count_if,
    date_format,
    date_from_unix_date,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    map_from_arrays,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from skygauge.functions.columns import first_match
from skygauge.functions.numbers import finite_or_null, is_finite, is_positive
from skygauge.functions.times import (
    EPOCH,
    epoch_day,
    day_of,
    month_of,
    lookback_date_range,
    within_days,
)
from skygauge.operators.buckets import (
    cumulative_histogram,
    doc_count,
    fill_gaps,
    top_rows,
)
from skygauge.operators.readings import (
    has_station,
    get_hourly_readings,
    get_temperature_readings,
    get_wet_hours,
    with_region,
)
from skygauge.operators.responses import REQUEST_ZONE
from skygauge.plans.search import BUCKET_DEGREES, REPORT_TIME, mean_temperature
from skygauge.sources.tables import read_table, read_tables

WIND_SECTORS = 16

# Maps each measurement height, in metres, to its wind direction column.
_WIND_DIRECTION_COLUMNS_BY_HEIGHT = {
    10: "wind_direction_10m",
    100: "wind_direction_100m",
}


def compute_regional_rollup(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up temperature and rain at each ``level``: region-month, region-year, region and total.

    Readings are deduplicated to one per station and hour, regardless of reporting frequency.
    """
    temperature = finite_or_null("temperature_2m")
    station_months = (
        get_hourly_readings(rows, "id", "temperature_2m", "rain")
        .groupBy("station_id", month_of("date").alias("month"))
        .agg(
            count("*").alias("hours"),
            count(temperature).alias("temperatures"),
            F.sum(temperature).alias("temperature_sum"),
            count_if(is_finite("rain")).alias("gauged_hours"),
            count_if(is_positive("rain")).alias("rainy_hours"),
        )
    )
    period_columns = {
        "year": date_format("month", "yyyy"),
        "month": date_format("month", "yyyy-MM"),
    }
    aggregations = {
        "hours": F.sum("hours"),
        "stations": count_distinct("station_id"),
        "avg_temperature": try_divide(F.sum("temperature_sum"), F.sum("temperatures")),
        "rainy_share": try_divide(F.sum("rainy_hours"), F.sum("gauged_hours")),
    }
    level = first_match({name: isnotnull(name) for name in ("month", "year", "region")})
    return (
        with_region(station_months.withColumns(period_columns), stations)
        .rollup("region", "year", "month")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .select(
            level.otherwise("total").alias("level"),
            coalesce("region", lit("all")).alias("region"),
            coalesce("month", "year", lit("all")).alias("period"),
            *aggregations,
        )
    )


def get_rainiest_days(documents: DataFrame, size: int = 5) -> DataFrame:
    """Return the station-days with the most rain, deduplicated by hour to avoid double counting."""
    by_station_day = get_wet_hours(documents).groupBy(
        "station_id", day_of("date").alias("day")
    )
    daily_totals = by_station_day.agg(
        F.round(F.sum("rain"), 2).alias("total_rain"),
        count("*").cast("int").alias("rainy_hours"),
    )
    return top_rows(
        daily_totals, size, desc("total_rain"), asc("day"), asc("station_id")
    )


def compute_daily_extremes(rows: DataFrame, time_zone: str = REQUEST_ZONE) -> DataFrame:
    """Compute each station's max and min temperature per local day and when each first occurred."""
    temperature = col("temperature_2m")
    local_day = day_of(convert_timezone(lit("UTC"), lit(time_zone), "date"))
    by_station_day = get_temperature_readings(rows).groupBy(
        "station_id", local_day.alias("local_day")
    )
    return by_station_day.agg(
        count("*").alias("readings"),
        F.max(temperature).alias("max_temperature"),
        F.min(struct(-temperature, "date"))["date"].alias("max_at"),
        F.min(temperature).alias("min_temperature"),
        F.min(struct(temperature, "date"))["date"].alias("min_at"),
    )


def compute_regional_rain(
    documents: DataFrame, stations: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Compute daily rain statistics per region for the 31 days ending on ``as_of``.

    ``top_code`` is the most frequent weather code among the readings with rain.
    """
    date_range = lookback_date_range(as_of)
    is_rainy = is_positive("rain")
    per_station = (
        documents.filter(within_days("date", *date_range))
        .select(
            "station_id",
            epoch_day("date").alias("day"),
            when(is_rainy, col("weather_code")).alias("code"),
            when(is_rainy, col("rain").cast("double")).alias("rain"),
        )
        .groupBy("station_id", "day", "code")
        .agg(
            doc_count(),
            count("rain").alias("rainy_docs"),
            F.max("rain").alias("max_rain"),
        )
    )
    count_columns = ["doc_count", "rainy_docs"]
    aggregations = [
        *(F.sum(name).alias(name) for name in count_columns),
        F.max("max_rain").alias("max_rain"),
    ]
    code_sort_key = when(isnotnull("code"), struct(-col("rainy_docs"), "code"))
    per_region = (
        with_region(per_station, stations)
        .groupBy("region", "day", "code")
        .agg(*aggregations)
        .groupBy("region", "day")
        .agg(*aggregations, min_by("code", code_sort_key).alias("top_code"))
    )
    first_day, last_day = ((day - EPOCH).days for day in date_range)
    gap_filled = fill_gaps(
        per_region, "day", count_columns, by=["region"], bounds=(first_day, last_day)
    )
    return gap_filled.withColumn("day", date_from_unix_date("day"))


def get_most_common_conditions(
    documents: DataFrame, codes: DataFrame, size: int = 3
) -> DataFrame:
    """Return the top weather codes per station and month with label, share and mean temperature."""
    month_window = Window.partitionBy("station_id", "month")
    ranking_columns = {
        "position": row_number().over(
            month_window.orderBy(desc("doc_count"), "weather_code")
        ),
        "share": col("doc_count") / F.sum("doc_count").over(month_window),
    }
    metric_columns = ("doc_count", "share", "avg_temperature")
    return (
        documents.filter(has_station() & isnotnull("weather_code"))
        .groupBy("station_id", month_of("date").alias("month"), "weather_code")
        .agg(doc_count(), mean_temperature())
        .withColumns(ranking_columns)
        .filter(col("position") <= size)
        .join(codes, "weather_code", "left")
        .select(
            "station_id", "month", "position", "weather_code", "label", *metric_columns
        )
    )


def compute_cumulative_histograms(
    documents: DataFrame, width: int = BUCKET_DEGREES
) -> DataFrame:
    """Compute a temperature histogram per station, with each bucket's ``cumulative_share``."""
    station_documents = documents.filter(has_station())
    return cumulative_histogram(
        station_documents, "temperature_2m", width, ["station_id"]
    )


def compute_wind_rose(documents: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute wind direction frequency per region, height and sector. Sector 0 is north."""
    directions = map_from_arrays(
        lit(list(_WIND_DIRECTION_COLUMNS_BY_HEIGHT)),
        array(*_WIND_DIRECTION_COLUMNS_BY_HEIGHT.values()),
    )
    direction = col("direction")
    sector_width = 360 / WIND_SECTORS
    sector = (floor((direction + sector_width / 2) / sector_width) % WIND_SECTORS).cast(
        "int"
    )
    per_station = (
        documents.select(
            "station_id", explode(directions).alias("height_m", "direction")
        )
        .filter(direction.between(0, 360))
        .groupBy("station_id", "height_m", sector.alias("sector"))
        .agg(doc_count())
    )
    group_keys = ["region", "height_m"]
    per_region = (
        with_region(per_station, stations)
        .groupBy(*group_keys, "sector")
        .agg(F.sum("doc_count").alias("doc_count"))
    )
    share = col("doc_count") / F.sum("doc_count").over(Window.partitionBy(*group_keys))
    gap_filled = fill_gaps(
        per_region, "sector", by=group_keys, bounds=(0, WIND_SECTORS - 1)
    )
    return gap_filled.withColumn("share", share)


def region_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature and rain by region and month, with yearly, regional and grand totals."""
    return compute_regional_rollup(
        *read_tables(spark, data_dir, "weather_rows", "stations")
    )


def top_rain_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five station-days with the highest total rainfall."""
    return get_rainiest_days(read_table(spark, data_dir, "weather_docs"))


def daily_temperature_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily high and low, with days in the API request time zone."""
    return compute_daily_extremes(read_table(spark, data_dir, "weather_rows"))


def recent_rain_by_region(
    spark: SparkSession, data_dir: str, as_of: datetime | None = REPORT_TIME
) -> DataFrame:
    """Return the chart data for daily rain per region over the last 30 days."""
    return compute_regional_rain(
        *read_tables(spark, data_dir, "weather_docs", "stations"), as_of
    )


def monthly_top_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent weather conditions per station and month."""
    return get_most_common_conditions(
        *read_tables(spark, data_dir, "weather_docs", "weather_codes")
    )


def station_temperature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's temperature histogram, with empty buckets and cumulative shares."""
    return compute_cumulative_histograms(read_table(spark, data_dir, "weather_docs"))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wind direction distribution per region at both measurement heights."""
    return compute_wind_rose(*read_tables(spark, data_dir, "weather_docs", "stations"))
