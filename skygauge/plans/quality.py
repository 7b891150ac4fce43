"""Data quality checks on stored readings: profiles, correlations, outliers and sensor faults."""

from collections.abc import Callable, Sequence
from itertools import combinations
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    get,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    month,
    posexplode,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from skygauge.functions.columns import name_array
from skygauge.functions.numbers import (
    finite_or_null,
    is_finite,
    is_percentage,
    is_plausible_temperature,
)
from skygauge.functions.times import HOUR, day_of, epoch_hour, hour_start
from skygauge.operators.buckets import doc_count
from skygauge.operators.readings import (
    deduplicate_readings,
    has_station,
    get_temperature_readings,
)
from skygauge.operators.series import assign_overlapping_blocks
from skygauge.schema import MEASURES, READING_KEY, INTEGER_MEASURES
from skygauge.sources.tables import read_table, read_tables

CONTINUOUS_MEASURES = tuple(name for name in MEASURES if name not in INTEGER_MEASURES)

# Consecutive readings at most NEIGHBOUR_HOURS apart are neighbours. A spike is more than
# SPIKE_THRESHOLD_DEGREES above both neighbours or below both. A sensor is stuck when a run of
# neighbours reports the same temperature for at least STUCK_THRESHOLD_HOURS.
NEIGHBOUR_HOURS = 2
SPIKE_THRESHOLD_DEGREES = 10
STUCK_THRESHOLD_HOURS = 5

_FAULT_BLOCK_HOURS = 72


def profile_measures(rows: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Return null, NaN, infinite and finite counts and finite-value statistics per ``measure``."""
    value = col("value")
    finite_value = col("usable")
    counts = {
        "null_count": count_if(value.isNull()),
        "nan_count": count_if(value.isNaN()),
        "infinite_count": count_if(F.abs(value) == inf),
        "finite_count": count(finite_value),
    }
    statistics = {
        "min_value": F.min(finite_value),
        "max_value": F.max(finite_value),
        "mean_value": avg(finite_value),
        "stddev_value": stddev_samp(finite_value),
    }
    profiles = (
        rows.select(posexplode(array(*measures)).alias("position", "value"))
        .withColumn("usable", finite_or_null(value))
        .groupBy("position")
        .agg(*(expr.alias(name) for name, expr in (counts | statistics).items()))
    )
    measure_names = _generate_constant_rows(
        rows, posexplode(name_array(measures)).alias("position", "measure")
    )
    return (
        measure_names.join(profiles, "position", "left")
        .drop("position")
        .fillna(0, list(counts))
    )


def compute_correlations(
    rows: DataFrame, measures: Sequence[str] = CONTINUOUS_MEASURES
) -> DataFrame:
    """Compute the Pearson ``correlation`` of each pair of measures where both values are finite."""
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    coefficients = (
        deduplicate_readings(rows, *measures)
        .select(array(*measures).alias("values"))
        .select("values", posexplode("values").alias("first", "a"))
        .select("first", "a", posexplode("values").alias("second", "b"))
        .filter((col("first") < col("second")) & is_finite("a") & is_finite("b"))
        .groupBy("first", "second")
        .agg(
            count("*").alias("pairs"),
            when(has_variance, _safe_pearson_corr("a", "b")).alias("correlation"),
        )
    )
    first_indices, second_indices = zip(*combinations(range(len(measures)), 2))
    index_pairs = inline(
        arrays_zip(lit(list(first_indices)), lit(list(second_indices)))
    )
    measure_names = name_array(measures)
    return (
        _generate_constant_rows(rows, index_pairs.alias("first", "second"))
        .join(coefficients, ["first", "second"], "left")
        .select(
            get(measure_names, "first").alias("measure_a"),
            get(measure_names, "second").alias("measure_b"),
            zeroifnull("pairs").alias("pairs"),
            "correlation",
        )
    )


def detect_anomalies(
    rows: DataFrame, z_threshold: float = 3, min_readings: int = 24
) -> DataFrame:
    """Return the readings whose absolute temperature z-score exceeds ``z_threshold``.

    The baseline, ``usual_temperature``, is the station's mean for that month of the year. It is
    joined back on station and day to avoid skew from high-volume stations, and only for days
    whose minimum or maximum is an outlier.
    """
    readings = get_temperature_readings(rows).withColumn("day", day_of("date"))
    # The join would infer this filter for one side only. Applying it explicitly lets both sides
    # reuse the same scan and shuffle.
    readings = readings.filter(isnotnull("day"))
    baseline = col("usual_temperature")
    stddev = col("spread")
    z_score = col("z_score")
    max_deviation = greatest(col("highest") - baseline, baseline - col("lowest"))
    outlier_days = _with_monthly_baselines(readings, min_readings).filter(
        try_divide(max_deviation, stddev) > z_threshold
    )
    return (
        readings.join(outlier_days, ["station_id", "day"])
        .withColumn("z_score", (col("temperature_2m") - baseline) / stddev)
        .filter((F.abs(z_score) > z_threshold) & ~z_score.isNaN())
        .select(*READING_KEY, "temperature_2m", baseline, z_score)
    )


def detect_sensor_faults(rows: DataFrame) -> DataFrame:
    """Return one row per reading and ``fault``: 'range' (out-of-range value), 'spike' or 'stuck'.

    A stuck run of any length is detectable within ``STUCK_THRESHOLD_HOURS + NEIGHBOUR_HOURS`` of
    each of its readings, so partitioning into time blocks with that overlap gives exact results.
    """
    is_out_of_range = (
        ~is_plausible_temperature(finite_or_null("temperature_2m"))
        | ~is_percentage(finite_or_null("relative_humidity_2m"))
        | (finite_or_null("rain") < 0)
    )
    readings = deduplicate_readings(
        rows, "temperature_2m", "relative_humidity_2m", "rain"
    ).select(
        *READING_KEY,
        finite_or_null("temperature_2m").alias("temperature"),
        is_out_of_range.alias("range")
    )
    blocks = assign_overlapping_blocks(
        readings, _FAULT_BLOCK_HOURS, STUCK_THRESHOLD_HOURS + NEIGHBOUR_HOURS
    )
    return (
        _with_thermometer_faults(blocks)
        .filter("at_home")
        .unpivot(list(READING_KEY), ["range", "spike", "stuck"], "fault", "found")
        .filter("found")
        .drop("found")
    )


def summarize_reporting_gaps(documents: DataFrame, stations: DataFrame) -> DataFrame:
    """Summarize reporting coverage for each station that is in ``stations`` or has documents.

    ``listed`` is true for those in ``stations``. ``completeness`` is the fraction of hours from
    the station's first report to its last that have a document, and ``longest_gap_hours`` is the
    longest run of missing hours.
    """
    hour = col("hour")
    gap = hour - lag(hour).over(Window.partitionBy("station_id").orderBy(hour)) - 1
    coverage = (
        documents.filter(has_station())
        .groupBy("station_id", epoch_hour("date").alias("hour"))
        .agg(doc_count())
        .withColumn("gap", zeroifnull(gap))
        .groupBy("station_id")
        .agg(
            F.sum("doc_count").alias("doc_count"),
            count("*").alias("hours"),
            hour_start(F.min(hour)).alias("first_hour"),
            hour_start(F.max(hour)).alias("last_hour"),
            (count("*") / (F.max(hour) - F.min(hour) + 1)).alias("completeness"),
            F.max("gap").alias("longest_gap_hours"),
        )
    )
    listed_stations = stations.select("station_id", lit(True).alias("listed"))
    all_stations = listed_stations.join(coverage, "station_id", "full")
    return all_stations.fillna({"listed": False, "doc_count": 0, "hours": 0})


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and non-finite counts and summary statistics for each measure in the table."""
    return profile_measures(read_table(spark, data_dir, "weather_rows"))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise correlations of the continuous measures."""
    return compute_correlations(read_table(spark, data_dir, "weather_rows"))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings more than three standard deviations from their station's monthly mean."""
    return detect_anomalies(read_table(spark, data_dir, "weather_rows"))


def sensor_fault_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag schema-valid readings that show out-of-range values, spikes or a stuck sensor."""
    return detect_sensor_faults(read_table(spark, data_dir, "weather_rows"))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stations have no data, have gaps or are missing from the stations table."""
    return summarize_reporting_gaps(
        *read_tables(spark, data_dir, "weather_docs", "stations")
    )


def _generate_constant_rows(df: DataFrame, generator: Column) -> DataFrame:
    return df.sparkSession.range(1, numPartitions=1).select(generator)


def _safe_pearson_corr(a: str, b: str) -> Column:
    """Compute Pearson correlation. Unlike ``corr``, this doesn't raise on a constant column."""
    return try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))


def _with_monthly_baselines(readings: DataFrame, min_readings: int) -> DataFrame:
    """Return each station-day's min and max with its month-of-year baseline.

    The baseline mean and standard deviation (``spread``) are derived from daily counts, means and
    variances, so no task has to process a whole month of readings.
    """
    daily_stats = readings.groupBy("station_id", "day").agg(
        count("*").alias("n"),
        avg("temperature_2m").alias("mean"),
        var_pop("temperature_2m").alias("variance"),
        F.min("temperature_2m").alias("lowest"),
        F.max("temperature_2m").alias("highest"),
    )
    month_window = Window.partitionBy("station_id", "month")
    n, mean = col("n"), col("mean")
    baseline_columns = {
        "readings": F.sum(n).over(month_window),
        "usual_temperature": F.sum(n * mean).over(month_window)
        / F.sum(n).over(month_window),
        "varies": F.min("lowest").over(month_window)
        < F.max("highest").over(month_window),
    }
    sum_of_squares = n * (col("variance") + (mean - col("usual_temperature")) ** 2)
    return (
        daily_stats.withColumn("month", month("day"))
        .withColumns(baseline_columns)
        .filter(col("varies") & (col("readings") >= min_readings))
        .withColumn(
            "spread",
            sqrt(F.sum(sum_of_squares).over(month_window) / (col("readings") - 1)),
        )
    )


def _with_thermometer_faults(blocks: DataFrame) -> DataFrame:
    """Add ``spike`` and ``stuck`` flags. Null temperatures are skipped when finding neighbours."""
    date = col("date")
    temperature = col("temperature")
    partition_keys = ("station_id", "block", "measured")
    series_window = Window.partitionBy(*partition_keys).orderBy(date)
    run_window = Window.partitionBy(*partition_keys, "chain")

    def diff_from_neighbour(offset_fn: Callable[[Column], Column]) -> Column:
        is_neighbour = (
            F.abs(date - offset_fn(date).over(series_window)) <= NEIGHBOUR_HOURS * HOUR
        )
        return when(
            is_neighbour, temperature - offset_fn(temperature).over(series_window)
        )

    rise, fall = col("rise"), col("fall")
    is_peak = (rise > SPIKE_THRESHOLD_DEGREES) & (fall > SPIKE_THRESHOLD_DEGREES)
    is_dip = (rise < -SPIKE_THRESHOLD_DEGREES) & (fall < -SPIKE_THRESHOLD_DEGREES)
    run_duration = F.max(date).over(run_window) - F.min(date).over(run_window)
    return (
        blocks.withColumn("measured", temperature.isNotNull())
        .withColumns(
            {"rise": diff_from_neighbour(lag), "fall": diff_from_neighbour(lead)}
        )
        .withColumn("chain", count_if(~rise.eqNullSafe(0)).over(series_window))
        .withColumns(
            {
                "spike": is_peak | is_dip,
                "stuck": run_duration >= STUCK_THRESHOLD_HOURS * HOUR,
            }
        )
    )
