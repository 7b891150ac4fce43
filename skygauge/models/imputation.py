"""Imputation models for missing weather codes and soil temperature."""

from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    covar_pop,
    get,
    greatest,
    isnotnull,
    lit,
    pmod,
    regr_intercept,
    regr_slope,
    sort_array,
    sqrt,
    var_pop,
    xxhash64,
)

from skygauge.functions.numbers import finite_or_null, is_plausible_temperature
from skygauge.functions.times import day_of, start_of_day
from skygauge.models.forecasts import TRAINING_CUTOFF
from skygauge.operators.readings import deduplicate_readings, with_region
from skygauge.schema import MEASURES
from skygauge.sources.tables import read_table, read_tables

MAX_TRAINING_ROWS = 10_000_000

# Placeholder for a missing measure. It is below all valid values, so a tree split can isolate it.
_MISSING_SENTINEL = -1e6

_AIR_TEMPERATURE_COLUMN = "temperature_2m"
_SOIL_TEMPERATURE_COLUMN = "soil_temperature_28_to_100cm"


def predict_codes(
    train_df: DataFrame,
    documents: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Add ``predicted_code`` to documents using a classifier trained on the other measures.

    Codes are defined by thresholds on rain, snow and cloud cover, which a decision tree recovers.
    ``train_df`` is sampled to at most about ``max_training_rows`` rows, and every code in the
    sample becomes a class.
    """
    hash_bucket = pmod(xxhash64("doc_id"), lit(max(train_df.count(), 1)))
    train_df = train_df.filter(hash_bucket < max_training_rows)
    classes = train_df.agg(sort_array(collect_set("weather_code"))).first()[0]
    if len(classes) < 2:
        constant_code = lit(classes[0] if classes else None).cast("int")
        return documents.withColumn("predicted_code", constant_code)

    sentinel = lit(_MISSING_SENTINEL)
    inputs = (
        coalesce(finite_or_null(name), sentinel)
        for name in MEASURES
        if name != "weather_code"
    )
    features = array_to_vector(array(*inputs)).alias("features")
    codes = lit(classes)
    label = array_position(codes, col("weather_code")) - 1.0
    # Declare the number of classes in the metadata to avoid an extra scan to infer it.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
    max_depth = max(8, len(classes).bit_length() + 2)
    estimator = DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=256, impurity="entropy", seed=0
    )
    model = estimator.fit(
        train_df.select(features, label.alias("label", metadata=label_metadata))
    )
    predicted = get(codes, col("prediction").cast("int")).alias("predicted_code")
    return model.transform(documents.select("*", features)).select(
        *documents.columns, predicted
    )


def fit_soil_regressions(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Fit a least-squares regression of daily mean soil temperature on air temperature per region.

    Each station-day is one observation, so stations that report more often aren't overweighted.
    """
    daily_means = (
        deduplicate_readings(
            readings, _AIR_TEMPERATURE_COLUMN, _SOIL_TEMPERATURE_COLUMN
        )
        .filter(
            is_plausible_temperature(_AIR_TEMPERATURE_COLUMN)
            & is_plausible_temperature(_SOIL_TEMPERATURE_COLUMN)
        )
        .groupBy("station_id", day_of("date").alias("day"))
        .agg(
            avg(_AIR_TEMPERATURE_COLUMN).alias("air"),
            avg(_SOIL_TEMPERATURE_COLUMN).alias("soil"),
        )
    )
    slope = regr_slope("soil", "air")
    residual_variance = var_pop("soil") - slope * covar_pop("soil", "air")
    return (
        with_region(daily_means, stations)
        .groupBy("region")
        .agg(
            count("*").alias("station_days"),
            slope.alias("slope"),
            regr_intercept("soil", "air").alias("intercept"),
            sqrt(greatest(residual_variance, lit(0.0))).alias("rmse"),
            (F.min("air") < F.max("air")).alias("varies"),
        )
        .filter((col("station_days") >= 3) & col("varies"))
        .drop("varies")
    )


def fill_missing_weather_codes(
    spark: SparkSession, data_dir: str, cut: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict codes for documents missing one and, for validation, all those from ``cut`` on."""
    documents = read_table(spark, data_dir, "weather_docs")
    is_training = isnotnull("weather_code") & (col("date") < start_of_day(cut))
    scored = predict_codes(
        documents.filter(is_training), documents.filter(~is_training)
    )
    return scored.select("doc_id", "weather_code", "predicted_code")


def soil_temperature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress soil on air temperature per region, for use at stations without a soil probe."""
    return fit_soil_regressions(
        *read_tables(spark, data_dir, "weather_rows", "stations")
    )
