"""Short-range forecasts per station: temperature in six hours, and rain in the next hour.

Both are linear models over a station's hourly time series, with no look-ahead in their features.
Training reads only documents before the cutoff date; scoring reads from one day before it onward.
"""

from collections.abc import Callable, Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, log1p, pmod, radians, sin, when

from skygauge.functions.columns import ColumnOrName, as_column
from skygauge.functions.numbers import finite_or_null, is_plausible_temperature
from skygauge.functions.times import hour_start, start_of_day
from skygauge.models.linear import LinearModel
from skygauge.operators.readings import get_hourly_readings
from skygauge.sources.tables import read_table, read_tables

# Models are trained on data before this date and score data from this date onward.
TRAINING_CUTOFF = date(2023, 12, 29)

HORIZON_HOURS = 6

# Temperature feature lags, in hours. No feature looks back more than one day.
_LAGS = (1, 3, 6, 12, 18, 24)
# Changes of more than this many degrees are treated as sensor faults and clamped.
_MAX_TEMPERATURE_CHANGE = 20

_RAIN_MEASURES = (
    "rain",
    "snowfall",
    "relative_humidity_2m",
    "cloud_cover",
    "surface_pressure",
)


def temperature_forecasts(
    documents: DataFrame, stations: DataFrame, cut: date
) -> DataFrame:
    """Return the ``actual`` and ``predicted`` future temperature per station-hour from ``cut`` on.

    The model predicts the temperature change from local solar time and the last 24 hours of
    readings. If the longitude is unknown, separately weighted lag features act as a proxy for
    solar time.
    """
    solar_angle = col("sun")
    temperature = col("temperature")
    features = {
        f"{trig_fn.__name__}_{harmonic}": trig_fn(solar_angle * harmonic)
        for harmonic in (1, 2)
        for trig_fn in (sin, cos)
    }
    for lag in _LAGS:
        change = _clamp_change(col(f"lag_{lag}") - temperature)
        features |= {
            f"change_{lag}": change,
            f"sunless_{lag}": when(solar_angle.isNull(), change),
        }
    build_hourly_features = partial(_temperature_hours, stations=stations)
    scored = _backtest(
        documents,
        cut,
        build_hourly_features,
        features,
        _clamp_change(col("actual") - temperature),
    )
    predicted = (temperature + col("prediction")).alias("predicted")
    return scored.select("station_id", "hour_start", temperature, "actual", predicted)


def forecast_rain_probability(documents: DataFrame, cut: date) -> DataFrame:
    """Return ``rained_next`` and its forecast ``probability`` per station-hour from ``cut`` on.

    Rain starts and stops for different reasons, so interaction terms give the predictors separate
    weights in wet and dry hours.
    """
    is_wet = col("rain") > 0
    predictors = {
        "was_wet": (col("rain_before") > 0).cast("int"),
        "earlier_amount": log1p("rain_before"),
        "snowing": (col("snowfall") > 0).cast("int"),
        "humidity": _clamp("relative_humidity_2m", 0, 100),
        "cloud": _clamp("cloud_cover", 0, 100),
        "overcast": _clamp("cloud_cover", 70, 100),
        "clouding": _clamp("cloud_change", -50, 50),
        "pressure_trend": _clamp("pressure_change", -3, 3),
    }
    features = {
        "wet": is_wet.cast("int"),
        "amount": log1p("rain"),
        "first_millimetre": _clamp("rain", 0, 1),
        **predictors,
        **{
            f"wet_{name}": when(is_wet, predictor)
            for name, predictor in predictors.items()
        },
    }
    scored = _backtest(documents, cut, _rain_hours, features, col("rained_next"))
    probability = _clamp("prediction", 0, 1).alias("probability")
    return scored.select("station_id", "hour_start", "rained_next", probability)


def forecast_temperature(
    spark: SparkSession, data_dir: str, cut: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train the six-hour temperature model and backtest it per station from ``cut`` onward."""
    return temperature_forecasts(
        *read_tables(spark, data_dir, "weather_docs", "stations"), cut
    )


def predict_rain_next_hour(
    spark: SparkSession, data_dir: str, cut: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train the next-hour rain probability model and backtest it from ``cut`` onward."""
    return forecast_rain_probability(read_table(spark, data_dir, "weather_docs"), cut)


def _backtest(
    documents: DataFrame,
    cut: date,
    build_hourly_features: Callable[[DataFrame], DataFrame],
    features: Mapping[str, Column],
    label: Column,
) -> DataFrame:
    """Train before ``cut``; return the remaining hours with ``hour_start`` and ``prediction``."""
    event_time = col("date")
    train_df = build_hourly_features(documents.filter(event_time < start_of_day(cut)))
    model = LinearModel.fit(train_df.withColumns(features), features, label)
    scoring_df = build_hourly_features(
        documents.filter(event_time >= start_of_day(cut - timedelta(days=1)))
    )
    return (
        scoring_df.filter(event_time >= start_of_day(cut))
        .withColumns(features)
        .withColumns(
            {"hour_start": hour_start("hour"), "prediction": model.prediction()}
        )
    )


def _temperature_hours(documents: DataFrame, stations: DataFrame) -> DataFrame:
    lag_columns = {
        f"lag_{lag}": _value_at_hour_offset("temperature", -lag) for lag in _LAGS
    }
    return (
        get_hourly_readings(documents, "doc_id", "temperature_2m")
        .filter(is_plausible_temperature("temperature_2m"))
        .withColumn("temperature", col("temperature_2m").cast("double"))
        .withColumns(
            {
                "actual": _value_at_hour_offset("temperature", HORIZON_HOURS),
                **lag_columns,
            }
        )
        .join(stations.select("station_id", "longitude"), "station_id", "left")
        .withColumn("sun", radians(pmod("hour", 24) * 15 + finite_or_null("longitude")))
    )


def _rain_hours(documents: DataFrame) -> DataFrame:
    lead_lag_columns = {
        "rained_next": _value_at_hour_offset("rain", 1) > 0,
        "rain_before": _value_at_hour_offset("rain", -1),
        "cloud_change": col("cloud_cover") - _value_at_hour_offset("cloud_cover", -1),
        "pressure_change": col("surface_pressure")
        - _value_at_hour_offset("surface_pressure", -1),
    }
    return (
        get_hourly_readings(documents, "doc_id", *_RAIN_MEASURES)
        .withColumns(
            {name: finite_or_null(name).cast("double") for name in _RAIN_MEASURES}
        )
        .filter(col("rain") >= 0)
        .withColumns(lead_lag_columns)
    )


def _value_at_hour_offset(column: str, offset_hours: int) -> Column:
    """Return the station's value at a signed hour offset, or null if that hour is missing."""
    station_window = Window.partitionBy("station_id").orderBy("hour")
    return F.max(column).over(station_window.rangeBetween(offset_hours, offset_hours))


def _clamp(value: ColumnOrName, low: float, high: float) -> Column:
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def _clamp_change(change: Column) -> Column:
    return _clamp(change, -_MAX_TEMPERATURE_CHANGE, _MAX_TEMPERATURE_CHANGE)
