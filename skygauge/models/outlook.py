"""Weather code forecast, modelled as a Markov chain of hourly transitions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lead,
    lit,
    row_number,
    try_divide,
    when,
)

from skygauge.operators.buckets import fill_gaps
from skygauge.operators.readings import get_hourly_readings
from skygauge.session import checkpoint_dataframe
from skygauge.sources.tables import read_table


def forecast_weather_codes(documents: DataFrame, hours: int = 24) -> DataFrame:
    """Return each transition's probability for 1 to ``hours`` hours ahead, including zeros."""
    transitions = checkpoint_dataframe(transition_probabilities(documents))
    states = (
        transitions.select(col("from_code").alias("to_code"))
        .distinct()
        .withColumn("state", row_number().over(Window.orderBy("to_code")))
    )
    sparse_df = (
        transition_matrix_powers(transitions, hours)
        .join(states, "to_code")
        .drop("to_code")
    )
    dense_df = fill_gaps(
        sparse_df,
        "state",
        ["probability"],
        ["from_code", "hours_ahead"],
        (1, states.count()),
    )
    forecast_df = dense_df.join(states, "state", "left")
    return forecast_df.select("from_code", "to_code", "hours_ahead", "probability")


def transition_probabilities(documents: DataFrame) -> DataFrame:
    """Estimate the non-zero one-hour transition probabilities across all stations.

    A code with no observed outgoing transition is treated as an absorbing state.
    """
    window = Window.partitionBy("station_id").orderBy("hour")
    has_next_hour = lead("hour").over(window) == col("hour") + 1
    next_code = when(has_next_hour, lead("weather_code").over(window))
    pair_count = col("moves")
    outgoing_count = col("outgoing")
    return (
        get_hourly_readings(documents, "doc_id", "weather_code")
        .filter(isnotnull("weather_code"))
        .select(col("weather_code").alias("from_code"), next_code.alias("to_code"))
        .groupBy("from_code", "to_code")
        .agg(count("to_code").alias("moves"))
        .withColumn("outgoing", F.sum(pair_count).over(Window.partitionBy("from_code")))
        .filter((pair_count > 0) | (outgoing_count == 0))
        .select(
            "from_code",
            coalesce("to_code", "from_code").alias("to_code"),
            coalesce(try_divide(pair_count, outgoing_count), lit(1.0)).alias(
                "probability"
            ),
        )
    )


def transition_matrix_powers(transitions: DataFrame, hours: int) -> DataFrame:
    """Compute powers 1 to ``hours`` of a sparse transition matrix, indexed by ``hours_ahead``.

    Each iteration multiplies the existing powers by the highest, so 24 hours take five iterations.
    """
    hours_ahead = col("hours_ahead")
    powers = transitions.withColumn("hours_ahead", lit(1))
    max_exponent = 1
    while max_exponent < hours:
        highest_power = powers.filter(hours_ahead == max_exponent).select(
            "from_code", "to_code", "probability"
        )
        new_powers = (
            powers.filter(hours_ahead <= hours - max_exponent)
            .withColumnRenamed("to_code", "via")
            .join(highest_power.toDF("via", "to_code", "onward"), "via")
            .groupBy(
                "from_code",
                "to_code",
                (hours_ahead + max_exponent).alias("hours_ahead"),
            )
            .agg(F.sum(col("probability") * col("onward")).alias("probability"))
        )
        powers = checkpoint_dataframe(powers.unionByName(new_powers))
        max_exponent = 2 * max_exponent
    return powers


def weather_code_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast weather code probabilities up to 24 hours ahead from the indexed readings."""
    return forecast_weather_codes(read_table(spark, data_dir, "weather_docs"))
