"""Predicates and casts for measures, which may be null, NaN, infinite or out of range."""

from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when

from skygauge.functions.columns import ColumnOrName, as_column

# Minimum and maximum temperature, in degrees Celsius, that a working sensor reports.
PLAUSIBLE_TEMPERATURES = (-90, 60)


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and NaN, which Spark sorts above them. Pushes down to Parquet."""
    value = as_column(value)
    return (value > -inf) & (value < inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null."""
    value = as_column(value)
    return when(is_finite(value), value)


def is_positive(value: ColumnOrName) -> Column:
    """Check whether a value is finite and greater than zero."""
    value = as_column(value)
    return (value > 0) & (value < inf)


def is_plausible_temperature(value: ColumnOrName) -> Column:
    return as_column(value).between(*PLAUSIBLE_TEMPERATURES)


def is_percentage(value: ColumnOrName) -> Column:
    return as_column(value).between(0, 100)


def fits_type(value: Column, sql_type: str) -> Column:
    """Check whether a double stays finite as a ``float``, or in range when truncated to ``int``."""
    if sql_type == "float":
        return is_finite(value.cast("float"))
    return (value > -(2.0**31) - 1) & (value < 2.0**31)


def narrowed(value: ColumnOrName, sql_type: str) -> Column:
    """Downcast a double to the nearest ``float`` or truncate it to ``int``; null on overflow."""
    value = as_column(value)
    return when(fits_type(value, sql_type), value.cast(sql_type))


def round_to_int(value: ColumnOrName) -> Column:
    """Round a double to the nearest ``int``, with ties away from zero; null on overflow."""
    value = as_column(value)
    # Skip rounding for whole numbers to avoid its conversion to decimal.
    return when(value == rint(value), value).otherwise(F.round(value)).try_cast("int")
