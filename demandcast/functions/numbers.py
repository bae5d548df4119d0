"""Expressions for numeric columns that may contain null, NaN or infinite values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, isnan, lit, nanvl, sqrt, when


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null to exclude it from comparisons and aggregates, as Spark sorts NaN above every number."""
    return nanvl(value, lit(None))


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, _to_column(value))


def clip(value: Column | str, high: float, low: float = 0.0) -> Column:
    """Clamp a value to the range from ``low`` to ``high``. Null and NaN are preserved."""
    value = _to_column(value)
    return (
        when(value < low, float(low))
        .when((value > high) & ~isnan(value), float(high))
        .otherwise(value)
    )


def total(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def rmse(label: Column | str, prediction: Column | str) -> Column:
    """Aggregate function: return the root mean squared error."""
    error = _to_column(label) - _to_column(prediction)
    return sqrt(avg(error * error))


def mae(label: Column | str, prediction: Column | str) -> Column:
    """Aggregate function: return the mean absolute error."""
    return avg(F.abs(_to_column(label) - _to_column(prediction)))
