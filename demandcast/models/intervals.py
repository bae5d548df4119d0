"""Prediction intervals calibrated on the forecast errors of a held-out month."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    log2,
    when,
)

from demandcast.operators.quantiles import rank_values
from demandcast.operators.skew import join_summary
from demandcast.sources.scratch import materialize

# Predictions below this many units share the lowest bucket.
MIN_BUCKET_SIZE = 0.25


def _prediction_bucket() -> Column:
    """Bucket predictions on a log2 scale, since errors grow with the predicted value."""
    return ceil(log2(greatest("prediction", lit(MIN_BUCKET_SIZE))))


def with_intervals(
    forecasts: DataFrame, calibration_df: DataFrame, coverage: float, max_units: float
) -> DataFrame:
    """Add ``low_units``, ``high_units`` and ``calibration_rows`` to rows with a ``prediction``.

    Uses split conformal prediction. Of the ``n`` labels in the same prediction bucket of ``calibration_df``, the
    bounds are those at rank ``floor((n + 1) * (1 - coverage) / 2)`` from each end. For any ``n``, a new label falls
    between them with probability at least ``coverage``. Rank 0 gives the full range from 0 to ``max_units``.
    The interval is widened if necessary to include the prediction.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"coverage must lie between 0 and 1, not {coverage}")
    rank = floor((col("copies_total") + 1) * (1 - Decimal(str(coverage))) / 2)
    ranked = rank_values(
        calibration_df.withColumn("band", _prediction_bucket()), ["band"], "label"
    )
    bounds = ranked.groupBy("band").agg(
        F.sum("copies").alias("calibration_rows"),
        F.max(when(col("copies_upto") - col("copies") < rank, col("value"))).alias(
            "low"
        ),
        F.min(
            when(col("copies_total") - col("copies_upto") < rank, col("value"))
        ).alias("high"),
    )
    return join_summary(
        forecasts.withColumn("band", _prediction_bucket()),
        materialize(bounds),
        ["band"],
        "left",
    ).select(
        *forecasts.columns,
        least(coalesce("low", lit(0.0)), "prediction").alias("low_units"),
        greatest(coalesce("high", lit(max_units)), "prediction").alias("high_units"),
        coalesce("calibration_rows", lit(0)).alias("calibration_rows"),
    )
