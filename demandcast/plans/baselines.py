"""Baseline forecasting jobs that do not use the gradient-boosted tree model."""

from pyspark.sql import DataFrame, SparkSession

from demandcast.models.baselines import (
    predict_from_effects,
    evaluate_naive_forecasts,
    forecast_last_value,
    forecast_exponential_smoothing,
)
from demandcast.operators.cleaning import filter_outliers
from demandcast.operators.file_order import number_lines
from demandcast.plans.panel import build_modelled_histories
from demandcast.settings import DEFAULTS, Settings
from demandcast.sources.csv_tables import read_submission, write_submission
from demandcast.sources.outputs import Outputs
from demandcast.sources.tables import Tables


def write_baseline_submission(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Write a submission that repeats last month's units, as a fallback when no model is available.

    Returns the rows read back from the output files, each with its ``row_no``.
    """
    tables = Tables.from_folder(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    write_submission(
        forecast_last_value(
            tables.requests, filter_outliers(tables.sales, settings), settings
        ),
        outputs,
    )
    return number_lines(read_submission(outputs))


def baseline_holdout_rmse(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate five naive forecasts on the validation month, as the benchmark that a model must beat."""
    tables = Tables.from_folder(spark, data_dir)
    return evaluate_naive_forecasts(
        build_modelled_histories(tables, settings), tables.requests, settings
    )


def smoothing_baseline_forecast(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build an exponential smoothing baseline for the tree model, tuning the smoothing factor on the whole panel."""
    tables = Tables.from_folder(spark, data_dir)
    return forecast_exponential_smoothing(
        build_modelled_histories(tables, settings), tables.requests, settings
    )


def cold_start_effects(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each request from recent shop-level and item-level demand, even if the pair has no sales history."""
    tables = Tables.from_folder(spark, data_dir)
    return predict_from_effects(
        tables.requests, filter_outliers(tables.sales, settings), settings
    )
