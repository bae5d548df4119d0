"""Jobs that build and profile the monthly panel of shop-item pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demandcast.columns import SHOP_ITEM_MONTH_KEYS
from demandcast.models.holdout import time_holdout
from demandcast.operators.cleaning import filter_outliers
from demandcast.operators.diagnostics import (
    compute_autocorrelations,
    profile_requests,
    compute_sparsity,
)
from demandcast.operators.panel import (
    build_dense_panel,
    lag_panel,
    get_modelled_pairs,
    build_pair_history,
    restrict_to_scoring_keys,
)
from demandcast.operators.sketches import estimate_panel_growth
from demandcast.settings import DEFAULTS, Settings
from demandcast.sources.scratch import materialize
from demandcast.sources.tables import Tables


def build_modelled_histories(tables: Tables, settings: Settings) -> DataFrame:
    """Build the history of valid sales for every shop-item pair with a sale or a forecast request."""
    return build_pair_history(filter_outliers(tables.sales, settings), tables.requests)


def pair_universe(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the shop-item pairs to model, flagged as sold, requested or both."""
    tables = Tables.from_folder(spark, data_dir)
    return get_modelled_pairs(filter_outliers(tables.sales, settings), tables.requests)


def monthly_lag_panel(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return zero-filled monthly unit sales and lag features for every pair."""
    return lag_panel(
        build_modelled_histories(Tables.from_folder(spark, data_dir), settings),
        settings,
    )


def requested_history(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the panel filtered to the shops and items that appear in the forecast requests."""
    tables = Tables.from_folder(spark, data_dir)
    histories = restrict_to_scoring_keys(
        build_modelled_histories(tables, settings), tables.requests
    )
    return build_dense_panel(histories, settings.months).select(
        *SHOP_ITEM_MONTH_KEYS, "target", col("requested").alias("pair_requested")
    )


def time_holdout_split(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split the panel into training months and a final validation month, with clipped labels."""
    tables = Tables.from_folder(spark, data_dir)
    panel = build_dense_panel(
        build_modelled_histories(tables, settings), settings.months
    )
    return time_holdout(
        panel, tables.requests, settings.last_month, settings.max_units
    ).select(*SHOP_ITEM_MONTH_KEYS, "split", "label")


def request_history_profile(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile the sales history available for each forecast request and identify cold starts."""
    tables = Tables.from_folder(spark, data_dir)
    histories = materialize(build_pair_history(filter_outliers(tables.sales, settings)))
    return profile_requests(tables.requests, histories, settings)


def panel_sparsity_and_clipping(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the sparsity of the zero-filled panel and the units lost to clipping, per month."""
    return compute_sparsity(
        materialize(
            build_modelled_histories(Tables.from_folder(spark, data_dir), settings)
        ),
        settings,
    )


def lag_correlations(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    max_lag: int = 12
) -> DataFrame:
    """Compute the autocorrelation of monthly unit sales at each lag, to help choose the number of lag features."""
    histories = materialize(
        build_modelled_histories(Tables.from_folder(spark, data_dir), settings)
    )
    return compute_autocorrelations(histories, max_lag, settings)


def approx_panel_size(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate how the number of sold pairs grows month by month, to size the panel before building it."""
    return estimate_panel_growth(
        filter_outliers(Tables.from_folder(spark, data_dir).sales, settings),
        settings.months,
    )
