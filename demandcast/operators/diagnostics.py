"""Profile the panel and the forecast requests to inform modelling decisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    size,
    sqrt,
    try_divide,
    when,
)

from demandcast.columns import MONTH_COL, SHOP_ITEM_KEYS
from demandcast.functions.labels import first_match
from demandcast.functions.numbers import total
from demandcast.operators.first_sales import shop_open_month, with_first_sale_months
from demandcast.operators.panel import (
    clip_histories,
    build_dense_panel,
    last_month_sold,
    total_units,
    units_in,
)
from demandcast.operators.skew import join_summary, with_running_totals
from demandcast.session import create_summary_df
from demandcast.settings import DEFAULTS, Settings


def profile_requests(
    requests: DataFrame, histories: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise each request's sales history, given the materialized ``histories`` of shop-item pairs with sales."""
    pair_stats = histories.select(
        *SHOP_ITEM_KEYS,
        size("history").alias("months_sold"),
        last_month_sold(before=settings.forecast_month).alias("last_month"),
        total_units().alias("units"),
    )
    df = join_summary(requests, pair_stats, SHOP_ITEM_KEYS, "left")
    df = join_summary(
        df,
        histories.groupBy("item_id").agg(count("*").alias("item_shops")),
        ["item_id"],
        "left",
    )
    df = join_summary(df, shop_open_month(histories), ["shop_id"], "left")
    history_status = first_match(
        {
            "new_shop": isnull("open_month"),
            "new_item": isnull("item_shops"),
            "new_pair": isnull("last_month"),
            "dormant": col("last_month")
            < settings.forecast_month - settings.recent_months,
        },
        otherwise="active",
    )
    profiles = df.select(
        "id",
        history_status.alias("history"),
        "months_sold",
        "last_month",
        "units",
        "item_shops",
    )
    return profiles.fillna(0, ["months_sold", "units", "item_shops"])


def compute_sparsity(histories: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Report zero cells, pre-launch cells and units lost to clipping for each month of the panel."""
    month, target = col(MONTH_COL), col("target")
    is_launched = (col("open_month") <= month) & (col("release_month") <= month)
    is_clipped = target > settings.max_units
    return (
        build_dense_panel(with_first_sale_months(histories), settings.months)
        .groupBy(MONTH_COL)
        .agg(
            count("*").alias("cells"),
            count_if(target == 0).alias("zero_cells"),
            (count("*") - count_if(is_launched)).alias("prelaunch_cells"),
            count_if(is_clipped).alias("clipped_cells"),
            F.sum(target).alias("units"),
            total(when(is_clipped, target - settings.max_units)).alias("units_lost"),
            F.max(target).alias("max_target"),
        )
    )


def compute_autocorrelations(
    histories: DataFrame, max_lag: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the Pearson autocorrelation of clipped units over the whole panel, for all lags in one pass.

    Zero-filled cells contribute nothing to the sums, so only cells with sales are scanned and the rest are counted.
    ``histories`` is read twice.
    """
    num_pairs = histories.count()
    lags = range(1, max_lag + 1)
    cells = clip_histories(histories, settings.max_units).select(
        "history", explode("history").alias(MONTH_COL, "units")
    )
    monthly_stats = cells.groupBy(MONTH_COL).agg(
        F.sum("units").alias("units"),
        expr("sum(units * units) AS squares"),
        expr(f"if(count(*) < {num_pairs}, 0, min(units)) AS low"),
        F.max("units").alias("high"),
        array(
            *(F.sum(col("units") * units_in(f"{MONTH_COL} - {lag}")) for lag in lags)
        ).alias("products"),
    )

    overlap_months = greatest(settings.months - col("lag_months"), lit(0))
    row_count = overlap_months.cast("long") * num_pairs

    def compute_mean_and_stddev(in_range: Column) -> tuple[Column, Column]:
        """Return the mean and standard deviation over a month range. The latter is null if all cells are equal."""
        units, squares, low, high = (
            when(in_range, col(name)) for name in ("units", "squares", "low", "high")
        )
        mean = try_divide(F.sum(units), row_count)
        has_variance = when(count(low) == overlap_months, F.min(low)).otherwise(
            0
        ) < F.max(high)
        return mean, when(has_variance, sqrt(F.sum(squares) / row_count - mean * mean))

    current_mean, current_stddev = compute_mean_and_stddev(
        col(MONTH_COL) >= col("lag_months")
    )
    lagged_mean, lagged_stddev = compute_mean_and_stddev(
        col(MONTH_COL) < overlap_months
    )
    covariance = (
        try_divide(expr("sum(products[lag_months - 1])"), row_count)
        - current_mean * lagged_mean
    )
    correlations = (
        monthly_stats.withColumn("lag_months", explode(lit(list(lags))))
        .groupBy("lag_months")
        .agg(
            try_divide(covariance, current_stddev * lagged_stddev).alias("correlation")
        )
    )
    all_lags = create_summary_df(
        histories.sparkSession, [{"lag_months": lag} for lag in lags], "lag_months int"
    )
    return all_lags.withColumn("row_count", row_count).join(
        correlations, "lag_months", "left"
    )


def compute_feature_drift(
    validation_df: DataFrame, scoring_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute per-feature counts, means and exact Kolmogorov-Smirnov distance between validation and scoring data."""

    def unpivot_features(df: DataFrame, is_validation: bool) -> DataFrame:
        wide_df = df.select(
            lit(is_validation).alias("is_valid"),
            *(col(name).cast("double") for name in features),
        )
        return wide_df.unpivot("is_valid", list(features), "feature", "value").filter(
            "value IS NOT NULL"
        )

    value_counts = (
        unpivot_features(validation_df, True)
        .union(unpivot_features(scoring_df, False))
        .groupBy("feature", "value")
        .agg(
            count_if("is_valid").alias("valid"),
            count_if(~col("is_valid")).alias("scoring"),
        )
    )
    cdf_diff = F.abs(
        try_divide("valid_upto", "valid_total")
        - try_divide("scoring_upto", "scoring_total")
    )
    drift_stats = (
        with_running_totals(value_counts, ["feature"], ["value"], ["valid", "scoring"])
        .groupBy("feature")
        .agg(
            F.sum("valid").alias("valid_count"),
            F.sum("scoring").alias("scoring_count"),
            expr("try_divide(sum(value * valid), sum(valid)) AS valid_mean"),
            expr("try_divide(sum(value * scoring), sum(scoring)) AS scoring_mean"),
            F.max(cdf_diff).alias("ks_distance"),
        )
    )
    names_df = create_summary_df(
        validation_df.sparkSession,
        [{"feature": name} for name in features],
        "feature string",
    )
    return names_df.join(drift_stats, "feature", "left").fillna(
        0, ["valid_count", "scoring_count"]
    )
