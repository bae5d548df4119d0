"""Non-tree baseline forecasts, used as benchmarks and fallbacks for the forecaster."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    inline_outer,
    lit,
    struct,
)

from demandcast.columns import MONTH_COL, SHOP_ITEM_KEYS
from demandcast.functions.numbers import clip, mae, rmse
from demandcast.operators.panel import (
    clip_histories,
    aggregate_monthly_sales,
    restrict_to_scoring_keys,
    build_scoring_lags,
    total_units,
    units_in,
)
from demandcast.operators.skew import join_summary
from demandcast.session import repartition_by_keys
from demandcast.settings import DEFAULTS, Settings
from demandcast.sources.scratch import materialize

SMOOTHING_WEIGHTS = tuple(tenths / 10 for tenths in range(1, 10))

# Errors within this relative tolerance of the minimum are ties, so summation order cannot affect the chosen alpha.
TIE_TOLERANCE = 1e-9


def forecast_last_value(
    requests_df: DataFrame, sales_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each requested shop-item pair as its clipped unit sales in the last month."""
    last_month_df = build_scoring_lags(
        requests_df, sales_df, settings.forecast_month, lags=1
    )
    return last_month_df.select(
        "id", clip("target_1", settings.max_units).alias("item_cnt_month")
    )


def evaluate_naive_forecasts(
    histories_df: DataFrame, requests_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the RMSE and MAE of five naive forecasts on the last month's validation rows."""
    month = settings.last_month
    clipped_df = materialize(clip_histories(histories_df, settings.max_units))
    train_mean = clipped_df.agg(avg(total_units() - units_in(month)) / month).first()[0]
    forecasts = {
        "zero": lit(0.0),
        "train_mean": lit(train_mean).cast("double"),
        "last_month": units_in(month - 1),
        "six_month_mean": sum(units_in(month - lag) for lag in range(1, 7)) / 6,
        "last_year": units_in(month - 12),
    }
    metrics = [
        struct(
            lit(method).alias("method"),
            count("*").alias("valid_rows"),
            rmse("label", method).alias("rmse"),
            mae("label", method).alias("mae"),
        )
        for method in forecasts
    ]
    validation_df = restrict_to_scoring_keys(clipped_df, requests_df).withColumns(
        {"label": units_in(month), **forecasts}
    )
    return validation_df.agg(array(*metrics).alias("errors")).select(
        inline_outer("errors")
    )


def _apply_exponential_smoothing(
    histories_df: DataFrame, alphas: Sequence[float], num_months: int
) -> DataFrame:
    """Exponentially smooth each shop-item series, returning its final ``level`` and ``squared_error`` per ``alpha``.

    Each month is a projection, so the whole recurrence compiles into one loop-free function.
    """
    series = array(*map(units_in, range(num_months))).alias("series")
    df = histories_df.select(*SHOP_ITEM_KEYS, series).withColumn(
        "alpha", explode(lit(list(alphas)))
    )
    passthrough_cols = [*SHOP_ITEM_KEYS, "series", "alpha"]
    df = df.selectExpr(*passthrough_cols, "series[0] AS level", "0D AS squared_error")
    for month in range(1, num_months):
        error = f"(series[{month}] - level)"
        df = df.selectExpr(
            *passthrough_cols,
            f"level + alpha * {error} AS level",
            f"squared_error + {error} * {error} AS squared_error",
        )
    return df.drop("series")


def forecast_exponential_smoothing(
    histories_df: DataFrame,
    requests_df: DataFrame,
    settings: Settings = DEFAULTS,
    alphas: Sequence[float] = SMOOTHING_WEIGHTS,
) -> DataFrame:
    """Forecast each request by exponential smoothing, using the ``alpha`` that minimizes panel-wide squared error.

    All candidates are evaluated in a single pass. Ties are broken by the smallest alpha.
    """
    clipped_df = materialize(clip_histories(histories_df, settings.max_units))
    errors = dict(
        _apply_exponential_smoothing(clipped_df, alphas, settings.months)
        .groupBy("alpha")
        .sum("squared_error")
        .collect()
    )
    tie_threshold = min(errors.values(), default=0) * (1 + TIE_TOLERANCE)
    best_alpha = min(alpha for alpha in alphas if errors.get(alpha, 0) <= tie_threshold)
    levels_df = _apply_exponential_smoothing(
        clipped_df.filter("requested"), [best_alpha], settings.months
    )
    return join_summary(requests_df, levels_df, SHOP_ITEM_KEYS).selectExpr(
        "id", "alpha", "level AS item_cnt_month"
    )


def fit_demand_effects(
    sales_df: DataFrame, settings: Settings = DEFAULTS, iterations: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Factorize recent demand into a ``shop_effect`` and an ``item_effect`` using alternating updates.

    Demand is a shop-item pair's mean clipped unit sales over the recent months; pairs with zero demand are
    excluded. Pairs are partitioned by item once, so each iteration shuffles only a few partial sums per shop.
    Shop effects are materialized after each iteration, which truncates the plan without collecting to the driver.
    """
    recent_df = aggregate_monthly_sales(
        sales_df.filter(
            col(MONTH_COL) >= settings.forecast_month - settings.recent_months
        )
    )
    mean_units = F.sum(clip("target", settings.max_units)) / settings.recent_months
    demand_df = (
        repartition_by_keys(recent_df, ["item_id"])
        .groupBy(*SHOP_ITEM_KEYS)
        .agg(mean_units.alias("demand"))
        .filter("demand > 0")
    )
    demand_df = demand_df.sortWithinPartitions("item_id").persist()

    item_window = Window.partitionBy("item_id")
    item_effect = F.sum("demand").over(item_window) / F.sum("shop_effect").over(
        item_window
    )
    shop_effect = expr("sum(demand) / sum(item_effect) AS shop_effect")
    try:
        df = demand_df.withColumn("shop_effect", lit(1.0))
        for _ in range(iterations):
            fitted_df = df.withColumn("item_effect", item_effect)
            shop_effects_df = materialize(fitted_df.groupBy("shop_id").agg(shop_effect))
            df = demand_df.join(shop_effects_df, "shop_id", "left")
        return shop_effects_df, materialize(
            fitted_df.select("item_id", "item_effect").distinct()
        )
    finally:
        demand_df.unpersist()


def predict_from_effects(
    requests_df: DataFrame, sales_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each request as the product of its shop and item effects, or null if either is missing."""
    shop_effects_df, item_effects_df = fit_demand_effects(sales_df, settings)
    joined_df = join_summary(
        join_summary(requests_df, item_effects_df, ["item_id"], "left"),
        shop_effects_df,
        ["shop_id"],
        "left",
    )
    estimate = clip(col("shop_effect") * col("item_effect"), settings.max_units)
    return joined_df.select(
        "id", "shop_effect", "item_effect", estimate.alias("estimate")
    )
