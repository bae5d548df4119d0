"""Filter invalid sales records and impute negative prices."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, lit, when

from demandcast.columns import SHOP_ITEM_MONTH_KEYS, MONTH_COL
from demandcast.functions.labels import first_match
from demandcast.functions.numbers import finite, nan_to_null, total
from demandcast.operators.bloom import apply_bloom_filter
from demandcast.operators.quantiles import count_values, compute_quantiles, rank_values
from demandcast.operators.skew import join_summary, with_running_totals
from demandcast.settings import DEFAULTS, Settings
from demandcast.sources.scratch import materialize


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = {
        name: nan_to_null(name)
        for name, dtype in df.dtypes
        if dtype in ("double", "float")
    }
    return df.withColumns(float_cols) if float_cols else df


def is_valid_sale(settings: Settings = DEFAULTS) -> Column:
    """Build a predicate for sales with non-null keys, an in-range month, and a price and quantity below their limits.

    Product returns are rejected unless ``settings.returns`` is ``"net"``. Nulls fail every comparison and NaN fails
    the upper bounds. The predicate is a simple conjunction, so it is pushed down to the Parquet scan.
    """
    quantity = col("item_cnt_day")
    return (
        col("shop_id").isNotNull()
        & col("item_id").isNotNull()
        & col(MONTH_COL).between(0, settings.last_month)
        & (col("item_price") < settings.max_price)
        & (quantity < settings.max_count)
        & (quantity >= 0 if settings.returns == "drop" else quantity > -math.inf)
    )


def filter_outliers(sales: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Drop outliers, invalid rows and, by default, product returns. Does not deduplicate."""
    return sales.filter(is_valid_sale(settings))


def get_negative_price_rows(sales: DataFrame) -> DataFrame:
    """The sales with a negative price."""
    return sales.filter(col("item_price") < 0)


def impute_price(
    sales: DataFrame,
    keys: Sequence[str] = SHOP_ITEM_MONTH_KEYS,
    donor: Column | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Replace each negative price by the median positive price of the sales that share its ``keys``.

    With ``donor``, one median over the sales meeting that condition serves all rows instead. A price without
    any donor becomes null; its row stays. ``weight`` names a column that says how many sales a row stands for.

    Possible donors pass a Bloom filter of the broken keys and are counted by price before any of them is shuffled.
    """
    price = col("item_price")
    is_negative = price < 0
    if donor is not None:
        ranked = rank_values(
            sales.filter(donor & (price > 0)), [], "item_price", weight=weight
        )
        median = compute_quantiles(ranked, [], {"median": 0.5}).first().median
        return sales.withColumn(
            "item_price", when(is_negative, lit(median)).otherwise(price)
        )

    to_impute = materialize(get_negative_price_rows(sales).drop("item_price"))
    price_counts = count_values(
        apply_bloom_filter(sales.filter(price > 0), to_impute, keys),
        keys,
        "item_price",
        weight,
    )
    donors = join_summary(
        price_counts, to_impute.select(*keys).distinct(), keys, "left_semi"
    )
    medians = compute_quantiles(
        with_running_totals(donors, keys, ["value"], ["copies"]),
        keys,
        {"item_price": 0.5},
    )
    return sales.filter(~is_negative | price.isNull()).unionByName(
        join_summary(to_impute, medians, keys, "left")
    )


def reconcile_cleaning(sales: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Report row count, units and row share by month and ``outcome`` (kept, or the first rejection reason)."""
    price = col("item_price")
    quantity = col("item_cnt_day")
    outcome = first_match(
        {
            "missing_key": greatest(*map(isnull, SHOP_ITEM_MONTH_KEYS)),
            "month_out_of_range": ~col(MONTH_COL).between(0, settings.last_month),
            "missing_value": price.isNull() | quantity.isNull(),
            "price_outlier": price >= settings.max_price,
            "count_outlier": quantity >= settings.max_count,
            "return": ~is_valid_sale(settings),
            "kept_negative_price": price < 0,
        },
        otherwise="kept",
    )
    return (
        nans_to_null(sales)
        .groupBy(MONTH_COL, outcome.alias("outcome"))
        .agg(count("*").alias("row_count"), total(finite(quantity)).alias("units"))
        .withColumn(
            "row_share",
            col("row_count") / F.sum("row_count").over(Window.partitionBy(MONTH_COL)),
        )
    )
