"""Single-pass approximations using fixed-size sketches, for sales data too large to count or rank exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from demandcast.columns import MONTH_COL, SHOP_ITEM_KEYS
from demandcast.operators.quantiles import QUARTILES, unpivot_finite_values

# A KLL sketch of this size has a normalized rank error of about 0.0004 at 99% confidence.
QUARTILE_SKETCH_SIZE = 8000

# The relative rank error of an approximate median is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 400

# Distinct counts use 2 ** 14 registers, for a standard error of about 0.8%.
SKETCH_BITS = 14

# Per-partition sketches are first merged into this many buckets, so no single task receives them all.
MERGE_BUCKETS = 256


def estimate_monthly_quartiles(
    sales: DataFrame, columns: Sequence[str], months: int
) -> DataFrame:
    """Estimate the quartiles of each column's finite values, with their exact count, minimum and maximum.

    Each column gets a row per month of the history, plus an overall row with a null month. The overall row is
    computed by merging the monthly sketches, so each value is sketched once.
    """
    month = when(col(MONTH_COL).between(0, months - 1), col(MONTH_COL))
    sketches = (
        unpivot_finite_values(sales, columns, keep=[MONTH_COL])
        .withColumns({MONTH_COL: month, "lane": spark_partition_id() % MERGE_BUCKETS})
        .groupBy("column_name", MONTH_COL, "lane")
        .agg(
            count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            kll_sketch_agg_double("value", QUARTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    merged_sketch = kll_merge_agg_double("sketch", QUARTILE_SKETCH_SIZE)
    return (
        sketches.withColumn(
            MONTH_COL, explode(array_distinct(array(MONTH_COL, lit(None))))
        )
        .groupBy("column_name", MONTH_COL)
        .agg(
            F.sum("value_count").alias("value_count"),
            F.min("min_value").alias("min_value"),
            *(
                kll_sketch_get_quantile_double(merged_sketch, lit(p)).alias(name)
                for name, p in QUARTILES.items()
            ),
            F.max("max_value").alias("max_value"),
        )
    )


def estimate_item_medians(sales: DataFrame) -> DataFrame:
    """Estimate the median price of each item, with the exact count, minimum and maximum of its prices."""
    return sales.groupBy("item_id").agg(
        count("item_price").alias("price_count"),
        F.min("item_price").alias("min_price"),
        percentile_approx("item_price", 0.5, MEDIAN_ACCURACY).alias("median_estimate"),
        F.max("item_price").alias("max_price"),
    )


def estimate_panel_growth(sales: DataFrame, months: int) -> DataFrame:
    """Estimate the monthly and cumulative distinct pairs sold, and the panel row count as of each month.

    Only one HyperLogLog sketch per month is shuffled; cumulative counts merge the sketches of earlier months.
    """
    sketches = sales.groupBy(col(MONTH_COL).alias("sold_in")).agg(
        count("*").alias("sale_rows"),
        hll_sketch_agg(xxhash64(*SHOP_ITEM_KEYS), SKETCH_BITS).alias("pairs"),
    )
    is_sale_month = col("sold_in") == col(MONTH_COL)
    return (
        sketches.withColumn(MONTH_COL, explode(sequence("sold_in", lit(months - 1))))
        .groupBy(MONTH_COL)
        .agg(
            F.max(when(is_sale_month, col("sale_rows"))).alias("sale_rows"),
            F.max(when(is_sale_month, hll_sketch_estimate("pairs"))).alias(
                "month_pairs"
            ),
            hll_sketch_estimate(hll_union_agg("pairs")).alias("pairs_so_far"),
        )
        .filter("sale_rows IS NOT NULL")
        .withColumn("panel_rows", col("pairs_so_far") * (col(MONTH_COL) + 1))
    )
