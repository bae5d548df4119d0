"""Streaming jobs that monitor the quality of incoming data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    when,
)

from demandcast.columns import MONTH_COL, SHOP_ITEM_KEYS
from demandcast.operators.cleaning import is_valid_sale, nans_to_null
from demandcast.operators.restatement import merge_aggregates
from demandcast.settings import DEFAULTS, Settings
from demandcast.sources.keyed_table import KeyedTable
from demandcast.sources.outputs import Outputs
from demandcast.sources.schemas import SALES_COLUMNS
from demandcast.sources.tables import Tables, stream_input
from demandcast.streaming.sinks import upsert_stream, upsert_deduplicated_stream

# Aggregate function used to merge each shop audit metric across batches.
_AUDIT_AGGREGATES = {
    "shop_known": bool_or,
    "row_count": F.sum,
    "null_rows": F.sum,
    "negative_price_rows": F.sum,
    "outlier_rows": F.sum,
    "orphan_item_rows": F.sum,
    "min_price": F.min,
    "max_price": F.max,
}


def stream_sales_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update ``shop_audit`` with each shop's null, outlier and unknown item counts and price range."""
    tables = Tables.from_folder(spark, data_dir)
    schema = (
        "shop_id long, shop_known boolean, row_count long, null_rows long, negative_price_rows long,"
        " outlier_rows long, orphan_item_rows long, min_price double, max_price double"
    )
    table = KeyedTable(
        spark, Outputs(spark, output_dir).path("shop_audit"), schema, ["shop_id"]
    )

    def merge_batch(sales_df: DataFrame) -> DataFrame:
        return merge_aggregates(
            table.read(),
            _audit_pairs(sales_df, tables, settings),
            table.keys,
            _AUDIT_AGGREGATES,
        )

    upsert_stream(
        nans_to_null(stream_input(spark, data_dir, "daily_sales")),
        {table: merge_batch},
        every,
    )
    return table.read()


def _audit_pairs(sales_df: DataFrame, tables: Tables, settings: Settings) -> DataFrame:
    """Compute audit metrics per shop-item pair, aggregating first so the dimension joins see one row per pair."""
    price = col("item_price")
    is_outlier = (price >= settings.max_price) | (
        col("item_cnt_day") >= settings.max_count
    )
    metrics_df = sales_df.groupBy(*SHOP_ITEM_KEYS).agg(
        count("*").alias("row_count"),
        count_if(greatest(*map(isnull, SALES_COLUMNS))).alias("null_rows"),
        count_if(price < 0).alias("negative_price_rows"),
        count_if(is_outlier).alias("outlier_rows"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )
    return (
        metrics_df.join(
            tables.items.selectExpr("item_id", "true AS item_known"), "item_id", "left"
        )
        .join(
            tables.shops.selectExpr("shop_id", "true AS shop_known"), "shop_id", "left"
        )
        .withColumn(
            "orphan_item_rows", when(col("item_known"), 0).otherwise(col("row_count"))
        )
        .fillna({"shop_known": False})
    )


def stream_late_arrivals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update ``late_arrivals`` with late record and unit totals per closed month and day received.

    Redelivered records are deduplicated, no matter how far apart the duplicates arrive.
    """
    keys = ["received_day", MONTH_COL]
    schema = f"received_day date, {MONTH_COL} int, record_count long, kept_records long, kept_units double"
    table = KeyedTable(
        spark, Outputs(spark, output_dir).path("late_arrivals"), schema, keys
    )
    is_valid = is_valid_sale(settings)
    records_df = stream_input(spark, data_dir, "late_sales").select(
        "record_id",
        col("received_at").cast("date").alias("received_day"),
        MONTH_COL,
        lit(1).alias("record_count"),
        when(is_valid, 1).otherwise(0).alias("kept_records"),
        when(is_valid, col("item_cnt_day")).otherwise(0.0).alias("kept_units"),
    )
    aggregates = dict.fromkeys(["record_count", "kept_records", "kept_units"], F.sum)

    def merge_batch(new_df: DataFrame) -> DataFrame:
        return merge_aggregates(table.read(), new_df, keys, aggregates)

    upsert_deduplicated_stream(
        records_df, "record_id", col("received_day"), table, merge_batch, every
    )
    return table.read()
