"""Streaming jobs that incrementally update the forecast inputs and the trend report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, min_by

from demandcast.columns import SHOP_ITEM_MONTH_KEYS, MONTH_COL, SHOP_ITEM_KEYS
from demandcast.operators.cleaning import filter_outliers
from demandcast.operators.dimensions import enrich_dimensions
from demandcast.operators.panel import aggregate_monthly_sales, compute_pair_lags
from demandcast.operators.restatement import merge_aggregates, filter_affected_rows
from demandcast.operators.skew import join_summary
from demandcast.settings import DEFAULTS, Settings
from demandcast.sources.keyed_table import KeyedTable
from demandcast.sources.outputs import Outputs
from demandcast.sources.tables import Tables, stream_input
from demandcast.streaming.sinks import upsert_stream, upsert_stream_aggregates


def _stream_valid_sales(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return filter_outliers(
        stream_input(spark, data_dir, "daily_sales"), settings
    ).select(*SHOP_ITEM_MONTH_KEYS, "item_cnt_day")


def stream_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> DataFrame:
    """Aggregate streaming daily sales by shop, item and month, and upsert the targets into ``monthly_sales``."""
    totals = aggregate_monthly_sales(_stream_valid_sales(spark, data_dir, settings))
    table = KeyedTable(
        spark,
        Outputs(spark, output_dir).path("monthly_sales"),
        totals.schema,
        SHOP_ITEM_MONTH_KEYS,
    )
    upsert_stream_aggregates(totals, table, every=every)
    return table.read()


def stream_scoring_lags(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> DataFrame:
    """Upsert each forecast request's lag features into ``scoring_lags`` from the daily sales stream.

    All lags are initialized to zero. State is kept only for shop-item pairs with sales in the lag months.
    """
    requests = Tables.from_folder(spark, data_dir).requests
    initial_lags = requests.withColumns(dict.fromkeys(settings.lag_columns, lit(0.0)))
    table = KeyedTable(
        spark,
        Outputs(spark, output_dir).path("scoring_lags"),
        initial_lags.schema,
        ["id"],
    )
    if not table.exists():
        table.insert(initial_lags)
    lags = compute_pair_lags(
        _stream_valid_sales(spark, data_dir, settings),
        settings.forecast_month,
        settings.lags,
    )
    upsert_stream_aggregates(
        lags,
        table,
        lambda updated_lags: join_summary(
            requests, updated_lags, SHOP_ITEM_KEYS
        ).select(*initial_lags.columns),
        every,
    )
    return table.read()


def stream_sales_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> DataFrame:
    """Upsert monthly units by city and main category into ``sales_trends`` from the daily sales stream.

    Each micro-batch is aggregated before the dimension lookup, so best-selling items do not skew the catalogue join.
    """
    tables = Tables.from_folder(spark, data_dir)
    keys = [MONTH_COL, "city", "main_category"]
    schema = f"{MONTH_COL} int, city string, main_category string, sale_rows long, units double"
    table = KeyedTable(
        spark, Outputs(spark, output_dir).path("sales_trends"), schema, keys
    )

    def compute_trend_updates(batch_df: DataFrame) -> DataFrame:
        enriched_sales = enrich_dimensions(
            aggregate_monthly_sales(batch_df), tables
        ).withColumnRenamed("target", "units")
        return merge_aggregates(
            table.read(), enriched_sales, keys, {"sale_rows": F.sum, "units": F.sum}
        )

    upsert_stream(
        _stream_valid_sales(spark, data_dir, settings),
        {table: compute_trend_updates},
        every,
    )
    return table.read()


def stream_item_release_months(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> DataFrame:
    """Update ``item_releases`` from the sales stream, backdating a release when an earlier sale arrives late.

    Also maintains ``first_sales``: each shop-item pair's earliest month and the units sold in it. An item's release
    month, units and shop count are derived from that table, which avoids storing a list of shops per item.
    """
    outputs = Outputs(spark, output_dir)
    first_sales = KeyedTable(
        spark,
        outputs.path("first_sales"),
        f"shop_id long, item_id long, {MONTH_COL} int, target double",
        SHOP_ITEM_KEYS,
    )
    releases = KeyedTable(
        spark,
        outputs.path("item_releases"),
        "item_id long, release_month int, release_units double, release_shops long",
        ["item_id"],
    )

    def compute_first_sale_updates(batch_df: DataFrame) -> DataFrame:
        existing_sales = filter_affected_rows(
            first_sales.read(), batch_df, SHOP_ITEM_KEYS
        ).withColumnRenamed("target", "item_cnt_day")
        return _aggregate_earliest_month(
            aggregate_monthly_sales(batch_df.unionByName(existing_sales)),
            SHOP_ITEM_KEYS,
            ["target"],
        )

    def compute_release_updates(batch_df: DataFrame) -> DataFrame:
        affected_pairs = filter_affected_rows(first_sales.read(), batch_df, ["item_id"])
        first_sale_totals = affected_pairs.groupBy("item_id", MONTH_COL).agg(
            F.sum("target").alias("units"), count("*").alias("shops")
        )
        return _aggregate_earliest_month(
            first_sale_totals, ["item_id"], ["units", "shops"]
        ).toDF(*releases.schema.names)

    upsert_stream(
        _stream_valid_sales(spark, data_dir, settings),
        {first_sales: compute_first_sale_updates, releases: compute_release_updates},
        every,
    )
    return releases.read()


def _aggregate_earliest_month(
    monthly_df: DataFrame, keys: list[str], measures: list[str]
) -> DataFrame:
    agg_exprs = (min_by(name, MONTH_COL).alias(name) for name in [MONTH_COL, *measures])
    return monthly_df.groupBy(*keys).agg(*agg_exprs)
