"""Jobs that clean, enrich and aggregate daily sales."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull

from demandcast.functions.labels import first_match
from demandcast.operators.cleaning import (
    filter_outliers,
    impute_price,
    nans_to_null,
    reconcile_cleaning,
)
from demandcast.operators.dimensions import enrich_dimensions
from demandcast.operators.first_sales import compute_sales_span
from demandcast.operators.panel import aggregate_monthly_gross_and_net
from demandcast.operators.prices import (
    compute_category_price_box_stats,
    compute_typical_prices,
)
from demandcast.operators.sketches import estimate_item_medians
from demandcast.settings import DEFAULTS, Settings
from demandcast.sources.tables import Tables


def clean_sales(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Drop outliers, returns and unusable rows, and repair negative prices. ``raw_price`` keeps the original."""
    valid_sales = filter_outliers(Tables.from_folder(spark, data_dir).sales, settings)
    return impute_price(valid_sales.withColumn("raw_price", col("item_price")))


def cleaning_reconciliation(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each month's raw row and unit counts by cleaning outcome (kept, or the drop reason)."""
    return reconcile_cleaning(Tables.from_folder(spark, data_dir).sales, settings)


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every raw sale with its category ID, main category, subcategory and city."""
    tables = Tables.from_folder(spark, data_dir)
    return enrich_dimensions(nans_to_null(tables.sales), tables)


def monthly_pair_sales(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate gross, returned and net units by shop, item and month."""
    sales_with_returns = filter_outliers(
        Tables.from_folder(spark, data_dir).sales, replace(settings, returns="net")
    )
    return aggregate_monthly_gross_and_net(sales_with_returns)


def first_sale_months(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first and last sale month and the number of months with sales for each shop and item."""
    tables = Tables.from_folder(spark, data_dir)
    valid_sales = filter_outliers(tables.sales, settings)
    shop_spans = compute_sales_span(
        valid_sales, tables.shops, "shop_id", never=settings.forecast_month
    )
    item_spans = compute_sales_span(
        valid_sales, tables.items, "item_id", never=settings.forecast_month
    )
    return shop_spans.selectExpr("'shop' AS kind", "*").union(
        item_spans.selectExpr("'item' AS kind", "*")
    )


def item_typical_price(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the exact median price of each catalogued item, falling back to its category's mean price."""
    tables = Tables.from_folder(spark, data_dir)
    prices = compute_typical_prices(
        impute_price(filter_outliers(tables.sales, settings)), tables.items
    )
    price_source = first_match(
        {"item": isnotnull("item_median"), "category": isnotnull("category_mean")},
        "none",
    )
    return prices.filter("catalogued").select(
        "item_id",
        "item_category_id",
        "item_median",
        "category_mean",
        coalesce("item_median", "category_mean").alias("typical_price"),
        price_source.alias("price_source"),
    )


def approx_item_price_median(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each item's median price in a single pass using sketches. Negative prices are excluded, not imputed."""
    valid_sales = filter_outliers(Tables.from_folder(spark, data_dir).sales, settings)
    return estimate_item_medians(valid_sales.filter("item_price >= 0"))


def category_price_box_stats(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute price quartiles and outlier counts per category, to detect outliers the global threshold misses."""
    tables = Tables.from_folder(spark, data_dir)
    positive_price_sales = filter_outliers(tables.sales, settings).filter(
        "item_price > 0"
    )
    return compute_category_price_box_stats(positive_price_sales, tables.items).drop(
        "whisker_low", "whisker_high"
    )
