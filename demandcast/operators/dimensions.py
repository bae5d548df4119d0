"""Item and shop dimension lookups and label encoding.

The joins use no broadcast hints. Spark broadcasts dimensions below the session's size threshold and shuffles
larger ones, with adaptive query execution handling skewed keys.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from demandcast.functions.labels import city, main_category, sub_category
from demandcast.operators.skew import join_summary, number_rows
from demandcast.sources.tables import Tables

# Maps each label column to its encoded output column.
LABEL_CODES = {
    "main_category": "main_code",
    "sub_category": "sub_code",
    "city": "city_code",
}


def with_category_id(df: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``item_category_id``, null for an unknown item."""
    return df.join(items.select("item_id", "item_category_id"), "item_id", "left")


def with_categories(
    df: DataFrame, items: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add ``item_category_id``, ``main_category`` and ``sub_category``, null where a lookup has no match."""
    labels = categories.select(
        "item_category_id",
        main_category("item_category_name").alias("main_category"),
        sub_category("item_category_name").alias("sub_category"),
    )
    return with_category_id(df, items).join(labels, "item_category_id", "left")


def with_city(df: DataFrame, shops: DataFrame) -> DataFrame:
    """Add ``city``, null for an unknown or unnamed shop."""
    return df.join(
        shops.select("shop_id", city("shop_name").alias("city")), "shop_id", "left"
    )


def enrich_dimensions(df: DataFrame, tables: Tables) -> DataFrame:
    """Add the category ID, both category labels and the city by ``item_id`` and ``shop_id``, preserving all rows."""
    enriched = with_city(
        with_categories(df, tables.items, tables.categories), tables.shops
    )
    return enriched.select(*df.columns, "item_category_id", *LABEL_CODES)


def label_encode(
    df: DataFrame, code_cols: Mapping[str, str], fit_on: DataFrame | None = None
) -> DataFrame:
    """For each label column in ``code_cols``, add a column with the label's zero-based index in code-point order.

    Codes are fitted on the labels present in ``fit_on`` (``df`` by default), so they are contiguous.
    Null labels get null codes, and unseen labels fail the job.
    """
    labels = (df if fit_on is None else fit_on).unpivot(
        [], list(code_cols), "column_name", "label"
    )
    vocabulary = number_rows(
        labels.filter("label IS NOT NULL").distinct(),
        ["column_name"],
        ["label"],
        "code",
    )
    for label, code in code_cols.items():
        lookup = vocabulary.filter(col("column_name") == label).selectExpr(
            f"label AS {label}", f"code AS {code}"
        )
        unseen_error = raise_error(concat(lit(f"{label} has no code for "), col(label)))
        validated_code = when(
            col(label).isNotNull(), coalesce(code, unseen_error)
        ).cast("int")
        df = join_summary(df, lookup, [label], "left").withColumn(code, validated_code)
    return df
