"""Infer shop opening and item release months from their first sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from demandcast.columns import MONTH_COL
from demandcast.operators.panel import first_month_sold
from demandcast.operators.skew import join_summary
from demandcast.sources.scratch import materialize


def compute_sales_span(
    sales: DataFrame, dimension: DataFrame, key: str, never: int
) -> DataFrame:
    """Return ``first_month``, ``last_month`` and the ``months_sold`` count for every ``id`` in a dimension.

    For IDs with no sales, ``first_month`` defaults to ``never`` and ``last_month`` is null.
    """
    spans = (
        sales.select(key, MONTH_COL)
        .distinct()
        .groupBy(key)
        .agg(
            F.min(MONTH_COL).alias("first_month"),
            F.max(MONTH_COL).alias("last_month"),
            count("*").cast("int").alias("months_sold"),
        )
    )
    dimension_spans = dimension.select(key).join(spans, key, "left")
    return dimension_spans.withColumnRenamed(key, "id").fillna(
        {"first_month": never, "months_sold": 0}
    )


def shop_open_month(histories: DataFrame) -> DataFrame:
    """Return ``open_month`` per shop in the pair histories, null if it has no sales. Materialized, as it is small."""
    return materialize(
        histories.groupBy("shop_id").agg(F.min(first_month_sold()).alias("open_month"))
    )


def item_release_month(histories: DataFrame) -> DataFrame:
    """Return ``release_month`` per item in the pair histories, null if it has no sales."""
    return histories.groupBy("item_id").agg(
        F.min(first_month_sold()).alias("release_month")
    )


def with_first_sale_months(histories: DataFrame) -> DataFrame:
    """Add ``open_month`` and ``release_month`` to pair histories. ``histories`` is read three times."""
    with_release_month = join_summary(
        histories, item_release_month(histories), ["item_id"], "left"
    )
    return join_summary(
        with_release_month, shop_open_month(histories), ["shop_id"], "left"
    )
