"""Item and category price statistics. Each sales row is one price observation, regardless of units sold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    struct,
)

from demandcast.columns import SHOP_ITEM_MONTH_KEYS, MONTH_COL
from demandcast.operators.dimensions import with_category_id
from demandcast.operators.quantiles import (
    count_values,
    grouped_box_stats,
    get_median_candidates,
    quantile,
)
from demandcast.operators.skew import join_summary, with_running_totals
from demandcast.session import repartition_by_keys
from demandcast.sources.scratch import materialize

# Prices within this tolerance of an IQR fence are not outliers.
PRICE_TOLERANCE = 0.000001


def aggregate_price_cells(sales: DataFrame) -> DataFrame:
    """Aggregate ``sale_rows`` and ``item_cnt_day`` by shop, item, month and price. Features need no finer grain."""
    units = F.sum("item_cnt_day").alias("item_cnt_day")
    return sales.groupBy(*SHOP_ITEM_MONTH_KEYS, "item_price").agg(
        count("*").alias("sale_rows"), units
    )


def item_price_median(ranked_prices: DataFrame) -> DataFrame:
    """Compute ``item_median``, the exact median price of each item."""
    return ranked_prices.groupBy("item_id").agg(quantile(0.5).alias("item_median"))


def _sum_prices_by_item(price_counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the price sum (``paid``), sales row count (``sold``) and input ``row_count`` per item."""
    return price_counts.groupBy("item_id", *keys).agg(
        expr("sum(value * copies) AS paid"),
        F.sum("copies").alias("sold"),
        count("*").alias("row_count"),
    )


def _sum_prices_by_category(
    item_totals: DataFrame, items: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Roll up price totals to non-null categories. They are pre-aggregated by item before the catalogue join."""
    return (
        with_category_id(item_totals, items)
        .filter("item_category_id IS NOT NULL")
        .groupBy("item_category_id", *keys)
        .agg(F.sum("paid").alias("paid"), F.sum("sold").alias("sold"))
    )


def category_price_mean(
    price_counts: DataFrame, items: DataFrame, item_totals: DataFrame | None = None
) -> DataFrame:
    """Compute ``category_mean``, the mean price over the sales rows of each non-null category.

    Pass precomputed ``item_totals`` to avoid rescanning ``price_counts``.
    """
    item_totals = (
        _sum_prices_by_item(price_counts) if item_totals is None else item_totals
    )
    return _sum_prices_by_category(item_totals, items).selectExpr(
        "item_category_id", "paid / sold AS category_mean"
    )


def compute_typical_prices(
    sales: DataFrame, items: DataFrame, weight: str | None = None
) -> DataFrame:
    """Compute ``item_median`` and ``category_mean`` for every item that is ``catalogued`` or has a price."""
    # Adding 0 normalizes negative zero, as grouping by the price would.
    counts = sales.selectExpr(
        "item_id", "item_price + 0 AS value", f"bigint({weight or 1}) AS copies"
    )
    counts = counts.filter("value IS NOT NULL AND copies > 0")
    item_totals = materialize(_sum_prices_by_item(counts))
    medians = materialize(
        item_price_median(get_median_candidates(counts, "item_id", item_totals))
    )
    catalog = items.select("item_id", "item_category_id", lit(True).alias("catalogued"))
    item_prices = catalog.join(medians, "item_id", "full").fillna({"catalogued": False})
    return join_summary(
        item_prices,
        materialize(category_price_mean(counts, items, item_totals)),
        ["item_category_id"],
        "left",
    )


def price_feature(item_median: Column, category_mean: Column, mode: str) -> Column:
    """Return the model's price feature for the given ``Settings`` price mode."""
    return (
        coalesce(item_median, category_mean) if mode == "item_median" else category_mean
    )


def compute_category_price_box_stats(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Compute price box-plot statistics per category. Prices are counted per item before the catalogue join."""
    item_counts = with_category_id(
        count_values(sales, ["item_id"], "item_price"), items
    )
    counts = item_counts.groupBy("item_category_id", "value").agg(
        F.sum("copies").alias("copies")
    )
    return grouped_box_stats(counts, ["item_category_id"], tolerance=PRICE_TOLERANCE)


def compute_point_in_time_prices(
    cells: DataFrame, items: DataFrame, months: int
) -> tuple[DataFrame, DataFrame]:
    """Return item ``medians`` and category ``means`` as maps from month to the statistic over all earlier sales."""
    prior_cells = cells.filter(col(MONTH_COL) < months - 1)
    counts = materialize(
        count_values(
            prior_cells, ["item_id", MONTH_COL], "item_price", weight="sale_rows"
        )
    )
    price_by_month = map_from_entries(collect_list(struct("month", "price")))
    return (
        _compute_expanding_medians(counts, months)
        .groupBy("item_id")
        .agg(price_by_month.alias("medians")),
        _compute_expanding_means(counts, items, months)
        .groupBy("item_category_id")
        .agg(price_by_month.alias("means")),
    )


def _compute_expanding_medians(counts: DataFrame, months: int) -> DataFrame:
    """Compute expanding item medians with a single sort, using each price's cumulative count before each month."""
    cutoff_cols = {month: f"before_{month}" for month in range(1, months)}
    # Repartition before pivoting to one column per month, so the shuffled rows stay narrow.
    wide = repartition_by_keys(
        counts, ["item_id", "value"], counts.count() * months
    ).groupBy("item_id", "value")
    wide = wide.agg(
        *(
            expr(f"sum(if({MONTH_COL} < {month}, copies, 0)) AS {name}")
            for month, name in cutoff_cols.items()
        )
    )

    def build_candidate_expr(month: int, count_col: str) -> str:
        cumulative_col = f"{count_col}_upto"
        total_col = f"{count_col}_total"
        rank_struct = f"struct({month} AS month, {cumulative_col} AS copies_upto, {total_col} AS copies_total)"
        is_candidate = f"{count_col} > 0 AND 2 * {cumulative_col} >= {total_col} AND 2 * ({cumulative_col} - {count_col}) <= {total_col}"
        return f"if({is_candidate}, array({rank_struct}), array())"

    # Emit a price only for the months in which it is a median candidate. The check is inside the generator because
    # the optimizer would infer exponentially many constraints from a filter over this many derived columns.
    candidates_expr = f"inline(concat({', '.join(build_candidate_expr(month, name) for month, name in cutoff_cols.items())}))"
    return (
        with_running_totals(wide, ["item_id"], ["value"], list(cutoff_cols.values()))
        .selectExpr("item_id", "value", candidates_expr)
        .groupBy("item_id", "month")
        .agg(quantile(0.5).alias("price"))
    )


def _compute_expanding_means(
    counts: DataFrame, items: DataFrame, months: int
) -> DataFrame:
    return (
        _sum_prices_by_category(
            _sum_prices_by_item(counts, [MONTH_COL]), items, [MONTH_COL]
        )
        .withColumn("month", expr(f"explode(sequence({MONTH_COL} + 1, {months - 1}))"))
        .groupBy("item_category_id", "month")
        .agg(expr("sum(paid) / sum(sold) AS price"))
    )
