"""Transform daily sales into a dense monthly panel with lag features.

The panel has a row for every shop-item pair and month, and most of those rows are zeros. Each pair is therefore
shuffled and joined as one row with a sparse ``history``, a map from month to units, and is exploded into
months only in the last step. Lags are lookups in that map, and the dense panel is never shuffled or sorted.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    expr,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    sort_array,
    struct,
    transform_values,
    when,
)

from demandcast.columns import (
    SHOP_ITEM_MONTH_KEYS,
    MONTH_COL,
    SHOP_ITEM_KEYS,
    lag_columns,
)
from demandcast.functions.numbers import clip, total
from demandcast.operators.skew import join_summary
from demandcast.session import repartition_by_keys
from demandcast.settings import DEFAULTS, Settings
from demandcast.sources.scratch import materialize


def aggregate_monthly_sales(
    sales: DataFrame, keys: Sequence[str] = SHOP_ITEM_KEYS
) -> DataFrame:
    """Aggregate sales by key and month into a row count (``sale_rows``) and total units (``target``)."""
    return sales.groupBy(*keys, MONTH_COL).agg(
        count("*").alias("sale_rows"), F.sum("item_cnt_day").alias("target")
    )


def aggregate_monthly_gross_and_net(sales: DataFrame) -> DataFrame:
    """Compute the sale count and gross, returned and net units per pair and month from sales that include returns."""
    units = col("item_cnt_day")
    monthly_totals = sales.groupBy(*SHOP_ITEM_MONTH_KEYS).agg(
        count_if(units >= 0).alias("sale_rows"),
        total(when(units >= 0, units)).alias("target"),
        total(when(units < 0, -units)).alias("returned_units"),
    )
    return monthly_totals.withColumn("net_units", col("target") - col("returned_units"))


def get_modelled_pairs(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the distinct pairs that were ``sold`` or are ``requested``. Shops and items are never cross joined."""
    pairs = sales.select(*SHOP_ITEM_KEYS, lit(True).alias("is_sale")).union(
        requests.select(*SHOP_ITEM_KEYS, lit(False))
    )
    return pairs.groupBy(*SHOP_ITEM_KEYS).agg(
        bool_or("is_sale").alias("sold"), bool_or(~col("is_sale")).alias("requested")
    )


def collect_history() -> Column:
    """Aggregate monthly totals into a ``history`` map. It has one entry per month with sales, so it stays small."""
    entry = when(col(MONTH_COL).isNotNull(), struct(MONTH_COL, "target"))
    return map_from_entries(sort_array(collect_list(entry))).alias("history")


def _build_history_from_cells(
    cells: DataFrame, requests: DataFrame | None
) -> DataFrame:
    def build_partition_histories(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (non_empty_batches := list(filter(len, batches))):
            return
        table = pa.Table.from_batches(non_empty_batches)
        shop, item, month = (
            table[key].combine_chunks().dictionary_encode(null_encoding="encode")
            for key in SHOP_ITEM_MONTH_KEYS
        )
        pair_ids = (
            shop.indices.to_numpy().astype(np.int64) * len(item.dictionary)
            + item.indices.to_numpy()
        )
        pair_ids = (
            pa.array(pair_ids).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        # Request rows have a null month, so they sort last within their pair.
        month_ranks = (
            month.dictionary.to_numpy(zero_copy_only=False).argsort().argsort()
        )
        cell_ids = pair_ids * len(month_ranks) + month_ranks[month.indices.to_numpy()]
        order = cell_ids.argsort()
        cell_starts = np.flatnonzero(np.diff(cell_ids[order], prepend=-1))
        units = np.add.reduceat(table["item_cnt_day"].to_numpy()[order], cell_starts)
        first_row_idx = order[cell_starts]
        months = table[MONTH_COL].take(first_row_idx).combine_chunks()
        is_sold = months.is_valid().to_numpy(zero_copy_only=False)
        last_cell_idx = np.bincount(pair_ids[first_row_idx]).cumsum() - 1
        offsets = np.append(0, is_sold.cumsum()[last_cell_idx]).astype(np.int32)
        history = pa.MapArray.from_arrays(offsets, months.drop_null(), units[is_sold])
        pairs = (
            table.select(SHOP_ITEM_KEYS)
            .take(first_row_idx[last_cell_idx])
            .append_column("history", history)
        )
        yield from pairs.append_column(
            "requested", pa.array(~is_sold[last_cell_idx])
        ).to_batches()

    df = cells.select(*SHOP_ITEM_MONTH_KEYS, col("item_cnt_day").cast("double"))
    if requests is not None:
        df = df.unionByName(
            materialize(requests.select(*SHOP_ITEM_KEYS).distinct()),
            allowMissingColumns=True,
        )
    schema = df.select(
        *SHOP_ITEM_KEYS, create_map(MONTH_COL, "item_cnt_day").alias("history")
    ).schema.add("requested", "boolean")
    # Each task holds about ten numbers per row in memory while sorting.
    return repartition_by_keys(df, SHOP_ITEM_KEYS, 10 * df.count()).mapInArrow(
        build_partition_histories, schema
    )


def build_pair_history(
    sales: DataFrame, requests: DataFrame | None = None, stored_cells: bool = False
) -> DataFrame:
    """Return one row per sold or requested pair, with its ``history`` and a ``requested`` flag.

    Daily sales are pre-aggregated by month before grouping by pair, as they may be heavily skewed towards one pair.
    With ``stored_cells``, the input is cleaned sales aggregated by price and has few rows per pair: it is shuffled
    once, and each task computes the monthly totals of its pairs with array operations.
    """
    if stored_cells:
        return _build_history_from_cells(sales, requests)
    cells = aggregate_monthly_sales(sales).select(*SHOP_ITEM_MONTH_KEYS, "target")
    if requests is not None:
        cells = cells.unionByName(
            requests.select(*SHOP_ITEM_KEYS).distinct(), allowMissingColumns=True
        )
    return (
        repartition_by_keys(cells, SHOP_ITEM_KEYS)
        .groupBy(*SHOP_ITEM_KEYS)
        .agg(collect_history(), bool_or(isnull(MONTH_COL)).alias("requested"))
    )


def units_in(month: int | str) -> Column:
    """Look up the units in ``history`` for a month, given as a number or SQL expression. Defaults to 0."""
    return expr(f"coalesce(try_element_at(history, {month}), 0D)")


def total_units() -> Column:
    """Sum the units in ``history`` over all months."""
    return expr("aggregate(map_values(history), 0D, (so_far, units) -> so_far + units)")


def first_month_sold() -> Column:
    """Return the earliest month in ``history``, or null if it is empty. Zero-unit sales are included."""
    return array_min(map_keys("history"))


def last_month_sold(before: int) -> Column:
    """Return the latest month in ``history`` earlier than ``before``, or null if there is none."""
    return array_max(F.filter(map_keys("history"), lambda month: month < before))


def clip_histories(histories: DataFrame, max_units: float) -> DataFrame:
    """Clip the units of every month to the range that forecasts are scored in."""
    return histories.withColumn(
        "history", transform_values("history", lambda _, units: clip(units, max_units))
    )


def build_dense_panel(histories: DataFrame, months: int) -> DataFrame:
    """Explode each history into one row per month, starting at 0, with that month's units as ``target``."""
    all_months = explode(sequence(lit(0), lit(months - 1)))
    return histories.withColumn(MONTH_COL, all_months).withColumn(
        "target", units_in(MONTH_COL)
    )


def with_lag_features(df: DataFrame, lags: int) -> DataFrame:
    """Add ``target_k``, the unclipped units ``k`` months earlier, to rows with a history and a month."""
    return df.withColumns(
        {
            name: units_in(f"{MONTH_COL} - {lag}")
            for lag, name in enumerate(lag_columns(lags), 1)
        }
    )


def lag_panel(histories: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build a panel with one row per pair and month, containing its ``target`` and lag features."""
    panel = with_lag_features(
        build_dense_panel(histories, settings.months), settings.lags
    )
    return panel.select(*SHOP_ITEM_MONTH_KEYS, "target", *settings.lag_columns)


def compute_pair_lags(sales: DataFrame, month: int, lags: int) -> DataFrame:
    """Compute the lag features of ``month`` for each pair with sales in the lag window. Only those months are read."""
    lag_exprs = [
        expr(f"sum(if({MONTH_COL} = {month - lag}, item_cnt_day, 0D)) AS {name}")
        for lag, name in enumerate(lag_columns(lags), 1)
    ]
    return (
        sales.filter(col(MONTH_COL).between(month - lags, month - 1))
        .groupBy(*SHOP_ITEM_KEYS)
        .agg(*lag_exprs)
    )


def build_scoring_lags(
    requests: DataFrame, sales: DataFrame, month: int, lags: int
) -> DataFrame:
    """Add the lag features of ``month`` to every request, directly from sales and without building a panel."""
    return join_summary(
        requests, compute_pair_lags(sales, month, lags), SHOP_ITEM_KEYS, "left"
    ).fillna(0.0, lag_columns(lags))


def restrict_to_scoring_keys(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Keep rows whose shop and item both appear in the requests, though not necessarily as a pair."""
    filtered_by_shop = join_summary(
        df, materialize(requests.select("shop_id").distinct()), ["shop_id"], "left_semi"
    )
    return join_summary(
        filtered_by_shop,
        requests.select("item_id").distinct(),
        ["item_id"],
        "left_semi",
    )
