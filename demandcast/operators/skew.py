"""Skew-resistant joins and window operations that stay parallel when one group holds a large share of all rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from demandcast.session import repartition_if_large, task_count
from demandcast.sources.scratch import materialize

# Maximum number of rows from one group to sort in a single task.
SLICE_ROWS = 250_000


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a summary that has one row per key, using null-safe equality.

    A plain equi-join would reuse the shuffle that built the summary, and adaptive execution cannot split a
    hot key of such a join. The null-safe condition gives each side its own shuffle, so the summary is
    broadcast if its runtime size allows, and otherwise a hot key is split over many tasks.

    For low-cardinality keys, such as shops and categories, ``materialize`` the summary first. Its size is then
    known before the rows are shuffled, which avoids limiting parallelism to the number of keys.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(summary.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weights: Sequence[str],
    slice_rows: int | None = None,
) -> DataFrame:
    """Add ``<weight>_upto`` (the sum up to and including the row) and ``<weight>_total`` within each group.

    ``order_by`` must be unique within a group and weights must not be null. A group of more than ``slice_rows``
    rows is range-partitioned into slices that are summed independently and then offset by the subtotals of the
    preceding slices, so no task ever holds an entire large group.
    """
    materialized_df = materialize(rows if keys else rows.withColumn("_whole", lit(0)))
    return with_running_totals_from_materialized(
        materialized_df, list(keys) or ["_whole"], order_by, weights, slice_rows
    ).drop("_whole")


def with_running_totals_from_materialized(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weights: Sequence[str],
    slice_rows: int | None = None,
) -> DataFrame:
    """Add the ``with_running_totals`` columns to already materialized rows. Requires at least one grouping key."""
    slice_rows = slice_rows or SLICE_ROWS
    large_keys = (
        rows.groupBy(*keys)
        .agg(count("*").alias("_size"))
        .filter(col("_size") > slice_rows)
    )
    row_count = rows.count()
    column_count = len(rows.columns)
    large_row_count = (
        large_keys.agg(F.sum("_size")).first()[0] if row_count > slice_rows else 0
    )
    if not large_row_count:
        return _with_window_totals(
            repartition_if_large(rows, keys, row_count * column_count),
            keys,
            order_by,
            weights,
        )

    large_keys = materialize(large_keys)
    slices = max(
        math.ceil(large_row_count / slice_rows),
        task_count(rows.sparkSession, large_row_count * column_count),
    )
    small_groups = repartition_if_large(
        join_summary(rows, large_keys, keys, "left_anti"),
        keys,
        (row_count - large_row_count) * column_count,
    )
    small_totals = _with_window_totals(small_groups, keys, order_by, weights)
    large_totals = _with_sliced_totals(
        join_summary(rows, large_keys, keys, "left_semi"),
        keys,
        order_by,
        weights,
        slices,
    )
    return small_totals.unionByName(large_totals)


def _with_window_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weights: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    frames = {
        "upto": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    sums = {weight: F.sum(weight) for weight in weights}
    return rows.withColumns(
        {
            f"{w}_{name}": sums[w].over(frame)
            for w in weights
            for name, frame in frames.items()
        }
    )


def _with_sliced_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weights: Sequence[str],
    slices: int,
) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to give both consumers the same partitions.
    sliced = materialize(
        rows.repartitionByRange(slices, *keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    slice_keys = [*keys, "_slice"]
    subtotals = sliced.groupBy(*slice_keys).agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )
    offsets = _with_window_totals(subtotals, keys, ["_slice"], weights).selectExpr(
        *slice_keys,
        *(f"{w}_upto - {w} AS {w}_before" for w in weights),
        *(f"{w}_total" for w in weights),
    )
    within_slice = _with_window_totals(sliced, slice_keys, order_by, weights).drop(
        *(f"{w}_total" for w in weights)
    )
    return join_summary(within_slice, materialize(offsets), slice_keys).selectExpr(
        *rows.columns,
        *(f"{w}_before + {w}_upto AS {w}_upto" for w in weights),
        *(f"{w}_total" for w in weights),
    )


def number_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row number within groups of any size. ``order_by`` must be unique within a group."""
    numbered = with_running_totals(
        rows.withColumn("_one", lit(1)), keys, order_by, ["_one"]
    )
    return numbered.select(*rows.columns, (col("_one_upto") - 1).alias(name))
