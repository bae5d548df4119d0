"""Exact quantiles and box-plot statistics for groups of any size.

Spark's built-in ``percentile`` buffers all values of a group in the memory of one task. Here values are first
counted, then ranked by running totals, and a quantile is computed from the ranks with a regular aggregation.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from demandcast.functions.numbers import finite, total
from demandcast.operators import skew
from demandcast.operators.skew import join_summary, with_running_totals
from demandcast.session import repartition_by_keys, create_summary_df
from demandcast.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# A box plot's whiskers extend at most this many interquartile ranges beyond the box.
IQR_MULTIPLIER = 1.5


def count_values(
    df: DataFrame, keys: Sequence[str], column: str, weight: str | None = None
) -> DataFrame:
    """Return one row per group and distinct non-null ``value`` of a column, with its frequency as ``copies``.

    ``weight`` names an optional column of frequency weights.
    """
    non_null_df = df.filter(col(column).isNotNull())
    frequency = F.sum(weight) if weight else count("*")
    return non_null_df.groupBy(*keys, col(column).alias("value")).agg(
        frequency.alias("copies")
    )


def rank_values(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    slice_rows: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return ``count_values`` with the cumulative count (``copies_upto``) and group total (``copies_total``)."""
    return with_running_totals(
        count_values(df, keys, column, weight), keys, ["value"], ["copies"], slice_rows
    )


def get_median_candidates(
    counts: DataFrame, key: str, group_sizes: DataFrame
) -> DataFrame:
    """Return the ranked values needed for the median of each ``key``, given a non-null ``value`` and its ``copies``.

    A value may have several rows. ``group_sizes`` is a materialized table of the ``row_count`` per key. Small groups
    are shuffled once and reduced to one or two rows each; large groups are counted and ranked in range partitions.
    """

    def select_median_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (non_empty_batches := list(filter(len, batches))):
            return
        table = pa.Table.from_batches(non_empty_batches)
        encoded_keys = (
            table[key].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        group_ids = encoded_keys.indices.to_numpy().astype(
            np.min_scalar_type(len(encoded_keys.dictionary))
        )
        order = table["value"].to_numpy().argsort()
        order = order[group_ids[order].argsort(kind="stable")]
        cumulative_counts = table["copies"].to_numpy()[order].cumsum()
        group_ends = cumulative_counts[np.bincount(group_ids).cumsum() - 1]
        totals = np.diff(group_ends, prepend=0)
        offsets = group_ends - totals
        median_idx = np.union1d(
            *(
                cumulative_counts.searchsorted(offsets + rank, "right")
                for rank in ((totals - 1) // 2, totals // 2)
            )
        )
        median_group_ids = group_ids[order[median_idx]]
        ranked = table.select([key, "value"]).take(order[median_idx])
        ranked = ranked.append_column(
            "copies_upto",
            pa.array(cumulative_counts[median_idx] - offsets[median_group_ids]),
        )
        yield from ranked.append_column(
            "copies_total", pa.array(totals[median_group_ids])
        ).to_batches()

    is_large = col("row_count") > skew.SLICE_ROWS
    small_row_count, large_group_count = group_sizes.agg(
        total(when(~is_large, col("row_count"))), count_if(is_large)
    ).first()
    large_keys = (
        materialize(group_sizes.filter(is_large).select(key))
        if large_group_count
        else None
    )
    small_groups = (
        counts
        if large_keys is None
        else join_summary(counts, large_keys, [key], "left_anti")
    )
    schema = counts.selectExpr(
        key, "value", "0L AS copies_upto", "0L AS copies_total"
    ).schema
    # Each task holds about ten numbers per row in memory while sorting.
    ranked = repartition_by_keys(
        small_groups.select(key, "value", "copies"), [key], 10 * small_row_count
    ).mapInArrow(select_median_rows, schema)
    if large_keys is None:
        return ranked
    large_ranked = rank_values(
        join_summary(counts, large_keys, [key], "left_semi"),
        [key],
        "value",
        weight="copies",
    )
    return ranked.union(large_ranked.select(*schema.names))


def quantile(probability: float) -> Column:
    """Aggregate ranked values into a quantile, interpolated at zero-based position ``p * (n - 1)``."""
    position = f"{probability}D * (copies_total - 1)"
    lower = f"min(if(copies_upto > floor({position}), value, NULL))"
    upper = f"min(if(copies_upto > ceil({position}), value, NULL))"
    fraction = f"max({position} - floor({position}))"
    return expr(
        f"if({lower} = {upper}, {lower}, (1 - {fraction}) * {lower} + {fraction} * {upper})"
    )


def compute_quantiles(
    ranked: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles per group from ``rank_values`` output, with a column for each named probability."""
    return ranked.groupBy(*keys).agg(
        *(quantile(p).alias(name) for name, p in probabilities.items())
    )


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the finite values of ``columns`` to long format: the ``keep`` columns, ``column_name`` and ``value``."""
    return df.unpivot(list(keep), list(columns), "column_name", "value").filter(
        finite("value").isNotNull()
    )


def _compute_fences(
    ranked: DataFrame,
    keys: Sequence[str],
    iqr_multiplier: float,
    tolerance: float = 0.0,
) -> DataFrame:
    margin = (col("q3") - col("q1")) * iqr_multiplier + tolerance
    return compute_quantiles(ranked, keys, QUARTILES).withColumns(
        {"low_fence": col("q1") - margin, "high_fence": col("q3") + margin}
    )


def grouped_box_stats(
    value_counts: DataFrame,
    keys: Sequence[str],
    iqr_multiplier: float = IQR_MULTIPLIER,
    tolerance: float = 0.0,
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per group from ``count_values`` output.

    A whisker ends at the furthest value inside its fence, but never inside the box. ``tolerance`` widens both
    fences, so that rounding errors cannot turn a value on a fence into an outlier.
    """
    ranked = with_running_totals(value_counts, keys, ["value"], ["copies"])
    counts = ranked.select(*keys, "value", "copies")
    value, frequency = col("value"), col("copies")
    is_low = value < col("low_fence")
    is_high = value > col("high_fence")
    return (
        join_summary(
            counts,
            materialize(_compute_fences(ranked, keys, iqr_multiplier, tolerance)),
            keys,
        )
        .groupBy(*keys)
        .agg(
            F.sum(frequency).alias("value_count"),
            *(first(name).alias(name) for name in QUARTILES),
            least(F.min(when(~is_low, value)), first("q1")).alias("whisker_low"),
            greatest(F.max(when(~is_high, value)), first("q3")).alias("whisker_high"),
            total(when(is_low, frequency)).alias("low_outliers"),
            total(when(is_high, frequency)).alias("high_outliers"),
        )
    )


def box_stats(
    df: DataFrame, columns: Sequence[str], iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute box-plot statistics of each column's finite values. A column with none gets zero counts and nulls."""
    column_names_df = create_summary_df(
        df.sparkSession,
        [{"column_name": name} for name in columns],
        "column_name string",
    )
    counts = count_values(unpivot_finite_values(df, columns), ["column_name"], "value")
    stats = grouped_box_stats(counts, ["column_name"], iqr_multiplier)
    return column_names_df.join(stats, "column_name", "left").fillna(
        0, ["value_count", "low_outliers", "high_outliers"]
    )


def box_outliers(
    df: DataFrame, columns: Sequence[str], iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return each row once per column in which it is an IQR outlier, with ``side`` set to low or high."""
    ranked = rank_values(unpivot_finite_values(df, columns), ["column_name"], "value")
    # Collect the two fences per column and inline them as literals, so rows are filtered in the scan stage.
    side_exprs = dict.fromkeys(columns, lit(None).cast("string"))
    for fences in _compute_fences(ranked, ["column_name"], iqr_multiplier).collect():
        value = finite(fences.column_name)
        side_exprs[fences.column_name] = when(value < fences.low_fence, "low").when(
            value > fences.high_fence, "high"
        )
    outlier_labels = [
        struct(lit(name).alias("column_name"), side.alias("side"))
        for name, side in side_exprs.items()
    ]
    return (
        df.filter(coalesce(*side_exprs.values()).isNotNull())
        .select(inline(array(*outlier_labels)), "*")
        .filter(col("side").isNotNull())
    )
