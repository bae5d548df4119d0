"""Map-side encoding and binning of training rows into compact blocks with one byte per feature."""

import math
import pickle
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from demandcast.models import histograms
from demandcast.models.histograms import (
    PackedArray,
    SharedBlock,
    group_rows_by_sparsity,
    make_block,
    pack,
    unpack,
)
from demandcast.operators.quantiles import rank_values
from demandcast.sources.scratch import scratch_scope

# Pickle the numeric helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(histograms)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of rows a task processes at a time, regardless of partition size.
BLOCK_ROWS = 250_000

# Rows with recent sales are tiered at these quantiles of their highest lag, if a block has at least MIN_TIERED_ROWS of them.
TIER_QUANTILES = (0.5, 0.85)
MIN_TIERED_ROWS = 20_000

# A task merges and flushes its per-block value counts once it has buffered about this many values.
MAX_BUFFERED_VALUES = 2_000_000

# Column name -> (dictionary of distinct values, per-row indices). Sampling buckets and flags have no dictionary.
EncodedBlock = dict[str, tuple[PackedArray | None, PackedArray]]


class ColumnSelection(NamedTuple):
    """Input columns for fits on the same rows: shared ``features``, plus one ``labels`` and ``lots`` entry per fit.

    ``lots`` holds the sampling bucket columns, with None for fits that do not subsample rows.
    If ``flag`` is given, only rows where that column is set are used.
    """

    features: list[str]
    labels: list[str]
    lots: list[str | None]
    flag: str | None


class Binning(NamedTuple):
    """The number of training ``rows``, the bin ``edges`` per feature, and the residual quantization ``units`` per fit.

    Each unit is a power of two just large enough for its multiples to sum over all rows without rounding error.
    Sums are therefore order-independent, so the model is deterministic regardless of partitioning.
    """

    rows: int
    edges: list[np.ndarray]
    units: list[float]


def _encode_block(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    table, block = pa.Table.from_batches(batches), {}
    for name, column in zip(table.column_names, table.columns):
        if not pa.types.is_floating(column.type):
            block[name] = None, pack(column.to_numpy().astype(np.uint16))
            continue
        encoded = column.combine_chunks().view(pa.int64()).dictionary_encode()
        values = encoded.dictionary.to_numpy().view(float)
        indices = encoded.indices.to_numpy()
        block[name] = pack(values), pack(
            indices.astype(np.min_scalar_type(len(values)))
        )
    return pa.record_batch({"block": [pickle.dumps(block)]})


def _encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= BLOCK_ROWS:
            yield _encode_block(buffer)
            buffer = []
    if buffer:
        yield _encode_block(buffer)


def build_encoded_blocks(examples_df: DataFrame, num_partitions: int) -> RDD:
    """Encode ``examples_df`` as an RDD of ``EncodedBlock``.

    Features and labels must be doubles, sampling buckets and flags must be integers, and nulls are not allowed.
    The input is repartitioned only if its partition count is less than half of ``num_partitions``.
    """
    encoded_rdd = examples_df.mapInArrow(_encode_partition, "block binary").rdd
    if 2 * encoded_rdd.getNumPartitions() < num_partitions:
        encoded_rdd = (
            examples_df.repartition(num_partitions)
            .mapInArrow(_encode_partition, "block binary")
            .rdd
        )
    return encoded_rdd.map(lambda row: pickle.loads(row.block))


def _select_value_indices(
    block: EncodedBlock, names: Iterable[str], flag: str | None
) -> dict[str, np.ndarray]:
    row_filter = unpack(block[flag][1]).astype(bool) if flag else slice(None)
    return {name: unpack(block[name][1])[row_filter] for name in names}


def _merge_value_counts(
    block_counts: Sequence[Sequence[tuple[np.ndarray, np.ndarray]]],
) -> Iterator[tuple[int, list, list]]:
    for column_idx, column_counts in enumerate(zip(*block_counts)):
        values, counts = map(np.concatenate, zip(*column_counts))
        values, indices = np.unique(values[counts > 0], return_inverse=True)
        yield column_idx, values.tolist(), np.bincount(
            indices, counts[counts > 0]
        ).astype(np.int64).tolist()


def _count_values(
    blocks: Iterable[EncodedBlock], names: list[str], flag: str | None
) -> Iterator[tuple[int, list, list]]:
    buffer, num_buffered = [], 0
    for block in blocks:
        dictionaries, indices = [
            unpack(block[name][0]) for name in names
        ], _select_value_indices(block, names, flag)
        buffer.append(
            [
                (values, np.bincount(indices[name], minlength=len(values)))
                for name, values in zip(names, dictionaries)
            ]
        )
        num_buffered += sum(map(len, dictionaries))
        if num_buffered >= MAX_BUFFERED_VALUES:
            yield from _merge_value_counts(buffer)
            buffer, num_buffered = [], 0
    yield from _merge_value_counts(buffer)


def _compute_bin_edges(
    lows: np.ndarray, highs: np.ndarray, counts: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return the midpoints between sorted value ranges, reduced to roughly equal-frequency bins above ``max_bins``."""
    with np.errstate(invalid="ignore"):
        midpoints = highs[:-1] / 2 + lows[1:] / 2
    midpoints = np.where(midpoints < lows[1:], midpoints, highs[:-1])
    if len(counts) <= max_bins:
        return midpoints
    rows_per_bin = float(counts.sum()) / max_bins
    edge_indices = []
    for idx, mid_rank in enumerate((np.cumsum(counts) - counts / 2)[1:].tolist()):
        if mid_rank > rows_per_bin * (len(edge_indices) + 1):
            edge_indices.append(idx)
    return midpoints[edge_indices]


def _compute_residual_unit(
    lows: np.ndarray, highs: np.ndarray, counts: np.ndarray
) -> float:
    magnitudes = np.maximum(np.abs(lows), np.abs(highs))
    if not np.isfinite(magnitudes).all():
        raise ValueError("labels must not be null, NaN or infinite")
    # Any sum of residuals is bounded by the row count times their root mean square, which boosting reduces.
    sum_bound = math.sqrt(counts.sum()) * math.hypot(*(magnitudes * np.sqrt(counts)))
    return math.ldexp(1.0, math.frexp(sum_bound)[1] + 1 - sys.float_info.mant_dig)


@scratch_scope()
def plan_bins(
    spark: SparkSession, coded: RDD, selection: ColumnSelection, max_bins: int
) -> Binning:
    """Compute bin edges and residual units from all selected rows of the encoded blocks in ``coded``.

    Values are counted and ranked on the cluster. At most ``max_bins`` squared ranges per column are collected.
    """
    names = list(dict.fromkeys(selection.features + selection.labels))
    count_arrays_df = spark.createDataFrame(
        coded.mapPartitions(partial(_count_values, names=names, flag=selection.flag)),
        "column_no int, value array<double>, copies array<long>",
        verifySchema=False,
    )
    counts_df = count_arrays_df.selectExpr(
        "column_no", "inline(arrays_zip(value, copies))"
    )
    ranges_pdf = (
        rank_values(counts_df, ["column_no"], "value", weight="copies")
        .groupBy(
            "column_no",
            expr(f"(copies_upto - 1) * {max_bins**2} div copies_total AS place"),
        )
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("copies").alias("copies"),
        )
        .toArrow()
        .to_pandas()
    )
    if ranges_pdf.empty:
        raise ValueError("there are no rows to fit the forecaster on")
    ranges_by_column = {
        names[column_idx]: (
            group.low.to_numpy(),
            group.high.to_numpy(),
            group.copies.to_numpy(),
        )
        for column_idx, group in ranges_pdf.sort_values("place").groupby("column_no")
    }
    units = [
        _compute_residual_unit(*ranges_by_column[name]) for name in selection.labels
    ]
    edges = [
        _compute_bin_edges(*ranges_by_column[name], max_bins)
        for name in selection.features
    ]
    return Binning(int(ranges_pdf.copies.sum()) // len(names), edges, units)


def group_rows_by_tier(bins: np.ndarray) -> list[np.ndarray]:
    """Group rows with ``group_rows_by_sparsity``, then tier the second group by its largest sparse-feature bin offset.

    Small tree nodes mostly contain rows with high lag values, so a level can skip the lower-tier blocks.
    """
    groups = group_rows_by_sparsity(bins)
    if len(groups) < 2 or len(groups[1]) < MIN_TIERED_ROWS:
        return groups
    sparse_rows, dense_rows = groups
    baseline_bins = bins.take(sparse_rows, axis=1)
    is_sparse_feature = baseline_bins.min(axis=1) == baseline_bins.max(axis=1)
    max_offsets = (
        bins[is_sparse_feature].take(dense_rows, axis=1)
        - baseline_bins[is_sparse_feature, :1]
    ).max(axis=0)
    cutoffs = (
        np.bincount(max_offsets)
        .cumsum()
        .searchsorted(np.multiply(TIER_QUANTILES, len(dense_rows)))
        .tolist()
    )
    tiers = (
        dense_rows[(max_offsets > low) & (max_offsets <= high)]
        for low, high in pairwise([-1, *cutoffs, max_offsets.max()])
    )
    return [sparse_rows, *filter(len, tiers)]


def _bin_block(
    block: EncodedBlock, selection: ColumnSelection, binning: Binning
) -> Iterator[SharedBlock]:
    names = {*selection.features, *selection.labels, *filter(None, selection.lots)}
    value_indices = _select_value_indices(block, names, selection.flag)
    bins = np.array(
        [
            np.searchsorted(edges, unpack(block[name][0]))
            .astype(np.uint8)
            .take(value_indices[name])
            for name, edges in zip(selection.features, binning.edges)
        ]
    )
    units = dict(zip(selection.labels, binning.units))
    labels = {
        name: np.rint(unpack(block[name][0]) / unit) * unit
        for name, unit in units.items()
    }
    for row_indices in group_rows_by_tier(bins):
        residuals = {
            name: values.take(value_indices[name].take(row_indices))
            for name, values in labels.items()
        }
        base_block = make_block(
            bins.take(row_indices, axis=1), residuals[selection.labels[0]], None
        )
        packed_residuals = {name: pack(values) for name, values in residuals.items()}
        buckets = {
            name: value_indices[name].take(row_indices)
            for name in set(selection.lots)
            if name
        }
        yield {
            fit_idx: base_block
            | {
                "residuals": packed_residuals[label_col],
                "lots": buckets.get(bucket_col),
            }
            for fit_idx, (label_col, bucket_col) in enumerate(
                zip(selection.labels, selection.lots)
            )
        }


def build_binned_blocks(
    coded: RDD, selection: ColumnSelection, binning: Binning, num_partitions: int
) -> RDD:
    """Bin the selected rows, coalescing to at most ``num_partitions`` partitions without a shuffle."""
    return coded.coalesce(num_partitions).flatMap(
        partial(_bin_block, selection=selection, binning=binning)
    )
