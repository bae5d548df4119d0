"""Task-side histogram and residual computations on blocks of training rows, used to grow trees.

A block is a dictionary. ``bins`` (one byte per row and feature) and ``residuals`` are compressed arrays; ``lots``
holds the per-row keys used to subsample rows for each tree. Features flagged as ``steady`` are run-length encoded:
they are constant within each run of consecutive rows, such as the months of a shop-item pair, so a run needs only one
histogram update. ``runs`` holds the run lengths and ``run_bins`` the bin of each run. ``ranges`` holds each feature's
minimum and maximum bin, which lets many splits be resolved for the whole block at once.

``splits`` maps a node to its split feature, threshold (the last bin routed left) and left child ID. The right child's
ID is the left child's plus one, and the root is node 0.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa

NUM_BINS = 256

# A feature with at least this average run length is cheap to aggregate, regardless of the rest of its block.
STEADY_ROWS = 16

# When a node holds more than this fraction of a block's rows, masking is cheaper than gathering them by index.
MASKED_SHARE = 0.55

# Features with few bins in a block share a joint histogram of up to this many cells, needing one update per row.
JOINT_CELLS = 4096

Block = dict[str, Any]
PackedArray = tuple[bytes, str, tuple[int, ...], int]
Splits = Mapping[int, tuple[int, int, int]]
RowSample = tuple[int, int, int] | None
# The next tree level to aggregate: the splits so far, the target nodes and the row sampling parameters.
Level = tuple[Splits, Sequence[int], RowSample]
# One block per fit. Only residuals and sampling keys differ between fits; all other data is shared.
SharedBlock = dict[int, Block]


def pack(values: np.ndarray) -> PackedArray:
    compressed = pa.compress(np.ascontiguousarray(values), "lz4_raw", asbytes=True)
    return compressed, values.dtype.str, values.shape, values.nbytes


def unpack(packed: PackedArray) -> np.ndarray:
    compressed, dtype, shape, nbytes = packed
    return np.frombuffer(pa.decompress(compressed, nbytes, "lz4_raw"), dtype).reshape(
        shape
    )


def group_rows_by_sparsity(bins: np.ndarray) -> list[np.ndarray]:
    """Split row indices into up to two groups: rows with every sparse feature in its most frequent bin, and the rest.

    Most panel rows have no sales in any lag. In a separate block, their lags are constant and have no per-row cost.
    """
    num_rows, mode_masks = bins.shape[1], []
    for feature_bins in bins:
        if (
            STEADY_ROWS * np.count_nonzero(feature_bins[1:] != feature_bins[:-1])
            > num_rows
        ):
            mode_masks.append(
                feature_bins
                == np.bincount(feature_bins).argmax().astype(feature_bins.dtype)
            )
    sparse_mask, num_constant = np.ones(num_rows, dtype=bool), 0
    for mode_mask in sorted(mode_masks, key=np.count_nonzero, reverse=True):
        remaining = np.count_nonzero(sparse_mask & mode_mask)
        if 4 * remaining > num_rows and (
            num_constant + 1
        ) * remaining > num_constant * np.count_nonzero(sparse_mask):
            sparse_mask, num_constant = sparse_mask & mode_mask, num_constant + 1
    return [mask.nonzero()[0] for mask in (sparse_mask, ~sparse_mask) if mask.any()]


def make_block(bins: np.ndarray, labels: np.ndarray, lots: np.ndarray | None) -> Block:
    """Build a block, choosing how many features to run-length encode so as to minimise histogram updates."""
    num_rows = len(labels)
    changes = bins[:, 1:] != bins[:, :-1]
    feature_order = np.argsort(list(map(np.count_nonzero, changes)))
    is_run_end = np.zeros(num_rows - 1, dtype=bool)
    savings = [0]
    for num_features, feature in enumerate(feature_order, 1):
        is_run_end |= changes[feature]
        savings.append(num_features * (num_rows - np.count_nonzero(is_run_end)))
    rle_mask = np.isin(np.arange(len(bins)), feature_order[: np.argmax(savings)])
    run_starts = np.append(0, np.flatnonzero(changes[rle_mask].any(axis=0)) + 1)
    run_lengths = np.diff(run_starts, append=num_rows)
    return {
        "bins": list(map(pack, bins)),
        "ranges": list(zip(bins.min(axis=1).tolist(), bins.max(axis=1).tolist())),
        "steady": rle_mask,
        "runs": run_lengths.astype(np.min_scalar_type(run_lengths.max())),
        "run_bins": [
            pack(column.take(run_starts)) if is_rle else None
            for column, is_rle in zip(bins, rle_mask)
        ],
        "rows": num_rows,
        "residuals": pack(labels),
        "lots": lots,
    }


class _LazyFeatureBins(dict):
    """A block's bins keyed by feature, decompressed on first access."""

    def __init__(self, block: Block) -> None:
        self._block = block

    def __missing__(self, feature: int) -> np.ndarray:
        return self.setdefault(feature, unpack(self._block["bins"][feature]))

    @cached_property
    def run_numbers(self) -> np.ndarray:
        run_lengths = self._block["runs"]
        return np.repeat(np.arange(len(run_lengths), dtype=np.int32), run_lengths)

    @cached_property
    def run_starts(self) -> np.ndarray:
        return np.append(0, self._block["runs"][:-1].cumsum(dtype=np.intp))

    def first_fork(self, splits: Splits, node: int) -> int:
        """Return the first node at or below ``node`` that is a leaf or routes the block's rows to both children."""
        while node in splits:
            feature, threshold, left = splits[node]
            min_bin, max_bin = self._block["ranges"][feature]
            if min_bin <= threshold < max_bin:
                break
            node = left + (min_bin > threshold)
        return node


def _route_rows_to_nodes(
    bins: _LazyFeatureBins, block: Block, level: Level
) -> dict[int, np.ndarray]:
    """Return a mask of the sampled rows in each node of ``level`` that the block can reach."""
    splits, nodes, sampling = level
    required = set(nodes)
    for node, (_, _, left) in sorted(splits.items(), reverse=True):
        if left in required or left + 1 in required:
            required.add(node)
    if (start_node := bins.first_fork(splits, 0)) not in required:
        return {}
    sample = (
        block["lots"] * sampling[0] + sampling[1] < sampling[2]
        if sampling
        else np.ones(block["rows"], dtype=bool)
    )
    node_masks, stack = {}, [(start_node, sample)]
    while stack:
        node, mask = stack.pop()
        if node not in splits:
            node_masks[node] = mask
            continue
        feature, threshold, left = splits[node]
        next_left = bins.first_fork(splits, left)
        next_right = bins.first_fork(splits, left + 1)
        if next_left in required:
            stack.append((next_left, mask & (bins[feature] <= threshold)))
        if next_right in required:
            stack.append((next_right, mask & (bins[feature] > threshold)))
    return node_masks


def _group_varying_features(block: Block) -> list[dict[int, int]]:
    """Group the features that vary within runs for joint histograms. Each group maps features to their bin counts."""
    ranges, groups = enumerate(block["ranges"]), []
    for size, feature in sorted(
        (high + 1, i)
        for i, (low, high) in ranges
        if low < high and not block["steady"][i]
    ):
        if not groups or size * math.prod(groups[-1].values()) > JOINT_CELLS:
            groups.append({})
        groups[-1][feature] = size
    return groups


def _accumulate_masked_rows(
    totals: np.ndarray, bins: _LazyFeatureBins, block: Block, mask: np.ndarray
) -> None:
    """Add all rows to one node's histograms without gathering, giving zero weight to rows outside ``mask``."""
    residuals = unpack(block["residuals"]) * mask
    values = np.empty(block["rows"], dtype=complex)
    values.real, values.imag = residuals, mask
    run_sums = np.add.reduceat(values, bins.run_starts)
    node_sum = run_sums.sum()
    for feature, ((min_bin, max_bin), histogram) in enumerate(
        zip(block["ranges"], totals)
    ):
        if min_bin == max_bin:
            histogram[min_bin] += node_sum
        elif block["steady"][feature]:
            np.add.at(
                histogram, unpack(block["run_bins"][feature]).astype(np.intp), run_sums
            )
    for sizes in _group_varying_features(block):
        cells = np.zeros(block["rows"], dtype=np.uint16)
        joint = np.zeros(math.prod(sizes.values()), dtype=complex)
        for feature, size in sizes.items():
            cells = cells * np.uint16(size) + bins[feature]
        np.add.at(joint, cells.astype(np.intp), values)
        for feature, size in sizes.items():
            joint = joint.reshape(size, -1)
            totals[feature, :size] += joint.sum(axis=1)
            joint = joint.sum(axis=0)
    totals[0, -1] += np.square(residuals, out=residuals).sum()


def _accumulate_block(
    totals: np.ndarray, bins: _LazyFeatureBins, block: Block, level: Level
) -> None:
    groups = {}
    for node, mask in _route_rows_to_nodes(bins, block, level).items():
        if (num_rows := np.count_nonzero(mask)) > MASKED_SHARE * block["rows"]:
            offset = level[1].index(node) * NUM_BINS
            _accumulate_masked_rows(
                totals[:, offset : offset + NUM_BINS], bins, block, mask
            )
        elif num_rows:
            groups[node] = mask.nonzero()[0]
    if groups:
        _add_gathered(totals, bins, block, level, groups)


def _add_gathered(
    totals: np.ndarray,
    bins: _LazyFeatureBins,
    block: Block,
    level: Level,
    groups: Mapping[int, np.ndarray],
) -> None:
    """Gather each node's rows by the indices in ``groups`` and add them to its histograms."""
    indices = np.concatenate(list(groups.values()))
    sizes = list(map(len, groups.values()))
    node_offsets = np.array(list(map(level[1].index, groups))) * NUM_BINS
    node_starts = np.cumsum([0, *sizes[:-1]])
    offsets = np.repeat(
        node_offsets.astype(np.min_scalar_type(totals.shape[1] - 1)), sizes
    )
    residuals = unpack(block["residuals"]).take(indices)
    values = np.empty(len(indices), dtype=complex)
    values.real, values.imag = residuals, 1
    row_run_ids = bins.run_numbers.take(indices)
    is_run_start = np.append(True, row_run_ids[1:] != row_run_ids[:-1])
    is_run_start[node_starts] = True
    run_starts = is_run_start.nonzero()[0]
    # Residuals sum without rounding error, so differences of cumulative sums are exact.
    run_sums = np.diff(
        values.cumsum().take(np.append(run_starts[1:], len(indices)) - 1), prepend=0
    )
    run_ids = row_run_ids.take(run_starts).astype(np.intp)
    run_offsets = offsets.take(run_starts)
    node_sums = np.add.reduceat(run_sums, run_starts.searchsorted(node_starts))
    for feature, ((min_bin, max_bin), histogram) in enumerate(
        zip(block["ranges"], totals)
    ):
        if min_bin == max_bin:
            histogram[node_offsets + min_bin] += node_sums
        elif block["steady"][feature]:
            cells = run_offsets + unpack(block["run_bins"][feature]).take(run_ids)
            np.add.at(histogram, cells.astype(np.intp), run_sums)
        else:
            np.add.at(
                histogram,
                (offsets + bins[feature].take(indices)).astype(np.intp),
                values,
            )
    totals[0, node_offsets + NUM_BINS - 1] += np.add.reduceat(
        np.square(residuals, out=residuals), node_starts
    )


def compute_level_histograms(
    blocks: Iterable[SharedBlock], width: int, levels: Mapping[int, Level]
) -> dict[int, np.ndarray]:
    """Aggregate all blocks into one histogram array per fit, indexed by feature, node and bin.

    Each cell holds ``residual_sum + 1j * row_count``, so both accumulate in one pass. If a level has sampling
    parameters (multiplier, offset, threshold), a row counts only if its sampling key, hashed with the first two, is
    below the threshold. The last bin holds no rows; for the first feature it stores the node's sum of squares.
    """
    totals = {
        fit: np.zeros((width, len(nodes) * NUM_BINS), dtype=complex)
        for fit, (_, nodes, _) in levels.items()
    }
    for shared in blocks:
        bins = _LazyFeatureBins(next(iter(shared.values())))
        for fit, level in levels.items():
            _accumulate_block(totals[fit], bins, shared[fit], level)
    return {fit: hist.reshape(width, -1, NUM_BINS) for fit, hist in totals.items()}


def compute_node_histograms(
    blocks: Iterable[Block],
    width: int,
    splits: Splits,
    nodes: Sequence[int],
    sampling: RowSample,
) -> Iterator[np.ndarray]:
    """Yield the result of ``compute_level_histograms`` for a single fit."""
    yield compute_level_histograms(
        ({0: block} for block in blocks), width, {0: (splits, nodes, sampling)}
    )[0]


def packed_totals(
    blocks: Iterable[SharedBlock], width: int, levels: Mapping[int, Level]
) -> list[dict[int, PackedArray]]:
    """Compute a partition's level histograms and compress them for transfer, since most bins are empty."""
    return [
        {
            fit: pack(hist)
            for fit, hist in compute_level_histograms(blocks, width, levels).items()
        }
    ]


def add_totals(
    so_far: dict[int, np.ndarray], more: Mapping[int, np.ndarray | PackedArray]
) -> dict[int, np.ndarray]:
    unpacked = {
        fit: hist if isinstance(hist, np.ndarray) else unpack(hist)
        for fit, hist in more.items()
    }
    return so_far | {fit: so_far.get(fit, 0) + hist for fit, hist in unpacked.items()}


def _get_leaf_indices(
    bins: _LazyFeatureBins,
    splits: Splits,
    leaf_map: Mapping[int, np.integer],
    node: int = 0,
) -> np.ndarray:
    node = bins.first_fork(splits, node)
    if node in leaf_map:
        return leaf_map[node]
    feature, threshold, left = splits[node]
    left_indices, right_indices = (
        _get_leaf_indices(bins, splits, leaf_map, child) for child in (left, left + 1)
    )
    return left_indices ^ (
        (left_indices ^ right_indices) * (bins[feature] > threshold).view(np.uint8)
    )


def update_residuals(
    block: Block,
    splits: Splits,
    steps: Mapping[int, float],
    bins: _LazyFeatureBins | None = None,
) -> Block:
    """Return a copy of the block with each leaf's value in ``steps`` subtracted from the residuals of its rows."""
    leaf_map = dict(
        zip(steps, np.arange(len(steps), dtype=np.min_scalar_type(len(steps) - 1)))
    )
    leaf_indices = _get_leaf_indices(
        _LazyFeatureBins(block) if bins is None else bins, splits, leaf_map
    )
    return block | {
        "residuals": pack(
            unpack(block["residuals"])
            - np.array(list(steps.values())).take(leaf_indices)
        )
    }


def take_steps(
    shared: SharedBlock, trees: Mapping[int, tuple[Splits, Mapping[int, float]]]
) -> SharedBlock:
    """Apply ``update_residuals`` to each fit in ``trees``. Other fits have finished, so their residuals are dropped."""
    bins = _LazyFeatureBins(next(iter(shared.values())))
    return {
        fit: update_residuals(shared[fit], splits, steps, bins)
        for fit, (splits, steps) in trees.items()
    }
