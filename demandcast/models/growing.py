"""Histogram-based training of boosted trees, with one Spark aggregation over all training rows per tree level.

Tasks aggregate their rows by node, feature and bin. Splits are chosen from these histograms, whose size is bounded by
the tree parameters. Only the smaller of two siblings is aggregated; the other is derived from the parent by histogram
subtraction. Fits on the same rows are trained in lockstep so they can share each aggregation.
"""

import math
from collections.abc import Generator, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import SparkSession

from demandcast.models import passes
from demandcast.models.binning import Binning
from demandcast.models.histograms import (
    Level,
    Splits,
    add_totals,
    packed_totals,
    take_steps,
)
from demandcast.sources import files

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(passes)

# Rows are hashed into this many buckets, and each tree samples a new subset of them.
SAMPLING_BUCKETS = 2**16

# Bounds the lineage, so recomputing a lost partition replays at most this many trees.
CHECKPOINT_INTERVAL = 10

# Above this partition count, histograms are merged on the executors before reaching the driver.
FAN_IN = 24


@dataclass
class Node:
    """A tree node's residual statistics, split and squared-error reduction. A negative ``left`` marks a leaf."""

    rows: float = 0.0
    total: float = 0.0
    squares: float = 0.0
    left: int = -1
    feature: int = -1
    last_bin: int = -1
    error_drop: float = 0.0

    @property
    def mean(self) -> float:
        return self.total / max(self.rows, 1)


@dataclass(frozen=True)
class GrowthConfig:
    """Settings for one fit: one tree per learning rate in ``rates``, split on the block feature indices in ``features``.

    The remaining fields set the tree size limits, the row fraction per tree and the feature fraction per split.
    """

    features: Sequence[int]
    rates: Sequence[float]
    depth: int
    min_leaf_rows: int
    row_fraction: float
    feature_fraction: float


class BlockCache:
    """Retains a fit's latest cached blocks and latest checkpoint until closed."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._cached = ExitStack()
        self._checkpointed = ExitStack()

    @contextmanager
    def replaced_by(self, blocks: RDD, checkpoint: bool = False) -> Iterator[RDD]:
        """Persist ``blocks`` and unpersist the previous RDD on exit, after the body has materialized the new one."""
        with self._cached.pop_all():
            # Blocks are already compressed, so avoid having Spark serialize and compress them again.
            self._cached.callback(
                blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER).unpersist
            )
            if checkpoint:
                with self._checkpointed.pop_all():
                    self._checkpointed.callback(
                        files.make_checkpoint(self._spark, blocks)
                    )
            yield blocks

    def close(self) -> None:
        self._cached.close()
        self._checkpointed.close()


def _splits(tree: Sequence[Node], features: Sequence[int]) -> Splits:
    return {
        node_id: (features[node.feature], node.last_bin, node.left)
        for node_id, node in enumerate(tree)
        if node.left >= 0
    }


def _find_best_split(
    histogram: np.ndarray, min_leaf_rows: int
) -> tuple[float, int, int, bool]:
    """Return the best split's squared-error reduction, feature, last left bin, and whether the right child is smaller."""
    left_counts, left_sums = histogram[..., :-1].cumsum(axis=2)
    num_rows = left_counts[0, -1]
    total = left_sums[0, -1]
    mean_diff = left_sums / np.maximum(left_counts, 1) - (
        total - left_sums
    ) / np.maximum(num_rows - left_counts, 1)
    gains = np.where(
        np.minimum(left_counts, num_rows - left_counts) >= min_leaf_rows,
        mean_diff**2 * left_counts * (num_rows - left_counts),
        0.0,
    )
    feature, last_bin = map(int, np.unravel_index(gains.argmax(), gains.shape))
    return (
        float(gains[feature, last_bin] / max(num_rows, 1)),
        feature,
        last_bin,
        bool(2 * left_counts[feature, last_bin] > num_rows),
    )


def _grow_tree(
    config: GrowthConfig, rng: np.random.Generator
) -> Generator[Level, np.ndarray, list[Node]]:
    """Yield each level to aggregate, receive its histograms via ``send``, and return the finished tree."""
    num_features = len(config.features)
    multiplier, offset = rng.integers(SAMPLING_BUCKETS, size=2).tolist()
    sampling_params = (
        (multiplier | 1, offset, math.ceil(config.row_fraction * SAMPLING_BUCKETS))
        if config.row_fraction < 1
        else None
    )
    num_candidates = math.ceil(config.feature_fraction * num_features)
    tree = [Node()]
    # Maps each node awaiting aggregation to (sibling id, parent histogram), or None for the root.
    pending: dict[int, tuple[int, np.ndarray] | None] = {0: None}
    for _ in range(max(config.depth, 1)):
        by_feature = (
            yield _splits(tree, config.features),
            list(pending),
            sampling_params,
        )
        by_node = by_feature[list(config.features)].swapaxes(0, 1)
        histograms = {
            node_id: np.array([stats.imag, stats.real])
            for node_id, stats in zip(pending, by_node)
        }
        histograms |= {
            sibling_info[0]: sibling_info[1] - histograms[node_id]
            for node_id, sibling_info in pending.items()
            if sibling_info
        }
        pending = {}
        for node_id, histogram in sorted(histograms.items()):
            node = tree[node_id]
            node.rows, node.total = histogram[:, 0, :-1].sum(axis=1).tolist()
            node.squares = float(histogram[1, 0, -1])
            candidate_features = np.sort(
                rng.choice(num_features, num_candidates, replace=False)
            )
            gain, best_idx, last_bin, right_is_smaller = _find_best_split(
                histogram[:, candidate_features], config.min_leaf_rows
            )
            if gain > 0 and config.depth:
                node.left, node.error_drop = len(tree), gain
                node.feature, node.last_bin = (
                    int(candidate_features[best_idx]),
                    last_bin,
                )
                left_count, left_sum = (
                    histogram[:, node.feature, : last_bin + 1].sum(axis=1).tolist()
                )
                # Use the pooled variance of both children until a child has its own histogram.
                pooled_variance = (
                    node.squares - node.total * node.mean - gain
                ) / node.rows
                child_stats = (left_count, left_sum), (
                    node.rows - left_count,
                    node.total - left_sum,
                )
                tree += [
                    Node(count, total, count * pooled_variance + total**2 / count)
                    for count, total in child_stats
                ]
                pending[node.left + right_is_smaller] = (
                    node.left + (not right_is_smaller),
                    histogram,
                )
        if not pending:
            break
    return tree


def _aggregate_level_histograms(
    blocks: RDD, width: int, levels: Mapping[int, Level]
) -> dict[int, np.ndarray]:
    task = partial(packed_totals, width=width, levels=levels)
    partial_histograms = blocks.mapPartitions(partial(passes.on_warm_worker, task=task))
    if partial_histograms.getNumPartitions() > FAN_IN:
        return partial_histograms.treeAggregate({}, add_totals, add_totals)
    return reduce(add_totals, partial_histograms.collect(), {})


def _grow_trees_in_lockstep(
    blocks: RDD, width: int, tree_builders: Mapping[int, Generator]
) -> dict[int, list[Node]]:
    trees = {}
    histograms_by_fit = dict.fromkeys(tree_builders)
    while histograms_by_fit:
        levels = {}
        for fit_idx, histograms in histograms_by_fit.items():
            try:
                levels[fit_idx] = tree_builders[fit_idx].send(histograms)
            except StopIteration as stop:
                trees[fit_idx] = stop.value
        histograms_by_fit = (
            _aggregate_level_histograms(blocks, width, levels) if levels else {}
        )
    return trees


def grow_trees(
    cache: BlockCache,
    blocks: RDD,
    binning: Binning,
    configs: Sequence[GrowthConfig],
    seed: int,
) -> list[list[list[Node]]]:
    """Train one ensemble per config, fitting each tree to the residuals of the preceding trees."""
    rngs = [np.random.default_rng(seed) for _ in configs]
    ensembles = [[] for _ in configs]
    for iteration in range(max(len(config.rates) for config in configs)):
        tree_builders = {
            fit_idx: _grow_tree(config, rngs[fit_idx])
            for fit_idx, config in enumerate(configs)
            if iteration < len(config.rates)
        }
        with cache.replaced_by(
            blocks, checkpoint=iteration > 0 and iteration % CHECKPOINT_INTERVAL == 0
        ):
            trees = _grow_trees_in_lockstep(blocks, len(binning.edges), tree_builders)
        residual_updates = {}
        for fit_idx, tree in trees.items():
            ensembles[fit_idx].append(tree)
            (rate, *remaining_rates), unit = (
                configs[fit_idx].rates[iteration:],
                binning.units[fit_idx],
            )
            leaf_values = {
                leaf_id: round(rate * node.mean / unit) * unit
                for leaf_id, node in enumerate(tree)
                if node.left < 0
            }
            if remaining_rates:
                residual_updates[fit_idx] = (
                    _splits(tree, configs[fit_idx].features),
                    leaf_values,
                )
        blocks = blocks.map(partial(take_steps, trees=residual_updates))
    return ensembles


def compute_rmse_by_tree(
    trees: Sequence[Sequence[Node]], learning_rates: Sequence[float]
) -> list[float]:
    """Return the training RMSE after each tree. Only valid for trees fitted without row subsampling."""
    root = trees[0][0]
    explained_by_tree = [
        math.fsum(node.total * node.mean for node in tree if node.left < 0)
        for tree in trees
    ]
    sse_reduction = np.cumsum(
        [
            rate * (2 - rate) * explained
            for rate, explained in zip(learning_rates, explained_by_tree)
        ]
    )
    return np.sqrt(np.maximum(root.squares - sse_reduction, 0) / root.rows).tolist()
