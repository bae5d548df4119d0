"""Connected components of a graph that no single machine could hold.

The passes alternate the large-star and small-star steps of Kiveris et al., "Connected components in MapReduce and
beyond" (2014). The small-star step is widened to all links of a task, which saves most passes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from demandcast.llm.workers import map_batches
from demandcast.sources.scratch import materialize

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 500_000


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the classes of the linked positions. ``roots`` holds the smallest position of each one's class."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(above := roots[roots], roots):
            roots[:] = above


def build_star_edges(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    """Fewer links that connect the same nodes: each ``node`` to the ``root``, the smallest node, of its class."""
    nodes, positions = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    union_components(roots, positions[: len(left)], positions[len(left) :])
    is_leaf = roots != np.arange(len(nodes))
    return {"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]}


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    if gathered := list(batches):
        links = pa.Table.from_batches(gathered)
        yield build_star_edges(links["node"].to_numpy(), links["root"].to_numpy())


def _compress_paths(links: DataFrame) -> DataFrame:
    # Stored, so that the join has a plain shuffle on both sides and a root with many nodes can be split.
    above = materialize(
        links.groupBy(col("node").alias("middle")).agg(F.min("root").alias("top"))
    )
    joined = links.join(above, col("root") == col("middle"), "left")
    return materialize(joined.select("node", coalesce("top", "root").alias("root")))


def _has_converged(links: DataFrame) -> bool:
    """Whether every node has one root, and no root has a root of its own."""
    mentions = links.select("node").union(links.select("root").distinct())
    return not mentions.groupBy("node").count().filter(col("count") > 1).count()


def connected_components(
    links: DataFrame, task_links: int = EDGES_PER_TASK
) -> DataFrame:
    """For links from a ``node`` to a smaller ``root``: each node with the smallest node of its component.

    That smallest node gets no row itself. A task holds about ``task_links`` links. Links that come from ``stars``
    cannot skew it, because a hub stands on their root side and they are dealt by node.
    """
    links = materialize(links)
    while count := links.count():
        links = materialize(
            map_batches(
                links.repartition(math.ceil(count / task_links), "node"),
                _contract_partition,
                EDGE_SCHEMA,
            )
        )
        if _has_converged(links):
            break
        links = _compress_paths(links)
    return links
