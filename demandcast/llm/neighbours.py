"""Exact top-k search by integer inner product, implemented as a Voronoi-partitioned kNN join.

The join follows Lu et al., "Efficient processing of k nearest neighbor joins using MapReduce" (2012). It requires a
metric, so vectors are mapped onto a sphere: data vectors are augmented with one coordinate that brings them to the
maximum norm, and queries are scaled to that norm. The nearest data vectors then have the highest inner products.
Distances are only used to prune each query group's candidates, with a tolerance for rounding error; scores are
computed from the integer vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    floor,
    forall,
    isnotnull,
    lit,
    row_number,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from demandcast.llm.workers import map_batches
from demandcast.session import repartition_by_keys
from demandcast.sources.scratch import materialize

# Well above the rounding error of a distance on the unit sphere.
DISTANCE_TOLERANCE = 1e-5
MAX_MATRIX_ELEMENTS = 2**21
NO_SCORE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class JoinSizeConfig:
    """Partition sizing for the join. These settings never affect the result.

    Attributes:
        max_pivots: Cap on the number of Voronoi cells, which is otherwise about the square root of the data row count.
        group_queries: Approximate maximum number of queries that share one replica of their candidate data.
        slice_rows: Approximate maximum number of data rows that a task holds for one query group.
    """

    max_pivots: int = 4096
    group_queries: int = 32_768
    slice_rows: int = 65_536


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``; return null for a null vector or any null or non-finite component."""
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _split_batches(
    batches: Iterator[pa.RecordBatch], elements_per_row: int
) -> Iterator[pa.RecordBatch]:
    max_rows = max(1, MAX_MATRIX_ELEMENTS // elements_per_row)
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _compute_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


@dataclass(frozen=True)
class UnitSphereTransform:
    """Maps vectors of up to ``width`` components onto the unit sphere. An all-zero query stays at the origin."""

    width: int
    largest_norm: float

    def points(self, vectors: pa.Array, are_queries: bool) -> np.ndarray:
        matrix = _to_padded_matrix(vectors, self.width + 1).astype(float)
        norms = np.linalg.norm(matrix, axis=1)
        if are_queries:
            return matrix / np.maximum(norms, 1)[:, None]
        matrix[:, -1] = np.sqrt(np.maximum(self.largest_norm**2 - norms**2, 0))
        return matrix / self.largest_norm


@dataclass(frozen=True)
class QueryCellSummary:
    """Statistics for each Voronoi cell that contains queries, ordered so that each family's cells are contiguous.

    ``radii`` is the distance from the pivot to its furthest query, and ``reach`` is an upper bound on the distance
    from any query in the cell to its k-th neighbour. Small cells are coalesced into one family; a large family is
    hash-partitioned into several ``groups``.
    """

    cells: np.ndarray
    radii: np.ndarray
    reach: np.ndarray
    families: np.ndarray
    groups: np.ndarray

    def needed(
        self, pivot_dists: np.ndarray, data_cells: np.ndarray, pivots: np.ndarray
    ) -> np.ndarray:
        """Return a mask of which data rows are candidates for each family, given their distances to all pivots."""
        query_pivot_dists = pivot_dists[:, self.cells]
        own_pivot_dists = np.take_along_axis(pivot_dists, data_cells[:, None], axis=1)
        # A query lies within its cell's radius, and on its own side of the hyperplane bisecting two pivots.
        inter_pivot_dists = _compute_distances(pivots[data_cells], pivots[self.cells])
        hyperplane_dists = (query_pivot_dists**2 - own_pivot_dists**2) / (
            2 * inter_pivot_dists + DISTANCE_TOLERANCE
        )
        is_candidate = (
            np.maximum(query_pivot_dists - self.radii, hyperplane_dists)
            <= self.reach + DISTANCE_TOLERANCE
        )
        return np.logical_or.reduceat(
            is_candidate, np.flatnonzero(np.diff(self.families, prepend=-1)), axis=1
        )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    non_null_df = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    ).dropna()
    valid_df = non_null_df.filter(forall("vector", isnotnull))
    return materialize(valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum norm."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    count, width, norm = vectors.agg(
        F.count("*"), F.max(size("vector")), sqrt(F.max(squared_norm))
    ).first()
    return count, width or 0, norm or 1.0


def _assign_cells(
    vectors: DataFrame,
    sphere: UnitSphereTransform,
    pivots: np.ndarray,
    are_queries: bool,
) -> DataFrame:
    """Add the ``cell`` of the nearest pivot and the ``distance`` to it."""

    def assign_nearest_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in _split_batches(batches, len(pivots)):
            distances = _compute_distances(
                sphere.points(batch["vector"], are_queries), pivots
            )
            assignments = {
                "cell": distances.argmin(axis=1),
                "distance": distances.min(axis=1),
            }
            yield {"vec_id": batch["vec_id"], "vector": batch["vector"], **assignments}

    return materialize(
        map_batches(
            vectors,
            assign_nearest_pivot,
            "vec_id long, vector array<long>, cell int, distance double",
        )
    )


def _summarize_query_cells(
    queries: DataFrame, data: DataFrame, pivots: np.ndarray, k: int, group_size: int
) -> QueryCellSummary:
    """Compute search bounds from per-cell query aggregates and the ``k`` rows nearest the pivot in each data cell."""
    distance_rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest = (
        data.select("cell", "distance")
        .withColumn("place", distance_rank)
        .filter(col("place") <= k)
        .toArrow()
    )
    summary = queries.groupBy("cell").agg(F.count("*"), F.max("distance")).toArrow()
    cells, counts, radii = (
        column.to_numpy() for column in summary.sort_by("cell").columns
    )

    # Order cells by greedy nearest-neighbour traversal so that cells with similar candidates share a family.
    visit_order = [0]
    knn_bounds = []
    is_unvisited = np.ones(len(cells), bool)
    data_cells = nearest["cell"].to_numpy()
    data_dists = nearest["distance"].to_numpy()
    for _ in cells:
        pivot_dists = _compute_distances(pivots[cells[visit_order[-1:]]], pivots)[0]
        upper_bounds = radii[visit_order[-1]] + pivot_dists[data_cells] + data_dists
        knn_bounds.append(
            np.partition(upper_bounds, k - 1)[k - 1]
            if len(upper_bounds) >= k
            else np.inf
        )
        is_unvisited[visit_order[-1]] = False
        visit_order.append(np.where(is_unvisited, pivot_dists[cells], np.inf).argmin())
    cells, counts, radii = (
        column[visit_order[:-1]] for column in (cells, counts, radii)
    )
    families = np.unique(
        (np.cumsum(counts) - counts) // group_size, return_inverse=True
    )[1]
    group_counts = np.maximum(
        np.bincount(families, counts).astype(int) // group_size, 1
    )
    return QueryCellSummary(cells, radii, np.array(knn_bounds), families, group_counts)


def _iter_candidate_masks(
    batches: Iterator[pa.RecordBatch],
    sphere: UnitSphereTransform,
    pivots: np.ndarray,
    summary: QueryCellSummary,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield data batches, each with a boolean mask of which rows are candidates for which families."""
    for batch in _split_batches(
        batches, len(pivots) + len(summary.groups) * sphere.width
    ):
        pivot_dists = _compute_distances(
            sphere.points(batch["vector"], are_queries=False), pivots
        )
        yield batch, summary.needed(pivot_dists, batch["cell"].to_numpy(), pivots)


def _top_k_in_slice(
    queries: pa.Table, data: pa.Table, k: int, width: int, exclude_self: bool
) -> pa.Table:
    """Return the top ``k`` rows of a data slice for each query in a group, breaking ties by lowest id."""
    data = data.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    left = _to_padded_matrix(queries["vector"], width)
    right = _to_padded_matrix(data["vector"], width).T
    # Floating-point matrix multiplication is much faster, and is exact as long as no sum can exceed 2**53.
    if (
        width * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
        < 2**53
    ):
        left = left.astype(float)
        right = right.astype(float)
    results = [np.empty((3, 0), np.int64)]
    k = min(k, len(data))
    batch_size = max(1, MAX_MATRIX_ELEMENTS // max(len(data), 1))
    for start in range(0, len(queries) if k else 0, batch_size):
        ids = query_ids[start : start + batch_size]
        scores = (left[start : start + batch_size] @ right).astype(np.int64)
        if exclude_self:
            scores[ids[:, None] == data_ids] = NO_SCORE
        cutoff = np.maximum(np.partition(scores, -k, axis=1)[:, [-k]], NO_SCORE + 1)
        rows, columns = np.nonzero(scores >= cutoff)
        columns = columns[np.lexsort((-scores[rows, columns], rows))]
        is_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        results.append(
            np.stack([ids[rows], data_ids[columns], scores[rows, columns]])[:, is_top_k]
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def partition_join_inputs(
    queries: DataFrame,
    data: DataFrame,
    sphere: UnitSphereTransform,
    k: int,
    config: JoinSizeConfig = JoinSizeConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Replicate the queries and data, adding the join keys ``family``, ``group`` and ``slice``.

    Each family's queries are hash-partitioned into groups and its candidate data into slices, so dense cells and
    heavily duplicated vectors do not cause skew.
    """
    spark = queries.sparkSession
    pivot_count = min(math.isqrt(data.count()), config.max_pivots)
    pivot_sample = data.orderBy(xxhash64("vec_id")).limit(pivot_count).toArrow()
    pivots = np.unique(sphere.points(pivot_sample["vector"], are_queries=False), axis=0)
    queries = _assign_cells(queries, sphere, pivots, True)
    data = _assign_cells(data, sphere, pivots, False)
    summary = _summarize_query_cells(queries, data, pivots, k, config.group_queries)

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros_like(summary.groups)
        for _, candidate_mask in _iter_candidate_masks(
            batches, sphere, pivots, summary
        ):
            counts += candidate_mask.sum(axis=0)
        yield {"family": np.arange(len(counts)), "copies": counts}

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch, candidate_mask in _iter_candidate_masks(
            batches, sphere, pivots, summary
        ):
            rows, families = np.nonzero(candidate_mask)
            yield {
                "vec_id": batch["vec_id"].take(rows),
                "vector": batch["vector"].take(rows),
                "family": families,
            }

    candidate_counts = (
        map_batches(data, count_candidates, "family int, copies long")
        .groupBy("family")
        .sum("copies")
        .toArrow()
    )
    min_slices = math.ceil(spark.sparkContext.defaultParallelism / summary.groups.sum())
    slice_counts = np.maximum(
        -(-candidate_counts.sort_by("family")[1].to_numpy() // config.slice_rows),
        min_slices,
    )
    # Both broadcast tables have at most one row per pivot.
    cell_families = spark.createDataFrame(
        pa.table({"cell": summary.cells, "family": summary.families}),
        "cell int, family int",
    )
    bucket_counts = pa.table(
        {
            "family": np.arange(len(slice_counts)),
            "groups": summary.groups,
            "slices": slice_counts,
        }
    )
    bucket_counts = spark.createDataFrame(
        bucket_counts, "family int, groups int, slices int"
    )

    def add_salt_keys(df: DataFrame, hash_col: str, explode_col: str) -> DataFrame:
        salt_exprs = (
            f"pmod(hash(vec_id), {hash_col}s) AS {hash_col}",
            f"explode(sequence(0, {explode_col}s - 1)) AS {explode_col}",
        )
        return df.join(broadcast(bucket_counts), "family").selectExpr(
            "vec_id", "vector", "family", *salt_exprs
        )

    return (
        add_salt_keys(queries.join(broadcast(cell_families), "cell"), "group", "slice"),
        add_salt_keys(
            map_batches(data, replicate, "vec_id long, vector array<long>, family int"),
            "slice",
            "group",
        ),
    )


def top_k_join(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    exclude_self: bool = False,
    config: JoinSizeConfig = JoinSizeConfig(),
) -> DataFrame:
    """Return each query's top ``k`` data rows by inner product (or all, if fewer), breaking ties by lowest id.

    Both inputs have ``vec_id`` and an integer ``vector``. The output has ``query_id``, a 1-based ``rank``, ``vec_id``
    and ``score``. With ``exclude_self``, the data row with the query's id is excluded. Rows with a null id, vector or
    component are dropped, rows sharing an id are deduplicated to the lowest-sorting vector, and shorter vectors are
    zero-padded. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    queries = _clean_vectors(queries)
    data = _clean_vectors(data)
    (query_count, query_width, query_norm), (data_count, data_width, data_norm) = (
        _compute_vector_stats(queries),
        _compute_vector_stats(data),
    )
    if not query_count or not data_count:
        return queries.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )
    if query_norm * data_norm >= 2**63:
        raise OverflowError("the inner products of these vectors may not fit 64 bits")
    width = max(query_width, data_width)
    queries, data = partition_join_inputs(
        queries, data, UnitSphereTransform(width, data_norm), k + exclude_self, config
    )
    join_keys = ["family", "group", "slice"]
    cogrouped = (
        repartition_by_keys(queries, join_keys)
        .groupBy(join_keys)
        .cogroup(repartition_by_keys(data, join_keys).groupBy(join_keys))
    )
    schema = "query_id long, vec_id long, score long"
    candidates = cogrouped.applyInArrow(
        lambda query_group, data_slice: _top_k_in_slice(
            query_group, data_slice, k, width, exclude_self
        ),
        schema,
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
