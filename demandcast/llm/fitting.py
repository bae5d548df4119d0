"""Training utilities shared by the classifiers: bounded sampling and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, xxhash64

from demandcast.llm.text import SparseRows
from demandcast.llm.workers import to_list_array, make_text_udf


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text size in bytes for a training sample."""

    documents: int
    text_bytes: int


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Return whether a document is in the deterministic 25% holdout set, which no classifier is trained on."""
    id_col = col(doc_id) if isinstance(doc_id, str) else doc_id
    return coalesce(crc32(id_col.cast("string").cast("binary")) % 4 == 2, lit(False))


def hash_to_unit_interval(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom value between 0 and 1."""
    return xxhash64(*columns) / 2.0**64 + 0.5


def take_bounded_sample(
    df: DataFrame, limits: SampleLimits, priority: Column
) -> DataFrame:
    """Sample distinct rows with non-empty text by ascending ``priority``, up to ``limits`` and without truncation.

    ``priority`` must be a deterministic function of the row's values, so that duplicates share a priority and count
    towards the limits only once.
    """
    size = octet_length("text")
    df = df.filter(size.between(1, limits.text_bytes))
    ranked_df = (
        df.select(priority.alias("priority"), size.alias("size"))
        .distinct()
        .orderBy("priority")
    )
    candidates = ranked_df.limit(limits.documents + 1).toArrow().sort_by("priority")
    cutoff = min(
        limits.documents,
        np.searchsorted(
            np.cumsum(candidates["size"].to_numpy()), limits.text_bytes, "right"
        ),
    )
    sample_df = (
        df
        if cutoff == len(candidates)
        else df.filter(priority < candidates["priority"][cutoff].as_py())
    )
    return sample_df.distinct()


def collect_examples(
    sample: DataFrame, featurize: Callable[[list[str]], SparseRows]
) -> tuple[SparseRows, np.ndarray]:
    """Featurise a bounded sample of ``text`` and ``label`` on the executors and collect it in deterministic order."""

    def featurize_batch(texts: list[str]) -> pa.Array:
        matrix = featurize(texts)
        list_arrays = [
            to_list_array(array, matrix.lengths)
            for array in (matrix.columns, matrix.values)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])

    features = make_text_udf(
        featurize_batch, "columns array<int>, values array<float>"
    )("text")
    examples = sample.select(
        "label", xxhash64("text").alias("order"), features.alias("features")
    )
    table = (
        examples.toArrow()
        .flatten()
        .sort_by([("order", "ascending"), ("label", "ascending")])
    )
    columns, values = (
        pc.list_flatten(table[f"features.{name}"]).to_numpy()
        for name in ("columns", "values")
    )
    lengths = pc.list_value_length(table["features.columns"]).to_numpy()
    return SparseRows(lengths, columns, values), table["label"].to_numpy()


def select_frequent_columns(
    matrix: SparseRows, min_rows: int
) -> tuple[np.ndarray, SparseRows]:
    """Return the indices of columns present in at least ``min_rows`` rows, and the matrix restricted to them."""
    is_frequent = np.bincount(matrix.columns) >= min_rows
    mask = is_frequent[matrix.columns]
    new_indices = (np.cumsum(is_frequent) - 1)[matrix.columns[mask]]
    return np.flatnonzero(is_frequent), SparseRows(
        matrix.row_sums(mask.astype(np.int32)), new_indices, matrix.values[mask]
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    steps: int,
    history_size: int = 8,
) -> np.ndarray:
    """Minimise ``objective``, which returns its value and gradient, using L-BFGS with backtracking line search."""
    value, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=history_size)
    scale = 1 / max(np.linalg.norm(gradient), 1)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction -= alphas[-1] * delta_grad
        direction *= scale
        for delta_x, delta_grad in history:
            direction += (
                alphas.pop() - delta_grad @ direction / (delta_x @ delta_grad)
            ) * delta_x
        for step_size in 0.5 ** np.arange(30):
            next_value, next_gradient = objective(x + step_size * direction)
            if next_value < value + 1e-4 * step_size * (gradient @ direction):
                break
        else:
            break
        delta_x = step_size * direction
        delta_grad = next_gradient - gradient
        improvement = value - next_value
        if delta_x @ delta_grad > 0:
            history.append((delta_x, delta_grad))
            scale = delta_x @ delta_grad / (delta_grad @ delta_grad)
        x = x + delta_x
        value = next_value
        gradient = next_gradient
        if improvement < 1e-6 * abs(value):
            break
    return x
