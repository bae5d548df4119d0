"""Utilities for running NumPy and Arrow functions inside Spark tasks on size-bounded batches."""

import io
import re
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from demandcast.sources import files
from demandcast.sources.scratch import make_application_folder

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 2**18


def _iter_module_sources(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


@cache
def ship_package(context: SparkContext) -> None:
    """Distribute this package to the executors once per SparkContext, so they do not need it installed."""
    spark = SparkSession.active()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_sources(
            resources.files("demandcast"), "demandcast"
        ):
            archive.writestr(name, source)
    path = files.child(
        make_application_folder(spark), f"demandcast-{uuid.uuid4().hex}.zip"
    )
    files.write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(files.qualify_path(spark, path))


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of a string array, each up to ``max_bytes``. An oversized value gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(values).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets,
                    max_bytes + (end_offsets[start - 1] if start else 0),
                    "right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def make_text_udf(
    batch_fn: Callable[[list[str]], list | pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from ``batch_fn``, which returns one value per text. Nulls are passed as empty strings."""
    ship_package(SparkSession.active().sparkContext)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_texts(texts: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for row_slice in iter_slices(texts, max_bytes):
            values = batch_fn(
                [
                    (text or b"").decode(errors="replace")
                    for text in texts[row_slice].to_pylist()
                ]
            )
            results.append(
                values.cast(arrow_type)
                if isinstance(values, pa.Array)
                else pa.array(values, arrow_type)
            )
        return pa.concat_arrays(results)

    text_udf = arrow_udf(process_texts, spark_type)
    return lambda text: text_udf(
        (col(text) if isinstance(text, str) else text).cast("binary")
    )


def map_batches(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's Arrow batches and cast the column dicts it yields to ``schema``."""
    ship_package(df.sparkSession.sparkContext)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(batch for batch in batches if batch.num_rows):
            yield from pa.table(columns).select(arrow_schema.names).cast(
                arrow_schema
            ).to_batches()

    return df.mapInArrow(process_partition, spark_schema)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths, dtype=np.int64)], pa.int32()), values
    )


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Hadoop URI."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
