"""Spark session setup, partitioning and concurrency helpers."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# These settings only affect performance. Jobs rely on adaptive query execution (AQE) to handle skew in large joins.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A feature build compiles more stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing month partitions on the driver is faster than the listing job Spark launches for more than 32 paths.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maximum number of values (rows x columns) one task should sort or aggregate: about 200 MB of memory.
TASK_VALUES = 16_000_000

# Narrow numeric rows hit the Arrow batch row limit first, so the per-row byte size check can be skipped.
NARROW_ROW_ARROW_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}

# Aggregating by nearly unique keys keeps most of a task's input in its hash table, which is only fast while small.
SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "8m"}


def build_session(app_name: str = "demandcast") -> SparkSession:
    """Get or create a session with ``SESSION_SETTINGS``. The master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. The overrides must only affect performance, not results."""
    with ExitStack() as stack:
        for key, value in settings.items():
            if (previous_value := spark.conf.get(key, None)) == value:
                continue
            spark.conf.set(key, value)
            if previous_value is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
        yield


def task_count(spark: SparkSession, values: int = 0) -> int:
    """Return the task count for an expensive stage: at least the configured shuffle partitions and one per core.

    ``values`` is the number of values the stage holds in memory. Larger stages get extra waves of tasks to keep
    per-task memory bounded.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    cores = spark.sparkContext.defaultParallelism
    return max(
        int(shuffle_partitions or 1),
        cores,
        cores * math.ceil(values / (cores * TASK_VALUES)),
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], values: int = 0
) -> DataFrame:
    """Hash-partition by ``keys`` before a step that is expensive per row or expands the data to ``values`` values.

    AQE sizes partitions by shuffle bytes and would give such a step too few tasks.
    """
    return rows.repartition(task_count(rows.sparkSession, values), *keys)


def repartition_if_large(
    rows: DataFrame, keys: Sequence[str], values: int
) -> DataFrame:
    """Apply ``repartition_by_keys`` before a step that already shuffles by ``keys``, if ``values > TASK_VALUES``."""
    return repartition_by_keys(rows, keys, values) if values > TASK_VALUES else rows


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Any]], parallelism: int = 4
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    The threads inherit the caller's scratch scope, job group and scheduler pool, so cancelling the caller cancels them.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def create_summary_df(
    spark: SparkSession, rows: Sequence[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of metrics, such as one row per trial, without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table({name: [row[name] for row in rows] for name in struct_type.names}),
        struct_type,
    )
