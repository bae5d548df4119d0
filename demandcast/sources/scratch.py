"""Intermediate tables, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from demandcast.sources import files

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then gets a folder on its default file system, which is
    removed when the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    folder = _generate_unique_path(files.temporary_root(spark))
    files.make_temporary_folder(spark, folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def _generate_unique_path(parent: str) -> str:
    return files.child(parent, f"demandcast-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block or decorated function when it exits.

    Any DataFrame used after the scope exits must therefore not depend on its scratch data.
    """
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def make_application_folder(spark: SparkSession) -> str:
    """Create an empty folder under the checkpoint root that is deleted on application exit."""
    folder = _generate_unique_path(get_checkpoint_root(spark))
    files.make_temporary_folder(spark, folder)
    return folder


def make_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder, deleted when the enclosing ``scratch_scope`` exits or otherwise on application exit."""
    folder = _generate_unique_path(get_checkpoint_root(spark))
    cleanup = files.make_temporary_folder(spark, folder)
    if scope := _scope.get():
        scope.callback(cleanup)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage, allows column pruning for each consumer, and gives the planner the actual
    size of the result, so it is broadcast when it is under the session's threshold and shuffled otherwise.
    """
    spark = rows.sparkSession
    path = files.child(make_scratch_folder(spark), "rows")
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
