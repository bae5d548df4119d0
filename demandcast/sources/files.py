"""File system operations missing from the DataFrame API, implemented with the Hadoop FileSystem API."""

from collections.abc import Callable, Iterator
from contextlib import closing
from typing import Any

from pyspark import RDD
from pyspark.sql import SparkSession


def child(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme of the file system it resolves to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, str(path))
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> Iterator[str]:
    """Lazily yield the names matching ``pattern`` in descending order. A missing folder yields nothing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, child(folder, pattern))
    return (
        status.getPath().getName()
        for status in reversed(fs.globStatus(hadoop_path) or [])
    )


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file, or a folder with at least one entry that Spark does not treat as hidden."""
    return is_file(spark, path) or any(list_names(spark, path, "[!_.]*"))


def touch(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so readers can never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def temporary_root(spark: SparkSession) -> str:
    """Return Hadoop's temporary folder on the session's default file system."""
    return qualify_path(spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir"))


def make_temporary_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a new folder that is deleted on application exit, and return a callback that deletes it early."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return cleanup


def make_checkpoint(spark: SparkSession, rows: RDD) -> Callable[[], None]:
    """Checkpoint an RDD that no job has evaluated yet, and return a callback that deletes the checkpoint."""
    if rows.isCheckpointed():
        raise ValueError("the RDD already has a checkpoint")
    rows.checkpoint()
    rows.count()
    fs, hadoop_path = _resolve_hadoop_path(spark, rows.getCheckpointFile())
    return lambda: fs.delete(hadoop_path, True)
