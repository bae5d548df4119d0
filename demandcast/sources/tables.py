"""Batch and streaming readers for the input tables of a forecast run."""

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from demandcast.sources import files
from demandcast.sources.schemas import INPUTS

# Process a backlog in micro-batches of this size to limit reprocessing after a restart.
BATCH_BYTES = 64 * 2**30


def table_path(folder: str, name: str) -> str:
    return files.child(folder, f"{name}.parquet")


def read_columns(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read ``columns`` from a Parquet table with their stored types. Raise ``ValueError`` if any are missing."""
    df = spark.read.parquet(path)
    actual_columns = {column.lower() for column in df.columns}
    if missing := [column for column in columns if column not in actual_columns]:
        raise ValueError(f"{path} lacks the columns {missing}")
    return df.selectExpr(*columns)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder of files, with its declared schema."""
    path = table_path(data_dir, name)
    # With an explicit schema, an empty folder left by a failed load would silently read as an empty table.
    if not files.has_data(spark, path):
        raise FileNotFoundError(f"{path} holds no data files")
    # Likewise, missing columns would silently read as nulls.
    read_columns(spark, path, INPUTS[name].names)
    return spark.read.schema(INPUTS[name]).parquet(path)


def verify_columns(spark: SparkSession, data_dir: str) -> None:
    """Fail fast, before any job starts, if an input table in ``data_dir`` is missing a declared column."""
    for name, schema in INPUTS.items():
        path = table_path(data_dir, name)
        if files.has_data(spark, path):
            read_columns(spark, path, schema.names)


def stream_input(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the files of an input table as they arrive, reading about ``batch_bytes`` per micro-batch."""
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so pass a single file as a glob that matches it.
        path = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(INPUTS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


class Tables:
    """Input tables by name, loaded lazily so that only the tables a job reads need to exist.

    Use ``Tables(spark.table)`` to load from a catalog or ``Tables.from_folder`` to load from Parquet files.
    """

    def __init__(self, loader: Callable[[str], DataFrame]) -> None:
        self._load = cache(loader)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Tables":
        return cls(partial(read_input, spark, data_dir))

    def __getitem__(self, name: str) -> DataFrame:
        return self._load(name)

    @property
    def sales(self) -> DataFrame:
        return self["daily_sales"]

    @property
    def items(self) -> DataFrame:
        return self["item_catalog"]

    @property
    def categories(self) -> DataFrame:
        return self["item_categories"]

    @property
    def shops(self) -> DataFrame:
        return self["shops"]

    @property
    def requests(self) -> DataFrame:
        return self["forecast_requests"]
