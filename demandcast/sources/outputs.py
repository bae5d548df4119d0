"""Storage for job outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demandcast.sources import files
from demandcast.sources.scratch import make_application_folder
from demandcast.sources.tables import table_path


class Outputs:
    """Named outputs under one folder. Defaults to a scratch folder that is deleted on application exit.

    A rerun overwrites the outputs of earlier runs. Other files in the folder are never modified.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = str(folder) if folder else make_application_folder(spark)

    def path(self, *names: str) -> str:
        return files.child(self.folder, *names)

    def claim(self, name: str) -> str:
        """Register ``name`` as an overwritable output and return its path. Fail if the path holds unmanaged data."""
        marker_path = self.path("_results", name)
        if not files.exists(self.spark, marker_path):
            if files.exists(self.spark, self.path(name)):
                raise FileExistsError(
                    f"{self.path(name)} was not written by a demandcast job and is left alone"
                )
            files.touch(self.spark, marker_path)
        return self.path(name)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as the Parquet table ``name`` and return a DataFrame that reads it back."""
        writer = (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(*partition_by)
        )
        writer.parquet(self.claim(f"{name}.parquet"))
        return self.read(name, df.schema)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        path = table_path(self.folder, name)
        if schema is None:
            return self.spark.read.parquet(path)
        return self.spark.read.schema(schema).parquet(path).selectExpr(*schema.names)
