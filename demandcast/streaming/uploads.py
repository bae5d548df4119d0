"""Streaming ingestion of sales files uploaded by shops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from demandcast.functions.labels import first_match
from demandcast.functions.numbers import total
from demandcast.operators.cleaning import is_valid_sale
from demandcast.settings import DEFAULTS, Settings
from demandcast.sources.outputs import Outputs
from demandcast.sources.tables import stream_input
from demandcast.sources.uploads import parse_uploads
from demandcast.streaming.sinks import run_stream

ROUTES = ("kept", "rejected", "malformed")


def stream_sales_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> DataFrame:
    """Ingest sales files as they arrive and return each file's line counts by route.

    Lines are appended to ``routed_lines``, partitioned into ``route=kept`` (valid, typed sales), ``route=rejected``
    (well formed, but outliers, returns or incomplete) and ``route=malformed``; the last two retain their raw text.
    ``route=header`` records every file, even an empty one. A single file sink commits all routes atomically.
    """
    outputs = Outputs(spark, output_dir)
    status, route = col("status"), col("route")
    route_conditions = {
        "header": status == "header",
        "malformed": status != "ok",
        "kept": is_valid_sale(settings),
    }
    lines = (
        parse_uploads(stream_input(spark, data_dir, "sales_files"))
        .withColumn("route", first_match(route_conditions, otherwise="rejected"))
        .withColumn("raw_text", when(route != "kept", col("raw_text")))
    )
    output_path = outputs.claim("routed_lines.parquet")
    writer = (
        lines.writeStream.format("parquet")
        .partitionBy("route")
        .option("path", output_path)
    )
    run_stream(spark, writer, outputs.path("_checkpoints", "routed_lines"), every)
    return (
        outputs.read("routed_lines", lines.schema)
        .groupBy("file_id")
        .agg(
            *(count_if(route == name).alias(f"{name}_rows") for name in ROUTES),
            total(when(route == "kept", col("item_cnt_day"))).alias("kept_units"),
        )
    )
