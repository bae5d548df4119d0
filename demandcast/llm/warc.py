"""Write web pages to WARC archives with payload deduplication, and read them back."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    count,
    format_string,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    nullif,
    regexp_replace,
    replace,
    sha1,
    sha2,
    spark_partition_id,
    unhex,
    when,
)

from demandcast.llm.warc_source import MAX_FILE_BYTES, SPLIT_BYTES, WarcDataSource
from demandcast.llm.workers import ship_package
from demandcast.sources import files
from demandcast.sources.scratch import materialize

# Smaller payloads are not worth deduplicating with a revisit record.
MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def register(spark: SparkSession) -> None:
    """Register the ``warc`` data source and enable filter pushdown for Python data sources in the session."""
    ship_package(spark.sparkContext)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    payloads: bool = True,
) -> DataFrame:
    """Read a file or folder as one row per record: the main header columns, all ``headers``, ``file`` and ``payload``.

    Header column predicates in ``where`` are pushed down and evaluated before a record's block is read.
    """
    register(spark)
    options = {
        "payloads": payloads,
        "pushDown": True,
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    records = spark.read.format("warc").load(files.qualify_path(spark, path), **options)
    # The non-deterministic filter blocks pushdown of later filters, so all scans of the result push the same ones.
    return (records if where is None else records.filter(where)).filter(
        spark_partition_id() >= 0
    )


def write_warc(
    records: DataFrame,
    folder: str,
    max_file_bytes: int = MAX_FILE_BYTES,
    split_bytes: int = SPLIT_BYTES,
) -> None:
    """Append rows of header columns (named as in ``read_warc``) and a binary ``block`` to a folder of archives.

    Files can be read in parallel in splits of about ``split_bytes``. Existing archives in the folder remain readable.
    """
    spark = records.sparkSession
    register(spark)
    writer = (
        records.write.format("warc")
        .mode("append")
        .options(maxFileBytes=max_file_bytes, splitBytes=split_bytes)
    )
    writer.save(files.qualify_path(spark, folder))


def _record_id(page_id: Column | str, content_hash: Column | str) -> Column:
    """Build a deterministic name-based UUID, so that a revisit can reference its response without a lookup."""
    digest = sha2(concat_ws(":", page_id, F.hex(content_hash)), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _target_uri() -> Column:
    """Return the page URL with header-breaking whitespace percent-encoded, falling back to a URN of the page id."""
    uri = coalesce(
        nullif(make_valid_utf8("url"), lit("")), concat(lit("urn:page:"), "page_id")
    )
    for character in "\r\n\t ":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return uri


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Convert each row of ``page_id``, ``url`` and ``html`` into a record for ``write_warc``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the ``response``
    and the others become ``revisit`` records. Null html is treated as an empty payload. Duplicate rows are kept and
    share a record id; rows with a null page id are dropped.
    """
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        "page_id", _target_uri().alias("target_uri"), payload.alias("payload")
    )
    pages = pages.filter(isnotnull("page_id")).withColumn(
        "content", unhex(sha2("payload", 256))
    )
    eligible = materialize(
        pages.filter(length("payload") >= min_revisit_bytes)
        .select("page_id", "content")
        .distinct()
    )
    originals = eligible.groupBy("content").agg(
        F.max("page_id").alias("original_id"), count("*").alias("pages")
    )
    originals = materialize(originals.filter("pages > 1").drop("pages"))
    revisits = materialize(
        eligible.join(originals, "content").filter("page_id < original_id")
    )

    # Include page_id in the join key to avoid skew when, say, a third of all pages share one payload.
    is_revisit = isnotnull("original_id")
    http_header = format_string(HTTP_HEADER_TEMPLATE, length("payload")).cast("binary")
    return pages.join(revisits, ["page_id", "content"], "left").select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id", "content").alias("record_id"),
        lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        "target_uri",
        "page_id",
        concat(lit("sha1:"), sha1("payload")).alias("payload_digest"),
        when(is_revisit, REVISIT_PROFILE).alias("profile"),
        when(is_revisit, _record_id("original_id", "content")).alias("refers_to"),
        lit("application/http; msgtype=response").alias("content_type"),
        when(is_revisit, http_header)
        .otherwise(concat(http_header, "payload"))
        .alias("block"),
    )


def archive_pages(
    pages: DataFrame, folder: str, captured_at: datetime | None = None
) -> None:
    """Archive pages using ``build_page_records``, timestamped now by default. Empty input writes an empty archive."""
    write_warc(build_page_records(pages, captured_at or datetime.now(UTC)), folder)


def read_page_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``payload_bytes``, ``payload_digest`` (SHA-1), ``record_type`` and ``refers_to`` for each archived page.

    Size and digest are computed from the stored payload. A revisit takes them from the referenced response, and
    ``refers_to`` holds that response's page id. All three are null if the response is missing from the archives.
    """
    payload_stats = [
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    ]
    responses = read_warc(spark, folder, "record_type = 'response'")
    responses = materialize(
        responses.select("page_id", *payload_stats, "record_type", "record_id")
    )
    originals = materialize(
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = read_warc(spark, folder, "record_type = 'revisit'", payloads=False)
    references = revisits.selectExpr("page_id", "record_type", "refers_to AS record_id")
    resolved = references.join(originals, "record_id", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("record_id")
