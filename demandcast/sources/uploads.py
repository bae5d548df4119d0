"""Parser for sales files uploaded by shops. Each input row holds the full, unquoted CSV text of one file.

Each file has its own header and any line may be malformed, so lines are validated individually and
invalid ones are flagged rather than silently dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField

from demandcast.functions.labels import first_match
from demandcast.functions.numbers import finite
from demandcast.session import repartition_by_keys
from demandcast.sources.schemas import SALES, SALES_COLUMNS

CHUNK_LINES = 2048

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def parse_uploads(uploads_df: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Split files into numbered lines and parse them into typed columns. Supports batch and streaming input.

    Returns ``file_id``, ``line_no``, ``status``, ``raw_text`` and the sales columns, which are null unless
    the status is ``ok``. Every file, even a null or empty one, produces line 1 with status ``header``. Each
    subsequent non-empty line gets the first matching status:

    * ``bad_header``: a sales column is missing or duplicated in the header;
    * ``bad_width``: the line's field count differs from the header's;
    * ``bad_value``: a number is not in plain decimal notation or does not fit its type;
    * ``ok``: the line is valid. Empty fields, and ``NaN`` in a measure, are parsed as nulls.
    """
    lines_df = _split_into_numbered_lines(uploads_df, chunk_lines).withColumn(
        "fields", split("raw_text", ",")
    )
    raw_fields_df = lines_df.withColumns(
        {
            f"{name}_text": expr(f"get(fields, positions[{index}])")
            for index, name in enumerate(SALES_COLUMNS)
        }
    )
    parsed_df = raw_fields_df.withColumns(
        {field.name: _parse_field(field) for field in SALES}
    )
    status = first_match(
        {
            "header": col("line_no") == 1,
            "bad_header": ~col("header_ok"),
            "bad_width": size("fields") != col("width"),
            "bad_value": greatest(*map(_is_unparseable, SALES)),
        },
        otherwise="ok",
    )
    is_ok = col("status") == "ok"
    return parsed_df.withColumn("status", status).select(
        "file_id",
        "line_no",
        "status",
        "raw_text",
        *(when(is_ok, col(name)).alias(name) for name in SALES_COLUMNS),
    )


def _split_into_numbered_lines(uploads_df: DataFrame, chunk_lines: int) -> DataFrame:
    """Explode files into lines with header metadata, repartitioning by chunk to avoid skew from large files."""
    text = regexp_replace(coalesce("csv_text", lit("")), _BYTE_ORDER_MARK, "")
    chunk_starts = f"sequence(1, size(lines), {chunk_lines})"
    chunks_df = uploads_df.select(
        "file_id", split(text, r"\r?\n").alias("lines")
    ).select(
        "file_id",
        split(col("lines")[0], ",").alias("header"),
        posexplode(
            expr(f"transform({chunk_starts}, at -> slice(lines, at, {chunk_lines}))")
        ).alias("chunk_no", "chunk"),
    )
    sales_headers = F.filter("header", lambda name: name.isin(SALES_COLUMNS))
    annotated_chunks_df = repartition_by_keys(
        chunks_df, ["file_id", "chunk_no"]
    ).withColumns(
        {
            "width": size("header"),
            "header_ok": sort_array(sales_headers) == lit(sorted(SALES_COLUMNS)),
            "positions": array(
                *(
                    expr(f"int(array_position(header, '{name}')) - 1")
                    for name in SALES_COLUMNS
                )
            ),
        }
    )
    return (
        annotated_chunks_df.select("*", posexplode("chunk").alias("offset", "raw_text"))
        .withColumn(
            "line_no", col("chunk_no").cast("long") * chunk_lines + col("offset") + 1
        )
        .filter("line_no = 1 OR raw_text != ''")
    )


def _parse_field(field: StructField) -> Column:
    text = col(f"{field.name}_text")
    if field.dataType == StringType():
        return nullif(text, lit(""))
    if field.dataType == DoubleType():
        return when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(field.dataType))


def _is_unparseable(field: StructField) -> Column:
    null_values = ["", "NaN"] if field.dataType == DoubleType() else [""]
    return isnull(field.name) & ~col(f"{field.name}_text").isin(null_values)
