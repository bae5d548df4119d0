"""Format canonical chat turns as training text with a loss mask, and parse that text back into turns.

A turn is serialized as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Within the text, any
``<`` and ``|`` separated by zero or more backslashes are escaped with one extra backslash, so content cannot be
mistaken for a turn marker. All other characters are unchanged. Roles are URL-encoded.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    isnull,
    lit,
    make_valid_utf8,
    regexp_replace,
    sort_array,
    struct,
    url_encode,
    when,
)

from demandcast.llm.chat_layouts import to_json_records, normalize_turns
from demandcast.llm.workers import map_batches
from demandcast.operators.skew import join_summary
from demandcast.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
ESCAPED_MARKER_PATTERN = re.compile(r"<\\(\\*+\|)")

# Conversations that exceed either limit are not aggregated into a single row.
MAX_ROW_CHARS = 2**22
MAX_ROW_TURNS = 1000

TURN_SORT_COLUMNS = ["position", "step", "text"]
DIGEST_COLUMN_TYPES = {
    "conv_id": "long",
    "n_turns": "long",
    "turns_sha256": "string",
    "loss_chars": "long",
    "loss_sha256": "string",
    "formatted_chars": "long",
}


def escape(text: Column | str) -> Column:
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: str) -> str:
    return ESCAPED_MARKER_PATTERN.sub(r"<\1", text)


def parse_turns(formatted_text: str) -> list[tuple[str, str]]:
    """Return the role and unescaped text of each turn."""
    return [
        (unquote_plus(role), unescape(text))
        for role, text in TURN_PATTERN.findall(formatted_text)
    ]


def _build_segments(turns_df: DataFrame, loss_role: str) -> DataFrame:
    """Build a ``segment`` struct per turn: sort keys, formatted text and, for ``loss_role``, the content offset."""
    role = coalesce("role", lit(""))
    header = concat(lit(TURN_START), url_encode(role), lit("\n"))
    segment = struct(
        isnull("position").alias("unplaced"),
        "position",
        "step",
        concat(
            header, escape(make_valid_utf8(coalesce("text", lit("")))), lit(TURN_END)
        ).alias("text"),
        when(role == loss_role, F.length(header).cast("long")).alias("loss_start"),
    )
    return turns_df.select("conv_id", segment.alias("segment"))


def _concat_segments(segments: Column) -> list[Column]:
    """Concatenate a sorted segment array into the ``position``, ``step``, ``text`` and ``loss_spans`` columns."""

    def merge_segment(acc: Column, segment: Column) -> Column:
        length = acc.chars + F.length(segment.text)
        span = struct(
            (acc.chars + segment.loss_start).alias("start"),
            (length - len(TURN_END)).alias("end"),
        )
        spans = when(isnull(segment.loss_start), acc.spans).otherwise(
            array_append(acc.spans, span)
        )
        return struct(length.alias("chars"), spans.alias("spans"))

    initial = struct(lit(0), array()).cast(
        "struct<chars: long, spans: array<struct<start: long, end: long>>>"
    )
    return [
        segments[0]["position"].alias("position"),
        segments[0]["step"].alias("step"),
        array_join(segments["text"], "").alias("text"),
        aggregate(segments, initial, merge_segment, lambda acc: acc.spans).alias(
            "loss_spans"
        ),
    ]


def format_chats(
    turns_df: DataFrame,
    loss_role: str = "assistant",
    max_chars: int = MAX_ROW_CHARS,
    max_turns: int = MAX_ROW_TURNS,
) -> DataFrame:
    """Format each conversation as one row with its ``text`` and the ``loss_spans`` (in code points) of ``loss_role``.

    Turns are sorted by ``position`` (nulls last), ``step`` and then formatted text. Duplicate turns are kept, a null
    role or text becomes an empty string, and turns with a null ``conv_id`` form one conversation.

    Aggregated rows have ``whole`` set to true. A conversation that exceeds either limit is never aggregated: it keeps
    one row per turn with ``whole`` set to false, and concatenating those rows in the same order gives its text.
    """
    segments_df = _build_segments(turns_df, loss_role)
    sizes_df = segments_df.groupBy("conv_id").agg(
        count("*").alias("turns"), F.sum(F.length("segment.text")).alias("chars")
    )
    oversized_df = materialize(
        sizes_df.filter((col("turns") > max_turns) | (col("chars") > max_chars)).select(
            "conv_id"
        )
    )
    aggregated_df = (
        join_summary(segments_df, oversized_df, ["conv_id"], "left_anti")
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list("segment")).alias("segments"),
            lit(True).alias("whole"),
        )
    )
    per_turn_df = join_summary(
        segments_df, oversized_df, ["conv_id"], "left_semi"
    ).selectExpr("conv_id", "array(segment)", "false")
    return aggregated_df.union(per_turn_df).select(
        "conv_id", *_concat_segments(col("segments")), "whole"
    )


def _compute_digest(conv_id: int | None, rows: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for row in rows:
        formatted_chars += len(row["text"])
        for role, text in parse_turns(row["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in row["loss_spans"]:
            loss_text = unescape(row["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def digest_formatted_chats(formatted_df: DataFrame) -> DataFrame:
    """Parse and hash the output of ``format_chats``, for verifying that content and turn boundaries are preserved.

    Returns one row per conversation with ``n_turns``, ``turns_sha256`` (over each turn's role, newline, text, newline),
    ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss spans) and ``formatted_chars``.
    Conversations split across multiple rows are hashed incrementally.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _compute_digest(conv_id, group)
            for conv_id, group in groupby(rows, lambda row: row["conv_id"])
        )
        return (
            dict(zip(DIGEST_COLUMN_TYPES, zip(*chunk)))
            for chunk in batched(digests, 10_000)
        )

    schema = ", ".join(map(" ".join, DIGEST_COLUMN_TYPES.items()))
    per_turn_df = formatted_df.filter("NOT whole").repartition("conv_id")
    per_turn_df = per_turn_df.sortWithinPartitions(
        "conv_id", isnull("position"), *TURN_SORT_COLUMNS
    )
    return map_batches(formatted_df.filter("whole"), compute_digests, schema).union(
        map_batches(per_turn_df, compute_digests, schema)
    )


def conversation_digests(conversations_df: DataFrame) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, then apply ``digest_formatted_chats``."""
    turns_df = normalize_turns(
        to_json_records(conversations_df, "turn", ["role", "text"])
    )
    return digest_formatted_chats(format_chats(turns_df))
