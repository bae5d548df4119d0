"""Store token sequences as length-delimited binary records, with a separate offset index for shuffled reads.

A record is framed as follows, with all numbers little-endian::

    uint64 length | uint32 masked CRC-32 of the length | payload | uint32 masked CRC-32 of the payload

The payload is ``int64 doc_id | uint8 bytes per id (2 or 4) | ids``. A dataset is a folder with the record files in
``data`` and two Parquet tables: ``index`` locates every record and ``shards`` lists the files in order.

Each task attempt writes uniquely named files, and readers open only those listed in the committed tables. A failed
or speculative attempt can therefore leave an orphaned file, but never causes missing or duplicate records.
"""

import math
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, xxhash64

from demandcast.llm.tokens import (
    Vocabulary,
    compute_checksums,
    iter_id_arrays,
    map_encoded,
)
from demandcast.llm.workers import resolve_filesystem, to_list_array, map_batches
from demandcast.session import task_count
from demandcast.sources import files

LENGTH_STRUCT = struct.Struct("<Q")
CHECKSUM_STRUCT = struct.Struct("<I")
PAYLOAD_HEADER_STRUCT = struct.Struct("<qB")
# Standard CRC masking constant, added after rotating the checksum right by 15 bits.
MASK_DELTA = 0xA282EAD8

BUFFER_BYTES = 2**20
BATCH_TOKENS = 2**21
SHARD_RECORDS = 2**17

INDEX_SCHEMA = "doc_id long, shard int, file string, offset long, record_bytes long, shard_start long, n_tokens long"
SHARDS_SCHEMA = "shard int, file string, records long, n_tokens long, start long"
SUMMARIES_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
SEQUENCES_SCHEMA = f"{SUMMARIES_SCHEMA}, ids array<int>"

# (document id, token offset in the dataset, token ids)
TokenSequence = tuple[int, int, np.ndarray]


class CorruptRecord(ValueError):
    """Raised when a record is truncated or fails checksum verification."""


def _masked_checksum(content: bytes) -> bytes:
    """Return the masked CRC-32 of ``content``. Masking keeps it effective on data with embedded checksums."""
    crc = zlib.crc32(content)
    return CHECKSUM_STRUCT.pack(((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF)


def serialize_record(doc_id: int, ids: np.ndarray) -> bytes:
    """Serialize one record, using two bytes per token id if all ids fit and four otherwise."""
    bytes_per_id = 2 if ids.max(initial=0) < 2**16 else 4
    payload = (
        PAYLOAD_HEADER_STRUCT.pack(doc_id, bytes_per_id)
        + ids.astype(f"<u{bytes_per_id}").tobytes()
    )
    length = LENGTH_STRUCT.pack(len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def _read_and_verify(stream: BinaryIO, size: int) -> bytes:
    content = stream.read(size)
    if len(content) < size or stream.read(CHECKSUM_STRUCT.size) != _masked_checksum(
        content
    ):
        raise CorruptRecord("a record is cut short or does not match its checksum")
    return content


def deserialize_record(stream: BinaryIO) -> tuple[int, np.ndarray]:
    """Read the next record from ``stream``, verify both checksums, and return its document id and token ids."""
    payload = _read_and_verify(
        stream, *LENGTH_STRUCT.unpack(_read_and_verify(stream, LENGTH_STRUCT.size))
    )
    doc_id, bytes_per_id = PAYLOAD_HEADER_STRUCT.unpack_from(payload)
    return doc_id, np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=PAYLOAD_HEADER_STRUCT.size
    )


def export_tokens(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, shards: int | None = None
) -> None:
    """Tokenize documents and write them in ascending ``doc_id`` order to a new dataset of at most ``shards`` files.

    By default the file count scales with the corpus, so that each file holds at most about ``SHARD_RECORDS`` records.

    A null or empty text yields a record containing only the end token. Rows with a duplicate ``doc_id`` each get a
    record, ordered by text hash; rows with a null ``doc_id`` are dropped. Empty input produces no record files.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)

    def write_shard(batches: Iterator[dict]) -> Iterator[dict]:
        if (batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        file_name = f"data/{shard:06d}-{uuid.uuid4().hex}.records"
        fs, root = resolve_filesystem(folder)
        fs.create_dir(f"{root}/data")
        byte_offset = token_offset = 0
        with fs.open_output_stream(
            f"{root}/{file_name}", buffer_size=BUFFER_BYTES
        ) as stream:
            while batch is not None:
                entries = []
                for doc_id, ids in zip(
                    batch["doc_id"].to_pylist(), iter_id_arrays(batch["ids"])
                ):
                    size = stream.write(serialize_record(doc_id, ids))
                    entries.append(
                        (
                            doc_id,
                            shard,
                            file_name,
                            byte_offset,
                            size,
                            token_offset,
                            len(ids),
                        )
                    )
                    byte_offset, token_offset = byte_offset + size, token_offset + len(
                        ids
                    )
                column_names = [
                    "doc_id",
                    "shard",
                    "file",
                    "offset",
                    "record_bytes",
                    "shard_start",
                    "n_tokens",
                ]
                yield dict(zip(column_names, zip(*entries)))
                batch = next(batches, None)

    # Sort before tokenizing, because range partitioning scans its input a second time to sample the boundaries.
    sort_keys = ["doc_id", xxhash64("text")]
    texts = docs.select("doc_id", "text").filter(isnotnull("doc_id"))
    shards = shards or max(task_count(spark), math.ceil(texts.count() / SHARD_RECORDS))
    sorted_df = texts.repartitionByRange(shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    map_encoded(sorted_df, vocabulary, write_shard, INDEX_SCHEMA).write.parquet(
        files.child(folder, "index")
    )
    aggregations = [count("*").alias("records"), F.sum("n_tokens").alias("n_tokens")]
    shard_stats = read_index(spark, folder).groupBy("shard", "file").agg(*aggregations)
    # The unpartitioned window processes only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_stats.withColumn("start", start).write.parquet(files.child(folder, "shards"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: each record's ``file``, byte ``offset``, size and token offset in the file (``shard_start``)."""
    return spark.read.schema(INDEX_SCHEMA).parquet(files.child(folder, "index"))


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shard table: each file's record count, token count and token offset in the dataset (``start``)."""
    return spark.read.schema(SHARDS_SCHEMA).parquet(files.child(folder, "shards"))


def _get_reader_task_count(shards: DataFrame) -> int:
    """Return a task count of at least one per file, to limit recomputation after executor loss at any dataset size."""
    return max(task_count(shards.sparkSession), shards.count())


def _sequences_to_columns(sequences: Iterable[TokenSequence]) -> dict:
    doc_ids, starts, id_arrays = zip(*sequences)
    lengths = np.array([len(id_array) for id_array in id_arrays])
    ids = to_list_array(np.concatenate(id_arrays).astype(np.int32), lengths)
    return {
        "doc_id": doc_ids,
        "start": starts,
        "n_tokens": lengths,
        "ids_crc32": compute_checksums(ids),
        "ids": ids,
    }


def read_records(spark: SparkSession, folder: str, keep_ids: bool = True) -> DataFrame:
    """Scan a dataset, returning ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids_crc32`` and ``ids``.

    A corrupt or truncated file fails the read. If ``keep_ids`` is false, ids are read and verified but not returned.
    """
    folder = files.qualify_path(spark, folder)

    def scan_file(shard: dict) -> Iterator[TokenSequence]:
        fs, root = resolve_filesystem(folder)
        start = shard["start"]
        with fs.open_input_stream(
            f"{root}/{shard['file']}", buffer_size=BUFFER_BYTES
        ) as stream:
            for _ in range(shard["records"]):
                doc_id, ids = deserialize_record(stream)
                yield doc_id, start, ids
                start += len(ids)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            for _, sequences in groupby(
                scan_file(shard), lambda sequence: sequence[1] // BATCH_TOKENS
            ):
                yield _sequences_to_columns(sequences)

    shards = read_shards(spark, folder)
    partitioned_df = shards.repartitionByRange(_get_reader_task_count(shards), "shard")
    return map_batches(
        partitioned_df,
        scan_partition,
        SEQUENCES_SCHEMA if keep_ids else SUMMARIES_SCHEMA,
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Return the same rows as ``read_records`` in a random order determined by ``seed``.

    Only the index is shuffled; each record is then fetched by its offset.
    """
    folder = files.qualify_path(spark, folder)

    def fetch_records(entries: list[dict]) -> list[TokenSequence]:
        fs, root = resolve_filesystem(folder)
        locations = sorted(
            (entry["file"], entry["offset"], entry["record_bytes"]) for entry in entries
        )
        token_ids = {}
        for file_name, file_locations in groupby(
            locations, lambda location: location[0]
        ):
            with fs.open_input_file(f"{root}/{file_name}") as source:
                for _, offset, size in file_locations:
                    token_ids[file_name, offset] = deserialize_record(
                        pa.BufferReader(source.read_at(size, offset))
                    )[1]
        return [
            (entry["doc_id"], entry["start"], token_ids[entry["file"], entry["offset"]])
            for entry in entries
        ]

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            chunk_ids = np.cumsum(batch["n_tokens"].to_numpy()) // BATCH_TOKENS
            for chunk_id in np.unique(chunk_ids):
                yield _sequences_to_columns(
                    fetch_records(batch.filter(chunk_ids == chunk_id).to_pylist())
                )

    shards = read_shards(spark, folder)
    index_df = read_index(spark, folder).join(shards.select("shard", "start"), "shard")
    index_df = index_df.withColumn("start", col("start") + col("shard_start"))
    sort_keys = [xxhash64(lit(seed), "doc_id", "start"), "shard", "offset"]
    shuffled_df = index_df.repartitionByRange(
        _get_reader_task_count(shards), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return map_batches(shuffled_df, fetch_batches, SEQUENCES_SCHEMA)
