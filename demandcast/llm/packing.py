"""Packing documents into training sequences by bounded-space online best fit.

The rule is that of Csirik and Johnson, "Bounded space on-line bin packing: best is better than first" (2001).
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    flatten,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from demandcast.llm.tokens import Vocabulary, compute_checksums, map_encoded
from demandcast.llm.workers import to_list_array, map_batches
from demandcast.sources.scratch import materialize

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class PackingConfig:
    """The size of a sequence, and how much a packer may keep in view.

    Attributes:
        capacity: Most tokens in a sequence.
        open_bins: Most sequences that a packer can still add to.
        stream_pieces: About how many pieces one packer gets. The streams are packed in parallel.
        max_tasks: With more streams than this, a task packs several in turn. The sequences stay the same.
    """

    capacity: int = 1024
    open_bins: int = 4096
    stream_pieces: int = 16_384
    max_tasks: int = 100_000

    def __post_init__(self) -> None:
        if min(self.capacity, self.open_bins, self.stream_pieces, self.max_tasks) < 1:
            raise ValueError(
                "capacity, open_bins, stream_pieces and max_tasks must be positive"
            )


class OpenBins:
    """At most ``limit`` open bins. Bit ``n`` of ``occupied`` is set when some open bin has ``n`` tokens free."""

    def __init__(self, capacity: int, limit: int) -> None:
        self.capacity, self.limit = capacity, limit
        self.by_free_space: dict[int, list[int]] = defaultdict(list)
        self.occupied = self.open = self.opened = 0

    def _take_fullest(self, least_free: int) -> tuple[int, int]:
        """Remove the fullest bin with at least this much room; return its number and its free space."""
        fitting = self.occupied >> least_free
        free = least_free + (fitting & -fitting).bit_length() - 1
        number = self.by_free_space[free].pop()
        if not self.by_free_space[free]:
            self.occupied ^= 1 << free
        self.open -= 1
        return number, free

    def place(self, length: int) -> tuple[int, int]:
        """The bin and offset of the next piece. If it fits nowhere and all bins are in use, the fullest closes."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece must have 1 to {self.capacity} tokens, not {length}"
            )
        if self.occupied >> length:
            number, free = self._take_fullest(length)
        else:
            if self.open == self.limit and length < self.capacity:
                self._take_fullest(1)
            number, free = self.opened, self.capacity
            self.opened += 1
        if left := free - length:
            self.by_free_space[left].append(number)
            self.occupied |= 1 << left
            self.open += 1
        return number, self.capacity - free


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, keep_ids: bool = True
) -> DataFrame:
    """Encode whole texts and cut them into pieces of ``capacity`` ids, of which only the first may be shorter.

    Gives ``doc_id``, ``piece`` (from 0), ``start`` (in the document), ``length``, ``ids_crc32`` and, if kept, ``ids``.
    """

    def cut(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            sizes = batch["ids"].value_lengths().to_numpy().astype(np.int64)
            counts = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(row)) - (np.cumsum(counts) - counts)[row]
            stop = sizes[row] - (counts[row] - 1 - piece) * capacity
            start = np.maximum(stop - capacity, 0)
            ids = to_list_array(batch["ids"].flatten(), stop - start)
            place = {
                "doc_id": batch["doc_id"].take(row),
                "piece": piece,
                "start": start,
                "length": stop - start,
            }
            yield {**place, "ids_crc32": compute_checksums(ids), "ids": ids}

    return map_encoded(
        docs,
        vocabulary,
        cut,
        f"{PIECES_SCHEMA}, ids array<int>" if keep_ids else PIECES_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of ``cut_pieces``, with or without their ``ids``.

    Pieces are hashed to streams. A stream arrives in waves of about two pieces per open bin, each wave longest
    first, so that short pieces find the gaps that long ones left before those bins must close. The order of arrival
    depends on the rows alone, so a retried task, or another cluster, gives the same sequences.
    """
    pieces = materialize(pieces.drop("stream", "sequence_id", "offset"))
    count = pieces.count()
    streams = max(1, math.ceil(count / packing.stream_pieces))
    tasks = min(streams, packing.max_tasks)
    waves = max(1, math.ceil(count / streams / (2 * packing.open_bins)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        current, bins = None, None
        for batch in batches:
            places = []
            for stream, length in zip(
                batch["stream"].to_pylist(), batch["length"].to_pylist()
            ):
                if stream != current:
                    current = stream
                    bins = OpenBins(packing.capacity, packing.open_bins)
                number, offset = bins.place(length)
                places.append((number * streams + stream, offset))
            yield dict(
                zip(
                    [*batch.schema.names, "sequence_id", "offset"],
                    [*batch.columns, *zip(*places)],
                )
            )

    identity = ["doc_id", "piece", "ids_crc32"]
    wave = pmod(F.hash(*identity), lit(waves))
    arrivals = (
        pieces.withColumn("stream", pmod(xxhash64(*identity), lit(streams)))
        .repartitionById(tasks, (col("stream") % tasks).cast("int"))
        .sortWithinPartitions("stream", wave, desc("length"), *identity, "start")
    )
    placed = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    return map_batches(arrivals, pack, placed)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packing: PackingConfig = PackingConfig(),
    keep_ids: bool = True,
) -> DataFrame:
    """Encode, cut and pack whole texts: one row per piece with its ``sequence_id`` and ``offset``.

    Only a document longer than a sequence is cut. A null or empty text is one piece, the end id. Every row is
    packed, also one with a null or repeated ``doc_id``; no rows give no pieces. Without ``keep_ids`` the result is
    the layout alone, and no token is shuffled.
    """
    return pack_pieces(
        split_into_pieces(docs, vocabulary, packing.capacity, keep_ids), packing
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: its ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces, for attention masks."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        flatten(parts["ids"]).alias("ids"),
        parts["doc_id"].alias("doc_ids"),
        parts["offset"].alias("offsets"),
    )
