"""Detect benchmark contamination in training documents by word-level edit distance.

An item allowed up to ``k`` edits is split into ``k + 1`` pieces, so any match must contain at least one piece exactly.
Pieces are looked up by hash in each document, and the window around each hit is verified with the algorithm of
Myers, "A fast bit-vector algorithm for approximate string matching" (1999). Words are lowercased before comparison,
and the separators between them are ignored.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from demandcast.llm.text import CharacterBuffer, RollingHash
from demandcast.llm.workers import make_text_udf
from demandcast.sources.scratch import materialize

FILTER_BITS = 22
MATCHES_SCHEMA = "array<struct<item_id: long, distance: int, item_words: int>>"


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for matching a benchmark item.

    Attributes:
        error_rate: Maximum word insertions, deletions and substitutions, as a fraction of the item's word count.
            The resulting number of edits is rounded down.
        min_words: Minimum item length in words. Shorter items are skipped because they could match by chance.
    """

    error_rate: float = 0.25
    min_words: int = 5

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1 or self.min_words < 1:
            raise ValueError(
                "error_rate must be at least 0 and below 1, and min_words at least 1"
            )


def hash_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offsets into it: each text's start, then the last text's end."""
    characters = CharacterBuffer([text.lower() for text in texts])
    starts, stops = characters.words()
    return RollingHash(characters.codes)(starts, stops), np.searchsorted(
        starts, characters.bounds
    )


class BenchmarkItem:
    """A benchmark item preprocessed for Myers' algorithm, with a bitmask of positions for each distinct word."""

    def __init__(
        self, item_id: int | None, words: Sequence[int], max_edits: int
    ) -> None:
        self.item_id = item_id
        self.length = len(words)
        self.budget = max_edits
        self.places: dict[int, int] = {}
        for position, word in enumerate(words):
            self.places[word] = self.places.get(word, 0) | 1 << position

    def distance(self, words: Iterable[int]) -> int:
        """Return the minimum edit distance between the item and any contiguous span of ``words``."""
        mask = (1 << self.length) - 1
        high_bit = 1 << self.length - 1
        # vp/vn and hp/hn are the positive/negative vertical and horizontal deltas; d0 marks zero diagonal deltas.
        vp, vn = mask, 0
        current_distance = min_distance = self.length
        for word in words:
            xv = self.places.get(word, 0) | vn
            d0 = ((xv & vp) + vp ^ vp) | xv
            hp, hn = vn | ~(d0 | vp), vp & d0
            current_distance += bool(hp & high_bit) - bool(hn & high_bit)
            min_distance = min(min_distance, current_distance)
            vp = (hn << 1 | ~(d0 | hp << 1)) & mask
            vn = d0 & hp << 1 & mask
        return min_distance


class PieceIndex:
    """Inverted index from piece hash to the items containing that piece, for one block of the benchmark.

    Only a piece's first and last offsets in each item are stored, so a hit costs one step per item regardless of how
    often the piece repeats within it.
    """

    def __init__(
        self,
        item_ids: Sequence[int | None],
        texts: Sequence[str],
        tolerance: MatchTolerance,
    ) -> None:
        words, bounds = hash_words(texts)
        rolling_hash = RollingHash(words)
        self.owners: dict[int, list[tuple[BenchmarkItem, int, int]]] = defaultdict(list)
        self.piece_lengths: set[int] = set()
        for item_id, (start, stop) in zip(item_ids, pairwise(bounds)):
            if stop - start >= tolerance.min_words:
                item = BenchmarkItem(
                    item_id,
                    words[start:stop].tolist(),
                    math.floor(tolerance.error_rate * (stop - start)),
                )
                splits = np.arange(item.budget + 2) * item.length // (item.budget + 1)
                self.piece_lengths.update(np.diff(splits).tolist())
                offsets_by_hash = defaultdict(list)
                for piece_hash, offset in zip(
                    rolling_hash(start + splits[:-1], start + splits[1:]).tolist(),
                    splits.tolist(),
                ):
                    offsets_by_hash[piece_hash].append(offset)
                for piece_hash, offsets in offsets_by_hash.items():
                    self.owners[piece_hash].append((item, offsets[0], offsets[-1]))
        # Prefilter on the high hash bits to skip the dictionary lookup at nearly all word positions.
        self.may_be_piece = np.zeros(2**FILTER_BITS, bool)
        self.may_be_piece[
            [piece_hash >> 64 - FILTER_BITS for piece_hash in self.owners]
        ] = True

    def _hits(self, words: np.ndarray) -> list[tuple[int, int]]:
        """Return the position and hash of every indexed piece found in ``words``, in ascending order."""
        rolling_hash, hits = RollingHash(words), []
        for length in self.piece_lengths:
            starts = np.arange(len(words) - length + 1)
            hashes = rolling_hash(starts, starts + length)
            candidates = np.flatnonzero(
                self.may_be_piece[hashes >> np.uint64(64 - FILTER_BITS)]
            )
            hits += [
                hit
                for hit in zip(candidates.tolist(), hashes[candidates].tolist())
                if hit[1] in self.owners
            ]
        return sorted(hits)

    def _stretches(
        self, words: np.ndarray, bounds: list[int]
    ) -> Iterator[tuple[int, BenchmarkItem, int, int]]:
        """Yield candidate word windows per text and item, merging overlapping windows so they are verified once."""
        pending: dict[tuple[int, BenchmarkItem], tuple[int, int]] = {}
        text_idx = 0
        for position, piece_hash in self._hits(words):
            while position >= bounds[text_idx + 1]:
                text_idx += 1
            for item, first_offset, last_offset in self.owners[piece_hash]:
                start = max(position - last_offset - item.budget, bounds[text_idx])
                stop = min(
                    position - first_offset + item.length + item.budget,
                    bounds[text_idx + 1],
                )
                window_start, window_stop = pending.get((text_idx, item), (start, stop))
                if start > window_stop:
                    yield text_idx, item, window_start, window_stop
                    window_start, window_stop = start, stop
                pending[text_idx, item] = min(window_start, start), max(
                    window_stop, stop
                )
        yield from ((*key, *window) for key, window in pending.items())

    def search(self, texts: Sequence[str]) -> list[list[tuple[int | None, int, int]]]:
        """Return the id, minimum edit distance and word count of every matching item, for each text."""
        words, bounds = hash_words(texts)
        matches: list[dict[BenchmarkItem, int]] = [{} for _ in texts]
        for text_idx, item, start, stop in self._stretches(words, bounds.tolist()):
            window = words[start:stop].tolist()
            has_min_overlap = (
                sum(map(item.places.__contains__, window)) >= item.length - item.budget
            )
            if has_min_overlap and (distance := item.distance(window)) <= matches[
                text_idx
            ].get(item, item.budget):
                matches[text_idx][item] = distance
        return [
            [
                (item.item_id, distance, item.length)
                for item, distance in distances.items()
            ]
            for distances in matches
        ]


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = 2**23,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, minimum edit ``distance`` and ``item_words`` per item matched in each row.

    The benchmark is broadcast in blocks of about ``block_bytes`` of text. Each block takes one scan of the corpus,
    which is never shuffled. Null and empty texts on either side never match, and items are deduplicated.
    """
    items = benchmark.select("item_id", "text").filter(isnotnull("text")).distinct()
    num_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1) / block_bytes
    )

    def search_block(block_id: int) -> DataFrame:
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).collect()
        index = PieceIndex(
            [item.item_id for item in block], [item.text for item in block], tolerance
        )
        broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
        matches = make_text_udf(
            lambda texts: broadcast_index.value.search(texts), MATCHES_SCHEMA
        )("text")
        matches_df = materialize(docs.select("doc_id", inline(matches)))
        broadcast_index.unpersist()
        return matches_df

    return reduce(DataFrame.union, map(search_block, range(num_blocks)))


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the sorted matching ``item_ids`` and ``min_distance`` per row of ``docs``.

    Rows with the same id, including a null id, are treated as one document and get the same result.
    """
    matches_by_doc = (
        find_matches(docs, benchmark, tolerance)
        .groupBy(col("doc_id").alias("matched_id"))
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.min("distance").alias("min_distance"),
        )
    )
    joined = docs.select("doc_id").join(
        matches_by_doc, col("doc_id").eqNullSafe(col("matched_id")), "left"
    )
    item_ids = coalesce("item_ids", array()).alias("item_ids")
    return joined.select(
        "doc_id",
        isnotnull("min_distance").alias("contaminated"),
        item_ids,
        "min_distance",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop the documents that ``contamination_report`` flags as contaminated, leaving other rows unchanged."""
    matched = find_matches(docs, benchmark, tolerance).select("doc_id")
    return docs.join(matched, docs["doc_id"].eqNullSafe(matched["doc_id"]), "left_anti")
