"""Near-duplicate detection using SimHash and bit-sliced fingerprint comparison.

Fingerprints are deduplicated first, so a group of exact duplicates costs one row. They are then bucketed as in Manku
et al., "Detecting near-duplicates for web crawling" (2007), so that no pair within the Hamming radius is missed.

A large group of near-duplicates produces skewed buckets. These are first linked in sorted order, which connects most
of the group at linear cost. Only the remaining fingerprints are then compared with the whole bucket.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    lpad,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from demandcast.llm.bitslice import find_pairs_within_radius, unpack_bits
from demandcast.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    union_components,
    build_star_edges,
)
from demandcast.llm.workers import map_batches, make_text_udf
from demandcast.operators.skew import number_rows
from demandcast.session import repartition_by_keys
from demandcast.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Approximate maximum size of a tile, a group of fingerprints that are compared pairwise.
TILE_ROWS = 4096
VOTE_BATCH_SIZE = 2**16


def _compute_simhash(text: str, shingle_words: int) -> int:
    # On bytes, lower() and split() only recognize ASCII letters and whitespace.
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTE_BATCH_SIZE):
        votes += unpack_bits(hashes[start : start + VOTE_BATCH_SIZE]).sum(
            axis=0, dtype=np.int32
        )
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes), bitorder="little"), "little", signed=True
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: the bitwise strict majority of its XXH64 shingle hashes, duplicates included.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. Null or blank text hashes to zero.
    """
    return make_text_udf(
        lambda texts: [_compute_simhash(text, shingle_words) for text in texts], "long"
    )(text)


def build_bucket_masks(
    num_fingerprints: int, max_distance: int, tile_rows: int = TILE_ROWS
) -> list[int]:
    """Build signed bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    The bits are split into blocks, and each mask omits ``max_distance`` of them. More blocks mean more masks but
    smaller buckets, so this uses the fewest for which buckets fit in a tile, assuming uniformly distributed values.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"max_distance must lie between 0 and 63, not {max_distance}")
    block_counts = range(max_distance + 1, min(max_distance + 4, 64) + 1)
    key_bits = math.log2(max(num_fingerprints / tile_rows, 1))
    num_blocks = next(
        (n for n in block_counts if 64 * (n - max_distance) // n >= key_bits),
        block_counts[-1],
    )
    blocks = [
        (1 << high) - (1 << low)
        for low, high in pairwise(64 * i // num_blocks for i in range(num_blocks + 1))
    ]
    masks = map(sum, combinations(blocks, num_blocks - max_distance))
    return [mask - (mask >> 63 << 64) for mask in masks]


def _explode_buckets(nodes: DataFrame, max_distance: int, tile_rows: int) -> DataFrame:
    """Explode each distinct fingerprint into one row per bucket it belongs to."""
    masks = lit(build_bucket_masks(nodes.count(), max_distance, tile_rows)).cast(
        "array<long>"
    )
    bucket = xxhash64("mask", col("bits").bitwiseAND(col("mask")))
    return nodes.withColumn("mask", explode(masks)).select(
        bucket.alias("bucket"), "node", "bits"
    )


def _build_overlapping_tiles(skewed_rows: DataFrame, tile_rows: int) -> DataFrame:
    """Sort each bucket by fingerprint and split it into tiles with 50% overlap."""
    segment = floor(2 * col("place") / tile_rows)
    tiles = array(xxhash64("bucket", segment), xxhash64("bucket", segment + 1))
    return number_rows(skewed_rows, ["bucket"], ["bits"], "place").withColumn(
        "tile", explode(tiles)
    )


def _build_unresolved_tiles(
    skewed_rows: DataFrame, components: DataFrame, tile_rows: int
) -> DataFrame:
    """Build tiles covering every fingerprint pair in a bucket, unless both are already in its largest component.

    The largest component is split into inner segments and the remaining rows into outer segments. Each outer segment
    shares a tile with every other segment.
    """

    def count_segments(row_count: Column) -> Column:
        return ceil(2 * row_count / tile_rows)

    members = materialize(
        skewed_rows.join(components, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    component_sizes = members.groupBy("bucket", "root").count()
    stats = component_sizes.groupBy("bucket").agg(
        max_by("root", struct("count", "root")).alias("largest"),
        count_segments(F.max("count")).alias("inner_segments"),
        count_segments(F.sum("count") - F.max("count")).alias("outer_segments"),
    )
    inner = col("inner_segments")
    outer = col("outer_segments")
    is_inner = col("root") == col("largest")
    segment = when(is_inner, outer + pmod(xxhash64("bits"), inner)).otherwise(
        pmod(xxhash64("bits"), outer)
    )
    partners = array_remove(
        sequence(lit(0), when(is_inner, outer).otherwise(outer + inner) - 1), segment
    )
    paired = members.join(materialize(stats.filter(outer > 0)), "bucket").withColumn(
        "partner", explode(partners)
    )
    return paired.withColumn(
        "tile",
        xxhash64("bucket", least(segment, "partner"), greatest(segment, "partner")),
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by tile so that no tile spans two batches."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if last_tile_start := np.searchsorted(buffer[0], buffer[0, -1]):
            yield buffer[:, :last_tile_start]
            buffer = buffer[:, last_tile_start:]
    if buffer.size:
        yield buffer


def _link_tiles(tiled: DataFrame, max_distance: int) -> DataFrame:
    """Build edges connecting each tile's nodes within ``max_distance``, from rows of ``tile``, ``node`` and ``bits``.

    Matching pairs are merged into components as they are found, so each tile emits fewer edges than it has rows.
    """

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for tiles, nodes, bits in _rebatch_by_tile(batches):
            roots = np.arange(len(nodes))
            for left, right in find_pairs_within_radius(
                bits.view(np.uint64),
                np.searchsorted(tiles, tiles, "right"),
                max_distance,
            ):
                union_components(roots, left, right)
            yield build_star_edges(nodes, nodes[roots])

    partitioned = repartition_by_keys(tiled.select("tile", "node", "bits"), ["tile"])
    return map_batches(
        partitioned.sortWithinPartitions("tile"), build_edges, EDGE_SCHEMA
    )


def connect_fingerprints(
    nodes: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Find connected components of materialized ``node`` and ``bits`` rows, linking pairs within ``max_distance``."""
    bucketed = _explode_buckets(nodes, max_distance, tile_rows)
    hot_keys = materialize(
        bucketed.groupBy("bucket").count().filter(col("count") > tile_rows)
    )
    edges = _link_tiles(
        bucketed.join(hot_keys, "bucket", "left_anti").withColumnRenamed(
            "bucket", "tile"
        ),
        max_distance,
    )
    if hot_keys.isEmpty():
        return connected_components(edges)
    skewed_rows = materialize(bucketed.join(hot_keys, "bucket", "left_semi"))
    components = connected_components(
        edges.union(
            _link_tiles(_build_overlapping_tiles(skewed_rows, tile_rows), max_distance)
        )
    )
    return connected_components(
        components.union(
            _link_tiles(
                _build_unresolved_tiles(skewed_rows, components, tile_rows),
                max_distance,
            )
        )
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Add ``component_id``, the smallest reachable ``doc_id``, to rows of a unique ``doc_id`` and its ``bits``."""
    fingerprints = materialize(fingerprints.select("doc_id", "bits"))
    nodes = materialize(fingerprints.groupBy("bits").agg(F.min("doc_id").alias("node")))
    components = connect_fingerprints(nodes, max_distance, tile_rows)
    labels = nodes.join(components, "node", "left").select(
        "bits", coalesce("root", "node").alias("component_id")
    )
    # Materialize both sides so that AQE can split the skewed partition of a heavily duplicated fingerprint.
    return fingerprints.join(materialize(labels), "bits")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits, and each component is labeled
    with its smallest id. Null and blank texts have fingerprint zero and are linked as usual. Rows with the same id are
    treated as one document with their minimum fingerprint. Null ids are dropped, and empty input gives empty output.
    """
    fingerprints = docs.filter(isnotnull("doc_id")).select(
        "doc_id", fingerprint("text", shingle_words).alias("bits")
    )
    grouped = group_fingerprints(
        fingerprints.groupBy("doc_id").agg(F.min("bits").alias("bits")), max_distance
    )
    return grouped.select(
        "doc_id",
        lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` component, preserving all columns.

    Ties on id are broken by ascending text. The text of other rows is shuffled only if the set of ids to drop is
    too large to broadcast.
    """
    components = find_near_duplicates(docs, shingle_words, max_distance)
    ids_to_drop = materialize(
        components.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    rows = docs.filter(isnotnull("doc_id")).select("doc_id", struct("*").alias("row"))
    repeated_ids = materialize(rows.groupBy("doc_id").count().filter(col("count") > 1))
    canonical_rows = rows.join(ids_to_drop, "doc_id", "left_anti")
    if repeated_ids.isEmpty():
        return canonical_rows.select("row.*")
    row_num = row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    first_rows = (
        canonical_rows.join(repeated_ids, "doc_id", "left_semi")
        .withColumn("place", row_num)
        .filter(col("place") == 1)
    )
    return (
        canonical_rows.join(repeated_ids, "doc_id", "left_anti")
        .select("row.*")
        .union(first_rows.select("row.*"))
    )
