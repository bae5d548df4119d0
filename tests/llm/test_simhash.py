"""Tests for SimHash grouping against reference fingerprints and a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from demandcast.llm import jobs, simhash
from demandcast.llm.bitslice import find_pairs_within_radius
from demandcast.llm.components import EDGE_SCHEMA, connected_components
from tests.compare import plan_text, to_sorted_tuples
from tests.datasets import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    find_connected_components,
    read_rows,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, radius=4):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return find_connected_components(list(fingerprints), edges)


def expected_groups(texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in brute_force_components(fingerprints).items()
    )


def generate_near_duplicate_fingerprints(count, bits=64, max_flips=7):
    """Generate fingerprints by flipping bits in earlier ones, so many pairs lie just inside or outside the Hamming radius."""
    rng = random.Random(count)
    fingerprints = [rng.getrandbits(64)]
    while len(fingerprints) < count:
        flips = rng.sample(range(bits), rng.randint(0, max_flips))
        fingerprints.append(
            rng.choice(fingerprints[-5:]) ^ sum(1 << bit for bit in flips)
        )
    return fingerprints


def components_in_small_tiles(spark, fingerprints):
    df = create_df(
        spark,
        [
            (doc_id, bits - (bits >> 63 << 64))
            for doc_id, bits in enumerate(fingerprints)
        ],
        "doc_id long, bits long",
    )
    return dict(
        simhash.group_fingerprints(df, tile_rows=32)
        .select("doc_id", "component_id")
        .collect()
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 20])
def test_bit_sliced_search_matches_brute_force_per_bucket(radius):
    fingerprints = generate_near_duplicate_fingerprints(400)
    bucket_ends = np.repeat([1, 64, 128, 131, 400], [1, 63, 64, 3, 269])
    actual = [
        pair
        for pairs in find_pairs_within_radius(
            np.array(fingerprints, np.uint64), bucket_ends, radius
        )
        for pair in zip(*pairs)
    ]
    pairs = ((a, b) for a in range(400) for b in range(a + 1, bucket_ends[a]))
    assert actual == [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    ("count", "tables"), [(0, 5), (10**6, 5), (10**9, 15), (10**11, 35), (10**18, 70)]
)
def test_fingerprints_four_bits_apart_share_a_bucket_at_any_corpus_size(count, tables):
    masks = simhash.build_bucket_masks(count, 4)
    rng = random.Random(0)
    assert len(masks) == tables
    for difference in (
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2000)
    ):
        assert any(difference & mask == 0 for mask in masks)


def test_splits_skewed_buckets_without_losing_edges(spark):
    # Each base fingerprint and its near-duplicate share only the low-bits bucket, and are far apart in its sort order.
    base_fingerprints = [
        random.Random(seed).getrandbits(52) << 12 for seed in range(80)
    ]
    near_duplicates = [
        bits ^ (1 << 63 | 1 << 45 | 1 << 30 | 1 << 15) for bits in base_fingerprints
    ]
    fingerprints = [
        *generate_near_duplicate_fingerprints(250, bits=30),
        *base_fingerprints,
        *near_duplicates,
    ]
    assert components_in_small_tiles(spark, fingerprints) == brute_force_components(
        dict(enumerate(fingerprints))
    )


def test_connects_large_near_duplicate_group_at_linear_cost(spark, monkeypatch):
    tiled_row_counts = []
    original_link_tiles = simhash._link_tiles

    def link_tiles_spy(tiled_df, max_distance):
        tiled_row_counts.append(tiled_df.count())
        return original_link_tiles(tiled_df, max_distance)

    monkeypatch.setattr(simhash, "_link_tiles", link_tiles_spy)
    fingerprints = [
        sum(1 << bit for bit in flips) for flips in combinations(range(0, 64, 2), 3)
    ]
    assert set(components_in_small_tiles(spark, fingerprints).values()) == {0}
    assert sum(tiled_row_counts) <= 2 * len(
        simhash.build_bucket_masks(len(fingerprints), 4, 32)
    ) * len(fingerprints)


def test_connects_chain_and_star_graphs_across_tasks(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (leaf, 100) for leaf in range(101, 160)
    ]
    expected = find_connected_components([*chain, *range(100, 160)], edges)
    actual = connected_components(
        create_df(spark, edges + edges[:9], EDGE_SCHEMA), task_links=40
    )
    assert to_sorted_tuples(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_edge_case_texts_match_reference_groups(spark):
    assert to_sorted_tuples(
        simhash.find_near_duplicates(documents(spark, EDGE_CASE_TEXTS))
    ) == expected_groups(dict(enumerate(EDGE_CASE_TEXTS)))
    assert simhash.find_near_duplicates(documents(spark, [])).isEmpty()


def test_deduplication_keeps_one_row_per_group(spark):
    docs = documents(
        spark,
        ["a b c", "A  b c", "other", "other", "no id", None, ""],
        [5, 2, 7, 7, None, 9, 8],
    )
    deduplicated_docs = simhash.drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert to_sorted_tuples(deduplicated_docs) == to_sorted_tuples(
        docs.filter("doc_id IN (2, 7, 8)").distinct()
    )


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    deduplicated_docs = simhash.drop_near_duplicates(
        documents(spark, ["a b c", "A  b c", "other"])
    )
    assert sorted(row.doc_id for row in deduplicated_docs.collect()) == [0, 2]
    assert "hashpartitioning" not in plan_text(deduplicated_docs)


def test_job_matches_brute_force_reference(spark, sample_dir):
    expected = expected_groups(
        {doc["doc_id"]: doc["text"] for doc in read_rows(sample_dir, "documents")}
    )
    assert any(doc_id != root for doc_id, _, root in expected)
    assert to_sorted_tuples(jobs.simhash_groups(spark, sample_dir)) == expected
