"""Tests for benchmark matching against a reference edit distance. All items and documents are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandcast.llm import decontamination, jobs
from demandcast.llm.decontamination import BenchmarkItem, PieceIndex, MatchTolerance
from tests.compare import to_sorted_tuples
from tests.datasets import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

BENCHMARK_ITEM = "Which river runs through the old town of Vell?"


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_df(spark, items, "item_id long, text string")
    )


def reference_edit_distance(item, words):
    row = [0] * (len(words) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(prev_row[j] + (word != item_word), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return min(row)


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = rng.choices(
            "abcdx", k=rng.randint(0, 1)
        )
    return words


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 4), max_size=120),
)
def test_bit_parallel_distance_matches_reference(item, words):
    assert BenchmarkItem(0, item, 0).distance(words) == reference_edit_distance(
        item, words
    )


@pytest.mark.parametrize("error_rate", [0, 0.25, 0.4])
def test_piece_index_finds_all_matches_within_tolerance(error_rate):
    rng = random.Random(0)
    items = [rng.choices("abcd", k=length) for length in (5, 8, 13, 21, 34, 70)]
    texts = [
        rng.choices("abcd", k=rng.randint(0, 9))
        + apply_random_edits(rng, item, rng.randint(0, len(item) // 2))
        + ["d"] * suffix_length
        for item in items * 20
        for suffix_length in (0, 5)
    ]
    index = PieceIndex(
        range(len(items)), list(map(" ".join, items)), MatchTolerance(error_rate)
    )
    for words, matches in zip(texts, index.search(list(map(" ".join, texts)))):
        distances = [
            (item_id, reference_edit_distance(item, words), len(item))
            for item_id, item in enumerate(items)
        ]
        assert sorted(matches) == [
            match for match in distances if match[1] <= error_rate * match[2]
        ]


@settings(deadline=None)
@given(st.text("ab", min_size=5, max_size=30), st.text("abc", max_size=60))
def test_piece_index_matches_repeated_pieces_at_any_offset(item, text):
    distance = reference_edit_distance(item, text)
    expected = [(0, distance, len(item))] if distance <= len(item) // 4 else []
    assert PieceIndex([0], [" ".join(item)], MatchTolerance()).search(
        [" ".join(text)]
    ) == [expected]


def test_searches_single_repeated_word_in_linear_time():
    index = PieceIndex([0], ["0 " * 4000], MatchTolerance())
    assert index.search(["0 " * 50_000, "0 " * 2999]) == [[(0, 0, 4000)], []]


def test_flags_fuzzy_matches_and_retains_edge_case_documents(spark):
    contaminated_texts = [
        f"{EDGE_CASE_TEXTS[-1]} {BENCHMARK_ITEM}",
        "WHICH river -- flows\nthrough the town of vell",
        "問: 東京の川はどこですか",
    ]
    texts = [
        *contaminated_texts,
        contaminated_texts[1],
        "Which river runs through the new city?",
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts, [None, 1, 2, 1, *range(4, len(texts))])
    items = [
        (7, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (8, "東京の川はどこ"),
        (None, BENCHMARK_ITEM),
        (9, None),
        (10, ""),
        (11, "one two three"),
    ]
    report = to_sorted_tuples(
        decontamination.contamination_report(docs, create_benchmark_df(spark, items))
    )
    assert report[:4] == [
        (None, True, [7], 0),
        (1, True, [7], 2),
        (1, True, [7], 2),
        (2, True, [8], 0),
    ]
    assert report[4:] == [(doc_id, False, [], None) for doc_id in range(4, len(texts))]
    assert to_sorted_tuples(
        decontamination.decontaminate(docs, create_benchmark_df(spark, items))
    ) == to_sorted_tuples(docs.filter("doc_id >= 4"))


def test_searches_in_blocks_when_benchmark_exceeds_broadcast_limit(spark):
    items = [generate_text(random.Random(seed), 20) for seed in range(12)]
    docs = documents(spark, items)
    matches = decontamination.find_matches(
        docs, create_benchmark_df(spark, [*enumerate(items)]), block_bytes=500
    )
    assert to_sorted_tuples(matches) == [(i, i, 0, 20) for i in range(12)]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        decontamination.decontaminate(
            documents(spark, [BENCHMARK_ITEM]), create_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert decontamination.contamination_report(
        documents(spark, []), create_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()


def test_job_flags_documents_containing_benchmark_items(spark, larger_sample_dir):
    def normalize_text(row):
        return " ".join(re.findall(r"[^\W_]+", row["text"].lower()))

    items = {
        item["item_id"]: normalize_text(item)
        for item in read_rows(larger_sample_dir, "benchmark")
    }
    texts = {
        doc["doc_id"]: normalize_text(doc)
        for doc in read_rows(larger_sample_dir, "documents")
    }
    expected = {
        doc_id: sorted(item_id for item_id, item in items.items() if item in text)
        for doc_id, text in texts.items()
    }
    report = jobs.benchmark_contamination(spark, larger_sample_dir).collect()
    assert {row.doc_id: row.item_ids for row in report} == expected and any(
        expected.values()
    )
