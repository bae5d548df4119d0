"""Tests for token encoding, binary records and sequence packing, using whole-text tokenization as the reference."""

import io
import random
import zlib
from collections import defaultdict
from dataclasses import replace
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from demandcast.llm import jobs, records
from demandcast.llm.packing import (
    OpenBins,
    PackingConfig,
    assemble_sequences,
    pack_documents,
)
from demandcast.llm.tokens import CachingEncoder, Vocabulary
from demandcast.session import task_count
from tests.compare import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_rows

FRAGMENTS = [
    *"aZé9 .,!?'s\n\r\t|\x00\x1c\x85\xa0̸́ 　Σ東",
    "  ",
    "'ll",
    "<|endoftext|>",
    "the",
]


@cache
def tokenizer(path):
    return Tokenizer.from_file(path)


@cache
def forgetful_encoder(vocabulary):
    return CachingEncoder(vocabulary, memory_bytes=2000)


def reference_token_ids(text, vocabulary):
    return tokenizer(vocabulary.path).encode(
        text or "", add_special_tokens=False
    ).ids + [vocabulary.end_id]


def crc(ids):
    return zlib.crc32(b"".join(token.to_bytes(4, "little") for token in ids))


@pytest.mark.parametrize(
    "make_vocabulary", [jobs.packing_vocabulary, jobs.record_vocabulary]
)
@example(texts=["a\n\n<|endoftext|>"])
@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(make_vocabulary, texts):
    vocabulary = make_vocabulary()
    encoded = forgetful_encoder(vocabulary).encode(
        pa.array(["not this one", *texts])[1:]
    )
    assert encoded.to_pylist() == [
        reference_token_ids(text, vocabulary) for text in texts
    ]


@pytest.mark.parametrize(
    "make_vocabulary", [jobs.packing_vocabulary, jobs.record_vocabulary]
)
def test_texts_in_batch_are_encoded_independently(make_vocabulary):
    rng = random.Random(0)
    vocabulary = make_vocabulary()
    spaces = [character for character in map(chr, range(0x3001)) if character.isspace()]
    fragments = [
        *FRAGMENTS * 4,
        *["\n\n"] * 4,
        *spaces,
        *map(chr, rng.sample(range(0x3000), 40)),
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    assert CachingEncoder(vocabulary).encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(text, vocabulary) for text in texts
    ]


def test_other_tokenizers_fall_back_to_whole_text_encoding():
    vocabulary = Vocabulary.named("byte_bpe_50k.json", end_id=7)
    texts = EDGE_CASE_TEXTS[1:-1]
    assert CachingEncoder(vocabulary).encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(text, vocabulary) for text in texts
    ]


def test_serialized_record_matches_documented_layout():
    record = records.serialize_record(-2, np.array([1, 258], np.uint32))
    assert record[:8] == (13).to_bytes(8, "little")
    assert record[12:-4] == bytes.fromhex("feffffffffffffff 02 0100 0201")
    rotated_crc = (int.from_bytes(record[-4:], "little") - 0xA282EAD8) % 2**32
    assert (rotated_crc << 15 | rotated_crc >> 17) % 2**32 == zlib.crc32(record[12:-4])


def test_deserialize_detects_corruption_or_truncation_at_any_byte():
    record = records.serialize_record(5, np.array([1, 70_000], np.uint32))
    assert records.deserialize_record(io.BytesIO(record))[1].tolist() == [1, 70_000]
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 4]) + record[offset + 1 :],
        ):
            with pytest.raises(records.CorruptRecord):
                records.deserialize_record(io.BytesIO(corrupted))


def test_edge_case_documents_round_trip_in_id_order_and_shuffled(spark, tmp_path):
    vocabulary = jobs.record_vocabulary()
    output_dir = str(tmp_path / "with space")
    ids = [9, -3, 2**62, 4, 0, 1, 7, 7, 8, 20, None, 5]
    records.export_tokens(
        documents(spark, EDGE_CASE_TEXTS, ids), output_dir, vocabulary, shards=3
    )
    valid_docs = sorted(
        (doc_id, reference_token_ids(text, vocabulary))
        for doc_id, text in zip(ids, EDGE_CASE_TEXTS)
        if doc_id is not None
    )
    starts = accumulate((len(tokens) for _, tokens in valid_docs), initial=0)
    expected = [
        (doc_id, start, len(tokens), crc(tokens), tokens)
        for (doc_id, tokens), start in zip(valid_docs, starts)
    ]
    assert to_sorted_tuples(records.read_records(spark, output_dir)) == expected
    assert records.read_shards(spark, output_dir).count() == 3

    first, same_seed, other_seed = (
        list(map(tuple, records.read_shuffled(spark, output_dir, seed).collect()))
        for seed in (1, 1, 2)
    )
    assert first == same_seed != other_seed
    assert sorted(first) == sorted(other_seed) == expected


def test_shard_and_partition_counts_scale_with_corpus_size(
    spark, tmp_path, monkeypatch
):
    num_shards = 2 * task_count(spark)
    output_dir = str(tmp_path)
    monkeypatch.setattr(records, "SHARD_RECORDS", 5)
    records.export_tokens(
        documents(spark, ["one"] * 5 * num_shards), output_dir, jobs.record_vocabulary()
    )
    assert [
        shard.records for shard in records.read_shards(spark, output_dir).collect()
    ] == [5] * num_shards
    for df in (
        records.read_records(spark, output_dir),
        records.read_shuffled(spark, output_dir, seed=1),
    ):
        assert df.rdd.getNumPartitions() >= num_shards
        assert to_sorted_tuples(df.select("doc_id", "start")) == [
            (doc_id, 2 * doc_id) for doc_id in range(5 * num_shards)
        ]


def test_read_ignores_orphan_files_and_fails_on_truncated_shard(spark, tmp_path):
    records.export_tokens(
        documents(spark, ["a", "b"]), str(tmp_path), jobs.record_vocabulary(), shards=1
    )
    (shard_path,) = (tmp_path / "data").iterdir()
    shard_path.with_name("000000-lost-attempt.records").write_bytes(
        shard_path.read_bytes()
    )
    assert records.read_records(spark, str(tmp_path)).count() == 2
    shard_path.write_bytes(shard_path.read_bytes()[: shard_path.stat().st_size // 2])
    with pytest.raises(PythonException, match="CorruptRecord"):
        records.read_records(spark, str(tmp_path)).collect()


def test_empty_corpus_produces_no_records_or_packed_chunks(spark, tmp_path):
    records.export_tokens(documents(spark, []), str(tmp_path), jobs.record_vocabulary())
    assert records.read_records(spark, str(tmp_path)).isEmpty()
    assert pack_documents(documents(spark, []), jobs.packing_vocabulary()).isEmpty()


def test_token_records_job_lists_every_document(spark, sample_dir):
    docs = sorted(read_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"])
    ids = [reference_token_ids(doc["text"], jobs.record_vocabulary()) for doc in docs]
    expected = zip(
        (doc["doc_id"] for doc in docs),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(crc, ids),
    )
    assert to_sorted_tuples(jobs.token_records(spark, sample_dir)) == list(expected)


@pytest.mark.parametrize("limit", [1, 2, 5, 1000])
def test_bitset_best_fit_matches_brute_force_search(limit):
    rng = random.Random(limit)
    bins = OpenBins(20, limit)
    fills = defaultdict(int)
    open_fills = []
    for length in (rng.randint(1, 20) for _ in range(1000)):
        expected = max((fill for fill in open_fills if fill + length <= 20), default=0)
        if expected:
            open_fills.remove(expected)
        elif len(open_fills) == limit and length < 20:
            open_fills.remove(max(open_fills))
        if expected + length < 20:
            open_fills.append(expected + length)
        bin_id, offset = bins.place(length)
        assert offset == fills[bin_id] == expected
        fills[bin_id] += length


def test_packed_sequences_contain_every_token_exactly_once(spark):
    vocabulary = jobs.packing_vocabulary()
    config = PackingConfig(capacity=64, open_bins=3, stream_pieces=500)
    ids = [0, 1, 2, 3, 4, 5, 6, 6, None, 9, 10, 11]
    packed_df = pack_documents(
        documents(spark, EDGE_CASE_TEXTS, ids), vocabulary, config
    )
    expected = []
    for doc_id, text in zip(ids, EDGE_CASE_TEXTS):
        tokens = reference_token_ids(text, vocabulary)
        boundaries = [0, *range(len(tokens) % 64 or 64, len(tokens) + 1, 64)]
        expected += [
            (doc_id, i, start, end - start, crc(tokens[start:end]), tokens[start:end])
            for i, (start, end) in enumerate(pairwise(boundaries))
        ]
    chunks = packed_df.collect()
    assert sorted((chunk[:6] for chunk in chunks), key=repr) == sorted(
        expected, key=repr
    )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 64
    assert all(
        sequences[chunk.sequence_id][chunk.offset :][: chunk.length] == chunk.ids
        for chunk in chunks
    )
    assert to_sorted_tuples(
        pack_documents(
            documents(spark, EDGE_CASE_TEXTS[::-1], ids[::-1]), vocabulary, config
        )
    ) == to_sorted_tuples(packed_df)
    single_task_df = pack_documents(
        documents(spark, EDGE_CASE_TEXTS, ids), vocabulary, replace(config, max_tasks=1)
    )
    assert to_sorted_tuples(single_task_df) == to_sorted_tuples(packed_df)


def test_packing_job_has_high_utilization_and_no_gaps(spark, larger_sample_dir):
    chunks = (
        jobs.packed_sequences(spark, larger_sample_dir)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    end_offsets = chunks.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets.equals(chunks.offset + chunks.length) and end_offsets.max() == 1024
    )
    assert chunks.sequence_id.nunique() <= 1.01 * chunks.length.sum() / 1024
    docs = read_rows(larger_sample_dir, "documents")
    token_counts = {
        doc["doc_id"]: len(reference_token_ids(doc["text"], jobs.packing_vocabulary()))
        for doc in docs
    }
    assert chunks.groupby("doc_id").length.sum().to_dict() == token_counts
