"""Tests for the corpus pipeline stages. The injected documents are synthetic."""

import pytest

import corpus_pipeline
from demandcast.llm import jobs
from demandcast.sources.scratch import materialize
from tests.datasets import create_df
from tests.llm.corpus import read_rows, with_conflicting_columns
from tests.llm.test_tokens import reference_token_ids

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    sample_rows = [tuple(doc.values()) for doc in read_rows(sample_dir, "documents")]
    words = " ".join(
        text for _, text, lang, _, _ in sample_rows if lang == "en"
    ).split()
    words = [word for word in reversed(words) if word.isalpha()]
    first_text, second_text, third_text = (
        " ".join(words[start::97]) for start in range(3)
    )
    benchmark_text = read_rows(sample_dir, "benchmark")[0]["text"]
    injected_texts = {
        1000: None,
        1001: "",
        1002: "12 345",
        1003: first_text,
        1004: first_text.upper() + " the",
        1005: f"{second_text} {benchmark_text}",
        1006: f"{third_text} jo@example.org",
        1007: " ".join(words * 3),
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in injected_texts.items()]
    docs = with_conflicting_columns(
        create_df(
            spark,
            [*sample_rows, *rows, rows[3], (None, second_text, "en", None, None)],
            DOCUMENT_SCHEMA,
        )
    )

    expected_dtypes = docs.dtypes
    dropped_ids_by_stage = [{1000, 1001, 1002}, {1004}, {1005}, set()]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        input_ids, docs = {row.doc_id for row in docs.collect()}, materialize(
            stage(spark, docs, sample_dir)
        )
        assert docs.dtypes == expected_dtypes
        assert (input_ids - {row.doc_id for row in docs.collect()}) & set(
            injected_texts
        ) == dropped_ids
    output_by_id = {row.doc_id: row for row in docs.collect()}
    assert (
        len(output_by_id) == docs.count() > 0.8 * len(sample_rows)
        and None not in output_by_id
    )
    assert (output_by_id[1006].text, output_by_id[1006].n_chars) == (
        f"{third_text} [EMAIL]",
        len(third_text) + 8,
    )

    packed_token_ids = {doc_id: [] for doc_id in output_by_id}
    for piece in (
        corpus_pipeline.pack_sequences(spark, docs, sample_dir)
        .orderBy("piece")
        .collect()
    ):
        packed_token_ids[piece.doc_id] += piece.ids
    assert packed_token_ids == {
        doc_id: reference_token_ids(row.text, jobs.packing_vocabulary())
        for doc_id, row in output_by_id.items()
    }


@pytest.mark.parametrize("rows", [[], [(None,) * 5] * 2])
def test_output_is_empty_without_valid_documents(spark, tmp_path, rows):
    create_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_df(spark, [], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
