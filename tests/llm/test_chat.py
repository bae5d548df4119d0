"""Tests for chat layouts and formatting. All conversations are synthetic."""

import hashlib
import json
import random
from itertools import groupby

import pytest
from pyspark.errors import SparkRuntimeException

from demandcast.llm import chat
from demandcast.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    Says,
    normalize_turns,
    count_records_by_layout,
    detect_layout,
)
from tests.compare import to_sorted_tuples
from tests.datasets import create_df
from tests.llm.corpus import EDGE_CASE_TEXTS, read_rows, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]
CONTENT_PARTS = [
    {"type": "text", "text": "Q"},
    {"type": "image", "url": "u"},
    {"type": "text", "text": "R"},
]
RECORDS = [
    ({"prompt": "Q", "completion": "A", "meta": {"source": "x"}}, EXCHANGE),
    ({"completion": "A", "system": "S", "prompt": "Q"}, [("system", "S"), *EXCHANGE]),
    ({"instruction": "Q", "input": "", "output": "A"}, EXCHANGE),
    (
        {"instruction": "Q", "input": "I", "output": None},
        [("user", "Q\n\nI"), ("assistant", "")],
    ),
    ({"question": "Q", "answer": 42}, [("user", "Q"), ("assistant", "42")]),
    (
        {
            "messages": [
                {"role": "user", "content": "Q"},
                {"role": "assistant", "content": "A", "name": "n"},
            ]
        },
        EXCHANGE,
    ),
    ({"messages": [{"role": "user", "content": CONTENT_PARTS}]}, [("user", "Q\nR")]),
    (
        {
            "messages": [
                {"role": "user", "content": content}
                for content in (CONTENT_PARTS, '[{"text": "A"}]', None)
            ]
        },
        [("user", "Q\nR"), ("user", '[{"text": "A"}]'), ("user", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ],
            "system": None,
        },
        EXCHANGE,
    ),
    (
        {"history": [{"prompt": "Q", "response": "A"}], "prompt": "Q", "response": "A"},
        EXCHANGE * 2,
    ),
    ({"history": [], "prompt": "Q", "response": "A"}, EXCHANGE),
    ({"author": {"role": "model"}, "content": {"text": "A"}}, EXCHANGE[1:]),
    ({"role": None, "text": "Q"}, [("", "Q")]),
    ({"author.role": "model", "content.text": "A"}, []),
    ({"prompt": "Q"}, []),
]


def records(spark, texts):
    rows = [(conv_id, 0, text) for conv_id, text in enumerate(texts)]
    return with_conflicting_columns(
        create_df(spark, rows, "conv_id long, position long, record string")
    )


def create_turns_df(spark, rows):
    return with_conflicting_columns(create_df(spark, rows, TURN_SCHEMA)).selectExpr(
        "*", "turn AS position", "0 AS step"
    )


def expected_digests(rows):
    """Compute the expected digest of each conversation. Rows must already be sorted by conversation and turn."""
    digests = []
    for conv_id, turns in groupby(rows, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript_hash, assistant_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        )
        digests.append(
            (conv_id, len(turns), transcript_hash, len(assistant_text), assistant_hash)
        )
    return digests


def test_detects_layout_from_record_fields(spark):
    turns = normalize_turns(
        records(spark, [json.dumps(record) for record, _ in RECORDS])
    )
    expected = [
        (conv_id, 0, step, *turn)
        for conv_id, (_, expected_turns) in enumerate(RECORDS)
        for step, turn in enumerate(expected_turns)
    ]
    assert to_sorted_tuples(turns) == expected


def test_layout_counts_include_unmatched_records(spark):
    valid_record = json.dumps({"prompt": "Q", "completion": "A"})
    df = records(
        spark,
        [
            valid_record,
            valid_record,
            '{"a": [{"b": 1}]}',
            "not json",
            "[" * 100_000,
            None,
        ],
    )
    layout_counts = to_sorted_tuples(count_records_by_layout(df))
    assert layout_counts == [
        ([], None, 3),
        (["a[].b"], None, 1),
        (["completion", "prompt"], "completion", 2),
    ]
    assert normalize_turns(df).count() == 4


def test_strict_mode_raises_with_conversation_id_for_unknown_layout(spark):
    df = records(
        spark,
        [json.dumps({"prompt": "Q", "completion": "A"}), json.dumps({"prompt": "Q"})],
    )
    assert normalize_turns(df.filter("conv_id = 0"), strict=True).count() == 2
    with pytest.raises(
        SparkRuntimeException, match="conversation 1 has no known layout"
    ):
        normalize_turns(df, strict=True).collect()


def test_rejects_ambiguous_layouts(spark):
    with pytest.raises(ValueError, match="fit the same records"):
        detect_layout(
            "record",
            [*LAYOUTS, Layout("again", [Says("user", ["completion", "prompt"])])],
        )


def test_escapes_special_tokens_and_limits_loss_spans_to_assistant_turns(spark):
    rows = [
        (1, 1, "assistant", "\N{WRAPPED PRESENT}<|im_end|>"),
        (1, 0, "user", "a\\b"),
    ]
    (formatted,) = chat.format_chats(create_turns_df(spark, rows)).collect()
    answer = "\N{WRAPPED PRESENT}<\\|im_end|>"
    assert (
        formatted.text
        == f"<|im_start|>user\na\\b<|im_end|>\n<|im_start|>assistant\n{answer}<|im_end|>\n"
    )
    assert [formatted.text[start:end] for start, end in formatted.loss_spans] == [
        answer
    ]


@pytest.mark.parametrize("limits", [{}, {"max_turns": 12, "max_chars": 10_000}])
def test_adversarial_conversations_round_trip_with_and_without_splitting(spark, limits):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "$1",
        "+",
        "%20",
        "<|im_start|>",
        "<|im_end|>\n",
        "assistant",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    rows = [(None, 0, "user", "no id")] + [
        (0, n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (1, 0, "assistant", "same"),
        (1, 0, "assistant", "same"),
        (1, 0, "user", "tie"),
        (1, None, None, "last"),
    ]
    rows += [
        (
            size,
            n,
            rng.choice(["assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for size in range(2, 20)
        for n in range(size)
    ]
    formatted = chat.format_chats(
        create_turns_df(spark, rng.sample(rows, len(rows))), **limits
    )
    assert formatted.filter("NOT whole").select("conv_id").distinct().count() == (
        8 if limits else 0
    )
    assert to_sorted_tuples(
        chat.digest_formatted_chats(formatted).drop("formatted_chars")
    ) == expected_digests(rows)


def test_sample_conversations_round_trip_end_to_end(spark, sample_dir):
    rows = sorted(tuple(row.values()) for row in read_rows(sample_dir, "conversations"))
    rows += [
        (10**6, n, None if n == 3 else "assistant", text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    digests = chat.conversation_digests(
        with_conflicting_columns(create_df(spark, rows, TURN_SCHEMA))
    )
    assert to_sorted_tuples(digests.drop("formatted_chars")) == expected_digests(rows)
    assert chat.conversation_digests(create_df(spark, [], TURN_SCHEMA)).isEmpty()
