"""Generate labelled training data for the PII tagger from an unannotated corpus.

Corpus passages are labelled using the regex patterns. Synthetic PII in formats that the patterns miss is inserted,
along with non-PII numbers and codes as negative examples, so that the tagger learns to distinguish the two.
"""

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from demandcast.llm.fitting import (
    SampleLimits,
    take_bounded_sample,
    hash_to_unit_interval,
)
from demandcast.llm.pii_patterns import PII_KINDS, Span, luhn_sum, find_pattern_spans
from demandcast.llm.workers import map_batches
from demandcast.sources.scratch import materialize

SAMPLE_LIMITS = SampleLimits(documents=2_000, text_bytes=16 * 2**20)
PASSAGE_CHARACTERS = 96

# Template placeholders: # is a digit, ~ a number up to 255, ^ a hex digit and ! an uppercase letter or a digit.
PHONE_TEMPLATES = [
    "+# (###) ###-####",
    "+## ## #### ####",
    "+## # ## ## ## ##",
    "+#-###-###-####",
    "+###########",
    "(###) ###-####",
    "(0##) #### ####",
    "###-###-####",
    "###.###.####",
    "0# ## ## ## ##",
    "00## ### #######",
]
IP_TEMPLATES = ["~.~.~.~", "~.~.~.~", "~[.]~[.]~[.]~"]
CARD_TEMPLATES = [
    "###############",
    "#### #### #### ###",
    "####-####-####-###",
    "####.####.####.###",
    "####/####/####/###",
]
NON_PII_TEMPLATES = [
    "#",
    "##",
    "###",
    "19##",
    "20##",
    "#####",
    "########",
    "#.#",
    "#.#.",
    "v#.##.#",
    "##.##",
    "##%",
    "$#,###.##",
    "#,###,###,###",
    "20##-0#-##",
    "##.##.20##",
    "##/##/20##",
    "20##-0#-## ##:##:##",
    "##:##",
    "19##-20##",
    "(19##)",
    "[##]",
    "pp. ###-###",
    "#.##########",
    "ISBN 978-#-###-#####-#",
    "order ##########",
    "id=#############",
    "# ## ### ## # ###",
    "19## 19## 20##",
    "#.# #.# #.# #.#",
    "^" * 18,
    f'"{"^" * 40}"',
    "key=" + "^" * 16,
    "!" * 20,
    "^^^^^^^^-^^^^-^^^^",
    "@someone",
    "www.example.com",
    "https://example.org/a/##",
    "notes.txt",
    "at",
    "dot",
    "e.g.",
]
EMAIL_SEPARATORS = [
    ("@", "."),
    ("@", "."),
    (" @ ", "."),
    ("[at]", "."),
    (" [at] ", " [dot] "),
    ("(at)", "(dot)"),
]
TOP_LEVEL_DOMAINS = ["com", "de", "edu", "es", "fr", "io", "net", "org"]
PLACEHOLDER_VALUES = {
    "#": string.digits,
    "~": [str(number) for number in range(256)],
    "^": "0123456789abcdef",
    "!": string.ascii_uppercase + string.digits,
}


def _fill_template(templates: list[str], rng: random.Random) -> str:
    return "".join(
        rng.choice(PLACEHOLDER_VALUES.get(symbol, symbol))
        for symbol in rng.choice(templates)
    )


def generate_synthetic_value(kind: str, rng: random.Random) -> str:
    """Generate a random synthetic PII value of the given kind."""

    def random_word() -> str:
        return "".join(
            rng.choices(string.ascii_lowercase + "aeinorst" * 3, k=rng.randint(2, 8))
        )

    if kind == "email":
        at, dot = rng.choice(EMAIL_SEPARATORS)
        local_part = random_word() + _fill_template(
            ["", "", "##", ".##", f".{random_word()}", f"_{random_word()}"], rng
        )
        domain_labels = [
            random_word() + _fill_template(["", "", "#"], rng)
            for _ in range(rng.randint(1, 2))
        ]
        return (
            local_part + at + dot.join([*domain_labels, rng.choice(TOP_LEVEL_DOMAINS)])
        )
    if kind == "card":
        number = _fill_template(CARD_TEMPLATES, rng)
        return number + str(-luhn_sum("".join(filter(str.isdigit, number)) + "0") % 10)
    return _fill_template(IP_TEMPLATES if kind == "ip" else PHONE_TEMPLATES, rng)


def sample_labelled_passage(
    text: str, spans: list[Span], rng: random.Random
) -> tuple[str, list[Span]]:
    """Sample a passage and its labels from a text with known ``spans``.

    If the passage overlaps no span, a synthetic PII or non-PII value is usually inserted.
    """
    anchor = (
        rng.choice(spans).start
        if spans and rng.random() < 0.5
        else rng.randrange(len(text))
    )
    low = max(anchor - rng.randrange(PASSAGE_CHARACTERS // 2), 0)
    high = low + PASSAGE_CHARACTERS
    if overlapping := [span for span in spans if span.start < high and span.end > low]:
        return text[low:high], [
            Span(kind, max(start - low, 0), min(end, high) - low)
            for kind, start, end in overlapping
        ]
    kind = rng.choice(
        [*PII_KINDS, "email", "phone", "harmless", "harmless", "harmless", "plain"]
    )
    if kind == "plain":
        return text[low:high], []
    value = (
        generate_synthetic_value(kind, rng)
        if kind in PII_KINDS
        else _fill_template(NON_PII_TEMPLATES, rng)
    )
    context = text[low : high - len(value) - 4]
    insert_pos = context.rfind(" ", 0, rng.randint(0, len(context))) + 1
    prefix = context[:insert_pos] + rng.choice(
        ["", "", "", "", "", "", "<", ": ", "\n"]
    )
    suffix = (
        rng.choice([" ", " ", " ", ", ", ". ", ".\n", "> "]) + context[insert_pos:]
        if rng.random() < 0.9
        else ""
    )
    return prefix + value + suffix, (
        [Span(kind, len(prefix), len(prefix + value))] if kind in PII_KINDS else []
    )


def sample_labelled_passages(
    docs: DataFrame, num_passages: int, limits: SampleLimits = SAMPLE_LIMITS
) -> DataFrame:
    """Return about ``num_passages`` rows of ``text`` and ``spans`` from a sample of ``docs`` bounded by ``limits``."""
    sample = materialize(
        take_bounded_sample(
            docs.select(make_valid_utf8("text").alias("text")),
            limits,
            hash_to_unit_interval("text"),
        )
    )
    passages_per_doc = -(-num_passages // max(sample.count(), 1))

    def generate_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            passages = []
            for text in batch["text"].to_pylist():
                spans, rng = find_pattern_spans(text), random.Random(text)
                passages += [
                    sample_labelled_passage(text, spans, rng)
                    for _ in range(passages_per_doc)
                ]
            texts, labels = zip(*passages)
            yield {
                "text": texts,
                "spans": [[span._asdict() for span in spans] for spans in labels],
            }

    return map_batches(
        sample,
        generate_passages,
        "text string, spans array<struct<kind: string, start: long, end: long>>",
    )
