"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Regex patterns match the standard formats. A character-level BiLSTM-CRF runs over each text in overlapping windows to
detect other formats, such as national phone numbers or email addresses with a spelled-out at sign.
"""

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, xxhash64

from demandcast.llm import bilstm_crf
from demandcast.llm.bilstm_crf import Network, compute_emissions, viterbi_decode
from demandcast.llm.fitting import (
    SampleLimits,
    take_bounded_sample,
    hash_to_unit_interval,
)
from demandcast.llm.pii_examples import PASSAGE_CHARACTERS, sample_labelled_passages
from demandcast.llm.pii_patterns import (
    PII_KINDS,
    Span,
    sort_spans,
    is_plausible,
    find_pattern_spans,
)
from demandcast.llm.text import DIGIT, MARK, character_classes, to_code_points
from demandcast.llm.workers import make_text_udf
from demandcast.sources.scratch import materialize

# Each window predicts tags for its core. The margins on either side add context and overlap the adjacent cores.
WINDOW_CORE_CHARS = 208
WINDOW_MARGIN_CHARS = 24
WINDOWS_PER_BATCH = 1024
TAGGING_BATCH_BYTES = 2**21

# Characters with their own symbol. Symbol 0 is padding; 1 to 4 cover any other digit, capital, letter or character.
LITERAL_CHARS = ' \n"%()+,-./:<=>@[]_0adot'
ALPHABET_SIZE = 5 + len(LITERAL_CHARS)

SAMPLE_LIMITS = SampleLimits(documents=16_000, text_bytes=4 * 2**20)
TRAINING_STEPS = 500
SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)


@cache
def _build_symbol_table() -> np.ndarray:
    classes = character_classes()
    table = np.select([classes == DIGIT, classes >= MARK], [1, 3], 4).astype(np.uint8)
    table[ord("A") : ord("Z") + 1] = 2
    table[to_code_points(LITERAL_CHARS)] = np.arange(5, ALPHABET_SIZE)
    return table


def _encode_symbols(text: str) -> np.ndarray:
    return _build_symbol_table().take(to_code_points(text))


def _build_windows(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows of all texts as ``symbols[position, window]`` and the offset of each text's first window."""
    counts = np.array([len(text) // WINDOW_CORE_CHARS + 1 for text in texts])
    offsets = np.r_[0, np.cumsum(counts)]
    starts = (
        np.arange(offsets[-1]) * WINDOW_CORE_CHARS
        + np.repeat(np.arange(len(texts)), counts) * WINDOW_MARGIN_CHARS
    )
    padded = np.zeros(
        starts[-1] + WINDOW_CORE_CHARS + 2 * WINDOW_MARGIN_CHARS, np.uint8
    )
    for text, start in zip(texts, starts[offsets[:-1]] + WINDOW_MARGIN_CHARS):
        padded[start : start + len(text)] = _encode_symbols(text)
    return (
        sliding_window_view(padded, WINDOW_CORE_CHARS + 2 * WINDOW_MARGIN_CHARS)[
            starts
        ].T,
        offsets,
    )


def predict_spans(network: Network, texts: Sequence[str]) -> list[list[Span]]:
    """Return the spans predicted by the tagger for each text.

    Each window is first decoded independently. Adjacent windows with any PII tag, even in their margins, then have
    their cores concatenated and decoded again as one chain, so a span can cross any number of windows.
    """
    symbols, window_offsets = _build_windows(texts)
    core_scores, tagged_windows = [], []
    for batch_start in range(0, symbols.shape[1], WINDOWS_PER_BATCH):
        scores = compute_emissions(
            network, symbols[:, batch_start : batch_start + WINDOWS_PER_BATCH]
        )
        tagged_in_batch = np.flatnonzero(
            viterbi_decode(scores, network.transitions).any(axis=0)
        )
        core_scores += list(
            scores[
                WINDOW_MARGIN_CHARS:-WINDOW_MARGIN_CHARS, :, tagged_in_batch
            ].transpose(2, 0, 1)
        )
        tagged_windows += list(batch_start + tagged_in_batch)
    text_indices = np.searchsorted(window_offsets, tagged_windows, "right") - 1
    chain_starts = np.flatnonzero(
        np.diff(tagged_windows + text_indices, prepend=-2) > 1
    )
    chain_sizes = np.diff(chain_starts, append=len(tagged_windows))

    spans: list[list[Span]] = [[] for _ in texts]
    for size in np.unique(chain_sizes):
        chains = np.stack(
            [
                np.concatenate(core_scores[i : i + size])
                for i in chain_starts[chain_sizes == size]
            ],
            axis=2,
        )
        for chain_start, tags in zip(
            chain_starts[chain_sizes == size],
            viterbi_decode(chains, network.transitions).T,
        ):
            text_idx = text_indices[chain_start]
            offset = (
                int(tagged_windows[chain_start] - window_offsets[text_idx])
                * WINDOW_CORE_CHARS
            )
            tags = tags[: len(texts[text_idx]) - offset]
            boundaries = np.flatnonzero(np.diff(tags, prepend=0, append=0)).tolist()
            runs = [
                (start, end)
                for start, end in zip(boundaries, boundaries[1:])
                if tags[start]
            ]
            spans[text_idx] += [
                Span(PII_KINDS[tags[start] - 1], offset + start, offset + end)
                for start, end in runs
            ]
    return spans


def _subtract_pattern_spans(
    text: str, tagger_spans: list[Span], pattern_spans: list[Span]
) -> Iterator[Span]:
    """Yield the parts of the tagger's spans that no pattern match covers, with surrounding whitespace trimmed."""
    is_unmatched = np.ones(len(text) if tagger_spans else 0, bool)
    for _, start, end in pattern_spans:
        is_unmatched[start:end] = False
    for kind, start, end in tagger_spans:
        boundaries = start + np.flatnonzero(
            np.diff(is_unmatched[start:end], prepend=False, append=False)
        )
        for low, high in boundaries.reshape(-1, 2).tolist():
            yield Span(
                kind,
                high - len(text[low:high].lstrip()),
                low + len(text[low:high].rstrip()),
            )


def detect_spans(
    network: Network | None, texts: Sequence[str]
) -> list[list[tuple[str, int, int, bool]]]:
    """Return each text's pattern matches, plus any additional tagger spans that pass validation for their kind."""
    results = []
    for text, tagger_spans in zip(
        texts, predict_spans(network, texts) if network else [[]] * len(texts)
    ):
        pattern_spans = find_pattern_spans(text)
        candidates = _subtract_pattern_spans(text, tagger_spans, pattern_spans)
        extra_spans = {
            span
            for span in candidates
            if is_plausible(span.kind, text[span.start : span.end])
        }
        results.append(
            [
                (*span, span not in extra_spans)
                for span in sort_spans([*pattern_spans, *extra_spans])
            ]
        )
    return results


def fit_tagger_on_texts(
    texts: Sequence[str], labels: Sequence[Sequence[Span]], steps: int = TRAINING_STEPS
) -> Network:
    """Train the tagger on labelled texts, each split into windows of ``PASSAGE_CHARACTERS`` characters."""
    symbols, tags = [], []
    for text, spans in zip(texts, labels):
        symbols.append(np.zeros(len(text) + -len(text) % PASSAGE_CHARACTERS, np.uint8))
        tags.append(np.zeros_like(symbols[-1]))
        symbols[-1][: len(text)] = _encode_symbols(text)
        for kind, start, end in spans:
            tags[-1][start:end] = 1 + PII_KINDS.index(kind)
    symbols, tags = (
        np.concatenate(parts).reshape(-1, PASSAGE_CHARACTERS).T
        for parts in (symbols, tags)
    )
    return bilstm_crf.train(symbols, tags, ALPHABET_SIZE, 1 + len(PII_KINDS), steps)


def fit_tagger(
    labelled_df: DataFrame,
    limits: SampleLimits = SAMPLE_LIMITS,
    steps: int = TRAINING_STEPS,
) -> Network | None:
    """Fit the tagger on a sample of ``labelled_df`` bounded by ``limits``.

    Expects ``text`` and ``spans`` columns, where each span has a ``kind``, ``start`` and ``end``. Null spans and
    spans with an unknown kind or a null or negative position are ignored. Returns None if there is no non-empty text.
    """
    valid_spans = F.filter(
        "spans",
        lambda span: span.kind.isin(*PII_KINDS) & span.start.between(0, span.end),
    )
    sample = take_bounded_sample(
        labelled_df.select("text", valid_spans.alias("spans")),
        limits,
        hash_to_unit_interval("text", "spans"),
    )
    rows = (
        sample.withColumn("order", xxhash64("text", "spans"))
        .toArrow()
        .sort_by("order")
        .to_pylist()
    )
    labels = [
        [Span(span["kind"], span["start"], span["end"]) for span in row["spans"] or []]
        for row in rows
    ]
    return (
        fit_tagger_on_texts([row["text"] for row in rows], labels, steps)
        if rows
        else None
    )


def fit_corpus_tagger(docs: DataFrame) -> Network | None:
    """Fit a tagger on an unannotated corpus, using labels generated by ``sample_labelled_passages``."""
    return fit_tagger(
        materialize(sample_labelled_passages(docs, SAMPLE_LIMITS.documents))
    )


def detect_pii(text: Column | str, tagger: Network | None) -> Column:
    """Return an array column of the PII spans in ``text``, sorted by start and then kind.

    Each span has a ``kind``, code point offsets ``start`` and ``end``, and a ``by_pattern`` flag. A null or empty
    text has no spans. If ``tagger`` is None, only the patterns are applied.
    """
    tagger_bc = SparkSession.active().sparkContext.broadcast(tagger)
    return make_text_udf(
        lambda texts: detect_spans(tagger_bc.value, texts),
        SPANS_SCHEMA,
        TAGGING_BATCH_BYTES,
    )(text)


def _redact_text(text: str, spans: Sequence[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if end > cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = end
    return "".join([*parts, text[cursor:]])


def redact(docs: DataFrame, tagger: Network | None) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    A nested span is covered by the enclosing span's placeholder. All rows and other columns are preserved, and
    texts that are null or contain no PII are unchanged.
    """
    tagger_bc = docs.sparkSession.sparkContext.broadcast(tagger)

    def redact_batch(texts: list[str]) -> list[str | None]:
        texts_with_spans = zip(texts, detect_spans(tagger_bc.value, texts))
        return [
            _redact_text(text, spans) if spans else None
            for text, spans in texts_with_spans
        ]

    return docs.withColumn(
        "text",
        coalesce(
            make_text_udf(redact_batch, "string", TAGGING_BATCH_BYTES)("text"), "text"
        ),
    )
