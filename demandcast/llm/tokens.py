"""Encode full texts as token ids using a ``tokenizers`` vocabulary file."""

import os
import string
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from tokenizers import Tokenizer

from demandcast.llm.workers import to_list_array, map_batches, iter_slices

# Size limits for an encoding batch, a single tokenizer call, and each worker's word cache.
ENCODE_BATCH_BYTES = 2**22
TOKENIZER_CALL_BYTES = 2**11
MAX_CACHE_BYTES = 2**26

# Bytes that cannot start a UTF-8 whitespace character or a special token.
STARTS_WORD = ~np.isin(np.arange(256), [*range(0x21), ord("<"), 0xC2, 0xE1, 0xE2, 0xE3])
IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Punctuation that ends a word and never follows a letter inside a special token.
ENDS_WORD = np.isin(np.arange(256), list(b'!"#$%&)*,.:;?'))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and its end-of-document token id. The file must exist at ``path`` on every executor.

    Set ``wordwise`` only if no token extends back past a word's leading space or merges a word with trailing
    punctuation, as in byte-level and word-end BPE. Each distinct word is then encoded only once, with identical output.
    """

    path: str
    end_id: int
    wordwise: bool = False

    @classmethod
    def named(
        cls, name: str, end_id: int, folder: str | None = None, wordwise: bool = False
    ) -> "Vocabulary":
        """Create a vocabulary for the file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name), end_id, wordwise
        )


def _split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into zero-copy word, punctuation and newline segments; also return each text's first segment index.

    Words keep their leading space, and a run of whitespace is split only before its last character.
    """
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    content = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[bounds - bounds[0]] = True
    positions = np.flatnonzero(content[1:-1] < ord("A")) + 1
    chars = content[positions]
    precedes_word = STARTS_WORD[content[positions + 1]] & ~is_boundary[positions + 1]
    line_breaks = positions[precedes_word & (chars == ord("\n"))]
    is_boundary[positions] |= (
        precedes_word & (chars == ord(" "))
        | ENDS_WORD[chars] & IS_LETTER[content[positions - 1]]
    )
    is_boundary[line_breaks] = is_boundary[line_breaks + 1] = True
    splits = np.flatnonzero(is_boundary).astype(np.int32) + bounds[0]
    return pa.StringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), data
    ), np.searchsorted(splits, bounds)


class CachingEncoder:
    """A tokenizer with a size-bounded cache of token ids per word."""

    def __init__(
        self, vocabulary: Vocabulary, memory_bytes: int = MAX_CACHE_BYTES
    ) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.vocabulary = vocabulary
        self.memory_bytes = memory_bytes
        self.tokenizer = Tokenizer.from_file(vocabulary.path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = pa.array([], pa.string())
        self.word_ids = pa.array([], pa.list_(pa.int32()))

    def _tokenize(self, texts: pa.StringArray) -> Iterator[pa.ListArray]:
        for rows in iter_slices(texts, TOKENIZER_CALL_BYTES):
            encodings = self.tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            yield to_list_array(
                np.fromiter(chain.from_iterable(ids), np.int32),
                np.fromiter(map(len, ids), np.int64),
            )

    def _tokenize_together(self, words: pa.StringArray) -> Iterator[pa.ListArray]:
        """Yield token ids for space-prefixed words. Encoding them as one string halves the tokenizer's work."""
        for rows in iter_slices(words, TOKENIZER_CALL_BYTES):
            batch = words[rows].to_pylist()
            encoding = self.tokenizer.encode("".join(batch), add_special_tokens=False)
            bounds = np.searchsorted(
                [start for start, _ in encoding.offsets],
                np.cumsum([0, *map(len, batch)]),
            )
            yield to_list_array(np.array(encoding.ids, np.int32), np.diff(bounds))

    def _look_up(self, words: pa.StringArray) -> pa.ListArray:
        dict_array = words.dictionary_encode()
        # Build the hash table from this batch's words and probe it with the much larger cache.
        dict_indices = pc.index_in(self.words, dict_array.dictionary)
        hits = dict_indices.drop_null().to_numpy()
        misses = np.setdiff1d(
            np.arange(len(dict_array.dictionary)), hits, assume_unique=True
        )
        starts_word = pc.match_substring_regex(
            dict_array.dictionary.take(misses), r"^ \pL"
        ).to_numpy(False)
        misses = np.r_[misses[starts_word], misses[~starts_word]]
        num_prefixed = starts_word.sum()
        new_words = dict_array.dictionary.take(misses)
        new_ids = [
            *self._tokenize_together(new_words[:num_prefixed]),
            *self._tokenize(new_words[num_prefixed:]),
        ]
        word_ids = pa.concat_arrays(
            [self.word_ids.filter(dict_indices.is_valid()), *new_ids]
        )
        # Frequent words tend to be cached early, so evict the newer half when the cache is full.
        num_retained = len(self.words) // (
            1 if self.words.nbytes + self.word_ids.nbytes < self.memory_bytes else 2
        )
        self.words = pa.concat_arrays([self.words[:num_retained], new_words])
        self.word_ids = pa.concat_arrays([self.word_ids[:num_retained], *new_ids])
        return word_ids.take(
            np.argsort(np.r_[hits, misses])[dict_array.indices.to_numpy()]
        )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text, with ``end_id`` appended."""
        if self.vocabulary.wordwise:
            words, text_offsets = _split_words(texts)
            ids = self._look_up(words)
            bounds = ids.offsets.to_numpy()[text_offsets]
        else:
            ids = pa.concat_arrays(list(self._tokenize(texts)))
            bounds = ids.offsets.to_numpy()
        return to_list_array(
            np.insert(ids.values.to_numpy(), bounds[1:], self.vocabulary.end_id),
            np.diff(bounds) + 1,
        )


@lru_cache(maxsize=1)
def _get_worker_encoder(vocabulary: Vocabulary) -> CachingEncoder:
    """Return this Python worker's shared encoder, so that its word cache is reused across tasks."""
    return CachingEncoder(vocabulary)


def map_encoded(
    docs: DataFrame,
    vocabulary: Vocabulary,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Tokenize ``docs`` and apply ``transform`` to batches of ``doc_id`` and ``ids``, preserving order and partitions.

    ``transform`` runs in the same worker as the tokenizer, so ids reach the JVM only if it returns them. Null or empty
    text is encoded as just ``end_id``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            texts = batch["text"].cast(pa.string())
            for rows in iter_slices(texts, ENCODE_BATCH_BYTES):
                yield {
                    "doc_id": batch["doc_id"][rows],
                    "ids": _get_worker_encoder(vocabulary).encode(texts[rows]),
                }
            pa.default_memory_pool().release_unused()

    texts = docs.select(
        "doc_id", make_valid_utf8(coalesce("text", lit(""))).alias("text")
    )
    return map_batches(texts, lambda batches: transform(encode(batches)), schema)


def iter_id_arrays(ids: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield each list of token ids as a little-endian uint32 array. Null lists become empty arrays."""
    values = ids.flatten().to_numpy().astype("<u4")
    bounds = np.r_[0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())]
    return (values[start:stop] for start, stop in pairwise(bounds.tolist()))


def compute_checksums(ids: pa.ListArray) -> pa.Array:
    """Compute the unsigned CRC-32 of each list of token ids, independent of their storage format."""
    return pa.array(map(zlib.crc32, iter_id_arrays(ids)), pa.int64())
