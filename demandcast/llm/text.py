"""Vectorized word and n-gram hashing over a batch of texts stored as one array of code points."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

SEPARATOR, DIGIT, MARK, LETTER, SYLLABLE = range(5)

# Scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, and the Han ideographs.
UNSPACED_SCRIPTS = [
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0x20000, 0x323AF),
]

# The multiplier is odd, so it has an inverse modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to character class. Letters of unspaced scripts map to ``SYLLABLE``."""
    class_by_category = {"L": LETTER, "M": MARK, "N": DIGIT}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classes = np.fromiter(
        (class_by_category.get(category[0], SEPARATOR) for category in categories),
        np.uint8,
    )
    for first, last in UNSPACED_SCRIPTS:
        script_classes = classes[first : last + 1]
        script_classes[script_classes == LETTER] = SYLLABLE
    return classes


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply an avalanche mix to 64-bit hashes. The mix is bijective, so it adds no collisions."""
    mixed = (hashes ^ hashes >> np.uint64(32)) * np.uint64(HASH_BASE)
    return mixed ^ mixed >> np.uint64(29)


class RollingHash:
    """Constant-time polynomial hashing of array slices. Equal slices have the same hash regardless of position."""

    def __init__(self, values: np.ndarray) -> None:
        self.powers = np.cumprod(np.broadcast_to(np.uint64(HASH_BASE), len(values) + 1))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(self.powers[:-1] * values, out=self.sums[1:])

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        length = len(self.powers) - 1
        shift_factors = self.powers[length - starts] * np.uint64(
            pow(HASH_BASE, -length, 2**64)
        )
        return mix_hashes((self.sums[stops] - self.sums[starts]) * shift_factors)


class CharacterBuffer:
    """Concatenated newline-terminated texts, where text ``n`` spans ``bounds[n]`` to ``bounds[n + 1]``."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.codes = to_code_points("\n".join([*texts, ""]))
        self.classes = character_classes().take(self.codes)
        self.bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return word start and stop offsets. A word is a run of letters, marks and digits, or a single syllable."""
        in_word = self.classes != SEPARATOR
        joinable = in_word & (self.classes != SYLLABLE)
        continues_word = np.r_[False, joinable[:-1] & joinable[1:], False]
        return (
            np.flatnonzero(in_word & ~continues_word[:-1]),
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. ``positions`` must be in ascending order."""
        counts = np.diff(np.searchsorted(positions, self.bounds))
        return np.repeat(np.arange(len(counts), dtype=np.uint64), counts)


class SparseRows(NamedTuple):
    """A CSR-like sparse matrix: row ``n`` consists of the next ``lengths[n]`` entries of ``columns`` and ``values``."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def count(
        cls,
        num_rows: int,
        row_indices: np.ndarray,
        hashes: Sequence[np.ndarray],
        bits: int,
    ) -> "SparseRows":
        """Count each row's hashes in ``2**bits`` buckets. Every array in ``hashes`` must align with ``row_indices``."""
        dtype = np.uint32 if num_rows << bits < 2**32 else np.uint64
        row_keys = row_indices.astype(dtype) << dtype(bits)
        keys = np.concatenate(
            [
                row_keys | (array >> 8 * array.itemsize - bits).astype(dtype)
                for array in hashes
            ]
        )
        keys, counts = np.unique(keys, return_counts=True)
        lengths = np.diff(
            np.searchsorted(keys, np.arange(num_rows + 1, dtype=dtype) << dtype(bits))
        )
        return cls(
            lengths,
            (keys & dtype(2**bits - 1)).astype(np.int32),
            counts.astype(np.float32),
        )

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        """Return the per-row sums of an array aligned with the stored entries."""
        is_nonempty = self.lengths > 0
        sums = np.zeros((len(self.lengths), *entries.shape[1:]), entries.dtype)
        sums[is_nonempty] = np.add.reduceat(
            entries, (np.cumsum(self.lengths) - self.lengths)[is_nonempty]
        )
        return sums

    def unit_rows(self, values: np.ndarray) -> "SparseRows":
        """Return a matrix with the same sparsity pattern and the given values, L2-normalized per row."""
        return self._replace(
            values=values / np.repeat(np.sqrt(self.row_sums(values**2)), self.lengths)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self.row_sums(weights.take(self.columns) * self.values)

    def transposed_times(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(
            self.columns, np.repeat(row_weights, self.lengths) * self.values, width
        )
