"""Bit-sliced Hamming distance: compare one fingerprint with 64 others at a time.

Each block of 64 fingerprints is transposed into bit planes: plane ``b`` is a word whose lane ``i`` is bit ``b`` of the
block's ``i``-th fingerprint. Distance counters are also bit-sliced, one word per binary digit, and are accumulated
with carry-save adders.
"""

from collections.abc import Iterator

import numpy as np

LANES = 64
ALL_LANES_MASK = ~np.uint64(0)

# Number of (probe, block) pairs per batch, sized so that their counters fit in the CPU cache.
PAIRS_PER_BATCH = 2**14


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose each block into 64 bit planes, indexed as ``planes[bit, block]``. The last block is zero-padded."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def _add_eight_planes(counters: np.ndarray, addends: np.ndarray) -> np.ndarray:
    """Add eight bit planes to the counters in place and return a mask of the lanes that overflowed."""
    carries = list(addends)
    for digit in counters:
        carries_in, carries = carries, []
        if len(carries_in) == 1:
            carries_in.append(np.uint64(0))
        for first, second in zip(carries_in[::2], carries_in[1::2]):
            partial_sum = digit ^ first
            carries.append(digit & first | partial_sum & second)
            digit[:] = partial_sum ^ second
    return carries[0]


def _exceeds_radius(counters: np.ndarray, radius: int) -> np.ndarray:
    """Return a mask of the lanes whose counter exceeds ``radius``."""
    exceeds_mask = np.zeros_like(counters[0])
    for bit_index, digit in enumerate(counters):
        exceeds_mask = (
            exceeds_mask & digit if radius >> bit_index & 1 else exceeds_mask | digit
        )
    return exceeds_mask


def _compare_probes(
    fingerprints: np.ndarray,
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's lanes set in ``lane_masks``, pruning the block once all exceed the radius."""
    counters = np.zeros((max(3, radius.bit_length()), len(probes)), np.uint64)
    for offset in range(0, 64, 8):
        probe_bits = fingerprints[probes] >> np.arange(
            offset, offset + 8, dtype=np.uint64
        )[:, None] & np.uint64(1)
        overflow = _add_eight_planes(
            counters,
            planes[offset : offset + 8].take(blocks, axis=1)
            ^ probe_bits * ALL_LANES_MASK,
        )
        lane_masks = lane_masks & ~(overflow | _exceeds_radius(counters, radius))
        active = np.flatnonzero(lane_masks)
        probes = probes[active]
        blocks = blocks[active]
        lane_masks = lane_masks[active]
        counters = counters.take(active, axis=1)
    pairs, lanes = np.nonzero(unpack_bits(lane_masks))
    return probes[pairs], blocks[pairs] * LANES + lanes


def find_pairs_within_radius(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs ``i < j < stops[i]`` with a Hamming distance of at most ``radius``."""
    planes = to_bit_planes(fingerprints)
    all_probes = np.flatnonzero(np.arange(len(stops)) + 1 < stops)
    first_block = (all_probes + 1) // LANES
    block_counts = (stops[all_probes] - 1) // LANES - first_block + 1
    offsets = np.r_[0, np.cumsum(block_counts)]
    for start in range(0, offsets[-1], PAIRS_PER_BATCH):
        pairs = np.arange(start, min(start + PAIRS_PER_BATCH, offsets[-1]))
        probe_indices = np.searchsorted(offsets, pairs, "right") - 1
        probes = all_probes[probe_indices]
        blocks = first_block[probe_indices] + pairs - offsets[probe_indices]
        skip_low = np.maximum(probes + 1 - blocks * LANES, 0).astype(np.uint64)
        skip_high = np.maximum((blocks + 1) * LANES - stops[probes], 0).astype(
            np.uint64
        )
        yield _compare_probes(
            fingerprints,
            planes,
            probes,
            blocks,
            ALL_LANES_MASK << skip_low & ALL_LANES_MASK >> skip_high,
            radius,
        )
