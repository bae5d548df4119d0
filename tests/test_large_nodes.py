"""Histograms for a tree node that contains most of the rows in a synthetic block."""

import numpy as np
import pytest

from demandcast.models import histograms
from demandcast.models.histograms import NUM_BINS, make_block, compute_node_histograms


@pytest.mark.parametrize("splits, nodes", [({}, [0]), ({0: (4, 200, 1)}, [2, 1])])
def test_large_node_is_aggregated_in_place_and_matches_reference_loop(
    monkeypatch, splits, nodes
):
    rng = np.random.default_rng(5)
    gathered_nodes = []
    add_gathered = histograms._add_gathered
    monkeypatch.setattr(
        histograms,
        "_add_gathered",
        lambda *args: gathered_nodes.extend(args[-1]) or add_gathered(*args),
    )
    random_bins = [
        rng.integers(low, high, size=3000)
        for low, high in [(0, 3), (2, 9), (0, 255), (0, 34)]
    ]
    bins = np.array(
        [np.arange(3000) // 300, np.full(3000, 7), *random_bins], dtype=np.uint8
    )
    labels = rng.integers(-9, 9, size=3000).astype(float)
    sample_keys = rng.integers(2**16, size=3000, dtype=np.uint16)
    expected = np.zeros((6, len(nodes), NUM_BINS), dtype=complex)
    for row_bins, label, sample_key in zip(bins.T, labels, sample_keys.tolist()):
        if (sample_key * 7 + 11) % 2**16 < 60_000:
            node_index = int(bool(splits) and row_bins[4] <= 200)
            expected[range(6), node_index, row_bins] += label + 1j
            expected[0, node_index, -1] += label**2
    (actual,) = compute_node_histograms(
        [make_block(bins, labels, sample_keys)], 6, splits, nodes, (7, 11, 60_000)
    )
    np.testing.assert_array_equal(actual, expected)
    assert gathered_nodes == nodes[:-1]
