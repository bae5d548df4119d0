"""Tests for grouping synthetic training rows into blocks without changing their histograms."""

import numpy as np
import pytest

from demandcast.models.histograms import (
    NUM_BINS,
    group_rows_by_sparsity,
    make_block,
    compute_node_histograms,
)


@pytest.fixture
def bins():
    rng = np.random.default_rng(2)
    lags = rng.integers(4, size=(3, 3000)) * (rng.random(3000) < 0.3)
    return np.array(
        [np.arange(3000) // 30, np.arange(3000) % 30, *lags], dtype=np.uint8
    )


def test_rows_without_recent_sales_form_block_with_constant_lags(bins):
    sparse_indices, dense_indices = group_rows_by_sparsity(bins)
    assert sparse_indices.tolist() == np.flatnonzero(~bins[2:].any(axis=0)).tolist()
    assert sorted([*sparse_indices, *dense_indices]) == list(range(3000))
    assert (
        make_block(bins[:, sparse_indices], np.zeros(len(sparse_indices)), None)[
            "ranges"
        ][2:]
        == [(0, 0)] * 3
    )


def test_subsampled_histograms_of_regrouped_blocks_match_reference_loop(bins):
    rng = np.random.default_rng(3)
    labels = rng.integers(-9, 9, size=3000).astype(float)
    sample_keys = rng.integers(2**16, size=3000, dtype=np.uint16)
    groups = [*group_rows_by_sparsity(bins[:, :-1]), np.array([2999])]
    blocks = [
        make_block(bins[:, indices], labels[indices], sample_keys[indices])
        for indices in groups
    ]
    expected = np.zeros((5, 2, NUM_BINS), dtype=complex)
    for row_bins, label, sample_key in zip(bins.T, labels, sample_keys.tolist()):
        if (sample_key * 7 + 11) % 2**16 < 40_000 and (
            row_bins[2] > 0 or row_bins[0] > 40
        ):
            expected[range(5), int(row_bins[2] > 0), row_bins] += label + 1j
            expected[0, int(row_bins[2] > 0), -1] += label**2
    (histograms,) = compute_node_histograms(
        blocks, 5, {0: (2, 0, 1), 1: (0, 40, 3)}, [4, 2], (7, 11, 40_000)
    )
    np.testing.assert_array_equal(histograms, expected)
