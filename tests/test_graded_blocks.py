"""Tests that synthetic rows with high lag values get separate blocks, so tree levels needing only them skip most rows."""

import numpy as np
import pyarrow as pa

from demandcast.models import binning
from demandcast.models.histograms import compute_level_histograms


def test_split_on_high_lag_value_prunes_blocks_without_losing_rows(spark):
    rng = np.random.default_rng(4)
    lags = (rng.geometric(0.4, size=(3, 100_000)) - 1.0) * (rng.random(100_000) < 0.5)
    lag_columns = ["target_1", "target_2", "target_3"]
    encoded_blocks = binning.build_encoded_blocks(
        spark.createDataFrame(pa.table(list(lags), lag_columns)).coalesce(1), 1
    )
    selection = binning.ColumnSelection(lag_columns, ["target_3"], [None], None)
    blocks = binning.build_binned_blocks(
        encoded_blocks,
        selection,
        binning.Binning(100_000, [np.arange(99.0)] * 3, [1]),
        1,
    ).collect()
    assert (
        sum(block[0]["rows"] for block in blocks if block[0]["ranges"][0][1] > 8)
        < 10_000
    )
    left_total, right_total = compute_level_histograms(
        blocks, 3, {0: ({0: (0, 8, 1)}, [1, 2], None)}
    )[0][1].sum(axis=1)
    assert (left_total, right_total) == (
        (lags[2] + 1j)[lags[0] <= 8].sum(),
        (lags[2] + 1j)[lags[0] > 8].sum(),
    )
