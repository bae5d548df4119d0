"""Tests for Arrow batch configuration during model fitting, using synthetic data."""

import pytest

from demandcast.models import boosting
from demandcast.models.boosting import TreeParams, fit_forecaster
from tests.test_growing import FEATURES, create_panel_df

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("own_settings", [{}, {BATCH_BYTES_KEY: "1m"}])
def test_fit_disables_per_row_batch_size_check_and_restores_config(
    spark, configure, monkeypatch, own_settings
):
    configure(own_settings)
    observed_limits = []
    original_plan_bins = boosting.plan_bins
    monkeypatch.setattr(
        boosting,
        "plan_bins",
        lambda *args: observed_limits.append(spark.conf.get(BATCH_BYTES_KEY))
        or original_plan_bins(*args),
    )
    assert (
        fit_forecaster(
            create_panel_df(spark, 90), FEATURES, TreeParams(trees=1, max_depth=1)
        ).train_rows
        == 90
    )
    assert observed_limits == [str(2**31 - 1)]
    assert spark.conf.get(BATCH_BYTES_KEY, None) == own_settings.get(BATCH_BYTES_KEY)
