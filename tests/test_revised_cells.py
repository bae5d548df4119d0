"""A forecast revision merges late sales into the stored price cells only once."""

from demandcast.models.boosting import TreeParams
from demandcast.plans.cycle import revise_forecast_after_late_sales


def test_late_price_cells_are_merged_once_for_all_features(
    spark, awkward_dir, written_frames
):
    assert not revise_forecast_after_late_sales(
        spark, awkward_dir, params=TreeParams(trees=1, max_depth=1)
    ).isEmpty()
    assert (
        sum(
            any(".upsert." in path for path in df.inputFiles()) for df in written_frames
        )
        == 1
    )
