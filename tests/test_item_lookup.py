"""Join strategy for adding item statistics to shop-item pairs."""

from demandcast.operators.features import build_pair_features
from demandcast.sources.tables import Tables
from tests.compare import plan_text


def test_item_stats_join_avoids_shuffle_for_small_catalogue(
    spark, sample_dir, written_frames
):
    assert not build_pair_features(Tables.from_folder(spark, sample_dir)).isEmpty()
    plan = plan_text(written_frames[-1])
    assert (
        "SortMergeJoin" not in plan and "hashpartitioning(coalesce(item_id" not in plan
    )
