"""Tests for shuffles and row ordering in the feature build, using synthetic shop-item pairs and prices."""

from demandcast import session
from demandcast.columns import SHOP_ITEM_FEATURES
from demandcast.operators.features import training_frame
from demandcast.operators.prices import compute_typical_prices
from tests.compare import plan_text, to_sorted_tuples


def test_training_rows_are_clustered_by_item(spark):
    pair_exprs = ["id % 7 AS shop_id", "id div 7 AS item_id", "map(3, 1D) AS history"]
    train_pdf = training_frame(
        spark.range(700).selectExpr(
            *pair_exprs, *(f"1 AS {name}" for name in SHOP_ITEM_FEATURES)
        )
    ).toPandas()
    assert len(train_pdf) == 34 * 700 and train_pdf.item_id.is_monotonic_increasing


def test_category_means_do_not_shuffle_every_price(spark, monkeypatch, written_frames):
    monkeypatch.setattr(session, "TASK_VALUES", 30)
    sales_df = spark.range(100).selectExpr(
        "id % 2 AS item_id", "double(id) AS item_price"
    )
    prices_df = compute_typical_prices(
        sales_df, spark.range(2).selectExpr("id AS item_id", "7L AS item_category_id")
    )
    assert to_sorted_tuples(
        prices_df.select("item_id", "item_median", "category_mean")
    ) == [(0, 49, 49.5), (1, 50, 49.5)]
    assert "REPARTITION_BY_NUM" not in plan_text(written_frames[-1])
