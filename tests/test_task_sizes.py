"""Steps that buffer rows in memory scale their partition count with data size without changing results."""

import re

import pytest

from demandcast import session
from demandcast.columns import SHOP_ITEM_FEATURES
from demandcast.operators.features import sorted_training_frame, training_frame
from demandcast.operators.skew import with_running_totals


@pytest.mark.parametrize("slice_rows", [1000, 50])
def test_running_totals_partition_size_is_bounded_with_many_small_groups(
    spark, monkeypatch, slice_rows
):
    monkeypatch.setattr(session, "TASK_VALUES", 300)
    df = spark.range(3000).selectExpr(
        "greatest(id div 10, 9) AS key", "id", "1 AS weight"
    )
    totals_df = with_running_totals(df, ["key"], ["id"], ["weight"], slice_rows)
    actual_pdf = (
        totals_df.selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
        .sort_values("id")
    )
    assert actual_pdf.weight_upto.tolist() == [*range(1, 101)] + [*range(1, 11)] * 290
    assert actual_pdf.task.value_counts().max() <= 300


def max_rows_per_task(spark, expand_pairs, pair_count):
    columns = [
        "id % 7 AS shop_id",
        "id AS item_id",
        "map(3, 1D) AS history",
        *(f"1 AS {n}" for n in SHOP_ITEM_FEATURES),
    ]
    pdf = (
        expand_pairs(spark.range(pair_count).selectExpr(*columns))
        .selectExpr("spark_partition_id() AS task")
        .toPandas()
    )
    assert len(pdf) == 34 * pair_count
    return pdf.task.value_counts().max()


@pytest.mark.parametrize("pair_count", [800, 8000])
def test_training_frame_partition_size_does_not_grow_with_pair_count(
    spark, monkeypatch, pair_count
):
    monkeypatch.setattr(session, "TASK_VALUES", 15 * 3400)
    assert max_rows_per_task(spark, training_frame, pair_count) < 1.5 * 3400


def test_sorted_training_frame_partition_size_does_not_grow_with_pair_count(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "TASK_VALUES", 15 * 3400)
    assert max_rows_per_task(spark, sorted_training_frame, 8000) < 1.5 * 3400
