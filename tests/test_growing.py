"""Tests for histogram-based tree training, using synthetic data with a known signal."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from demandcast.models.boosting import (
    TreeParams,
    assemble_features,
    fit_forecaster,
    get_training_partition_count,
    predict_sales,
)
from demandcast.models.histograms import (
    NUM_BINS,
    make_block,
    compute_node_histograms,
    update_residuals,
    unpack,
)
from tests.compare import assert_same_rows, plan_text, to_sorted_tuples

FEATURES = ["item_id", "date_block_num", "price", "target_1"]


def create_panel_df(spark, num_rows, num_partitions=4):
    return spark.range(0, num_rows, 1, num_partitions).selectExpr(
        "id div 30 AS item_id",
        "id % 30 AS date_block_num",
        "if(item_id % 11 = 0, NULL, pmod(hash(id), 2000) / 7) AS price",
        "pmod(hash(id, 1), 9) AS target_1",
        "target_1 * (1 + item_id % 3) + coalesce(price / 40, 9) + pmod(hash(id, 2), 1000) / 300 AS label",
    )


def test_fit_scans_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = create_panel_df(spark, 3000)
    model = fit_forecaster(
        df.mapInArrow(count_rows, df.schema), FEATURES, TreeParams(trees=2, max_depth=2)
    )
    assert rows_read.value == model.train_rows == 3000


def test_predictions_match_spark_ml(spark):
    df = create_panel_df(spark, 3000)
    params = TreeParams(trees=3, max_depth=4)
    assembled_df = assemble_features(df, FEATURES)
    expected_df = (
        params.regressor().fit(assembled_df).transform(assembled_df).drop("features")
    )
    assert_same_rows(
        predict_sales(fit_forecaster(df, FEATURES, params), df).drop("prediction"),
        expected_df,
    )


def test_partition_count_scales_with_rows_in_multiples_of_cores():
    assert [
        get_training_partition_count(num_rows, cores=12, at_least=8)
        for num_rows in (10**3, 10**7, 10**9)
    ] == [8, 12, 84]


@pytest.mark.parametrize("label", [None, float("nan"), float("inf")])
def test_fit_fails_on_null_or_non_finite_label(spark, label):
    df = create_panel_df(spark, 90).withColumn(
        "label", when(col("item_id") > 0, col("label")).otherwise(label)
    )
    with pytest.raises(ValueError, match="labels"):
        fit_forecaster(df, FEATURES)


def test_histograms_and_residual_updates_match_reference_loop():
    rng = np.random.default_rng(1)
    bins = np.array(
        [np.repeat(rng.integers(255, size=40), 25), rng.integers(5, size=1000)],
        dtype=np.uint8,
    )
    labels = rng.integers(-9, 9, size=1000).astype(float)
    block = make_block(bins, labels, None)
    splits = {0: (1, 2, 1), 2: (0, 100, 3)}
    assert block["steady"].tolist() == [True, False]
    leaves = np.where(bins[1] <= 2, 0, np.where(bins[0] <= 100, 1, 2))
    expected = np.zeros((2, 3, NUM_BINS), dtype=complex)
    for row_bins, leaf, label in zip(bins.T, leaves, labels):
        expected[[0, 1], leaf, row_bins] += label + 1j
        expected[0, leaf, -1] += label**2
    np.testing.assert_array_equal(
        next(compute_node_histograms([block], 2, splits, [1, 3, 4], None)), expected
    )
    updated_block = update_residuals(block, splits, {1: 0.0, 3: 0.5, 4: 1.0})
    np.testing.assert_array_equal(
        unpack(updated_block["residuals"]), labels - leaves / 2
    )


def test_fit_cleans_up_cached_rdds_and_checkpoints(spark):
    context = spark.sparkContext

    def get_checkpoints_and_cached_rdds():
        checkpoints = Path(urlparse(context.getCheckpointDir()).path).glob("rdd-*")
        return {*checkpoints, *context._jsc.getPersistentRDDs()}

    before = get_checkpoints_and_cached_rdds()
    model = fit_forecaster(
        create_panel_df(spark, 600), FEATURES, TreeParams(trees=22, max_depth=1)
    )
    assert model.trees.getNumTrees == 22 and get_checkpoints_and_cached_rdds() <= before


def test_training_rows_are_packed_without_shuffle_or_sort(spark, monkeypatch):
    df, plans = create_panel_df(spark, 600), []
    original_map_in_arrow = type(df).mapInArrow

    def capture_plan(input_df, *args):
        plans.append(plan_text(input_df))
        return original_map_in_arrow(input_df, *args)

    monkeypatch.setattr(type(df), "mapInArrow", capture_plan)
    fit_forecaster(df, FEATURES, TreeParams(trees=1, max_depth=1))
    (plan,) = plans
    assert "Exchange" not in plan and "Sort" not in plan
