"""Forecaster training, persistence and prediction intervals, tested on synthetic data with a known signal."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from demandcast.models.boosting import (
    MISSING_SENTINEL,
    Forecaster,
    TreeParams,
    fit_forecaster,
    predict_sales,
)
from demandcast.models.intervals import with_intervals
from demandcast.sources.outputs import Outputs
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.datasets import create_df

FEATURES = ["target_1", "price", "shop_id", "noise", "constant"]
SMALL_SEARCH_SPACE = {"trees": (1, 2), "max_depth": (1, 3)}


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)

    def make_row(row_id):
        lag_1 = rng.randint(0, 12)
        price = rng.choice([None, 1.0, 5.0, 9.0])
        shop = rng.randint(0, 3)
        target = lag_1 * (1 + shop % 2) + (6 if price is None else 0) + rng.random() - 2
        return (
            row_id,
            shop,
            row_id % 7,
            row_id % 4,
            lag_1,
            price,
            rng.random(),
            1,
            target,
        )

    schema = (
        "id long, shop_id long, item_id long, date_block_num int, target_1 double, price double, noise double,"
        " constant int, target double"
    )
    return create_df(
        spark, [make_row(row_id) for row_id in range(1200)], schema
    ).coalesce(2)


@pytest.fixture(scope="module")
def model(rows):
    """A model small enough to explain by brute force."""
    return fit_forecaster(
        rows,
        FEATURES,
        TreeParams(trees=4, max_depth=5, min_leaf_weight=5),
        label="target",
    )


def brute_force_tree(x, y, is_train, depth, min_rows):
    """Fit a greedy squared-error tree on the training rows and return predictions for all rows."""
    predictions = np.full(len(y), y[is_train].mean())
    splits = [
        column <= value for column in x.T for value in np.unique(column[is_train])
    ]
    valid_splits = [
        left
        for left in splits
        if min((left & is_train).sum(), (~left & is_train).sum()) >= min_rows
    ]
    if depth and valid_splits:
        best = min(
            valid_splits,
            key=lambda left: sum(
                y[s].var() * s.sum() for s in (left & is_train, ~left & is_train)
            ),
        )
        for mask in (best, ~best):
            predictions[mask] = brute_force_tree(
                x[mask], y[mask], is_train[mask], depth - 1, min_rows
            )
    return predictions


def test_holdout_predictions_match_brute_force_booster(rows):
    features = ["target_1", "price", "shop_id"]
    params = TreeParams()
    forecaster = fit_forecaster(
        rows.where("date_block_num < 3"), features, params, label="target"
    )
    scored_pdf = predict_sales(forecaster, rows).toPandas()

    x = scored_pdf[features].fillna(MISSING_SENTINEL).values
    y = scored_pdf.target.values
    is_train = scored_pdf.date_block_num.values < 3
    expected = np.zeros(1200)
    for learning_rate in [1] + [0.1] * (params.trees - 1):
        expected += learning_rate * brute_force_tree(
            x, y - expected, is_train, params.max_depth, params.min_leaf_weight
        )
    np.testing.assert_allclose(scored_pdf.raw_prediction, expected, atol=1e-9)
    assert scored_pdf.raw_prediction.min() < 0 and scored_pdf.raw_prediction.max() > 20
    assert scored_pdf.prediction.equals(scored_pdf.raw_prediction.clip(0, 20))


def test_second_tree_reduces_residual_by_learning_rate(spark):
    grid_df = create_df(
        spark,
        [(a, b, 10 * a + b) for a in (0, 1) for b in (0, 1)],
        "a int, b int, label double",
    )
    stump_model = fit_forecaster(
        grid_df, ["a", "b"], TreeParams(trees=2, max_depth=1, min_leaf_weight=1)
    )
    predictions = [
        row.raw_prediction for row in predict_sales(stump_model, grid_df).collect()
    ]
    assert predictions == pytest.approx([0.45, 0.55, 10.45, 10.55])


def test_saved_model_predicts_identically_as_forecaster_and_pipeline_model(
    model, rows, tmp_path
):
    path = str(tmp_path / "model")
    model.to_spark_ml().save(path)
    expected_df = predict_sales(model, rows).select("id", "raw_prediction")
    reordered_df = rows.select(*reversed(rows.columns))
    assert_same_rows(
        predict_sales(Forecaster.load(path), reordered_df).select(*expected_df.columns),
        expected_df,
    )
    assert_same_rows(
        PipelineModel.load(path).transform(reordered_df).select(*expected_df.columns),
        expected_df,
    )


def test_save_does_not_overwrite_unrelated_directory(spark, model, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    unrelated_dir = tmp_path / "notes"
    unrelated_dir.mkdir()
    (unrelated_dir / "plan.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        model.save(outputs, "notes")
    assert (unrelated_dir / "plan.txt").read_text() == "keep"
    model.save(outputs)
    assert Forecaster.load(outputs.path("model")).train_rows == model.train_rows


def test_max_leaves_caps_tree_depth(spark):
    assert TreeParams(max_depth=9, max_leaves=15).regressor().getMaxDepth() == 3
    assert TreeParams(max_depth=4, max_leaves=512).regressor().getMaxDepth() == 4


def test_interval_uses_prediction_band_or_falls_back_to_full_range(spark):
    validation_df = create_df(
        spark,
        [(3.0, n) for n in range(21)] + [(0.0, 1)] * 2,
        "prediction double, label double",
    )
    forecasts_df = create_df(spark, [(0.1,), (2.5,), (9.0,)], "prediction double")
    intervals = to_sorted_tuples(
        with_intervals(forecasts_df, validation_df, coverage=0.5, max_units=20)
    )
    assert intervals == [(0.1, 0, 20, 2), (2.5, 2.5, 16, 21), (9, 0, 20, 0)]


def test_intervals_reach_target_coverage_in_every_band(spark):
    rng = random.Random(5)

    def simulate_month():
        forecasts = [0.1, 0.4, 0.8, 1.5, 3.0, 6.0] * 3000
        rows = [
            (forecast, min(rng.gammavariate(3, forecast / 3), 20))
            for forecast in forecasts
        ]
        return create_df(spark, rows, "prediction double, label double")

    pdf = with_intervals(
        simulate_month(), simulate_month(), coverage=0.9, max_units=20
    ).toPandas()
    band_coverage = (
        pdf.label.between(pdf.low_units, pdf.high_units).groupby(pdf.prediction).mean()
    )
    assert len(band_coverage) == 6 and band_coverage.between(0.88, 0.92).all()


def test_fit_is_independent_of_input_layout_and_shuffle_partitions(
    spark, rows, configure, tmp_path
):
    params = TreeParams(trees=2, max_depth=3, row_fraction=0.7, feature_fraction=0.7)

    def fit_and_predict(train_df, shuffle_partitions):
        configure({"spark.sql.shuffle.partitions": shuffle_partitions})
        forecaster = fit_forecaster(
            train_df, FEATURES, params, label="target", partitions=3
        )
        assert (forecaster.train_rows, forecaster.fit_partitions) == (1200, 3)
        return to_sorted_tuples(predict_sales(forecaster, rows))

    rows.repartition(5).write.partitionBy("date_block_num").parquet(
        str(tmp_path / "stored")
    )
    stored_df = spark.read.parquet(str(tmp_path / "stored"))
    first, *others = (
        fit_and_predict(df, partitions)
        for df in (rows.distinct(), stored_df)
        for partitions in ("2", "11")
    )
    assert all(other == first for other in others)
