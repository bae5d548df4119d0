"""Tests for formula-based forecaster scoring, using synthetic data."""

import pytest
from pyspark.sql.functions import coalesce, expr

from demandcast.models.boosting import TreeParams, fit_forecaster, predict_sales
from demandcast.models.formula import FORMULA_SETTINGS, with_formula
from tests.compare import assert_same_rows, plan_text
from tests.test_growing import FEATURES, create_panel_df


@pytest.mark.parametrize("depth", [0, 5])
def test_formula_matches_tree_predictions_without_udfs(spark, configure, depth):
    non_finite_expr = "CASE item_id % 13 WHEN 0 THEN double('NaN') WHEN 1 THEN double('inf') WHEN 2 THEN double('-inf') END"
    df = create_panel_df(spark, 3000).withColumn(
        "price", coalesce(expr(non_finite_expr), "price")
    )
    model = fit_forecaster(df, FEATURES, TreeParams(trees=3, max_depth=depth))
    configure(FORMULA_SETTINGS)
    scored_df = predict_sales(with_formula(spark, model), df)
    assert "UDF" not in plan_text(scored_df)
    assert_same_rows(scored_df, predict_sales(model, df))
