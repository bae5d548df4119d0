"""Cleaning, panel and feature outputs checked against hand-computed results for eleven sales."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from demandcast import Settings
from demandcast.operators.cleaning import filter_outliers, impute_price
from demandcast.operators.features import build_features
from demandcast.plans.panel import monthly_lag_panel, time_holdout_split
from demandcast.plans.sales import clean_sales, item_typical_price
from demandcast.sources.tables import Tables
from tests.compare import to_sorted_tuples


def test_cleaning_keeps_eight_rows_and_imputes_one_price(spark, example_dir):
    cleaned_df = clean_sales(spark, example_dir)
    assert cleaned_df.count() == 8
    assert to_sorted_tuples(
        cleaned_df.filter("item_price != raw_price").select("raw_price", "item_price")
    ) == [(-1, 200)]


@pytest.mark.parametrize(("donor_item", "price"), [(1, 90), (4, None)])
def test_imputes_prices_from_single_donor_group(spark, example_dir, donor_item, price):
    valid_df = filter_outliers(Tables.from_folder(spark, example_dir).sales)
    imputed_df = impute_price(valid_df, donor=col("item_id") == donor_item)
    assert to_sorted_tuples(
        imputed_df.filter("sale_date = 'negative price'").select("item_price")
    ) == [(price,)]


@pytest.mark.parametrize(("returns", "units"), [("drop", 299), ("net", 298)])
def test_panel_covers_every_month_for_all_six_pairs(spark, example_dir, returns, units):
    panel_df = monthly_lag_panel(spark, example_dir, settings=Settings(returns=returns))
    assert tuple(panel_df.agg(count("*"), F.sum("target")).first()) == (204, units)


def test_panel_respects_months_and_lags_settings(spark, example_dir):
    panel_df = monthly_lag_panel(
        spark, example_dir, settings=Settings(months=6, lags=1)
    )
    assert panel_df.count() == 4 * 6
    assert to_sorted_tuples(panel_df.filter("target + target_1 > 0")) == [
        (0, 0, 4, 4, 0),
        (0, 0, 5, 0, 4),
    ]


def test_typical_price_falls_back_to_category_mean(spark, example_dir):
    assert to_sorted_tuples(item_typical_price(spark, example_dir)) == [
        (0, 0, 300, 240, 300, "item"),
        (1, 0, 90, 240, 90, "item"),
        (2, 1, 80, 80, 80, "item"),
        (3, 0, None, 240, 240, "category"),
        (4, 2, None, None, None, "none"),
    ]


def test_validation_split_filters_on_shop_and_item_independently(spark, example_dir):
    split_df = time_holdout_split(spark, example_dir)
    assert split_df.filter("split = 'train'").count() == 198
    validation_rows = to_sorted_tuples(
        split_df.filter("split = 'valid'").select("shop_id", "item_id", "label")
    )
    assert validation_rows == [(0, 0, 20), (0, 1, 2), (1, 1, 3), (1, 3, 0), (2, 4, 0)]


@pytest.mark.parametrize(
    ("mode", "prices"), [("item_median", (300, 90)), ("category_mean", (240, 240))]
)
def test_scoring_features_match_expected_values(spark, example_dir, mode, prices):
    _, scoring_df = build_features(
        Tables.from_folder(spark, example_dir), Settings(price_mode=mode)
    )
    assert to_sorted_tuples(scoring_df) == [
        (0, 0, 0, 34, 0, 2, 4, 4, prices[0], 260, 25, 0, 0, 0, 0),
        (1, 1, 1, 34, 0, 2, 33, 33, prices[1], 3, 0, 0, 0, 0, 0),
        (2, 1, 3, 34, 0, 2, 33, 34, 240, 0, 0, 0, 0, 0, 0),
        (3, 2, 4, 34, 2, 0, 34, 34, None, 0, 0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    "wrong", [{"months": 1}, {"lags": 0}, {"returns": "keep"}, {"price_mode": "median"}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
