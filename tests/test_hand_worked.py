"""Tests for the more complex analyses against hand-calculated results on a small sales dataset."""

import math

import pytest

from demandcast import Settings
from demandcast.plans import baselines, panel
from tests.compare import to_sorted_tuples
from tests.datasets import INF, NAN, write_tables

FOUR_MONTH_SETTINGS = Settings(months=4, lags=1, recent_months=2)

# Units sold in months 0 to 3, keyed by (shop_id, item_id). The 30 is clipped to 20 wherever clipping applies.
UNITS = {(1, 1): [0, 4, 8, 30], (1, 2): [6, 0, 0, 0], (2, 1): [2, 0, 0, 14]}


def assert_close(df, expected):
    assert to_sorted_tuples(df) == [pytest.approx(row) for row in expected]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    sales = [
        ("", month, *pair, 10, n)
        for pair, units in UNITS.items()
        for month, n in enumerate(units)
        if n
    ]
    tables = {
        "daily_sales": sales,
        "item_categories": [(0, "Games - PC")],
        "item_catalog": [(1, "a", 0), (2, "b", 0)],
        "shops": [(1, "A x"), (2, "B y")],
        "forecast_requests": [(0, 1, 1), (1, 1, 2), (2, 2, 1), (3, 2, 1)],
        "next_month_sales": [
            ("", 4, 1, 1, 10, 25),
            ("", 4, 2, 1, 10, 3),
            ("", 4, 2, 1, 10, -1),
            ("", 3, 1, 2, 10, 9),
        ],
        "delivered_submission": [(0, INF), (1, NAN), (2, 7.0), (99, 1.0)],
    }
    return write_tables(tmp_path_factory.mktemp("by_hand"), tables)


def test_lag_correlations(spark, data_dir):
    # Lag 2 pairs (8, 20, 0, 0, 0, 14) with (0, 4, 6, 0, 2, 0); lag 3 pairs (20, 0, 14) with (0, 6, 2).
    lag_2_corr = (80 - 42 * 12 / 6) / math.sqrt((660 - 42**2 / 6) * (56 - 12**2 / 6))
    lag_3_corr = (28 - 34 * 8 / 3) / math.sqrt((596 - 34**2 / 3) * (40 - 8**2 / 3))
    correlations_df = panel.lag_correlations(
        spark, data_dir, settings=FOUR_MONTH_SETTINGS
    ).filter("lag_months BETWEEN 2 AND 4")
    assert_close(
        correlations_df, [(2, 6, lag_2_corr), (3, 3, lag_3_corr), (4, 0, None)]
    )


def test_smoothing_baseline_forecast(spark, data_dir):
    # The sum of squared errors is 427.9 for alpha 0.9 and 442.4 for 0.8. The first pair's levels are 0, 3.6, 7.56, 18.756.
    forecast_df = baselines.smoothing_baseline_forecast(
        spark, data_dir, settings=FOUR_MONTH_SETTINGS
    )
    assert_close(
        forecast_df,
        [(0, 0.9, 18.756), (1, 0.9, 0.006), (2, 0.9, 12.602), (3, 0.9, 12.602)],
    )


def test_cold_start_effects(spark, data_dir):
    # Over the last two months, item 1 averaged 14 units a month in shop 1 and 7 in shop 2; item 2 had no sales.
    effects_df = baselines.cold_start_effects(
        spark, data_dir, settings=FOUR_MONTH_SETTINGS
    )
    assert_close(
        effects_df,
        [
            (0, 4 / 3, 10.5, 14),
            (1, 4 / 3, None, None),
            (2, 2 / 3, 10.5, 7),
            (3, 2 / 3, 10.5, 7),
        ],
    )


def test_dormant_classification_is_unaffected_by_extra_lags(spark, data_dir):
    profiles_df = panel.request_history_profile(
        spark, data_dir, settings=Settings(months=4, lags=12, recent_months=2)
    )
    assert to_sorted_tuples(profiles_df.filter("history = 'dormant'").select("id")) == [
        (1,)
    ]
