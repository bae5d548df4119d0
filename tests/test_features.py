"""Tests for feature table invariants and the query plans that build the tables."""

import re

import pytest

from demandcast import Settings
from demandcast.operators.bloom import apply_bloom_filter
from demandcast.operators.cleaning import filter_outliers, impute_price
from demandcast.operators.features import (
    build_features,
    build_pair_features,
    build_scoring_features,
    sorted_training_frame,
    training_frame,
)
from demandcast.operators.panel import lag_panel, build_scoring_lags
from demandcast.plans.panel import monthly_lag_panel
from demandcast.sources.tables import Tables
from tests.compare import assert_same_rows, plan_text, to_sorted_tuples


@pytest.fixture(scope="module")
def tables(spark, awkward_dir):
    return Tables.from_folder(spark, awkward_dir)


@pytest.fixture(scope="module")
def pairs(tables):
    return build_pair_features(tables)


def test_scoring_lags_match_panel_extended_by_one_month(tables, pairs):
    next_month_df = lag_panel(pairs, Settings(months=35)).filter("date_block_num = 34")
    lags_df = build_scoring_lags(
        tables.requests, filter_outliers(tables.sales), month=34, lags=6
    )
    assert_same_rows(
        tables.requests.join(next_month_df, ["shop_id", "item_id"]).select(
            *lags_df.columns
        ),
        lags_df,
    )
    assert_same_rows(
        build_scoring_features(tables.requests, pairs).select(*lags_df.columns), lags_df
    )


def test_training_row_layout_is_independent_of_input_partitioning(pairs):
    def collect_layout(df):
        return (
            training_frame(df)
            .selectExpr("spark_partition_id()", "shop_id", "item_id", "date_block_num")
            .collect()
        )

    assert collect_layout(pairs) == collect_layout(
        pairs.orderBy("item_price_median").limit(10_000)
    )


def test_panel_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = plan_text(monthly_lag_panel(spark, sample_dir), "formatted")
    assert re.search(r"PushedFilters:.*LessThan\(item_price,100000.0\)", plan)
    assert "sale_date" not in plan


@pytest.mark.parametrize("expand", [lag_panel, training_frame, sorted_training_frame])
def test_dense_panel_is_not_shuffled(pairs, expand):
    plan_after_expansion, _ = plan_text(expand(pairs)).split("Generate")
    assert "Exchange" not in plan_after_expansion


def test_build_features_scans_sales_once(tables, written_frames):
    results = build_features(tables)
    plans = [plan_text(df, "formatted") for df in [*written_frames, *results]]
    assert len(plans) > 4 and "".join(plans).count("daily_sales.parquet") == 1


def test_imputation_donors_are_filtered_and_counted_before_shuffle(
    tables, written_frames, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    impute_price(filter_outliers(tables.sales))
    _, donors_df = written_frames
    assert re.search(
        r"Exchange.*\n.*partial_count.*\n(.*Project.*\n)?.*Filter .*[Ss]ubquery",
        plan_text(donors_df),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = apply_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 50), ["id"]
    )
    assert (
        filtered_df.filter("id % 50 = 0").count() == 2000 and filtered_df.count() < 4000
    )
    assert apply_bloom_filter(spark.range(9), spark.range(0), ["id"]).isEmpty()
