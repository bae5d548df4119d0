"""Tests for building shop-item histories from synthetic pre-aggregated sales."""

from demandcast.operators.panel import build_pair_history
from tests.compare import plan_text, to_sorted_tuples


def histories_to_tuples(histories_df):
    return to_sorted_tuples(
        histories_df.selectExpr(
            "shop_id", "item_id", "requested", "map_entries(history) AS entries"
        )
    )


def test_pre_aggregated_sales_produce_same_histories_with_one_shuffle(spark):
    aggregates_df = spark.range(900).selectExpr(
        "id % 3 AS shop_id",
        "9007199254740993 + pmod(hash(id), 40) AS item_id",
        "pmod(hash(id, 1), 12) AS date_block_num",
        "double(id % 5) AS item_cnt_day",
    )
    requests_df = spark.range(300).selectExpr(
        "nullif(id % 4, 3) shop_id", "9007199254740993 + nullif(id % 50, 7) item_id"
    )
    for sales_df, requested_pairs_df in [
        (aggregates_df, requests_df),
        (aggregates_df, None),
        (aggregates_df.limit(0), requests_df),
        (aggregates_df.limit(0), None),
    ]:
        actual_df = build_pair_history(sales_df, requested_pairs_df, stored_cells=True)
        expected_df = build_pair_history(sales_df, requested_pairs_df)
        assert actual_df.dtypes == expected_df.dtypes and histories_to_tuples(
            actual_df
        ) == histories_to_tuples(expected_df)
    assert (
        plan_text(build_pair_history(aggregates_df, stored_cells=True)).count(
            "Exchange"
        )
        == 1
    )
