"""Approximate aggregates stay within their documented error bounds."""

import pytest
from demandcast.plans.panel import approx_panel_size
from demandcast.plans.sales import approx_item_price_median
from demandcast.plans.shared_sql import VALID_SALES
from tests.compare import run_sql


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_valid_sales(data_dir):
    return run_sql(f"WITH {VALID_SALES} FROM kept", data_dir).to_pandas()


def test_approx_median_rank_error_is_within_one_percent(spark, data_dir):
    item_prices = dict(
        iter(
            read_valid_sales(data_dir)
            .query("item_price >= 0")
            .groupby("item_id")
            .item_price
        )
    )
    items = approx_item_price_median(spark, data_dir).collect()
    assert len(items) == len(item_prices)
    for item in items:
        prices = item_prices[item.item_id]
        assert (item.price_count, item.min_price, item.max_price) == (
            len(prices),
            prices.min(),
            prices.max(),
        )
        num_below = (prices < item.median_estimate).sum()
        num_above = (prices > item.median_estimate).sum()
        assert max(num_below, num_above) < 0.51 * len(prices) + 1


def test_approx_pair_counts_are_within_five_percent(spark, data_dir):
    sales_pdf = read_valid_sales(data_dir)
    estimates = approx_panel_size(spark, data_dir).collect()
    assert sorted(row.date_block_num for row in estimates) == sorted(
        sales_pdf.date_block_num.unique()
    )
    for row in estimates:
        month_pdf = sales_pdf[sales_pdf.date_block_num == row.date_block_num]
        cumulative_pdf = sales_pdf[sales_pdf.date_block_num <= row.date_block_num]
        assert row.sale_rows == len(month_pdf)
        assert row.month_pairs == pytest.approx(
            len(month_pdf.groupby(["shop_id", "item_id"])), rel=0.05, abs=3
        )
        assert row.pairs_so_far == pytest.approx(
            len(cumulative_pdf.groupby(["shop_id", "item_id"])), rel=0.05, abs=3
        )
        assert row.panel_rows == row.pairs_so_far * (row.date_block_num + 1)
