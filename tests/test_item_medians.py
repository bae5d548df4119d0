"""Exact median price per item, tested on synthetic data."""

import numpy as np
import pytest

from demandcast.operators import skew
from demandcast.operators.prices import compute_typical_prices
from tests.compare import plan_text


@pytest.mark.parametrize("slice_rows", [1000, 40])
def test_median_uses_window_only_for_large_item_groups(
    spark, monkeypatch, written_frames, slice_rows
):
    monkeypatch.setattr(skew, "SLICE_ROWS", slice_rows)
    sales_df = spark.range(900).selectExpr(
        "nullif(bigint(sqrt(id)), 5) AS item_id",
        "if(id % 17 = 3, NULL, pmod(hash(id), 30) / 4) AS item_price",
        "1 + id % 3 AS sale_rows",
    )
    prices_df = compute_typical_prices(
        sales_df,
        spark.range(3).selectExpr("id AS item_id", "7L AS item_category_id"),
        "sale_rows",
    )
    item_prices = {}
    for item, price, weight in sales_df.filter("item_price IS NOT NULL").collect():
        item_prices.setdefault(item, []).extend([price] * weight)
    assert {row.item_id: row.item_median for row in prices_df.collect()} == {
        item: np.median(item_prices[item]) for item in item_prices
    }
    assert ("Window" in "".join(map(plan_text, [*written_frames, prices_df]))) == (
        slice_rows == 40
    )
