"""Column names shared across jobs."""

MONTH_COL = "date_block_num"

# Composite keys for the shop-item and shop-item-month grains.
SHOP_ITEM_KEYS = ["shop_id", "item_id"]
SHOP_ITEM_MONTH_KEYS = [*SHOP_ITEM_KEYS, MONTH_COL]

# Static features: constant across months for a given shop-item pair.
SHOP_ITEM_FEATURES = [
    "item_category_id",
    "sub_category",
    "open_month",
    "release_month",
    "item_price_median",
]


def lag_columns(num_lags: int) -> list[str]:
    """Return the column names for units sold, lagged by 1 to ``num_lags`` months."""
    return [f"target_{lag}" for lag in range(1, num_lags + 1)]
