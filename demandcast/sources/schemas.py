"""Schemas of the input tables and of the intermediate tables passed between pipeline stages."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from demandcast.columns import SHOP_ITEM_MONTH_KEYS, MONTH_COL, SHOP_ITEM_KEYS
from demandcast.settings import Settings

_COLUMN_TYPES = {
    "id": LongType(),
    "shop_id": LongType(),
    "item_id": LongType(),
    "item_category_id": LongType(),
    "record_id": LongType(),
    "file_id": LongType(),
    "shop_name": StringType(),
    "item_name": StringType(),
    "item_category_name": StringType(),
    "file_name": StringType(),
    "csv_text": StringType(),
    "sale_date": StringType(),
    "received_at": TimestampNTZType(),
    MONTH_COL: IntegerType(),
    "sub_category": IntegerType(),
    "open_month": IntegerType(),
    "release_month": IntegerType(),
    "item_price": DoubleType(),
    "item_price_median": DoubleType(),
    "item_cnt_day": DoubleType(),
    "item_cnt_month": DoubleType(),
}


def _build_schema(columns: Iterable[str]) -> StructType:
    return StructType(
        [
            StructField(
                name, DoubleType() if name.startswith("target") else _COLUMN_TYPES[name]
            )
            for name in columns
        ]
    )


SALES_MEASURES = ["item_price", "item_cnt_day"]
SALES_COLUMNS = ["sale_date", MONTH_COL, *SHOP_ITEM_KEYS, *SALES_MEASURES]

SALES = _build_schema(SALES_COLUMNS)
SUBMISSION = _build_schema(["id", "item_cnt_month"])

# Input tables for a forecast run.
RAW_TABLES = {
    "daily_sales": SALES,
    "item_catalog": _build_schema(["item_id", "item_name", "item_category_id"]),
    "item_categories": _build_schema(["item_category_id", "item_category_name"]),
    "shops": _build_schema(["shop_id", "shop_name"]),
    "forecast_requests": _build_schema(["id", *SHOP_ITEM_KEYS]),
    "submission_template": SUBMISSION,
}

# Incremental sales feeds that arrive between runs.
FEEDS = {
    "late_sales": _build_schema(["record_id", "received_at", *SALES_COLUMNS]),
    "sales_files": _build_schema(["file_id", "file_name", "csv_text"]),
    "next_month_sales": SALES,
}

INPUTS = RAW_TABLES | FEEDS | {"delivered_submission": SUBMISSION}


def panel_schema(settings: Settings) -> StructType:
    return _build_schema([*SHOP_ITEM_MONTH_KEYS, "target", *settings.lag_columns])


def training_schema(settings: Settings) -> StructType:
    return _build_schema([*settings.features, "target"])


def scoring_schema(settings: Settings) -> StructType:
    return _build_schema(["id", *settings.features])
