"""DuckDB reference queries for the feature jobs."""

from demandcast.plans.ingest_sql import build_type_fit_sql
from demandcast.plans.shared_sql import (
    IMPUTED_SALES,
    IS_SCORING_KEY,
    VALID_SALES,
    LABELS,
    LAG_NAMES,
    LAGGED_PANEL,
    PAIRS,
    PANEL,
    PRICES,
    REQUEST_LAGS,
)

_LABEL_CODE_EXPRS = ", ".join(
    f"CASE WHEN {label} IS NOT NULL THEN dense_rank() OVER (ORDER BY {label} NULLS LAST)::INT - 1 END AS {code}"
    for label, code in (
        ("main_category", "main_code"),
        ("sub_category", "sub_code"),
        ("city", "city_code"),
    )
)

_ENCODED_PAIRS = f"""{LABELS},
coded AS (
    SELECT shop_id, item_id, item_category_id, main_category, sub_category, city, {_LABEL_CODE_EXPRS}
    FROM pairs LEFT JOIN item_labels USING (item_id) LEFT JOIN shop_labels USING (shop_id))"""

_FEATURES = (
    f"shop_id, item_id, date_block_num, item_category_id, sub_category, open_month, release_month,"
    f" item_price_median, {LAG_NAMES}"
)
_FEATURE_NAMES = _FEATURES.split(", ")

_FEATURE_TABLES = f"""{VALID_SALES}, {IMPUTED_SALES}, {PRICES}, {LAGGED_PANEL}, {REQUEST_LAGS}, {_ENCODED_PAIRS},
opened AS (SELECT shop_id, min(date_block_num) AS shop_from FROM kept JOIN shops USING (shop_id) GROUP BY ALL),
released AS (SELECT item_id, min(date_block_num) AS item_from FROM kept JOIN item_catalog USING (item_id) GROUP BY ALL),
described AS (
    SELECT shop_id, item_id, item_category_id, sub_code AS sub_category,
           coalesce(shop_from, 34) AS open_month, coalesce(item_from, 34) AS release_month,
           coalesce(item_median, category_mean) AS item_price_median
    FROM coded LEFT JOIN opened USING (shop_id) LEFT JOIN released USING (item_id)
    LEFT JOIN item_medians USING (item_id) LEFT JOIN category_means USING (item_category_id)),
train AS MATERIALIZED (SELECT {_FEATURES}, target FROM lagged JOIN described USING (shop_id, item_id)),
scoring AS MATERIALIZED (
    SELECT id, {_FEATURES}
    FROM (SELECT *, 34 AS date_block_num FROM request_lags) JOIN described USING (shop_id, item_id))"""

TRAINING_FEATURES = f"WITH {_FEATURE_TABLES} SELECT * FROM train"

SCORING_FEATURES = f"WITH {_FEATURE_TABLES} SELECT * FROM scoring"

FEATURE_COLUMN_RANGES = f"WITH {_FEATURE_TABLES} " + " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, '{name}' AS column_name, count(*) AS row_count,
               count(*) FILTER ({name} IS NULL) AS null_count, null_count > 0 AS has_null,
               min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value, 0::BIGINT AS order_breaks
        FROM {dataset}"""
    for dataset, extra_column in (("train", "target"), ("scoring", "id"))
    for name in [*_FEATURE_NAMES, extra_column]
)

FEATURE_COLUMN_NULLS = (
    f"SELECT dataset, column_name, null_count, has_null FROM ({FEATURE_COLUMN_RANGES})"
)

FEATURE_TYPE_FITS = (
    f"WITH {_FEATURE_TABLES}, compact_train AS (FROM train), compact_scoring AS (FROM scoring)"
    + build_type_fit_sql(
        {
            "compact_train": [*_FEATURE_NAMES, "target"],
            "compact_scoring": [*_FEATURE_NAMES, "id"],
        }
    )
)

_WRAPAROUND_EXPRS = {
    name: f"trunc({name})::BIGINT & 255" for name in [*_FEATURE_NAMES, "target"]
} | {
    "item_id": "item_id & 65535",
    "item_price_median": "item_price_median::FLOAT",
}

WRAPPED_TRAINING_FEATURES = f"""
WITH {_FEATURE_TABLES}
SELECT *, {", ".join(
    f"if(bool_or({name} IS NULL) OVER (), {name}, cast_to_type({expr}, {name})) AS wrapped_{name}"
    for name, expr in _WRAPAROUND_EXPRS.items()
)}
FROM (SELECT train.* REPLACE (category_mean AS item_price_median)
      FROM train LEFT JOIN category_means USING (item_category_id))
"""

ENCODED_PAIR_LABELS = f"WITH {VALID_SALES}, {PAIRS}, {_ENCODED_PAIRS} SELECT * EXCLUDE (item_category_id) FROM coded"

POINT_IN_TIME_FEATURES = f"""
WITH {VALID_SALES}, {IMPUTED_SALES}, {PANEL},
known AS (SELECT shop_id, item_id, item_price, date_block_num AS sold_in, unnest(range(date_block_num + 1, 34)) AS m
          FROM clean),
by_shop AS (SELECT shop_id, m, min(sold_in) AS shop_from FROM known GROUP BY ALL),
by_item AS (SELECT item_id, m, min(sold_in) AS item_from, median(item_price) AS item_median FROM known GROUP BY ALL),
by_category AS (
    SELECT item_category_id, m, avg(item_price) AS category_mean
    FROM known JOIN item_catalog USING (item_id) GROUP BY ALL)
SELECT shop_id, item_id, date_block_num, coalesce(shop_from, date_block_num) AS open_month,
       coalesce(item_from, date_block_num) AS release_month, coalesce(item_median, category_mean) AS item_price_median
FROM (SELECT *, date_block_num AS m FROM panel)
LEFT JOIN item_catalog USING (item_id) LEFT JOIN by_shop USING (shop_id, m)
LEFT JOIN by_item USING (item_id, m) LEFT JOIN by_category USING (item_category_id, m)
"""

SCORING_FEATURE_DRIFT = f"""
WITH {_FEATURE_TABLES},
both_sets AS (
    SELECT true AS is_valid, * FROM train WHERE date_block_num = 33 AND {IS_SCORING_KEY}
    UNION ALL BY NAME
    SELECT false AS is_valid, * FROM scoring)
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, count(*) FILTER (is_valid) AS valid_count,
               count(*) FILTER (NOT is_valid) AS scoring_count, avg(x) FILTER (is_valid) AS valid_mean,
               avg(x) FILTER (NOT is_valid) AS scoring_mean, max(abs(valid_share - scoring_share)) AS ks_distance
        FROM (SELECT is_valid, {name} AS x,
                     count(*) FILTER (is_valid) OVER (ORDER BY x)
                         / nullif(count(*) FILTER (is_valid) OVER (), 0) AS valid_share,
                     count(*) FILTER (NOT is_valid) OVER (ORDER BY x)
                         / nullif(count(*) FILTER (NOT is_valid) OVER (), 0) AS scoring_share
              FROM both_sets WHERE {name} IS NOT NULL)""" for name in _FEATURE_NAMES[5:]
)
