"""DuckDB reference queries for the sales jobs."""

from demandcast.plans.shared_sql import (
    IMPUTED_SALES,
    VALID_SALES,
    LABELS,
    PRICES,
    SALES,
)

CLEAN_SALES = f"WITH {VALID_SALES}, {IMPUTED_SALES} SELECT * FROM clean"

CLEANING_RECONCILIATION = f"""
WITH {SALES},
outcomes AS (
    SELECT date_block_num,
           CASE WHEN date_block_num IS NULL OR shop_id IS NULL OR item_id IS NULL THEN 'missing_key'
                WHEN date_block_num NOT BETWEEN 0 AND 33 THEN 'month_out_of_range'
                WHEN item_price IS NULL OR item_cnt_day IS NULL THEN 'missing_value'
                WHEN item_price >= 100000 THEN 'price_outlier'
                WHEN item_cnt_day >= 1000 THEN 'count_outlier'
                WHEN item_cnt_day < 0 THEN 'return'
                WHEN item_price < 0 THEN 'kept_negative_price'
                ELSE 'kept' END AS outcome,
           count(*) AS row_count, sum(if(isfinite(item_cnt_day), item_cnt_day, 0)) AS units
    FROM sales
    GROUP BY ALL)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY date_block_num) AS row_share FROM outcomes
"""

ENRICHED_SALES = f"""
WITH {SALES}, {LABELS}
SELECT sales.*, item_category_id, main_category, sub_category, city
FROM sales LEFT JOIN item_labels USING (item_id) LEFT JOIN shop_labels USING (shop_id)
"""

MONTHLY_PAIR_SALES = """
SELECT shop_id, item_id, date_block_num, count(*) FILTER (item_cnt_day >= 0) AS sale_rows,
       sum(greatest(item_cnt_day, 0)) AS target, sum(greatest(-item_cnt_day, 0)) AS returned_units,
       sum(item_cnt_day) AS net_units
FROM daily_sales
WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND date_block_num BETWEEN 0 AND 33
  AND item_price < 100000 AND isfinite(item_cnt_day) AND item_cnt_day < 1000
GROUP BY ALL
"""

FIRST_SALE_MONTHS = f"WITH {VALID_SALES} " + " UNION ALL ".join(
    f"""SELECT '{entity}' AS kind, {entity}_id AS id, coalesce(min(date_block_num), 34) AS first_month,
               max(date_block_num) AS last_month, count(DISTINCT date_block_num)::INT AS months_sold
        FROM {table} LEFT JOIN kept USING ({entity}_id)
        GROUP BY {entity}_id"""
    for entity, table in (("shop", "shops"), ("item", "item_catalog"))
)

ITEM_TYPICAL_PRICE = f"""
WITH {VALID_SALES}, {IMPUTED_SALES}, {PRICES}
SELECT item_id, item_category_id, item_median, category_mean, coalesce(item_median, category_mean) AS typical_price,
       CASE WHEN item_median IS NOT NULL THEN 'item' WHEN category_mean IS NOT NULL THEN 'category'
            ELSE 'none' END AS price_source
FROM item_catalog LEFT JOIN item_medians USING (item_id) LEFT JOIN category_means USING (item_category_id)
"""

CATEGORY_PRICE_BOX_STATS = f"""
WITH {VALID_SALES},
prices AS (SELECT item_category_id, item_price FROM kept LEFT JOIN item_catalog USING (item_id) WHERE item_price > 0),
boxes AS (
    SELECT item_category_id AS category, quantile_cont(item_price, 0.25) AS q1, median(item_price) AS q2,
           quantile_cont(item_price, 0.75) AS q3
    FROM prices GROUP BY ALL)
SELECT item_category_id, count(*) AS value_count, q1, q2, q3,
       count(*) FILTER (q1 - item_price > 1.5 * (q3 - q1) + 0.000001) AS low_outliers,
       count(*) FILTER (item_price - q3 > 1.5 * (q3 - q1) + 0.000001) AS high_outliers
FROM prices JOIN boxes ON item_category_id IS NOT DISTINCT FROM category
GROUP BY item_category_id, q1, q2, q3
"""
