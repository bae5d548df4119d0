"""DuckDB reference queries for the streaming aggregates after all sales have been processed."""

from demandcast.plans.shared_sql import VALID_SALES, LABELS, REQUEST_LAGS

MONTHLY_SALES = f"""
WITH {VALID_SALES}
SELECT shop_id, item_id, date_block_num, count(*) AS sale_rows, sum(item_cnt_day) AS target FROM kept GROUP BY ALL
"""

SCORING_LAGS = f"WITH {VALID_SALES}, {REQUEST_LAGS} SELECT * FROM request_lags"

CITY_CATEGORY_TRENDS = f"""
WITH {VALID_SALES}, {LABELS}
SELECT date_block_num, city, main_category, count(*) AS sale_rows, sum(item_cnt_day) AS units
FROM kept LEFT JOIN item_labels USING (item_id) LEFT JOIN shop_labels USING (shop_id)
GROUP BY ALL
"""

ITEM_RELEASES = f"""
WITH {VALID_SALES}
SELECT item_id, date_block_num AS release_month, sum(item_cnt_day) AS release_units,
       count(DISTINCT shop_id) AS release_shops
FROM (SELECT * FROM kept QUALIFY date_block_num = min(date_block_num) OVER (PARTITION BY item_id))
GROUP BY ALL
"""
