"""DuckDB SQL reference queries for the output of the monitoring streams once all rows have been processed."""

from demandcast.plans.shared_sql import IS_VALID_SALE, SALES

SHOP_AUDIT = f"""
WITH {SALES}
SELECT shop_id, coalesce(shop_id IN (SELECT shop_id FROM shops), false) AS shop_known, count(*) AS row_count,
       count(*) FILTER (sale_date IS NULL OR date_block_num IS NULL OR shop_id IS NULL OR item_id IS NULL
                        OR item_price IS NULL OR item_cnt_day IS NULL) AS null_rows,
       count(*) FILTER (item_price < 0) AS negative_price_rows,
       count(*) FILTER (item_price >= 100000 OR item_cnt_day >= 1000) AS outlier_rows,
       count(*) FILTER (item_id IS NULL OR item_id NOT IN (SELECT item_id FROM item_catalog)) AS orphan_item_rows,
       min(item_price) AS min_price, max(item_price) AS max_price
FROM sales
GROUP BY shop_id
"""

LATE_ARRIVALS = f"""
SELECT received_at::DATE AS received_day, date_block_num, count(*) AS record_count,
       count(*) FILTER ({IS_VALID_SALE}) AS kept_records, coalesce(sum(item_cnt_day) FILTER ({IS_VALID_SALE}), 0) AS kept_units
FROM (SELECT DISTINCT * FROM late_sales)
GROUP BY ALL
"""
