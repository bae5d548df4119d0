"""DuckDB reference queries for the first run of each incremental job, as a full recompute over all sales."""

from demandcast.plans.shared_sql import IS_VALID_SALE, VALID_SALES, LAGGED_PANEL

_VALID_DAILY_AND_LATE_SALES = f"""kept AS (
    SELECT * FROM (SELECT *, false AS is_late FROM daily_sales
                   UNION ALL BY NAME
                   SELECT DISTINCT *, true AS is_late FROM late_sales)
    WHERE {IS_VALID_SALE})"""

MERGED_MONTHLY_TOTALS = f"""
WITH {_VALID_DAILY_AND_LATE_SALES}
SELECT shop_id, item_id, date_block_num, sum(item_cnt_day) AS target, sum(if(is_late, item_cnt_day, 0)) AS late_units,
       CASE WHEN bool_and(is_late) THEN 'inserted' WHEN bool_or(is_late) THEN 'updated' ELSE 'unchanged' END AS outcome
FROM kept
GROUP BY ALL
"""

RESTATED_PANEL_ROWS = f"""
WITH {_VALID_DAILY_AND_LATE_SALES}, {LAGGED_PANEL},
stored AS (SELECT shop_id, item_id FROM kept WHERE NOT is_late UNION SELECT shop_id, item_id FROM forecast_requests),
reached AS (
    SELECT shop_id, item_id, unnest(range(date_block_num, date_block_num + 7))::INT AS reached_month
    FROM kept WHERE is_late AND item_cnt_day > 0),
classified AS (
    SELECT *, CASE WHEN (shop_id, item_id) NOT IN (SELECT (shop_id, item_id) FROM stored) THEN 'inserted'
                   WHEN (shop_id, item_id, date_block_num) IN (SELECT (shop_id, item_id, reached_month) FROM reached)
                   THEN 'updated' END AS outcome
    FROM lagged)
SELECT * FROM classified WHERE outcome IS NOT NULL
"""

APPENDED_PANEL_ROWS = f"""
WITH {VALID_SALES}, {LAGGED_PANEL},
stored AS (
    SELECT shop_id, item_id FROM kept WHERE date_block_num < 33 UNION SELECT shop_id, item_id FROM forecast_requests),
classified AS (SELECT *, (shop_id, item_id) NOT IN (SELECT (shop_id, item_id) FROM stored) AS new_pair FROM lagged)
SELECT * FROM classified WHERE new_pair OR date_block_num = 33
"""
