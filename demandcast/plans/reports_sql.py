"""DuckDB reference queries for the report jobs."""

from demandcast.plans.shared_sql import VALID_SALES, LABELS, PANEL

SALES_TRENDS = f"""
WITH {VALID_SALES}, {PANEL}, {LABELS},
labelled AS (SELECT * FROM panel LEFT JOIN item_labels USING (item_id) LEFT JOIN shop_labels USING (shop_id))
SELECT 'all' AS series, 'all' AS label, date_block_num, coalesce(sum(target), 0) AS units
FROM months LEFT JOIN panel USING (date_block_num) GROUP BY date_block_num
UNION ALL
SELECT 'main_category', main_category, date_block_num, sum(target) FROM labelled GROUP BY ALL
UNION ALL
SELECT 'city', city, date_block_num, sum(target) FROM labelled GROUP BY ALL
"""

CATEGORY_YEAR_OVER_YEAR = f"""
WITH {VALID_SALES}, {LABELS},
sold AS (
    SELECT main_category, date_block_num AS sold_in, sum(item_cnt_day) AS units
    FROM kept LEFT JOIN item_labels USING (item_id) GROUP BY ALL),
series AS (
    SELECT main_category, date_block_num, sum(if(sold_in = date_block_num, units, 0)) AS units
    FROM (SELECT *, unnest(range(34))::INT AS date_block_num FROM sold)
    GROUP BY ALL)
SELECT *, lag(units, 12) OVER (PARTITION BY main_category ORDER BY date_block_num) AS units_year_before,
       units / nullif(units_year_before, 0) AS year_ratio,
       units / nullif(sum(units) OVER (PARTITION BY date_block_num), 0) AS month_share
FROM series
"""

ITEM_AGE_CURVE = f"""
WITH {VALID_SALES}, {LABELS},
sold AS (SELECT item_id, date_block_num, sum(item_cnt_day) AS sold FROM kept GROUP BY ALL),
observed AS (
    SELECT item_id, released, unnest(range(released, 34))::INT AS date_block_num
    FROM (SELECT item_id, min(date_block_num) AS released FROM kept GROUP BY ALL))
SELECT main_category, date_block_num - released AS age_months, count(*) AS item_count, count(sold) AS selling_items,
       coalesce(sum(sold), 0) AS units, avg(coalesce(sold, 0)) AS units_per_item
FROM observed LEFT JOIN sold AS cells USING (item_id, date_block_num) LEFT JOIN item_labels USING (item_id)
GROUP BY ALL
"""

SHOP_INACTIVE_PERIODS = f"""
WITH {VALID_SALES},
idle AS (
    SELECT shop_id, unnest(range(min(date_block_num), 34))::INT AS m FROM kept GROUP BY shop_id
    EXCEPT
    SELECT shop_id, date_block_num FROM kept),
runs AS (SELECT *, m - row_number() OVER (PARTITION BY shop_id ORDER BY m) AS run FROM idle)
SELECT shop_id, min(m) AS first_month, max(m) AS last_month, if(max(m) = 33, 'closed', 'paused') AS kind,
       (SELECT count(*) FROM forecast_requests AS asked WHERE asked.shop_id = runs.shop_id) AS request_count
FROM runs
GROUP BY shop_id, run
"""

SHOP_TOP_ITEMS = f"""
WITH {VALID_SALES},
cells AS (SELECT shop_id, date_block_num, item_id, sum(item_cnt_day) AS units FROM kept GROUP BY ALL HAVING units > 0)
SELECT shop_id, date_block_num,
       row_number() OVER (PARTITION BY shop_id, date_block_num ORDER BY units DESC, item_id)::INT AS item_rank,
       item_id, units, units / sum(units) OVER (PARTITION BY shop_id, date_block_num) AS unit_share
FROM cells
QUALIFY item_rank <= 10
"""
