"""DuckDB reference queries for the panel jobs."""

from demandcast.plans.shared_sql import (
    IS_SCORING_KEY,
    VALID_SALES,
    LAGGED_PANEL,
    PAIRS,
    PANEL,
)

_IS_REQUESTED = (
    "(shop_id, item_id) IN (SELECT (shop_id, item_id) FROM forecast_requests)"
)

PAIR_UNIVERSE = f"""
WITH {VALID_SALES}, {PAIRS}
SELECT *, (shop_id, item_id) IN (SELECT (shop_id, item_id) FROM kept) AS sold, {_IS_REQUESTED} AS requested FROM pairs
"""

MONTHLY_LAG_PANEL = f"WITH {VALID_SALES}, {LAGGED_PANEL} SELECT * FROM lagged"

REQUESTED_HISTORY = f"""
WITH {VALID_SALES}, {PANEL}
SELECT *, {_IS_REQUESTED} AS pair_requested FROM panel WHERE {IS_SCORING_KEY}
"""

TIME_HOLDOUT_SPLIT = f"""
WITH {VALID_SALES}, {PANEL}
SELECT shop_id, item_id, date_block_num, if(date_block_num < 33, 'train', 'valid') AS split, least(target, 20) AS label
FROM panel
WHERE date_block_num < 33 OR {IS_SCORING_KEY}
"""

REQUEST_HISTORY_PROFILE = f"""
WITH {VALID_SALES},
requests AS (
    SELECT id, shop_id, item_id, count(DISTINCT date_block_num)::INT AS months_sold,
           max(date_block_num) AS last_month, coalesce(sum(item_cnt_day), 0) AS units
    FROM forecast_requests LEFT JOIN kept USING (shop_id, item_id)
    GROUP BY ALL),
items AS (SELECT item_id, count(DISTINCT shop_id) AS shops FROM kept GROUP BY ALL)
SELECT id,
       CASE WHEN shop_id NOT IN (SELECT shop_id FROM kept) THEN 'new_shop' WHEN shops IS NULL THEN 'new_item'
            WHEN months_sold = 0 THEN 'new_pair' WHEN last_month < 28 THEN 'dormant' ELSE 'active' END AS history,
       months_sold, last_month, units, coalesce(shops, 0) AS item_shops
FROM requests LEFT JOIN items USING (item_id)
"""

PANEL_SPARSITY_AND_CLIPPING = f"""
WITH {VALID_SALES}, {PANEL},
opened AS (SELECT shop_id, min(date_block_num) AS shop_from FROM kept GROUP BY ALL),
released AS (SELECT item_id, min(date_block_num) AS item_from FROM kept GROUP BY ALL)
SELECT date_block_num, count(*) AS cells, count(*) FILTER (target = 0) AS zero_cells,
       count(*) FILTER (date_block_num < greatest(coalesce(shop_from, 34), coalesce(item_from, 34))) AS prelaunch_cells,
       count(*) FILTER (target > 20) AS clipped_cells,
       sum(target) AS units, sum(greatest(target - 20, 0)) AS units_lost, max(target) AS max_target
FROM panel LEFT JOIN opened USING (shop_id) LEFT JOIN released USING (item_id)
GROUP BY ALL
"""

LAG_CORRELATIONS = f"WITH {VALID_SALES}, {PANEL} " + " UNION ALL ".join(
    f"""SELECT {lag} AS lag_months, count(*) AS row_count,
               CASE WHEN min(y) < max(y) AND min(x) < max(x) THEN corr(y, x) END AS correlation
        FROM (SELECT least(target, 20) AS y,
                     lag(y, {lag}) OVER (PARTITION BY shop_id, item_id ORDER BY date_block_num) AS x
              FROM panel)
        WHERE x IS NOT NULL""" for lag in range(1, 13)
)
