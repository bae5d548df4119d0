"""DuckDB reference queries for the baseline jobs."""

from demandcast.plans.shared_sql import IS_SCORING_KEY, VALID_SALES, PANEL, REQUEST_LAGS

LAST_MONTH_SUBMISSION = f"""
WITH {VALID_SALES}, {REQUEST_LAGS}
SELECT id, least(target_1, 20) AS item_cnt_month, row_number() OVER (ORDER BY id) AS row_no FROM request_lags
"""

_CLIPPED_PANEL = (
    f"{VALID_SALES}, {PANEL}, clipped AS (SELECT *, least(target, 20) AS y FROM panel)"
)

NAIVE_FORECAST_ERRORS = f"""
WITH {_CLIPPED_PANEL},
valid AS (
    SELECT max(y) FILTER (date_block_num = 33) AS label, 0 AS zero,
           (SELECT avg(y) FROM clipped WHERE date_block_num < 33) AS train_mean,
           max(y) FILTER (date_block_num = 32) AS last_month,
           avg(y) FILTER (date_block_num BETWEEN 27 AND 32) AS six_month_mean,
           max(y) FILTER (date_block_num = 21) AS last_year
    FROM clipped
    WHERE {IS_SCORING_KEY}
    GROUP BY shop_id, item_id)
""" + " UNION ALL ".join(
    f"""SELECT '{method}' AS method, count(*) AS valid_rows, sqrt(avg((label - {method}) ** 2)) AS rmse,
               avg(abs(label - {method})) AS mae
        FROM valid"""
    for method in ("zero", "train_mean", "last_month", "six_month_mean", "last_year")
)

SMOOTHED_FORECAST = f"""
WITH RECURSIVE {_CLIPPED_PANEL},
smoothed AS (
    SELECT shop_id, item_id, unnest(range(1, 10)) / 10 AS alpha, 0 AS m, y AS level, 0::DOUBLE AS squared_error
    FROM clipped WHERE date_block_num = 0
    UNION ALL
    SELECT s.shop_id, s.item_id, alpha, m + 1, level + alpha * (y - level), squared_error + (y - level) ** 2
    FROM smoothed AS s JOIN clipped AS c ON s.shop_id = c.shop_id AND s.item_id = c.item_id AND date_block_num = m + 1),
finished AS MATERIALIZED (SELECT * FROM smoothed WHERE m = 33),
errors AS (SELECT alpha, sum(squared_error) AS total FROM finished GROUP BY ALL)
SELECT id, alpha, level AS item_cnt_month
FROM forecast_requests JOIN finished USING (shop_id, item_id)
WHERE alpha = (SELECT min(alpha) FROM errors WHERE total <= (SELECT min(total) FROM errors) * (1 + 1e-9))
"""

_ALTERNATING_FIT_CTES = ", ".join(
    f"""items_{step} AS MATERIALIZED (
            SELECT item_id, sum(y) / sum(shop_effect) AS item_effect
            FROM demand JOIN shops_{step - 1} USING (shop_id) GROUP BY ALL),
        shops_{step} AS MATERIALIZED (
            SELECT shop_id, sum(y) / sum(item_effect) AS shop_effect
            FROM demand JOIN items_{step} USING (item_id) GROUP BY ALL)"""
    for step in range(1, 11)
)

DEMAND_EFFECTS = f"""
WITH {_CLIPPED_PANEL},
demand AS MATERIALIZED (
    SELECT shop_id, item_id, avg(y) AS y FROM clipped WHERE date_block_num >= 28
    GROUP BY ALL HAVING max(clipped.y) > 0),
shops_0 AS (SELECT DISTINCT shop_id, 1::DOUBLE AS shop_effect FROM demand),
{_ALTERNATING_FIT_CTES}
SELECT id, shop_effect, item_effect, if(shop_effect * item_effect > 20, 20, shop_effect * item_effect) AS estimate
FROM forecast_requests LEFT JOIN shops_10 USING (shop_id) LEFT JOIN items_10 USING (item_id)
"""
