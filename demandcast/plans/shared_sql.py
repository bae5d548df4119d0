"""Common table expressions (CTEs) shared by the DuckDB reference queries. They assume default settings."""

IS_VALID_SALE = """shop_id IS NOT NULL AND item_id IS NOT NULL AND date_block_num BETWEEN 0 AND 33
    AND item_price < 100000 AND item_cnt_day >= 0 AND item_cnt_day < 1000"""

SALES = """sales AS (
    SELECT sale_date, date_block_num, shop_id, item_id,
           CASE WHEN NOT isnan(item_price) THEN item_price END AS item_price,
           CASE WHEN NOT isnan(item_cnt_day) THEN item_cnt_day END AS item_cnt_day
    FROM daily_sales)"""

VALID_SALES = f"kept AS (SELECT * FROM daily_sales WHERE {IS_VALID_SALE})"

MONTHS = "months AS (SELECT range::INT AS date_block_num FROM range(34))"

# Requires the `kept` CTE (VALID_SALES).
IMPUTED_SALES = """clean AS (
    SELECT sale_date, date_block_num, shop_id, item_id,
           CASE WHEN item_price < 0 THEN donor_price ELSE item_price END AS item_price,
           item_cnt_day, kept.item_price AS raw_price
    FROM kept
    LEFT JOIN (SELECT date_block_num, shop_id, item_id, median(item_price) AS donor_price
               FROM kept WHERE item_price > 0 GROUP BY ALL) USING (date_block_num, shop_id, item_id))"""

# Requires the `kept` CTE (VALID_SALES).
PAIRS = "pairs AS (SELECT shop_id, item_id FROM kept UNION SELECT shop_id, item_id FROM forecast_requests)"

# Requires the `kept` CTE (VALID_SALES).
PANEL = f"""{PAIRS}, {MONTHS},
panel AS (
    SELECT shop_id, item_id, date_block_num, coalesce(sum(item_cnt_day), 0) AS target
    FROM (SELECT *, unnest(range(34))::INT AS date_block_num FROM pairs)
    LEFT JOIN kept USING (shop_id, item_id, date_block_num)
    GROUP BY ALL)"""

LAG_NAMES = ", ".join(f"target_{lag}" for lag in range(1, 7))

# Requires the `kept` CTE (VALID_SALES).
LAGGED_PANEL = f"""{PANEL},
lagged AS (
    SELECT *, {", ".join(f"lag(target, {lag}, 0) OVER pair AS target_{lag}" for lag in range(1, 7))}
    FROM panel
    WINDOW pair AS (PARTITION BY shop_id, item_id ORDER BY date_block_num))"""

# Requires the `kept` CTE (VALID_SALES).
REQUEST_LAGS = f"""request_lags AS (
    SELECT id, shop_id, item_id, {", ".join(
        f"coalesce(sum(item_cnt_day) FILTER (date_block_num = {34 - lag}), 0) AS target_{lag}" for lag in range(1, 7)
    )}
    FROM forecast_requests LEFT JOIN kept USING (shop_id, item_id)
    GROUP BY ALL)"""

LABELS = """item_labels AS (
    SELECT item_id, item_category_id,
           string_split(item_category_name, ' - ')[1] AS main_category,
           CASE WHEN item_category_name IS NOT NULL
                THEN coalesce(string_split(item_category_name, ' - ')[2], '') END AS sub_category
    FROM item_catalog LEFT JOIN item_categories USING (item_category_id)),
shop_labels AS (SELECT shop_id, string_split(shop_name, ' ')[1] AS city FROM shops)"""

IS_SCORING_KEY = """shop_id IN (SELECT shop_id FROM forecast_requests)
    AND item_id IN (SELECT item_id FROM forecast_requests)"""

# Requires the `clean` CTE (IMPUTED_SALES).
PRICES = """item_medians AS (SELECT item_id, median(item_price) AS item_median FROM clean GROUP BY ALL),
category_means AS (
    SELECT item_category_id, avg(item_price) AS category_mean
    FROM clean JOIN item_catalog USING (item_id)
    GROUP BY ALL)"""
