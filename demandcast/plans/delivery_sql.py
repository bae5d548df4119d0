"""DuckDB reference query for the submission error metrics."""

SUBMISSION_ERRORS = """
WITH sold AS (
    SELECT shop_id, item_id, least(sum(item_cnt_day), 20) AS units
    FROM next_month_sales
    WHERE date_block_num = 34 AND item_price < 100000 AND item_cnt_day >= 0 AND item_cnt_day < 1000
    GROUP BY ALL),
scored AS (
    SELECT shop_id, coalesce(units, 0) AS actual, coalesce(isnan(item_cnt_month), true) AS is_missing,
           CASE WHEN is_missing THEN 0 ELSE greatest(least(item_cnt_month, 20), 0) END AS forecast
    FROM forecast_requests LEFT JOIN sold USING (shop_id, item_id) LEFT JOIN delivered_submission USING (id))
SELECT CASE WHEN grouping(shop_id) = 1 THEN 'all' ELSE 'shop' END AS scope, shop_id, count(*) AS request_count,
       count(*) FILTER (is_missing) AS missing_count, coalesce(sum(forecast), 0) AS forecast_units,
       coalesce(sum(actual), 0) AS actual_units, sqrt(avg((forecast - actual) ** 2)) AS rmse,
       avg(abs(forecast - actual)) AS mae, sqrt(avg(actual ** 2)) AS zero_rmse
FROM scored
GROUP BY ROLLUP (shop_id)
"""
