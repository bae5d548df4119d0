"""DuckDB reference queries for the audit jobs."""

from demandcast.plans.shared_sql import SALES

_SALES_NUMERIC_COLUMNS = [
    "date_block_num",
    "shop_id",
    "item_id",
    "item_price",
    "item_cnt_day",
]
_DIMENSIONS = [
    ("item_catalog", "item_id", "item_name"),
    ("item_categories", "item_category_id", "item_category_name"),
    ("shops", "shop_id", "shop_name"),
]
_FOREIGN_KEYS = [
    ("item_catalog", "item_category_id", "item_categories"),
    *((table, "shop_id", "shops") for table in ("daily_sales", "forecast_requests")),
    *(
        (table, "item_id", "item_catalog")
        for table in ("daily_sales", "forecast_requests")
    ),
]
_ROW_COUNT_TABLES = [
    "daily_sales",
    "forecast_requests",
    "submission_template",
    *(table for table, _, _ in _DIMENSIONS),
]
_UNIQUE_COLUMNS = [
    (table, column) for table, *columns in _DIMENSIONS for column in columns
]
_NOT_NULL_COLUMNS = [
    *_UNIQUE_COLUMNS,
    ("item_catalog", "item_category_id"),
    *(("daily_sales", column) for column in ["sale_date", *_SALES_NUMERIC_COLUMNS]),
]
_RANGE_COLUMNS = [
    *((table, key) for table, key, _ in _DIMENSIONS),
    *(("daily_sales", column) for column in _SALES_NUMERIC_COLUMNS),
    *(("forecast_requests", column) for column in ("shop_id", "item_id")),
]

_CHECKS = [
    *(
        f"SELECT '{table}', '*', 'row_count', count(*), NULL FROM {table}"
        for table in _ROW_COUNT_TABLES
    ),
    *(
        f"""SELECT '{table}', '{column}', 'null_count', count(*), count(*) = 0
            FROM {table.removeprefix("daily_")} WHERE {column} IS NULL"""
        for table, column in _NOT_NULL_COLUMNS
    ),
    *(
        f"""SELECT '{table}', '{column}', '{agg_func}', {agg_func}({column})::DOUBLE, NULL FROM {table.removeprefix("daily_")}"""
        for table, column in _RANGE_COLUMNS
        for agg_func in ("min", "max")
    ),
    *(
        f"""SELECT '{table}', '{column}', 'repeated_values', count(*) FILTER (n > 1), coalesce(max(n) = 1, false)
            FROM (SELECT count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column})"""
        for table, column in _UNIQUE_COLUMNS
    ),
    *(
        f"""SELECT '{table}', '{key}', 'orphan_values', count(*), count(*) = 0
            FROM (SELECT {key} FROM {table} EXCEPT SELECT {key} FROM {parent})"""
        for table, key, parent in _FOREIGN_KEYS
    ),
]

RAW_TABLE_AUDIT = f"""
WITH {SALES}
SELECT * FROM ({" UNION ALL ".join(_CHECKS)}) AS checks (table_name, column_name, check_name, measured, passed)
"""

NEGATIVE_PRICE_ROWS = f"WITH {SALES} SELECT * FROM sales WHERE item_price < 0"

_BOX_STATS_CTES = f"""{SALES},
measures AS (
    SELECT 'item_price' AS column_name, item_price AS x, * FROM sales WHERE isfinite(item_price)
    UNION ALL
    SELECT 'item_cnt_day', item_cnt_day, * FROM sales WHERE isfinite(item_cnt_day)),
boxes AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM (VALUES ('item_price'), ('item_cnt_day')) AS names (column_name) LEFT JOIN measures USING (column_name)
    GROUP BY column_name)"""

SALES_BOX_STATS = f"""
WITH {_BOX_STATS_CTES}
SELECT column_name, count(x) AS value_count, q1, q2, q3,
       least(q1, min(x) FILTER (x >= low_fence)) AS whisker_low,
       greatest(q3, max(x) FILTER (x <= high_fence)) AS whisker_high,
       count(*) FILTER (x < low_fence) AS low_outliers, count(*) FILTER (x > high_fence) AS high_outliers
FROM boxes LEFT JOIN measures USING (column_name)
GROUP BY column_name, q1, q2, q3
"""

SALES_BOX_OUTLIERS = f"""
WITH {_BOX_STATS_CTES}
SELECT column_name, if(x < low_fence, 'low', 'high') AS side, measures.* EXCLUDE (column_name, x)
FROM measures JOIN boxes USING (column_name)
WHERE x < low_fence OR x > high_fence
"""

SALES_PREVIEW = f"""
WITH {SALES}
SELECT row_number() OVER (ORDER BY date_block_num, shop_id, item_id, sale_date, item_price, item_cnt_day) AS row_no,
       count(*) OVER () AS total_rows, *
FROM sales
QUALIFY row_no <= 5 OR row_no > total_rows - 5
"""

DUPLICATE_DIMENSION_NAMES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key} AS id, {name} AS name,
               count(*) OVER (PARTITION BY {name}) AS copies, min({key}) OVER (PARTITION BY {name}) AS first_id
        FROM {table} WHERE {name} IS NOT NULL QUALIFY copies > 1"""
    for table, key, name in _DIMENSIONS
)

ORPHAN_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key}' AS column_name, {key} AS key_value, count(*) AS row_count
        FROM {table} AS child
        WHERE NOT EXISTS (SELECT 1 FROM {parent} AS parent WHERE parent.{key} = child.{key})
        GROUP BY {key}"""
    for table, key, parent in _FOREIGN_KEYS
)

DUPLICATE_SALES_DAYS = f"""
WITH {SALES},
numbered AS (
    SELECT *, if(isfinite(item_cnt_day), item_cnt_day, 0) AS sold,
           row_number() OVER (PARTITION BY sale_date, date_block_num, shop_id, item_id, item_price, item_cnt_day) AS n
    FROM sales
    WHERE sale_date IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL)
SELECT sale_date, shop_id, item_id, count(*) AS row_count, count(*) FILTER (n = 1) AS distinct_rows,
       sum(sold) AS units, sum(sold) FILTER (n = 1) AS distinct_units
FROM numbered
GROUP BY ALL
HAVING count(*) > 1
"""

DATE_MONTH_CHECK = """
WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{4}') AND sale_date[7:] >= '1900'
                   THEN try_strptime(sale_date, '%d.%m.%Y')::DATE END AS sold_on
    FROM daily_sales)
SELECT date_block_num,
       CASE WHEN sale_date IS NULL THEN 'no_date'
            WHEN sold_on IS NULL THEN 'bad_date'
            WHEN date_block_num IS NULL THEN 'no_month'
            WHEN date_block_num NOT BETWEEN 0 AND 33 THEN 'month_out_of_range'
            WHEN date_block_num <> date_diff('month', DATE '2021-01-01', sold_on) THEN 'mismatch'
            ELSE 'ok' END AS status,
       count(*) AS row_count, min(sold_on) AS first_day, max(sold_on) AS last_day
FROM dated
GROUP BY ALL
"""

SUBMISSION_TEMPLATE_PROBLEMS = """
WITH problems AS (
    SELECT id, 'missing_in_template' AS problem
    FROM (SELECT id FROM forecast_requests EXCEPT SELECT id FROM submission_template)
    UNION ALL
    SELECT id, 'not_requested' FROM (SELECT id FROM submission_template EXCEPT SELECT id FROM forecast_requests)
    UNION ALL
    SELECT id, 'bad_value' FROM submission_template
    WHERE item_cnt_month IS NULL OR isnan(item_cnt_month) OR item_cnt_month NOT BETWEEN 0 AND 20
    UNION ALL
    SELECT id, 'repeated_pair' FROM forecast_requests
    QUALIFY row_number() OVER (PARTITION BY shop_id, item_id ORDER BY id) > 1)
SELECT id, problem, shop_id, item_id FROM problems LEFT JOIN forecast_requests USING (id)
"""
