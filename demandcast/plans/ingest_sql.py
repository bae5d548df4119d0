"""DuckDB reference queries for the ingest jobs."""

_INTEGER_COLUMN_TYPES = {
    "date_block_num": "INT",
    "shop_id": "BIGINT",
    "item_id": "BIGINT",
}
_DECIMAL_COLUMNS = ["item_price", "item_cnt_day"]
_COLUMN_NAMES = ["sale_date", *_INTEGER_COLUMN_TYPES, *_DECIMAL_COLUMNS]

_HEADER_IS_VALID = " AND ".join(
    f"len([name FOR name IN header IF name = '{name}']) = 1" for name in _COLUMN_NAMES
)
_FIELD_EXPRS = ", ".join(
    f"fields[list_position(header, '{name}')] AS {name}" for name in _COLUMN_NAMES
)
_VALUES_ARE_VALID = " AND ".join(
    [
        f"({name} = '' OR regexp_full_match({name}, '-?[0-9]+') AND TRY_CAST({name} AS {sql_type}) IS NOT NULL)"
        for name, sql_type in _INTEGER_COLUMN_TYPES.items()
    ]
    + [
        f"({name} IN ('', 'NaN') OR regexp_full_match({name}, '-?[0-9]+([.][0-9]+)?')"
        f" AND coalesce(isfinite(TRY_CAST({name} AS DOUBLE)), false))"
        for name in _DECIMAL_COLUMNS
    ]
)
_CAST_EXPRS = ", ".join(
    f"CASE WHEN status = 'ok' THEN TRY_CAST(nullif({name}, 'NaN') AS {sql_type}) END AS {name}"
    for name, sql_type in (
        _INTEGER_COLUMN_TYPES | dict.fromkeys(_DECIMAL_COLUMNS, "DOUBLE")
    ).items()
)

PARSED_SALES_LINES = f"""
WITH files AS (
    SELECT file_id,
           string_split(replace(if(starts_with(csv_text, chr(65279)), substr(csv_text, 2), csv_text),
                                chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM sales_files),
lines AS (
    SELECT file_id, string_split(lines[1], ',') AS header,
           generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM files),
texts AS (
    SELECT *, {_FIELD_EXPRS}
    FROM (SELECT *, string_split(line, ',') AS fields FROM lines WHERE line_no > 1 AND line <> '')),
classified AS (
    SELECT *, CASE WHEN NOT ({_HEADER_IS_VALID}) THEN 'bad_header'
                   WHEN len(fields) <> len(header) THEN 'bad_width'
                   WHEN {_VALUES_ARE_VALID} THEN 'ok'
                   ELSE 'bad_value' END AS status
    FROM texts)
SELECT file_id, line_no, status, CASE WHEN status = 'ok' THEN nullif(sale_date, '') END AS sale_date, {_CAST_EXPRS}
FROM classified
"""


def build_type_fit_sql(numeric_columns: dict[str, list[str]]) -> str:
    """Build a query that reports whether the given columns of each table can be downcast to their compact types."""
    counts_sql = " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{name}' AS column_name, typeof(min({name})) AS original,
                   count(*) - count(x) AS null_count,
                   count(*) FILTER (abs(x) > 3.4e38) AS float32,
                   count(*) FILTER (x <> trunc(x) OR x < 0 OR x > 4294967295) AS uint32,
                   count(*) FILTER (x <> trunc(x) OR x < 0 OR x > 65535) AS uint16,
                   count(*) FILTER (x <> trunc(x) OR x < 0 OR x > 255) AS uint8
            FROM (SELECT {name}, nullif({name}::DOUBLE, 'NaN'::DOUBLE) AS x FROM {table})"""
        for table, names in numeric_columns.items()
        for name in names
    )
    return f"""
        SELECT table_name, column_name,
               CASE WHEN column_name LIKE 'item_price%' THEN 'float32' WHEN column_name = 'id' THEN 'uint32'
                    WHEN column_name IN ('item_id', 'item_cnt_day') THEN 'uint16' ELSE 'uint8' END AS type_rule,
               null_count,
               CASE type_rule WHEN 'float32' THEN float32 WHEN 'uint32' THEN uint32
                              WHEN 'uint16' THEN uint16 ELSE uint8 END AS misfit_count,
               misfit_count = 0 AS narrowed,
               CASE WHEN NOT narrowed THEN replace(lower(original), 'integer', 'int')
                    WHEN type_rule = 'float32' THEN 'float' WHEN type_rule = 'uint32' THEN 'bigint'
                    WHEN type_rule = 'uint16' THEN 'int' ELSE 'smallint' END AS stored_type
        FROM ({counts_sql})"""


COLUMN_TYPE_FITS = build_type_fit_sql(
    {
        "daily_sales": _COLUMN_NAMES[1:],
        "item_catalog": ["item_id", "item_category_id"],
        "item_categories": ["item_category_id"],
        "shops": ["shop_id"],
        "forecast_requests": ["id", "shop_id", "item_id"],
    }
)
