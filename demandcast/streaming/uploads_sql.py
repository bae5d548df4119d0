"""DuckDB reference query for each uploaded file's line counts by route."""

from demandcast.plans.ingest_sql import PARSED_SALES_LINES
from demandcast.plans.shared_sql import IS_VALID_SALE

ROUTED_LINE_COUNTS = f"""
SELECT file_id, count(*) FILTER ({IS_VALID_SALE}) AS kept_rows,
       count(*) FILTER (status = 'ok') - kept_rows AS rejected_rows,
       count(*) FILTER (status <> 'ok') AS malformed_rows,
       coalesce(sum(item_cnt_day) FILTER ({IS_VALID_SALE}), 0) AS kept_units
FROM sales_files LEFT JOIN ({PARSED_SALES_LINES}) USING (file_id)
GROUP BY file_id
"""
