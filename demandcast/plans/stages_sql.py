"""DuckDB reference query for the outputs of a run that is stopped after the features stage and then resumed."""

from demandcast.plans.audit_sql import RAW_TABLE_AUDIT
from demandcast.plans.features_sql import SCORING_FEATURES, TRAINING_FEATURES
from demandcast.plans.reports_sql import SALES_TRENDS

RESUMED_RUN_OUTPUTS = f"""
SELECT 'audit' AS output_name, 'audit' AS stage, 1 AS written_in_run, count(*) AS row_count, NULL::DOUBLE AS units
FROM ({RAW_TABLE_AUDIT})
UNION ALL
SELECT 'train', 'features', 1, count(*), coalesce(sum(target), 0) FROM ({TRAINING_FEATURES})
UNION ALL
SELECT 'scoring', 'features', 1, count(*), coalesce(sum(target_1), 0) FROM ({SCORING_FEATURES})
UNION ALL
SELECT 'submission', 'forecast', 2, count(*), NULL FROM forecast_requests
UNION ALL
SELECT 'trends', 'report', 2, count(*), sum(units) FILTER (series = 'all') FROM ({SALES_TRENDS})
"""
