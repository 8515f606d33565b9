"""Reference SQL (DuckDB dialect) for the key figures of every selection."""

from paysift.operators.enrich_sql import ENRICHED_CTE

SELECTION_KPIS = f"""
WITH {ENRICHED_CTE},
periods AS (SELECT DISTINCT e.month, p.months FROM enriched_payments e, (SELECT unnest([1, 3, 12]) AS months) p)
SELECT p.month, p.months::INTEGER AS months, bank_name, mode_name, count(*) AS total, count(*) FILTER (is_failed) AS failed,
       ((2000 * count(*) FILTER (NOT is_failed) + count(*)) // (2 * count(*))) / 10.0::DOUBLE AS success_rate_pct,
       coalesce(sum(amount) FILTER (is_failed), 0)::DECIMAL(22,2) AS revenue_lost,
       count(DISTINCT user_id) AS payers, count(DISTINCT user_id) FILTER (is_failed) AS failed_payers
FROM periods p JOIN enriched_payments e
  ON e.month <= p.month AND e.month > p.month - to_months(p.months::INTEGER)
GROUP BY p.month, p.months, CUBE (bank_name, mode_name)
"""
