"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs."""

from paysift.operators.diagnostics_sql import FAILURE_BY_BANK
from paysift.operators.versions_sql import CURRENT_PAYMENTS, SETTLED_CTE

STREAM_INGEST_PAYMENTS = CURRENT_PAYMENTS

STREAM_BANK_TOTALS = FAILURE_BY_BANK

STREAM_FAILURE_WINDOWS = f"""
WITH {SETTLED_CTE}
SELECT time_bucket(INTERVAL 15 MINUTE, txn_time) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, txn_time) + INTERVAL 15 MINUTE AS window_end,
       count(*)::BIGINT AS total, count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failed,
       coalesce(sum(amount) FILTER (WHERE status = 'FAILED'), 0)::DECIMAL(22,2) AS revenue_lost
FROM settled_payments GROUP BY 1, 2
"""

STREAM_BANK_ALERTS = f"""
WITH {SETTLED_CTE}, c AS (
    SELECT b.bank_name, time_bucket(INTERVAL 10 MINUTE, s.txn_time) AS window_start,
           count(*) AS total, count(*) FILTER (WHERE s.status = 'FAILED') AS failed
    FROM settled_payments s JOIN banks b ON s.bank_id = b.bank_id GROUP BY 1, 2
)
SELECT bank_name, window_start, window_start + INTERVAL 10 MINUTE AS window_end, total::BIGINT AS total,
       failed::BIGINT AS failed, ((20000 * failed + total) // (2 * total)) / 100.0 AS failure_rate
FROM c WHERE total >= 20 AND failed * 100 >= 30 * total
"""
