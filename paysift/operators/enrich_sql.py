"""Reference SQL (DuckDB dialect) for the enriched table and selection filters."""

from paysift.operators.versions_sql import SETTLED_CTE

ENRICHED_CTE = SETTLED_CTE + """,
enriched_payments AS (
    SELECT s.txn_id, s.user_id, s.merchant_id, s.amount, s.txn_time, s.status, s.reason_id,
           b.bank_name, m.mode_name, d.device_type, d.os_version, r.reason_text,
           concat_ws(' ', d.device_type, d.os_version) AS device,
           hour(s.txn_time)::INTEGER AS hour, strftime(s.txn_time, '%a') AS weekday,
           date_trunc('month', s.txn_time)::DATE AS month, s.status = 'FAILED' AS is_failed
    FROM settled_payments s
    JOIN banks b ON s.bank_id = b.bank_id
    JOIN payment_modes m ON s.mode_id = m.mode_id
    JOIN devices d ON s.device_id = d.device_id
    LEFT JOIN failure_reasons r ON s.reason_id = r.reason_id
)"""

ENRICHED_PAYMENTS = f"WITH {ENRICHED_CTE} SELECT * FROM enriched_payments"

FILTER_OPTIONS = f"""
WITH {ENRICHED_CTE}
SELECT DISTINCT 'bank' AS kind, bank_name AS value FROM enriched_payments
UNION ALL
SELECT DISTINCT 'mode' AS kind, mode_name AS value FROM enriched_payments
ORDER BY kind, value
"""

FILTERED_VIEW = f"""
WITH {ENRICHED_CTE}
SELECT * FROM enriched_payments
WHERE bank_name IN ('Nilgiri Commerce Bank', 'Aravali Union Bank') AND mode_name IN ('UPI', 'Net Banking')
"""
