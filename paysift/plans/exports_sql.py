"""Reference SQL (DuckDB dialect) for the exported payment tables, used by the tests."""

from paysift.operators.versions_sql import CURRENT_CTE, SETTLED_CTE

EXPORT_PAYMENTS_CSV = f"""
WITH {CURRENT_CTE}
SELECT txn_id::VARCHAR AS txn_id, user_id::VARCHAR AS user_id, bank_id::VARCHAR AS bank_id,
       mode_id::VARCHAR AS mode_id, device_id::VARCHAR AS device_id, merchant_id::VARCHAR AS merchant_id,
       amount::VARCHAR AS amount, strftime(txn_time, '%Y-%m-%d %H:%M:%S') AS txn_time, status,
       reason_id::VARCHAR AS reason_id,
       strftime(timezone('UTC', ingested_at), '%Y-%m-%d %H:%M:%S.%f') AS ingested_at
FROM current_payments
"""

WRITE_MONTH_PARTITIONED_PAYMENTS = f"""
WITH {SETTLED_CTE}
SELECT *, date_trunc('month', txn_time)::DATE AS month FROM settled_payments
"""
