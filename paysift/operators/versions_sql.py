"""Reference SQL (DuckDB dialect) for the payment-version operators, used by the tests.

Each statement reads the star tables as views named after them.
"""

CURRENT_CTE = """
current_payments AS (
    SELECT txn_id, user_id, bank_id, mode_id, device_id, merchant_id, amount, txn_time,
           status, reason_id, ingested_at
    FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) AS rn
          FROM payments)
    WHERE rn = 1
)"""

SETTLED_CTE = CURRENT_CTE + """,
settled_payments AS (
    SELECT * REPLACE (upper(trim(status)) AS status)
    FROM current_payments
    WHERE upper(trim(status)) IN ('SUCCESS', 'FAILED')
)"""

# 100 * f / t rounded half away from zero to 2 places, exactly, on integer counts.
RATE_2DP = "((20000 * ({f}) + ({t})) // (2 * ({t}))) / 100.0"

CURRENT_PAYMENTS = f"WITH {CURRENT_CTE} SELECT * FROM current_payments"

SETTLED_PAYMENTS = f"WITH {SETTLED_CTE} SELECT * FROM settled_payments"

DUPLICATE_TXN_REPORT = """
WITH per_row AS (
    SELECT txn_id, user_id, bank_id, mode_id, device_id, merchant_id, amount, txn_time,
           status, reason_id, ingested_at, count(*) AS n
    FROM payments GROUP BY ALL
)
SELECT txn_id, sum(n)::BIGINT AS copies, count(*)::BIGINT AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       arg_max(status, ingested_at) AS latest_status
FROM per_row GROUP BY txn_id HAVING sum(n) > 1
"""

STUCK_PENDING_PAYMENTS = f"""
WITH {CURRENT_CTE}
SELECT txn_id, bank_id, amount, txn_time, ingested_at,
       floor((epoch_us((SELECT max(ingested_at) FROM payments))
              - epoch_us(txn_time)) / 3600000000)::BIGINT AS waiting_hours
FROM current_payments
WHERE upper(trim(status)) = 'PENDING'
"""

LATE_ARRIVAL_REPORT = """
WITH first AS (
    SELECT txn_id, arg_min(txn_time, ingested_at) AS txn_time, min(ingested_at) AS first_at
    FROM payments GROUP BY txn_id
), d AS (
    SELECT CAST(txn_time AS DATE) AS txn_date,
           floor((epoch_us(first_at) - epoch_us(txn_time)) / 1000000)::BIGINT AS delay
    FROM first
)
SELECT txn_date, count(*)::BIGINT AS payments,
       count(*) FILTER (WHERE delay > 3600)::BIGINT AS late_1h,
       count(*) FILTER (WHERE delay > 86400)::BIGINT AS late_1d,
       max(delay)::BIGINT AS max_delay_seconds,
       ((20000 * count(*) FILTER (WHERE delay > 3600) + count(*)) // (2 * count(*))) / 100.0 AS pct_late_1h
FROM d GROUP BY txn_date
"""
