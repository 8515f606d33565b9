"""Reference SQL (DuckDB dialect) for feed validation."""

from paysift.operators.versions_sql import CURRENT_CTE

PARSED_CTE = r"""
lines AS (SELECT DISTINCT ON (batch_id, line_no) * FROM payment_feed),
t AS (
    SELECT batch_id, line_no, landed_at,
           trim(txn_id) AS c_txn_id, trim(user_id) AS c_user_id, trim(bank_id) AS c_bank_id,
           trim(mode_id) AS c_mode_id, trim(device_id) AS c_device_id, trim(merchant_id) AS c_merchant_id,
           trim(amount) AS c_amount, trim(txn_time) AS c_txn_time, trim(status) AS c_status,
           trim(reason_id) AS c_reason_id
    FROM lines
),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(c_txn_id, '[+-]?[0-9]+') THEN TRY_CAST(c_txn_id AS BIGINT) END AS txn_id,
        CASE WHEN regexp_full_match(c_user_id, '[+-]?[0-9]+') THEN TRY_CAST(c_user_id AS BIGINT) END AS user_id,
        CASE WHEN regexp_full_match(c_bank_id, '[+-]?[0-9]+') THEN TRY_CAST(c_bank_id AS INTEGER) END AS bank_id,
        CASE WHEN regexp_full_match(c_mode_id, '[+-]?[0-9]+') THEN TRY_CAST(c_mode_id AS INTEGER) END AS mode_id,
        CASE WHEN regexp_full_match(c_device_id, '[+-]?[0-9]+') THEN TRY_CAST(c_device_id AS INTEGER) END AS device_id,
        CASE WHEN regexp_full_match(c_merchant_id, '[+-]?[0-9]+') THEN TRY_CAST(c_merchant_id AS INTEGER) END
            AS merchant_id,
        CASE WHEN regexp_full_match(c_reason_id, '[+-]?[0-9]+') THEN TRY_CAST(c_reason_id AS INTEGER) END AS reason_id,
        CASE WHEN regexp_full_match(c_amount, '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(c_amount AS DECIMAL(12,2)) END
            AS amount,
        CASE WHEN regexp_full_match(c_txn_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(c_txn_time, '%Y-%m-%d %H:%M:%S') END AS txn_time,
        c_status AS status
    FROM t
),
flags AS (
    SELECT *,
        txn_id IS NOT NULL AS ok_txn_id,
        user_id IS NOT NULL AND EXISTS (SELECT 1 FROM users x WHERE x.user_id = typed.user_id) AS ok_user_id,
        bank_id IS NOT NULL AND EXISTS (SELECT 1 FROM banks x WHERE x.bank_id = typed.bank_id) AS ok_bank_id,
        mode_id IS NOT NULL AND EXISTS (SELECT 1 FROM payment_modes x WHERE x.mode_id = typed.mode_id) AS ok_mode_id,
        device_id IS NOT NULL AND EXISTS (SELECT 1 FROM devices x WHERE x.device_id = typed.device_id) AS ok_device_id,
        merchant_id IS NOT NULL AND EXISTS (SELECT 1 FROM merchants x WHERE x.merchant_id = typed.merchant_id)
            AS ok_merchant_id,
        amount IS NOT NULL AS ok_amount,
        txn_time IS NOT NULL AS ok_txn_time,
        coalesce(status IN ('SUCCESS', 'FAILED'), false) AS ok_status,
        c_reason_id = '' OR (reason_id IS NOT NULL
            AND EXISTS (SELECT 1 FROM failure_reasons x WHERE x.reason_id = typed.reason_id)) AS ok_reason_id
    FROM typed
),
parsed AS (
    SELECT *, CASE WHEN NOT ok_txn_id THEN 'txn_id' WHEN NOT ok_user_id THEN 'user_id'
                   WHEN NOT ok_bank_id THEN 'bank_id' WHEN NOT ok_mode_id THEN 'mode_id'
                   WHEN NOT ok_device_id THEN 'device_id' WHEN NOT ok_merchant_id THEN 'merchant_id'
                   WHEN NOT ok_amount THEN 'amount' WHEN NOT ok_txn_time THEN 'txn_time'
                   WHEN NOT ok_status THEN 'status' WHEN NOT ok_reason_id THEN 'reason_id' END AS failed_column
    FROM flags
)"""

_VALID_COLS = """batch_id, line_no, landed_at, txn_id, user_id, bank_id, mode_id, device_id, merchant_id,
       amount, txn_time, status, reason_id"""

INGEST_PAYMENT_FEED = f"""
WITH {PARSED_CTE}
SELECT {_VALID_COLS} FROM parsed WHERE failed_column IS NULL
"""

FEED_QUARANTINE = f"""
WITH {PARSED_CTE}
SELECT batch_id, line_no, failed_column FROM parsed WHERE failed_column IS NOT NULL
"""

FEED_TYPE_VIOLATIONS = f"""
WITH {PARSED_CTE}
SELECT column_name, bad_cells::BIGINT AS bad_cells FROM (
    SELECT count(*) FILTER (WHERE NOT ok_txn_id) AS txn_id, count(*) FILTER (WHERE NOT ok_user_id) AS user_id,
           count(*) FILTER (WHERE NOT ok_bank_id) AS bank_id, count(*) FILTER (WHERE NOT ok_mode_id) AS mode_id,
           count(*) FILTER (WHERE NOT ok_device_id) AS device_id,
           count(*) FILTER (WHERE NOT ok_merchant_id) AS merchant_id,
           count(*) FILTER (WHERE NOT ok_amount) AS amount, count(*) FILTER (WHERE NOT ok_txn_time) AS txn_time,
           count(*) FILTER (WHERE NOT ok_status) AS status, count(*) FILTER (WHERE NOT ok_reason_id) AS reason_id
    FROM parsed
) UNPIVOT (bad_cells FOR column_name IN (txn_id, user_id, bank_id, mode_id, device_id, merchant_id, amount,
                                          txn_time, status, reason_id))
"""

FEED_BATCH_AUDIT = f"""
WITH {PARSED_CTE}, raw AS (
    SELECT batch_id, max(landed_at) AS landed_at, count(*) AS lines FROM payment_feed GROUP BY batch_id
), per AS (
    SELECT batch_id, count(*) AS distinct_lines,
           count(*) FILTER (WHERE failed_column IS NULL) AS valid_lines,
           count(*) FILTER (WHERE failed_column IS NOT NULL) AS quarantined_lines,
           count(*) FILTER (WHERE failed_column IS NULL
                            AND txn_id IN (SELECT txn_id FROM payments)) AS corrections
    FROM parsed GROUP BY batch_id
)
SELECT raw.batch_id, raw.landed_at, lines::BIGINT AS lines, distinct_lines::BIGINT AS distinct_lines,
       (lines - distinct_lines)::BIGINT AS redelivered, valid_lines::BIGINT AS valid_lines,
       quarantined_lines::BIGINT AS quarantined_lines, corrections::BIGINT AS corrections
FROM raw JOIN per ON raw.batch_id = per.batch_id
"""

UPSERT_FEED_INTO_PAYMENTS = f"""
WITH {PARSED_CTE}, {CURRENT_CTE}, versions AS (
    SELECT txn_id, user_id, bank_id, mode_id, device_id, merchant_id, amount, txn_time, status, reason_id,
           ingested_at, 0 AS src, NULL::VARCHAR AS batch_id, NULL::INTEGER AS line_no
    FROM current_payments
    UNION ALL
    SELECT txn_id, user_id, bank_id, mode_id, device_id, merchant_id, amount, txn_time, status, reason_id,
           landed_at AS ingested_at, 1 AS src, batch_id, line_no
    FROM parsed WHERE failed_column IS NULL
)
SELECT txn_id, user_id, bank_id, mode_id, device_id, merchant_id, amount, txn_time, status, reason_id, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY txn_id
                                   ORDER BY ingested_at DESC, src DESC, batch_id DESC NULLS LAST,
                                            line_no DESC NULLS LAST) AS rn
      FROM versions)
WHERE rn = 1
"""

INCREMENTAL_DAILY_AGGREGATES = f"""
WITH merged AS ({UPSERT_FEED_INTO_PAYMENTS})
SELECT txn_time::DATE AS txn_date, bank_id, mode_id, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE upper(trim(status)) = 'FAILED')::BIGINT AS failed,
       coalesce(sum(amount) FILTER (WHERE upper(trim(status)) = 'FAILED'), 0)::DECIMAL(22,2) AS revenue_lost
FROM merged WHERE upper(trim(status)) IN ('SUCCESS', 'FAILED')
GROUP BY 1, 2, 3
"""

# Only these three cells are written differently; the repaired text then goes through the same rules as any line.
REPAIR_QUARANTINED_LINES = f"""
WITH payment_feed AS (
    SELECT * REPLACE (
        replace(amount, ',', '') AS amount,
        CASE WHEN regexp_full_match(trim(txn_time), '\\d{{4}}/\\d\\d/\\d\\d \\d\\d:\\d\\d:\\d\\d') THEN replace(trim(txn_time), '/', '-')
             WHEN regexp_full_match(trim(txn_time), '\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\dZ')
             THEN replace(rtrim(trim(txn_time), 'Z'), 'T', ' ') ELSE txn_time END AS txn_time,
        upper(status) AS status),
        amount AS amount_0, txn_time AS txn_time_0, status AS status_0
    FROM main.payment_feed
), {PARSED_CTE},
changed AS (
    SELECT DISTINCT batch_id, line_no, list_filter([
        CASE WHEN amount <> amount_0 THEN 'amount' END, CASE WHEN txn_time <> txn_time_0 THEN 'txn_time' END,
        CASE WHEN status <> status_0 THEN 'status' END], lambda c: c IS NOT NULL) AS repaired_columns
    FROM payment_feed
)
SELECT {_VALID_COLS}, repaired_columns
FROM parsed JOIN changed USING (batch_id, line_no) WHERE failed_column IS NULL AND len(repaired_columns) > 0
"""

# The state at each month's close is resolved from scratch, with only the versions known by then.
MONTHLY_CLOSE_RESTATEMENT = f"""
WITH {PARSED_CTE}, versions AS (
    SELECT txn_id, txn_time, status, amount, ingested_at, 0 AS src, NULL::VARCHAR AS batch_id, NULL::INTEGER AS line_no
    FROM payments
    UNION ALL
    SELECT txn_id, txn_time, status, amount, landed_at, 1, batch_id, line_no FROM parsed WHERE failed_column IS NULL
),
months AS (SELECT DISTINCT date_trunc('month', txn_time)::DATE AS month FROM versions),
states AS (
    SELECT month, 'closing' AS state, (month + INTERVAL 1 MONTH)::TIMESTAMP AT TIME ZONE 'UTC' AS known_by FROM months
    UNION ALL SELECT month, 'final', NULL FROM months
),
held AS (
    SELECT s.month, s.state, v.* FROM states s JOIN versions v ON s.known_by IS NULL OR v.ingested_at < s.known_by
    QUALIFY row_number() OVER (PARTITION BY s.month, s.state, txn_id ORDER BY ingested_at DESC, src DESC,
                               batch_id DESC NULLS LAST, line_no DESC NULLS LAST) = 1
),
f AS (
    SELECT month, state, count(*) AS total, count(*) FILTER (upper(trim(status)) = 'FAILED') AS failed,
           coalesce(sum(amount) FILTER (upper(trim(status)) = 'FAILED'), 0)::DECIMAL(22,2) AS lost
    FROM held WHERE upper(trim(status)) IN ('SUCCESS', 'FAILED') AND date_trunc('month', txn_time) = month GROUP BY ALL
),
r AS (SELECT *, ((2 * 10000 * failed + total) // (2 * total)) / 100.0::DOUBLE AS rate FROM f)
SELECT month, coalesce(c.total, 0) AS closing_total, coalesce(c.failed, 0) AS closing_failed,
       coalesce(c.lost, 0)::DECIMAL(22,2) AS closing_lost, c.rate AS closing_rate, coalesce(l.total, 0) AS final_total,
       coalesce(l.failed, 0) AS final_failed, coalesce(l.lost, 0)::DECIMAL(22,2) AS final_lost, l.rate AS final_rate,
       l.rate - c.rate AS change_pct_pts
FROM (SELECT * FROM r WHERE state = 'closing') c FULL JOIN (SELECT * FROM r WHERE state = 'final') l USING (month)
"""
