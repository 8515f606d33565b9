"""Reference SQL (DuckDB dialect) for the failure diagnostics, used by the tests."""

from paysift.operators.versions_sql import SETTLED_CTE

_RATE = "((20000 * count(*) FILTER (WHERE s.status = 'FAILED') + count(*)) // (2 * count(*))) / 100.0"
_LOST = "sum(s.amount) FILTER (WHERE s.status = 'FAILED')"

STATUS_SUMMARY = f"""
WITH {SETTLED_CTE}, g AS (
    SELECT status, count(*) AS txns, sum(amount) AS total_amount FROM settled_payments GROUP BY status
)
SELECT status, txns::BIGINT AS txns,
       ((20000 * txns + sum(txns) OVER ()) // (2 * sum(txns) OVER ())) / 100.0 AS pct_of_total,
       total_amount::DECIMAL(22,2) AS total_amount
FROM g ORDER BY txns DESC
"""

FAILURE_BY_BANK = f"""
WITH {SETTLED_CTE}
SELECT b.bank_name, count(*)::BIGINT AS total_txns,
       count(*) FILTER (WHERE s.status = 'FAILED')::BIGINT AS failed_txns,
       {_RATE} AS failure_rate_pct, {_LOST}::DECIMAL(22,2) AS revenue_lost
FROM settled_payments s JOIN banks b ON s.bank_id = b.bank_id
GROUP BY b.bank_name ORDER BY failure_rate_pct DESC, b.bank_name
"""

FAILURE_BY_MODE = f"""
WITH {SETTLED_CTE}
SELECT m.mode_name, count(*)::BIGINT AS total_txns, {_RATE} AS failure_rate_pct
FROM settled_payments s JOIN payment_modes m ON s.mode_id = m.mode_id
GROUP BY m.mode_name ORDER BY failure_rate_pct DESC
"""

FAILURE_BY_DEVICE = f"""
WITH {SETTLED_CTE}
SELECT d.device_type, d.os_version, count(*)::BIGINT AS total_txns, {_RATE} AS failure_rate_pct
FROM settled_payments s JOIN devices d ON s.device_id = d.device_id
GROUP BY d.device_type, d.os_version ORDER BY failure_rate_pct DESC
"""

FAILURE_BY_HOUR = f"""
WITH {SETTLED_CTE}
SELECT hour(s.txn_time)::INTEGER AS hour_of_day, count(*)::BIGINT AS total_txns, {_RATE} AS failure_rate_pct
FROM settled_payments s GROUP BY 1 ORDER BY 1
"""

FAILURE_BY_HOUR_WEEKDAY = f"""
WITH {SETTLED_CTE}
SELECT hour(s.txn_time)::INTEGER AS hour_of_day, strftime(s.txn_time, '%a') AS weekday, {_RATE} AS failure_rate_pct
FROM settled_payments s GROUP BY 1, 2
"""

WORST_BANK_MODE = f"""
WITH {SETTLED_CTE}
SELECT b.bank_name, m.mode_name, count(*)::BIGINT AS total_txns, {_RATE} AS failure_rate_pct
FROM settled_payments s JOIN banks b ON s.bank_id = b.bank_id JOIN payment_modes m ON s.mode_id = m.mode_id
GROUP BY b.bank_name, m.mode_name HAVING count(*) > 50
ORDER BY failure_rate_pct DESC, b.bank_name, m.mode_name LIMIT 10
"""

WORST_BANK_DEVICE = f"""
WITH {SETTLED_CTE}
SELECT b.bank_name, d.device_type, d.os_version, count(*)::BIGINT AS total_txns, {_RATE} AS failure_rate_pct
FROM settled_payments s JOIN banks b ON s.bank_id = b.bank_id JOIN devices d ON s.device_id = d.device_id
GROUP BY b.bank_name, d.device_type, d.os_version HAVING count(*) > 50
ORDER BY failure_rate_pct DESC, b.bank_name, d.device_type, d.os_version NULLS LAST LIMIT 10
"""

POCKET_VS_REST = f"""
WITH {SETTLED_CTE}
SELECT CASE WHEN b.bank_name = 'Nilgiri Commerce Bank' AND d.device_type = 'Android'
                 AND hour(s.txn_time) IN (0, 1, 2)
            THEN 'Nilgiri Commerce Bank + Android + 12-3am' ELSE 'Everything else' END AS segment,
       count(*)::BIGINT AS total_txns, {_RATE} AS failure_rate_pct, {_LOST}::DECIMAL(22,2) AS revenue_lost
FROM settled_payments s JOIN banks b ON s.bank_id = b.bank_id JOIN devices d ON s.device_id = d.device_id
GROUP BY 1
"""

MONTHLY_TREND = f"""
WITH {SETTLED_CTE}, m AS (
    SELECT date_trunc('month', s.txn_time)::DATE AS month, count(*)::BIGINT AS total_txns,
           (20000 * count(*) FILTER (WHERE s.status = 'FAILED') + count(*)) // (2 * count(*)) AS h
    FROM settled_payments s GROUP BY 1
)
SELECT month, total_txns, h / 100.0 AS failure_rate_pct,
       lag(h) OVER (ORDER BY month) / 100.0 AS prev_month_pct,
       (h - lag(h) OVER (ORDER BY month)) / 100.0 AS change_pct_pts
FROM m ORDER BY month
"""

MONTHLY_BANK_TREND = f"""
WITH {SETTLED_CTE}, m AS (
    SELECT b.bank_name, date_trunc('month', s.txn_time)::DATE AS month, count(*)::BIGINT AS total_txns,
           (20000 * count(*) FILTER (WHERE s.status = 'FAILED') + count(*)) // (2 * count(*)) AS h
    FROM settled_payments s JOIN banks b ON s.bank_id = b.bank_id GROUP BY 1, 2
)
SELECT bank_name, month, total_txns, h / 100.0 AS failure_rate_pct,
       lag(h) OVER (PARTITION BY bank_name ORDER BY month) / 100.0 AS prev_month_pct,
       (h - lag(h) OVER (PARTITION BY bank_name ORDER BY month)) / 100.0 AS change_pct_pts
FROM m ORDER BY bank_name, month
"""

FAILURE_REASON_SHARE = f"""
WITH {SETTLED_CTE}, r AS (
    SELECT fr.reason_text, count(*) AS occurrences
    FROM settled_payments s JOIN failure_reasons fr ON s.reason_id = fr.reason_id
    WHERE s.status = 'FAILED' GROUP BY fr.reason_text
)
SELECT reason_text, occurrences::BIGINT AS occurrences,
       ((20000 * occurrences + sum(occurrences) OVER ()) // (2 * sum(occurrences) OVER ())) / 100.0 AS pct_of_failures
FROM r ORDER BY occurrences DESC
"""
