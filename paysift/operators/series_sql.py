"""Reference SQL (DuckDB dialect) for the daily and hourly series."""

from paysift.operators.versions_sql import SETTLED_CTE

DAILY_FAILURE_SERIES = f"""
WITH {SETTLED_CTE}, d AS (
    SELECT txn_time::DATE AS txn_date, count(*) AS total, count(*) FILTER (WHERE status = 'FAILED') AS failed,
           sum(amount) FILTER (WHERE status = 'FAILED') AS lost
    FROM settled_payments GROUP BY 1
), cal AS (
    SELECT unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY))::DATE AS txn_date FROM d
), days AS (
    SELECT cal.txn_date, coalesce(total, 0)::BIGINT AS total, coalesce(failed, 0)::BIGINT AS failed,
           coalesce(lost, 0)::DECIMAL(22,2) AS revenue_lost
    FROM cal LEFT JOIN d ON cal.txn_date = d.txn_date
), w AS (
    SELECT *, sum(failed) OVER t AS f7, sum(total) OVER t AS t7
    FROM days WINDOW t AS (ORDER BY txn_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT txn_date, total, failed,
       CASE WHEN total > 0 THEN ((20000 * failed + total) // (2 * total)) / 100.0 END AS failure_rate,
       revenue_lost,
       CASE WHEN t7 > 0 THEN ((20000 * f7 + t7) // (2 * t7)) / 100.0 END AS trailing_7d_rate
FROM w ORDER BY txn_date
"""

HOURLY_ANOMALY_ALERTS = f"""
WITH {SETTLED_CTE}, c AS (
    SELECT txn_time::DATE AS txn_date, hour(txn_time)::INTEGER AS hour, count(*) AS total,
           count(*) FILTER (WHERE status = 'FAILED') AS failed
    FROM settled_payments GROUP BY 1, 2
), b AS (SELECT hour, sum(failed)::DOUBLE / sum(total) AS p FROM c GROUP BY hour),
z AS (
    SELECT c.txn_date, c.hour, c.total::BIGINT AS total, c.failed::BIGINT AS failed, 100.0 * b.p AS expected_rate,
           (c.failed - c.total * b.p) / sqrt(c.total * b.p * (1 - b.p)) AS z
    FROM c JOIN b ON c.hour = b.hour WHERE c.total >= 30 AND b.p > 0 AND b.p < 1
)
SELECT * FROM z WHERE z > 3
"""
