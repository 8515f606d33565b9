"""Reference SQL (DuckDB dialect) for the per-payer ordered analyses.

These state the plain definitions with windows over each whole payer, which is fine
for checking at small scale.
"""

from paysift.operators.versions_sql import SETTLED_CTE

USER_FAILURE_PROFILE = f"""
WITH {SETTLED_CTE}, o AS (
    SELECT user_id, status = 'FAILED' AS f,
           sum(CASE WHEN status = 'FAILED' THEN 0 ELSE 1 END)
               OVER (PARTITION BY user_id ORDER BY txn_time, txn_id ROWS UNBOUNDED PRECEDING) AS grp
    FROM settled_payments WHERE user_id IS NOT NULL
), streak AS (
    SELECT user_id, max(n) AS s FROM (SELECT user_id, grp, count(*) AS n FROM o WHERE f GROUP BY 1, 2) GROUP BY 1
)
SELECT p.user_id, count(*)::BIGINT AS txns, count(*) FILTER (WHERE p.status = 'FAILED')::BIGINT AS failed,
       coalesce(sum(p.amount) FILTER (WHERE p.status = 'FAILED'), 0)::DECIMAL(22,2) AS revenue_lost,
       min(p.txn_time) AS first_txn_time, max(p.txn_time) AS last_txn_time,
       coalesce(max(streak.s), 0)::INTEGER AS longest_failure_streak
FROM settled_payments p LEFT JOIN streak ON p.user_id = streak.user_id
WHERE p.user_id IS NOT NULL GROUP BY p.user_id
"""

PAYER_SESSIONS = f"""
WITH {SETTLED_CTE}, o AS (
    SELECT user_id, txn_id, txn_time, status,
           CASE WHEN lag(txn_time) OVER w IS NULL
                  OR epoch(txn_time) - epoch(lag(txn_time) OVER w) > 600 THEN 1 ELSE 0 END AS starts
    FROM settled_payments WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY txn_time, txn_id)
), s AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY txn_time, txn_id ROWS UNBOUNDED PRECEDING) AS sid
    FROM o
)
SELECT user_id, min(txn_time) AS session_start, max(txn_time) AS session_end, count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failures,
       last(status ORDER BY txn_time, txn_id) = 'SUCCESS' AS ended_in_success
FROM s GROUP BY user_id, sid
"""

RETRY_RECOVERY = f"""
WITH {SETTLED_CTE}, f AS (
    SELECT * FROM settled_payments WHERE status = 'FAILED'
), r AS (
    SELECT f.txn_id, EXISTS (
        SELECT 1 FROM settled_payments s
        WHERE s.status = 'SUCCESS' AND s.user_id = f.user_id AND s.merchant_id = f.merchant_id
          AND s.txn_time > f.txn_time AND s.txn_time <= f.txn_time + INTERVAL 30 MINUTE
    ) AS rec FROM f
)
SELECT b.bank_name, count(*)::BIGINT AS failed_txns, count(*) FILTER (WHERE rec)::BIGINT AS recovered_txns,
       ((20000 * count(*) FILTER (WHERE rec) + count(*)) // (2 * count(*))) / 100.0 AS recovery_pct,
       coalesce(sum(f.amount) FILTER (WHERE rec), 0)::DECIMAL(22,2) AS recovered_value
FROM f JOIN r ON f.txn_id = r.txn_id JOIN banks b ON f.bank_id = b.bank_id
GROUP BY b.bank_name
"""

PAYER_RETURN_AFTER_FAILURE = f"""
WITH {SETTLED_CTE},
p AS (
    SELECT bank_id, status, txn_time, lead(txn_time) OVER (PARTITION BY user_id ORDER BY txn_time, txn_id) AS next_time,
           max(txn_time) OVER () AS last_time
    FROM settled_payments WHERE user_id IS NOT NULL
),
d AS (
    SELECT bank_name, status, day::INTEGER AS day, count(*) AS at_risk,
           count(*) FILTER (next_time <= txn_time + to_days(day::INTEGER)) AS returned
    FROM p JOIN banks USING (bank_id), range(1, 31) days(day)
    WHERE txn_time + to_days(day::INTEGER) <= last_time
      AND (next_time IS NULL OR day = 1 OR next_time > txn_time + to_days(day::INTEGER - 1))
    GROUP BY ALL
)
SELECT *, 100 * product(1 - returned / at_risk) OVER (PARTITION BY bank_name, status ORDER BY day) AS away_pct FROM d
"""
