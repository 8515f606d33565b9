"""Reference SQL (DuckDB dialect) for failure pockets, the impact of fixes and the drivers of rate changes."""

from paysift.operators.enrich_sql import ENRICHED_CTE

FAILURE_POCKET_SEARCH = f"""
WITH {ENRICHED_CTE},
e AS (SELECT *, (hour - hour % 3)::INTEGER AS from_hour FROM enriched_payments),
g AS (
    SELECT bank_name, mode_name, device_type, from_hour,
           grouping(bank_name, mode_name, device_type, from_hour) AS free, count(*) AS total,
           count(*) FILTER (is_failed) AS failed, coalesce(sum(amount) FILTER (is_failed), 0)::DECIMAL(22,2) AS revenue_lost
    FROM e GROUP BY CUBE (bank_name, mode_name, device_type, from_hour)
),
scored AS (
    SELECT c.*, (SELECT max(p.failed / p.total) FROM g p
                 WHERE bit_count(p.free) = bit_count(c.free) + 1 AND (p.free & c.free) = c.free
                   AND (p.bank_name IS NULL OR p.bank_name = c.bank_name)
                   AND (p.mode_name IS NULL OR p.mode_name = c.mode_name)
                   AND (p.device_type IS NULL OR p.device_type = c.device_type)
                   AND (p.from_hour IS NULL OR p.from_hour = c.from_hour)) AS p
    FROM g c WHERE free < 15
),
z AS (SELECT *, (failed - total * p) / sqrt(total * p * (1 - p)) AS z FROM scored WHERE p > 0 AND p < 1)
SELECT bank_name, mode_name, device_type, from_hour, total, failed,
       ((2 * 10000 * failed + total) // (2 * total)) / 100.0::DOUBLE AS failure_rate, 100 * p AS parent_rate, z, revenue_lost
FROM z WHERE total > 50 AND z > 3
"""

FIX_IMPACT = f"""
WITH {ENRICHED_CTE},
fixes AS (SELECT unnest(['bank_fallback', 'android_update']) AS fix),
t AS (
    SELECT 'bank_fallback' AS fix, e.*, (
        SELECT avg(o.is_failed::INTEGER) FROM enriched_payments o WHERE o.bank_name <> 'Nilgiri Commerce Bank'
        AND o.mode_name = e.mode_name AND o.device = e.device AND o.hour = e.hour) AS q
    FROM enriched_payments e WHERE bank_name = 'Nilgiri Commerce Bank' AND mode_name = 'Net Banking' AND hour < 3
    UNION ALL
    SELECT 'android_update', e.*, (
        SELECT avg(o.is_failed::INTEGER) FROM enriched_payments o WHERE o.device_type = 'Android' AND o.device <> 'Android 9'
        AND o.bank_name = e.bank_name AND o.mode_name = e.mode_name AND o.hour = e.hour)
    FROM enriched_payments e WHERE device = 'Android 9'
)
SELECT fix, count(txn_id) AS target_txns, count(q) AS matched_txns, count(*) FILTER (is_failed AND q IS NOT NULL) AS failed,
       coalesce(sum(q), 0)::DOUBLE AS expected_failed,
       coalesce(sum(amount) FILTER (is_failed AND q IS NOT NULL), 0)::DECIMAL(22,2) AS revenue_lost,
       coalesce(sum(amount * q), 0)::DOUBLE AS expected_lost,
       coalesce(sum(amount) FILTER (is_failed AND q IS NOT NULL), 0)::DOUBLE - coalesce(sum(amount * q), 0) AS avoidable_lost
FROM fixes LEFT JOIN t USING (fix) GROUP BY fix
"""

RATE_CHANGE_DRIVERS = f"""
WITH {ENRICHED_CTE},
m AS (SELECT month, lag(month) OVER (ORDER BY month) AS prev, count(*) AS n, count(*) FILTER (is_failed) AS f
      FROM enriched_payments GROUP BY month),
g AS (SELECT month, bank_name, mode_name, count(*) AS n, count(*) FILTER (is_failed) AS f
      FROM enriched_payments GROUP BY ALL),
k AS (SELECT DISTINCT m.month, m.prev, g.bank_name, g.mode_name FROM m JOIN g ON g.month IN (m.month, m.prev)
      WHERE m.prev IS NOT NULL),
v AS (
    SELECT k.*, coalesce(b.n, 0) AS total, coalesce(b.f, 0) AS failed, coalesce(a.n, 0) AS prev_total,
           coalesce(a.f, 0) AS prev_failed, coalesce(b.f / b.n, a.f / a.n) AS r1, coalesce(a.f / a.n, b.f / b.n) AS r0,
           coalesce(b.n, 0) / y.n AS s1, coalesce(a.n, 0) / x.n AS s0, y.f / y.n AS w1, x.f / x.n AS w0
    FROM k JOIN m y ON y.month = k.month JOIN m x ON x.month = k.prev
    LEFT JOIN g b ON (b.month, b.bank_name, b.mode_name) = (k.month, k.bank_name, k.mode_name)
    LEFT JOIN g a ON (a.month, a.bank_name, a.mode_name) = (k.prev, k.bank_name, k.mode_name)
)
SELECT month, bank_name, mode_name, total, failed, prev_total, prev_failed,
       100 * (r1 - r0) * (s0 + s1) / 2 AS rate_effect, 100 * (s1 - s0) * (r0 + r1 - w0 - w1) / 2 AS mix_effect
FROM v
"""
