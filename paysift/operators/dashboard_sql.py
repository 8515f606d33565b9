"""Reference SQL (DuckDB dialect) for the dashboard datasets."""

from paysift.operators.enrich_sql import ENRICHED_CTE

_RATE = "((20000 * count(*) FILTER (WHERE is_failed) + count(*)) // (2 * count(*))) / 100.0"


def _label(v: str) -> str:
    """Rupee label of a DECIMAL expression, half away from zero."""
    return f"""CASE
        WHEN {v} >= 10000000 THEN '₹' || CAST(round(CAST({v} AS DECIMAL(38,6)) / 10000000, 2) AS DECIMAL(38,2)) || ' Cr'
        WHEN {v} >= 100000 THEN '₹' || CAST(round(CAST({v} AS DECIMAL(38,6)) / 100000, 2) AS DECIMAL(38,2)) || ' L'
        WHEN {v} IS NOT NULL THEN '₹' || format('{{:,}}', CAST(round({v}, 0) AS BIGINT))
    END"""


FAIL_RATE_BY_KEYS = f"""
WITH {ENRICHED_CTE}
SELECT mode_name, device, count(*)::BIGINT AS total, count(*) FILTER (WHERE is_failed)::BIGINT AS failed,
       {_RATE} AS failure_rate
FROM enriched_payments GROUP BY mode_name, device
"""

WORST_BANK = f"""
WITH {ENRICHED_CTE}
SELECT bank_name, {_RATE} AS failure_rate
FROM enriched_payments GROUP BY bank_name ORDER BY failure_rate DESC, bank_name LIMIT 1
"""

KPI_SUMMARY = f"""
WITH {ENRICHED_CTE}, t AS (
    SELECT count(*)::BIGINT AS total_txns, count(*) FILTER (WHERE is_failed)::BIGINT AS failed_txns,
           coalesce(sum(amount) FILTER (WHERE is_failed), 0)::DECIMAL(22,2) AS revenue_lost
    FROM enriched_payments
), w AS (
    SELECT bank_name AS worst_bank, {_RATE} AS worst_bank_rate
    FROM enriched_payments GROUP BY bank_name ORDER BY worst_bank_rate DESC, bank_name LIMIT 1
)
SELECT total_txns, failed_txns,
       ((2000 * (total_txns - failed_txns) + total_txns) // (2 * total_txns)) / 10.0 AS success_rate_pct,
       revenue_lost, {_label('revenue_lost')} AS revenue_lost_label, worst_bank, worst_bank_rate
FROM t CROSS JOIN w WHERE total_txns > 0
"""

RANKED_BANK_RATES = f"""
WITH {ENRICHED_CTE}, r AS (
    SELECT bank_name, count(*)::BIGINT AS total, count(*) FILTER (WHERE is_failed)::BIGINT AS failed,
           {_RATE} AS failure_rate
    FROM enriched_payments GROUP BY bank_name
)
SELECT *, failure_rate = max(failure_rate) OVER () AS is_worst FROM r ORDER BY failure_rate
"""

RANKED_MODE_RATES = f"""
WITH {ENRICHED_CTE}, r AS (
    SELECT mode_name, count(*)::BIGINT AS total, count(*) FILTER (WHERE is_failed)::BIGINT AS failed,
           {_RATE} AS failure_rate
    FROM enriched_payments GROUP BY mode_name
)
SELECT *, failure_rate = max(failure_rate) OVER () AS is_worst FROM r ORDER BY failure_rate
"""

RANKED_DEVICE_RATES = f"""
WITH {ENRICHED_CTE}, r AS (
    SELECT device, count(*)::BIGINT AS total, count(*) FILTER (WHERE is_failed)::BIGINT AS failed,
           {_RATE} AS failure_rate
    FROM enriched_payments GROUP BY device
)
SELECT *, failure_rate = max(failure_rate) OVER () AS is_worst FROM r ORDER BY failure_rate
"""

HOURLY_SERIES = f"""
WITH {ENRICHED_CTE}
SELECT hour, count(*)::BIGINT AS total, count(*) FILTER (WHERE is_failed)::BIGINT AS failed,
       {_RATE} AS failure_rate, hour IN (0, 1, 2) AS overnight
FROM enriched_payments GROUP BY hour ORDER BY hour
"""

MONTHLY_SERIES = f"""
WITH {ENRICHED_CTE}
SELECT month, count(*)::BIGINT AS total, count(*) FILTER (WHERE is_failed)::BIGINT AS failed,
       {_RATE} AS failure_rate
FROM enriched_payments GROUP BY month ORDER BY month
"""

_CELLS = ", ".join(
    f"max(CASE WHEN hour = {h} THEN r END) AS h{h}" for h in range(24)
)

WEEKDAY_HOUR_HEATMAP = f"""
WITH {ENRICHED_CTE}, c AS (
    SELECT weekday, hour,
           ((2000 * count(*) FILTER (WHERE is_failed) + count(*)) // (2 * count(*))) / 10.0 AS r
    FROM enriched_payments GROUP BY weekday, hour
), days AS (
    SELECT * FROM (VALUES (0, 'Mon'), (1, 'Tue'), (2, 'Wed'), (3, 'Thu'), (4, 'Fri'), (5, 'Sat'), (6, 'Sun'))
        AS t(day_index, weekday)
)
SELECT days.weekday, {_CELLS}
FROM days LEFT JOIN c ON days.weekday = c.weekday
GROUP BY days.day_index, days.weekday ORDER BY days.day_index
"""

REASON_COUNTS = f"""
WITH {ENRICHED_CTE}
SELECT reason_text, count(*)::BIGINT AS failed_txns
FROM enriched_payments WHERE is_failed AND reason_text IS NOT NULL
GROUP BY reason_text ORDER BY failed_txns
"""

_POCKET = "(bank_name = 'Nilgiri Commerce Bank' AND device_type = 'Android' AND hour IN (0, 1, 2))"

POCKET_SUMMARY = f"""
WITH {ENRICHED_CTE}, a AS (
    SELECT count(*) FILTER (WHERE {_POCKET}) AS txns,
           count(*) FILTER (WHERE {_POCKET} AND is_failed) AS failed,
           coalesce(sum(amount) FILTER (WHERE {_POCKET} AND is_failed), 0)::DECIMAL(22,2) AS revenue_lost,
           count(*) FILTER (WHERE NOT {_POCKET}) AS rest,
           count(*) FILTER (WHERE NOT {_POCKET} AND is_failed) AS rest_failed
    FROM enriched_payments
)
SELECT txns::BIGINT AS txns, ((20000 * failed + txns) // (2 * txns)) / 100.0 AS failure_rate_pct,
       ((200 * failed + txns) // (2 * txns)) / 1.0 AS rate_shown,
       revenue_lost, {_label('revenue_lost')} AS revenue_lost_label,
       CASE WHEN rest > 0 THEN ((20000 * rest_failed + rest) // (2 * rest)) / 100.0 END AS rest_failure_rate_pct
FROM a WHERE txns > 0
"""

INR_LOSS_LABELS = f"""
WITH {ENRICHED_CTE}, l AS (
    SELECT bank_name, coalesce(sum(amount) FILTER (WHERE is_failed), 0)::DECIMAL(22,2) AS revenue_lost
    FROM enriched_payments GROUP BY bank_name
)
SELECT bank_name, revenue_lost, {_label('revenue_lost')} AS label FROM l ORDER BY bank_name
"""
