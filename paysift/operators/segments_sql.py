"""Reference SQL (DuckDB dialect) for merchant, category and payer-city breakdowns."""

from paysift.operators.versions_sql import SETTLED_CTE

_RATE = "((20000 * count(*) FILTER (WHERE s.status = 'FAILED') + count(*)) // (2 * count(*))) / 100.0"

FAILURE_BY_MERCHANT_CATEGORY = f"""
WITH {SETTLED_CTE}
SELECT lower(trim(m.category)) AS category, count(DISTINCT s.merchant_id)::BIGINT AS merchants,
       count(*)::BIGINT AS total_txns, count(*) FILTER (WHERE s.status = 'FAILED')::BIGINT AS failed_txns,
       {_RATE} AS failure_rate_pct,
       sum(s.amount) FILTER (WHERE s.status = 'FAILED')::DECIMAL(22,2) AS revenue_lost
FROM settled_payments s JOIN merchants m ON s.merchant_id = m.merchant_id
GROUP BY 1
"""

MERCHANT_LOSS_RANKING = f"""
WITH {SETTLED_CTE}, g AS (
    SELECT s.merchant_id, m.merchant_name, count(*)::BIGINT AS total_txns,
           count(*) FILTER (WHERE s.status = 'FAILED')::BIGINT AS failed_txns, {_RATE} AS failure_rate_pct,
           coalesce(sum(s.amount) FILTER (WHERE s.status = 'FAILED'), 0)::DECIMAL(22,2) AS revenue_lost
    FROM settled_payments s JOIN merchants m ON s.merchant_id = m.merchant_id
    GROUP BY s.merchant_id, m.merchant_name
)
SELECT (row_number() OVER (ORDER BY revenue_lost DESC, merchant_id))::INTEGER AS rank, *
FROM g ORDER BY revenue_lost DESC, merchant_id LIMIT 20
"""

FAILURE_BY_PAYER_CITY = f"""
WITH {SETTLED_CTE}
SELECT lower(trim(u.city)) AS city, count(DISTINCT s.user_id)::BIGINT AS payers,
       count(*)::BIGINT AS total_txns, count(*) FILTER (WHERE s.status = 'FAILED')::BIGINT AS failed_txns,
       {_RATE} AS failure_rate_pct,
       sum(s.amount) FILTER (WHERE s.status = 'FAILED')::DECIMAL(22,2) AS revenue_lost
FROM settled_payments s JOIN users u ON s.user_id = u.user_id
GROUP BY 1
"""

MERCHANT_CATEGORY_TREND = f"""
WITH {SETTLED_CTE}, m AS (
    SELECT lower(trim(mc.category)) AS category, date_trunc('month', s.txn_time)::DATE AS month,
           count(*)::BIGINT AS total_txns,
           (20000 * count(*) FILTER (WHERE s.status = 'FAILED') + count(*)) // (2 * count(*)) AS h
    FROM settled_payments s JOIN merchants mc ON s.merchant_id = mc.merchant_id GROUP BY 1, 2
)
SELECT category, month, total_txns, h / 100.0 AS failure_rate_pct,
       lag(h) OVER (PARTITION BY category ORDER BY month) / 100.0 AS prev_month_pct,
       (h - lag(h) OVER (PARTITION BY category ORDER BY month)) / 100.0 AS change_pct_pts
FROM m ORDER BY category, month
"""

FAILURE_BY_AMOUNT_BAND = f"""
WITH {SETTLED_CTE}, b AS (
    SELECT CASE WHEN amount IS NULL THEN NULL WHEN amount < 0 THEN 'below 0' WHEN amount < 100 THEN '0-100'
                WHEN amount < 500 THEN '100-500' WHEN amount < 2000 THEN '500-2000'
                WHEN amount < 10000 THEN '2000-10000' WHEN amount < 50000 THEN '10000-50000'
                ELSE '50000+' END AS amount_band, status, amount
    FROM settled_payments
)
SELECT amount_band, count(*)::BIGINT AS total_txns, count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failed_txns,
       ((20000 * count(*) FILTER (WHERE status = 'FAILED') + count(*)) // (2 * count(*))) / 100.0 AS failure_rate_pct,
       sum(amount) FILTER (WHERE status = 'FAILED')::DECIMAL(22,2) AS revenue_lost
FROM b GROUP BY amount_band
"""
