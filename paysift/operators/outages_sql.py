"""Reference SQL (DuckDB dialect) for the worst outages of each bank and month."""

from paysift.operators.versions_sql import SETTLED_CTE

# The best start of a run that ends at a payment is the lowest running score before any payment so far, the latest of equals.
BANK_WORST_OUTAGES = f"""
WITH {SETTLED_CTE},
p AS (
    SELECT s.*, bank_name, date_trunc('month', txn_time)::DATE AS month, (status = 'FAILED')::HUGEINT AS f,
           count(*) OVER (PARTITION BY bank_name) AS t, count(*) FILTER (status = 'FAILED') OVER (PARTITION BY bank_name) AS ft
    FROM settled_payments s JOIN banks USING (bank_id)
),
s AS (
    SELECT *, row_number() OVER w AS n, sum(t * f - 2 * ft) OVER w AS score FROM p
    WINDOW w AS (PARTITION BY bank_name, month ORDER BY txn_time, txn_id)
),
b AS (
    SELECT *, min((score - t * f + 2 * ft, -n)) OVER (PARTITION BY bank_name, month ORDER BY n) AS start FROM s
),
best AS (
    SELECT bank_name, month, t, -start[2] AS first_n, n AS last_n, txn_time AS ended_at, score - start[1] AS excess FROM b
    WHERE score > start[1]
    QUALIFY row_number() OVER (PARTITION BY bank_name, month ORDER BY score - start[1] DESC, n + start[2], n) = 1
)
SELECT bank_name, month, min(txn_time) AS started_at, max(txn_time) AS ended_at, count(*) AS txns,
       count(*) FILTER (f = 1) AS failed, (any_value(excess) / any_value(best.t))::DOUBLE AS excess,
       count(DISTINCT user_id) FILTER (f = 1) AS failed_payers,
       coalesce(sum(amount) FILTER (f = 1), 0)::DECIMAL(22,2) AS revenue_lost
FROM best JOIN s USING (bank_name, month) WHERE n BETWEEN first_n AND last_n GROUP BY bank_name, month
"""
