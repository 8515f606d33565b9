"""Reference SQL (DuckDB dialect) for the daily runs: the state after every date, worked out anew for each."""

from paysift.operators.feed_sql import PARSED_CTE

DAILY_LOAD_RUNS = f"""
WITH {PARSED_CTE},
versions AS (
    SELECT DISTINCT txn_id, status, amount, ingested_at, 0 AS src, NULL::VARCHAR AS batch_id, NULL::INTEGER AS line_no
    FROM payments
    UNION ALL
    SELECT txn_id, status, amount, landed_at, 1, batch_id, line_no FROM parsed WHERE failed_column IS NULL
),
dated AS (SELECT *, (ingested_at AT TIME ZONE 'UTC')::DATE AS run_date FROM versions),
landed AS (
    SELECT (landed_at AT TIME ZONE 'UTC')::DATE AS run_date, count(*) AS feed_lines, count(failed_column) AS quarantined_lines
    FROM parsed GROUP BY 1
),
dates AS (SELECT run_date FROM dated UNION SELECT run_date FROM landed),
touched AS (
    SELECT run_date, count(*) FILTER (run_date = first_date) AS added, count(*) FILTER (run_date > first_date) AS corrected
    FROM (SELECT DISTINCT txn_id, run_date, min(run_date) OVER (PARTITION BY txn_id) AS first_date FROM dated) GROUP BY 1
),
ends AS (
    SELECT *, lead(run_date) OVER (PARTITION BY txn_id ORDER BY ingested_at, src, batch_id NULLS FIRST, line_no NULLS FIRST)
              AS replaced_on
    FROM dated
),
held AS (
    SELECT d.run_date, count(*) AS total, count(*) FILTER (upper(trim(status)) = 'FAILED') AS failed,
           sum(amount) FILTER (upper(trim(status)) = 'FAILED') AS lost
    FROM dates d JOIN ends e ON e.run_date <= d.run_date AND (e.replaced_on IS NULL OR e.replaced_on > d.run_date)
    WHERE upper(trim(status)) IN ('SUCCESS', 'FAILED') GROUP BY 1
)
SELECT run_date, coalesce(feed_lines, 0) AS feed_lines, coalesce(quarantined_lines, 0) AS quarantined_lines,
       coalesce(added, 0) AS new_payments, coalesce(corrected, 0) AS corrected_payments, coalesce(total, 0) AS total,
       coalesce(failed, 0) AS failed, ((20000 * failed + total) // (2 * total)) / 100.0::DOUBLE AS failure_rate,
       coalesce(lost, 0)::DECIMAL(22,2) AS revenue_lost
FROM dates LEFT JOIN landed USING (run_date) LEFT JOIN touched USING (run_date) LEFT JOIN held USING (run_date)
"""
