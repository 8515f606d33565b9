"""Reference SQL (DuckDB dialect) for the bank measures and the cube."""

from paysift.operators.enrich_sql import ENRICHED_CTE

_BANK = f"""{ENRICHED_CTE}, bc AS (
    SELECT bank_name, count(*) AS total, count(*) FILTER (WHERE is_failed) AS failed,
           sum(amount) FILTER (WHERE is_failed)::DECIMAL(22,2) AS lost
    FROM enriched_payments GROUP BY bank_name
)"""

_Z = 1.959964
_WILSON_LO = (f"100.0 * ((failed::DOUBLE / total + {_Z}^2 / (2.0 * total)) - {_Z} * sqrt((failed::DOUBLE / total) * "
              f"(1 - failed::DOUBLE / total) / total + {_Z}^2 / (4.0 * total * total))) / (1 + {_Z}^2 / total)")
_WILSON_HI = _WILSON_LO.replace(f") - {_Z} * sqrt", f") + {_Z} * sqrt")
_LIFT = ("CASE WHEN min(failed::DOUBLE / total) OVER () <> 0 "
         "THEN (failed::DOUBLE / total) / min(failed::DOUBLE / total) OVER () END")
_SHARE = ("CASE WHEN sum(coalesce(lost, 0)) OVER () <> 0 "
          "THEN 100.0 * coalesce(lost, 0)::DOUBLE / sum(coalesce(lost, 0)) OVER ()::DOUBLE END")
_RATE = "((20000 * failed + total) // (2 * total)) / 100.0"

BANK_RATE_LIFT = f"""
WITH {_BANK}
SELECT bank_name, {_RATE} AS failure_rate_pct, {_LIFT} AS lift_vs_best,
       100.0 * (failed::DOUBLE / total - sum(failed) OVER ()::DOUBLE / sum(total) OVER ()) AS points_above_overall
FROM bc
"""

BANK_LOSS_SHARE = f"""
WITH {_BANK}
SELECT bank_name, coalesce(lost, 0)::DECIMAL(22,2) AS revenue_lost, {_SHARE} AS loss_share_pct FROM bc
"""

RATE_CONFIDENCE_INTERVALS = f"""
WITH {_BANK}
SELECT bank_name, total::BIGINT AS total, failed::BIGINT AS failed, 100.0 * failed::DOUBLE / total AS failure_rate,
       {_WILSON_LO} AS ci_lower, {_WILSON_HI} AS ci_upper
FROM bc
"""

BANK_SCORECARD = f"""
WITH {_BANK}, rc AS (
    SELECT bank_name, reason_text, count(*) AS n FROM enriched_payments
    WHERE is_failed AND reason_text IS NOT NULL GROUP BY 1, 2
), top AS (
    SELECT bank_name, reason_text AS top_reason FROM (
        SELECT *, row_number() OVER (PARTITION BY bank_name ORDER BY n DESC, reason_text) AS rk FROM rc
    ) WHERE rk = 1
)
SELECT bc.bank_name, total::BIGINT AS total_txns, failed::BIGINT AS failed_txns, {_RATE} AS failure_rate_pct,
       lost AS revenue_lost, {_SHARE} AS loss_share_pct, {_LIFT} AS lift_vs_best,
       {_WILSON_LO} AS ci_lower, {_WILSON_HI} AS ci_upper, top.top_reason
FROM bc LEFT JOIN top ON bc.bank_name = top.bank_name
"""

POCKET_REASON_MIX = f"""
WITH {ENRICHED_CTE}, k AS (
    SELECT CASE WHEN bank_name = 'Nilgiri Commerce Bank' AND device_type = 'Android' AND hour IN (0, 1, 2)
                THEN 'pocket' ELSE 'rest' END AS segment, reason_text, count(*) AS occurrences
    FROM enriched_payments WHERE is_failed AND reason_text IS NOT NULL GROUP BY 1, 2
)
SELECT segment, reason_text, occurrences::BIGINT AS occurrences,
       ((20000 * occurrences + sum(occurrences) OVER (PARTITION BY segment))
        // (2 * sum(occurrences) OVER (PARTITION BY segment))) / 100.0 AS pct_within_segment
FROM k
"""

FAILURE_CUBE = f"""
WITH {ENRICHED_CTE}
SELECT concat_ws(',', CASE WHEN grouping(bank_name) = 0 THEN 'bank_name' END,
                      CASE WHEN grouping(mode_name) = 0 THEN 'mode_name' END,
                      CASE WHEN grouping(device) = 0 THEN 'device' END) AS grouped_by,
       bank_name, mode_name, device, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE is_failed)::BIGINT AS failed,
       ((20000 * count(*) FILTER (WHERE is_failed) + count(*)) // (2 * count(*))) / 100.0 AS failure_rate,
       sum(amount) FILTER (WHERE is_failed)::DECIMAL(22,2) AS revenue_lost
FROM enriched_payments GROUP BY CUBE (bank_name, mode_name, device)
"""
