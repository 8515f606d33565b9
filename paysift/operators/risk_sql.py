"""Reference SQL (DuckDB dialect) for the rule-based risk score and reason weights."""

from paysift.operators.enrich_sql import ENRICHED_CTE

_FACTORS = """
    CASE WHEN bank_name = 'Nilgiri Commerce Bank' THEN 3.4
         WHEN bank_name IN ('Harbourline Bank', 'Indigo Trust Bank', 'Meridian Co-operative Bank') THEN 1.35
         ELSE 1.0 END::DOUBLE AS b,
    CASE WHEN hour IN (0, 1, 2) THEN 2.3 WHEN hour IN (3, 4) THEN 1.4 ELSE 1.0 END::DOUBLE AS h,
    CASE WHEN device_type = 'Android' AND os_version = '9' THEN 1.7
         WHEN device_type = 'Android' THEN 1.12 ELSE 1.0 END::DOUBLE AS v,
    CASE mode_name WHEN 'UPI' THEN 0.85 WHEN 'Credit Card' THEN 1.1 WHEN 'Debit Card' THEN 1.0
         WHEN 'Net Banking' THEN 1.5 WHEN 'Wallet' THEN 1.2 END::DOUBLE AS m,
    CASE WHEN bank_name = 'Nilgiri Commerce Bank' AND device_type = 'Android' AND hour IN (0, 1, 2)
         THEN 1.6 ELSE 1.0 END::DOUBLE AS k"""

_EXACT_FACTORS = _FACTORS.replace("::DOUBLE AS", " AS")

_SCORED = f"""{ENRICHED_CTE}, f AS (
    SELECT txn_id, bank_name, is_failed, {_FACTORS} FROM enriched_payments
), fx AS (
    SELECT txn_id, {_EXACT_FACTORS} FROM enriched_payments
), scored AS (
    SELECT f.txn_id, f.bank_name, f.is_failed, least(0.055 * f.b * f.h * f.v * f.m * f.k, 0.9) AS p_fail,
           least(0.055 * fx.b * fx.h * fx.v * fx.m * fx.k, 0.9) AS p_exact
    FROM f JOIN fx ON f.txn_id = fx.txn_id
)"""

SCORE_FAILURE_RISK = f"WITH {_SCORED} SELECT txn_id, p_fail FROM scored"

RISK_CALIBRATION = f"""
WITH {_SCORED}
SELECT bank_name, count(*)::BIGINT AS txns, count(*) FILTER (WHERE is_failed)::BIGINT AS observed_failed,
       sum(p_exact)::DOUBLE AS expected_failed,
       CASE WHEN sum(p_fail * (1 - p_fail)) <> 0
            THEN (count(*) FILTER (WHERE is_failed) - sum(p_exact)::DOUBLE) / sqrt(sum(p_fail * (1 - p_fail))) END AS z
FROM scored GROUP BY bank_name
"""

REASON_WEIGHTS = f"""
WITH {ENRICHED_CTE}, c AS (
    SELECT txn_id, bank_name = 'Nilgiri Commerce Bank' AS problem, hour BETWEEN 0 AND 4 AS early,
           mode_name IN ('Credit Card', 'Debit Card') AS card, mode_name = 'Net Banking' AS net,
           mode_name = 'UPI' AS upi
    FROM enriched_payments
)
SELECT txn_id, [
    1.0 + CASE WHEN card THEN 2.0 ELSE 0.0 END,
    1.0 + CASE WHEN problem THEN 4.0 ELSE 0.0 END + CASE WHEN early THEN 1.5 ELSE 0.0 END,
    1.0 + CASE WHEN card THEN 1.5 ELSE 0.0 END + CASE WHEN net THEN 1.5 ELSE 0.0 END,
    1.0 + CASE WHEN problem THEN 2.0 ELSE 0.0 END,
    1.0,
    1.0 + CASE WHEN upi THEN 1.0 ELSE 0.0 END,
    1.0 + CASE WHEN early THEN 2.5 ELSE 0.0 END
]::DOUBLE[] AS weights
FROM c
"""
