"""Reference SQL (DuckDB dialect) for the data-quality checks."""

from paysift.operators.feed_sql import FEED_TYPE_VIOLATIONS
from paysift.operators.versions_sql import SETTLED_CTE
from paysift.schemas import FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS, TEXT_LIMITS

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS rows FROM {t}"
    for t in ["banks", "payment_modes", "devices", "failure_reasons", "merchants", "users", "payments",
              "payment_feed"]
)

CHECK_PRIMARY_KEYS = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column,
           count(*) FILTER (WHERE {k} IS NULL)::BIGINT AS null_keys,
           (SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1))::BIGINT
               AS duplicate_keys,
           (count({k}) - count(DISTINCT {k}))::BIGINT AS excess_rows
       FROM {t}"""
    for t, k in PRIMARY_KEYS.items()
)

CHECK_UNIQUE_NAMES = """
SELECT 'banks' AS table_name, 'bank_name' AS column_name, bank_name AS value, count(*)::BIGINT AS rows
FROM banks WHERE bank_name IS NOT NULL GROUP BY bank_name HAVING count(*) > 1
UNION ALL
SELECT 'payment_modes', 'mode_name', mode_name, count(*)::BIGINT
FROM payment_modes WHERE mode_name IS NOT NULL GROUP BY mode_name HAVING count(*) > 1
"""

NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_rows "
    f"FROM {t}"
    for t, cols in REQUIRED_COLUMNS.items() for c in cols
)

ORPHAN_FOREIGN_KEYS = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*)::BIGINT AS orphan_rows, count(DISTINCT p.{c})::BIGINT AS orphan_values
       FROM payments p WHERE p.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {d} x WHERE x.{k} = p.{c})"""
    for c, (d, k) in FOREIGN_KEYS.items()
)

STATUS_DOMAIN_VIOLATIONS = """
SELECT status, count(*)::BIGINT AS rows FROM payments
WHERE status IS NULL OR status NOT IN ('SUCCESS', 'FAILED') GROUP BY status
"""

TEXT_LENGTH_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {n}::INTEGER AS max_length, "
    f"count(*) FILTER (WHERE length({c}) > {n})::BIGINT AS violations FROM {t}"
    for t, c, n in TEXT_LIMITS
)

REASON_CONSISTENCY = f"""
WITH {SETTLED_CTE}
SELECT count(*) FILTER (WHERE status = 'FAILED' AND reason_id IS NULL)::BIGINT AS failed_without_reason,
       count(*) FILTER (WHERE status = 'SUCCESS' AND reason_id IS NOT NULL)::BIGINT AS success_with_reason,
       count(*)::BIGINT AS settled_rows
FROM settled_payments
"""

DATA_QUALITY_REPORT = f"""
WITH pk AS ({CHECK_PRIMARY_KEYS}), un AS ({CHECK_UNIQUE_NAMES}), nc AS ({NULL_COUNTS}),
fk AS ({ORPHAN_FOREIGN_KEYS}), sd AS ({STATUS_DOMAIN_VIOLATIONS}), tl AS ({TEXT_LENGTH_VIOLATIONS}),
rc AS ({REASON_CONSISTENCY}), ft AS ({FEED_TYPE_VIOLATIONS}),
r AS (
    SELECT table_name, 'primary_key' AS rule, null_keys + excess_rows AS violations FROM pk
    UNION ALL
    SELECT v.t, 'unique', coalesce((SELECT sum(rows) FROM un WHERE un.table_name = v.t), 0)
    FROM (VALUES ('banks'), ('payment_modes')) AS v(t)
    UNION ALL SELECT table_name, 'not_null', sum(null_rows) FROM nc GROUP BY table_name
    UNION ALL SELECT 'payments', 'foreign_key', sum(orphan_rows) FROM fk
    UNION ALL SELECT 'payments', 'domain', coalesce(sum(rows), 0) FROM sd
    UNION ALL SELECT 'payment_feed', 'type', sum(bad_cells) FROM ft
    UNION ALL SELECT table_name, 'length', sum(violations) FROM tl GROUP BY table_name
    UNION ALL SELECT 'payments', 'reason_consistency', failed_without_reason + success_with_reason FROM rc
)
SELECT table_name, rule, violations::BIGINT AS violations,
       CASE WHEN rule = 'reason_consistency' THEN 'warning' ELSE 'error' END AS severity,
       violations = 0 AS passed
FROM r
"""
