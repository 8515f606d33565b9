"""Reference SQL (DuckDB dialect) for stars loaded from delivered CSV lines."""

# Cells of a line: quoted with inner quotes doubled, or plain; an empty one is NULL.
_CELLS = r"""
cells AS (
    SELECT regexp_extract(file_name, '^(.*)_p', 1) AS tab,
           list_transform(regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                          lambda c: nullif(CASE WHEN c LIKE '"%' THEN replace(c[2:-2], '""', '"') ELSE c END, '')) AS c
    FROM star_files WHERE line_no > 1
)"""

LOAD_STAR_FROM_CSV = f"""
WITH {_CELLS},
t AS (SELECT c FROM cells WHERE tab = 'transactions')
SELECT t.c[1]::BIGINT AS txn_id, u.c[2] AS user_name, u.c[3] AS city, m.c[2] AS merchant_name, m.c[3] AS category,
       b.c[2] AS bank_name, p.c[2] AS mode_name, d.c[2] AS device_type, d.c[3] AS os_version,
       t.c[7]::DECIMAL(12,2) AS amount, t.c[8]::TIMESTAMP AS txn_time, t.c[9] AS status, r.c[2] AS reason_text
FROM t
JOIN cells u ON u.tab = 'users' AND u.c[1] = t.c[2]
JOIN cells b ON b.tab = 'banks' AND b.c[1] = t.c[3]
JOIN cells p ON p.tab = 'payment_modes' AND p.c[1] = t.c[4]
JOIN cells d ON d.tab = 'devices' AND d.c[1] = t.c[5]
JOIN cells m ON m.tab = 'merchants' AND m.c[1] = t.c[6]
LEFT JOIN cells r ON r.tab = 'failure_reasons' AND r.c[1] = t.c[10]
"""
