"""Comparison helpers: Spark results against DuckDB reference SQL, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import math

import duckdb

TABLES = ["payments", "payment_feed", "users", "banks", "payment_modes", "devices", "merchants", "failure_reasons",
          "star_files"]

SQL_MODULES = [
    "paysift.operators.versions_sql", "paysift.operators.diagnostics_sql", "paysift.operators.enrich_sql",
    "paysift.operators.dashboard_sql", "paysift.operators.measures_sql", "paysift.operators.segments_sql",
    "paysift.operators.payers_sql", "paysift.operators.quality_sql", "paysift.operators.feed_sql",
    "paysift.operators.series_sql", "paysift.operators.risk_sql", "paysift.plans.exports_sql",
    "paysift.streaming.streams_sql", "paysift.operators.pockets_sql", "paysift.plans.star_files_sql",
    "paysift.operators.outages_sql", "paysift.plans.selections_sql", "paysift.plans.daily_runs_sql",
]


def reference_queries() -> dict[str, str]:
    """Every reference statement, keyed by the lower-cased constant name (the job name)."""
    out = {}
    for mod_name in SQL_MODULES:
        mod = importlib.import_module(mod_name)
        for key, value in vars(mod).items():
            if key.isupper() and isinstance(value, str) and not key.endswith("CTE") and not key.startswith("RATE"):
                out.setdefault(key.lower(), value)
    return out


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_bag(rows) -> list[str]:
    return sorted(repr(tuple(norm(x) for x in r)) for r in rows)


def _exact_part(row) -> str:
    return repr(tuple(None if isinstance(x, float) else norm(x) for x in row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return norm(a) == norm(b)


def assert_same(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """Same columns and the same rows as a multiset; floats equal to a relative 1e-9."""
    ref = con.execute(sql)
    cols = [d[0] for d in ref.description]
    assert df.columns == cols
    got = sorted(df.collect(), key=lambda r: (_exact_part(r), repr(tuple(r))))
    want = sorted(ref.fetchall(), key=lambda r: (_exact_part(r), repr(tuple(r))))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert _exact_part(g) == _exact_part(w), (g, w)
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)
