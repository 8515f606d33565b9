"""Report writers: the failure diagnostics, the dashboard datasets and the quality report.

Each writer materialises its shared input once in the shared folder (the payment
versions resolved, or the enriched and filtered rows), so the expensive shuffle that
resolves versions runs once, not once per result table; every result is then computed
from that written table and written next to it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import dashboard as dash
from paysift.operators import diagnostics as dx
from paysift.operators import enrich as en
from paysift.operators import feed as fd
from paysift.operators import quality as qc
from paysift.schemas import PRIMARY_KEYS


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: a lineage cut that survives lost executors."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _write_all(spark: SparkSession, outputs: Mapping[str, Callable[[], DataFrame]], out_dir: str) -> DataFrame:
    rows = []
    for name, make in outputs.items():
        path = f"{out_dir}/{name}"
        make().write.mode("overwrite").parquet(path)
        rows.append((name, path))
    index = spark.createDataFrame(rows, "table_name STRING, path STRING")
    counts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"),
                                                                                   "rows")
              for name, path in rows]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return index.join(out, "table_name").select("table_name", "rows", "path")


def write_failure_diagnostics(spark: SparkSession, settled: DataFrame, lookups: Mapping[str, DataFrame],
                              out_dir: str) -> DataFrame:
    """Write the eleven diagnostic tables under ``out_dir``; return their names, row counts and paths."""
    base = materialize(spark, settled, f"{out_dir}/_settled")
    banks, modes = lookups["banks"], lookups["payment_modes"]
    devices, reasons = lookups["devices"], lookups["failure_reasons"]
    outputs = {
        "status_summary": lambda: dx.status_summary(base),
        "failure_by_bank": lambda: dx.failure_by_bank(base, banks),
        "failure_by_mode": lambda: dx.failure_by_mode(base, modes),
        "failure_by_device": lambda: dx.failure_by_device(base, devices),
        "failure_by_hour": lambda: dx.failure_by_hour(base),
        "failure_by_hour_weekday": lambda: dx.failure_by_hour_weekday(base),
        "worst_bank_mode": lambda: dx.worst_bank_mode(base, banks, modes),
        "worst_bank_device": lambda: dx.worst_bank_device(base, banks, devices),
        "pocket_vs_rest": lambda: dx.pocket_vs_rest(base, banks, devices),
        "monthly_trend": lambda: dx.monthly_trend(base),
        "failure_reason_share": lambda: dx.failure_reason_share(base, reasons),
    }
    return _write_all(spark, outputs, out_dir)


def write_dashboard_datasets(spark: SparkSession, enriched: DataFrame, out_dir: str,
                             banks: Sequence[str] | None = None, modes: Sequence[str] | None = None) -> DataFrame:
    """Write every dashboard dataset for one bank and mode selection; return names, counts, paths."""
    view = materialize(spark, en.filtered_view(enriched, banks, modes), f"{out_dir}/enriched_rows")
    outputs = {
        "kpi_summary": lambda: dash.kpi_summary(view),
        "ranked_bank_rates": lambda: dash.ranked_bank_rates(view),
        "ranked_mode_rates": lambda: dash.ranked_mode_rates(view),
        "ranked_device_rates": lambda: dash.ranked_device_rates(view),
        "hourly_series": lambda: dash.hourly_series(view),
        "weekday_hour_heatmap": lambda: dash.weekday_hour_heatmap(view),
        "monthly_series": lambda: dash.monthly_series(view),
        "reason_counts": lambda: dash.reason_counts(view),
        "pocket_summary": lambda: dash.pocket_summary(view),
        "inr_loss_labels": lambda: dash.inr_loss_labels(view),
    }
    written = _write_all(spark, outputs, out_dir)
    rows_entry = view.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("enriched_rows").alias("table_name"), "rows", F.lit(f"{out_dir}/enriched_rows").alias("path"))
    return rows_entry.unionByName(written)


class QualityGateError(RuntimeError):
    """Raised after the report is written when an error-severity rule has violations."""


def quality_results(tables: Mapping[str, DataFrame], settled: DataFrame) -> dict[str, DataFrame]:
    """Every load-time check over the star and the raw feed."""
    star = {name: tables[name] for name in PRIMARY_KEYS}
    lookups = {n: tables[n] for n in ["users", "banks", "payment_modes", "devices", "merchants", "failure_reasons"]}
    return {
        "primary_keys": qc.check_primary_keys(star),
        "unique_names": qc.check_unique_names(star),
        "nulls": qc.null_counts(star),
        "orphans": qc.orphan_foreign_keys(tables["payments"], lookups),
        "statuses": qc.status_domain_violations(tables["payments"]),
        "feed_types": fd.feed_type_violations(tables["payment_feed"], lookups),
        "lengths": qc.text_length_violations(star),
        "reasons": qc.reason_consistency(settled),
    }


def offending_rows(tables: Mapping[str, DataFrame], settled: DataFrame) -> dict[str, DataFrame]:
    """The rows behind each rule, for inspection."""
    from paysift.schemas import FOREIGN_KEYS, REQUIRED_COLUMNS, TEXT_LIMITS
    lookups = {n: tables[n] for n in ["users", "banks", "payment_modes", "devices", "merchants", "failure_reasons"]}
    out = {}
    for name, key in PRIMARY_KEYS.items():
        out[f"primary_key/{name}"] = qc.duplicate_key_rows(tables[name], key)
    for name, cols in REQUIRED_COLUMNS.items():
        cond = F.lit(False)
        for c in cols:
            cond = cond | F.col(c).isNull()
        out[f"not_null/{name}"] = tables[name].where(cond)
    for col in FOREIGN_KEYS:
        out[f"foreign_key/{col}"] = qc.orphan_rows(tables["payments"], lookups, col)
    out["domain/payments"] = tables["payments"].where(qc.status_violation_flag())
    out["type/payment_feed"] = fd.parse_lines(fd.distinct_lines(tables["payment_feed"]), lookups) \
        .where(F.col("failed_column").isNotNull()).select("batch_id", "line_no", "failed_column")
    for table, col, limit in TEXT_LIMITS:
        out[f"length/{table}.{col}"] = tables[table].where(F.char_length(col) > limit)
    out["reason_consistency/payments"] = settled.where(
        ((F.col("status") == "FAILED") & F.col("reason_id").isNull())
        | ((F.col("status") == "SUCCESS") & F.col("reason_id").isNotNull()))
    out["unique/names"] = qc.check_unique_names(tables)
    return out


def write_quality_report(spark: SparkSession, tables: Mapping[str, DataFrame], settled: DataFrame,
                         out_dir: str, fail_on_error: bool = True) -> DataFrame:
    """Write the offending rows of every rule and the report; then fail if an error rule has violations."""
    for name, rows in offending_rows(tables, settled).items():
        rows.write.mode("overwrite").parquet(f"{out_dir}/offending/{name}")
    report = qc.data_quality_report(**quality_results(tables, settled))
    written = materialize(spark, report, f"{out_dir}/report")
    if fail_on_error:
        failing = written.where((F.col("severity") == "error") & ~F.col("passed")).collect()
        if failing:
            text = ", ".join(f"{r['table_name']}.{r['rule']}={r['violations']}" for r in failing)
            raise QualityGateError(f"constraint violations (report at {out_dir}/report): {text}")
    return written
