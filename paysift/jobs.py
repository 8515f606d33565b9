"""One entry point per named query: ``job(spark, root) -> DataFrame``.

``root`` is the folder holding the star as Parquet (``<root>/<table>.parquet``). Each job
loads what it needs lazily and returns the (lazy) result; jobs that write tables write
them under the session's shared folder (``spark.checkpoint.dir``) and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.functions import normalized_status
from paysift.operators import dashboard as dash
from paysift.operators import diagnostics as dx
from paysift.operators import enrich as en
from paysift.operators import feed as fd
from paysift.operators import approx as ap
from paysift.operators import measures as ms
from paysift.operators import model as ml
from paysift.operators import outages as ou
from paysift.operators import payers as py
from paysift.operators import pockets as pk
from paysift.operators import quality as qc
from paysift.operators import restatement as rs
from paysift.operators import risk as rk
from paysift.operators import series as se
from paysift.operators import synth as sy
from paysift.operators import segments as sg
from paysift.operators import versions as vx
from paysift.plans.publish import read_published
from paysift.schemas import PAYMENTS, PRIMARY_KEYS
from paysift.plans import daily_runs as dr
from paysift.plans import exports as ex
from paysift.plans import feed_load as fl
from paysift.plans import incremental as inc
from paysift.plans import layout as lo
from paysift.plans import load as ld
from paysift.plans import reports as rp
from paysift.plans import selections as sl
from paysift.plans import star_files as sf
from paysift.sources import Star
from paysift.streaming import aggregates as sa
from paysift.streaming import versions as sv
from paysift.sources.storage import new_run_dir


def _settled(star: Star) -> DataFrame:
    return vx.settled_payments(vx.current_payments(star.payments))


def _enriched(star: Star) -> DataFrame:
    return en.enriched_payments(_settled(star), star.banks, star.payment_modes, star.devices,
                                star.failure_reasons)


def _stored_settled(star: Star) -> DataFrame:
    """Settled payments written once, for work that reads them several times."""
    path = new_run_dir(star.spark, "settled")
    _settled(star).write.parquet(path)
    return star.spark.read.parquet(path)


# Selection used by the filtered-view job: two banks and two modes.
SAMPLE_BANKS = ["Nilgiri Commerce Bank", "Aravali Union Bank"]
SAMPLE_MODES = ["UPI", "Net Banking"]


# --- payment versions -------------------------------------------------------

def current_payments(spark: SparkSession, root: str) -> DataFrame:
    return vx.current_payments(Star(spark, root).payments)


def settled_payments(spark: SparkSession, root: str) -> DataFrame:
    return _settled(Star(spark, root))


def duplicate_txn_report(spark: SparkSession, root: str) -> DataFrame:
    return vx.duplicate_txn_report(Star(spark, root).payments)


def stuck_pending_payments(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return vx.stuck_pending_payments(vx.current_payments(star.payments), star.payments)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return vx.late_arrival_report(Star(spark, root).payments)


# --- diagnostics -------------------------------------------------------------

def status_summary(spark: SparkSession, root: str) -> DataFrame:
    return dx.status_summary(_settled(Star(spark, root)))


def failure_by_bank(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return dx.failure_by_bank(_settled(star), star.banks)


def failure_by_mode(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return dx.failure_by_mode(_settled(star), star.payment_modes)


def failure_by_device(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return dx.failure_by_device(_settled(star), star.devices)


def failure_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return dx.failure_by_hour(_settled(Star(spark, root)))


def failure_by_hour_weekday(spark: SparkSession, root: str) -> DataFrame:
    return dx.failure_by_hour_weekday(_settled(Star(spark, root)))


def worst_bank_mode(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return dx.worst_bank_mode(_settled(star), star.banks, star.payment_modes)


def worst_bank_device(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return dx.worst_bank_device(_settled(star), star.banks, star.devices)


def pocket_vs_rest(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return dx.pocket_vs_rest(_settled(star), star.banks, star.devices)


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return dx.monthly_trend(_settled(Star(spark, root)))


def monthly_bank_trend(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return dx.monthly_bank_trend(_settled(star), star.banks)


def failure_reason_share(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return dx.failure_reason_share(_settled(star), star.failure_reasons)


# --- enriched view and dashboard datasets ------------------------------------

def enriched_payments(spark: SparkSession, root: str) -> DataFrame:
    return _enriched(Star(spark, root))


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    return en.filter_options(_enriched(Star(spark, root)))


def filtered_view(spark: SparkSession, root: str) -> DataFrame:
    return en.filtered_view(_enriched(Star(spark, root)), SAMPLE_BANKS, SAMPLE_MODES)


def fail_rate_by_keys(spark: SparkSession, root: str) -> DataFrame:
    return dash.fail_rate_by_keys(_enriched(Star(spark, root)), ["mode_name", "device"])


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return dash.kpi_summary(en.filtered_view(_enriched(Star(spark, root))))


def worst_bank(spark: SparkSession, root: str) -> DataFrame:
    return dash.worst_bank(_enriched(Star(spark, root)))


def ranked_bank_rates(spark: SparkSession, root: str) -> DataFrame:
    return dash.ranked_bank_rates(_enriched(Star(spark, root)))


def ranked_mode_rates(spark: SparkSession, root: str) -> DataFrame:
    return dash.ranked_mode_rates(_enriched(Star(spark, root)))


def ranked_device_rates(spark: SparkSession, root: str) -> DataFrame:
    return dash.ranked_device_rates(_enriched(Star(spark, root)))


def hourly_series(spark: SparkSession, root: str) -> DataFrame:
    return dash.hourly_series(_enriched(Star(spark, root)))


def weekday_hour_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return dash.weekday_hour_heatmap(_enriched(Star(spark, root)))


def monthly_series(spark: SparkSession, root: str) -> DataFrame:
    return dash.monthly_series(_enriched(Star(spark, root)))


def reason_counts(spark: SparkSession, root: str) -> DataFrame:
    return dash.reason_counts(_enriched(Star(spark, root)))


def pocket_summary(spark: SparkSession, root: str) -> DataFrame:
    return dash.pocket_summary(_enriched(Star(spark, root)))


def inr_loss_labels(spark: SparkSession, root: str) -> DataFrame:
    return dash.inr_loss_labels(_enriched(Star(spark, root)))


# --- bank measures --------------------------------------------------------------

def bank_rate_lift(spark: SparkSession, root: str) -> DataFrame:
    return ms.bank_rate_lift(_enriched(Star(spark, root)))


def bank_loss_share(spark: SparkSession, root: str) -> DataFrame:
    return ms.bank_loss_share(_enriched(Star(spark, root)))


def rate_confidence_intervals(spark: SparkSession, root: str) -> DataFrame:
    return ms.rate_confidence_intervals(_enriched(Star(spark, root)))


def bank_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return ms.bank_scorecard(_enriched(Star(spark, root)))


def pocket_reason_mix(spark: SparkSession, root: str) -> DataFrame:
    return ms.pocket_reason_mix(_enriched(Star(spark, root)))


def failure_cube(spark: SparkSession, root: str) -> DataFrame:
    return ms.failure_cube(_enriched(Star(spark, root)))


# --- merchants, cities and payers ---------------------------------------------

def failure_by_merchant_category(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return sg.failure_by_merchant_category(_settled(star), star.merchants)


def failure_by_amount_band(spark: SparkSession, root: str) -> DataFrame:
    return sg.failure_by_amount_band(_settled(Star(spark, root)))


def merchant_category_trend(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return sg.merchant_category_trend(_settled(star), star.merchants)


def merchant_loss_ranking(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return sg.merchant_loss_ranking(_settled(star), star.merchants)


def failure_by_payer_city(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return sg.failure_by_payer_city(_settled(star), star.users)


def user_failure_profile(spark: SparkSession, root: str) -> DataFrame:
    return py.user_failure_profile(_settled(Star(spark, root)))


def payer_sessions(spark: SparkSession, root: str) -> DataFrame:
    return py.payer_sessions(_settled(Star(spark, root)))


def retry_recovery(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return py.retry_recovery(_settled(star), star.banks)


# --- data quality ---------------------------------------------------------------

def _tables(star: Star, names) -> dict[str, DataFrame]:
    return {n: star.table(n) for n in names}


def _lookups(star: Star) -> dict[str, DataFrame]:
    return _tables(star, ["users", "banks", "payment_modes", "devices", "merchants", "failure_reasons"])


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return qc.table_row_counts(_tables(star, ["banks", "payment_modes", "devices", "failure_reasons", "merchants",
                                              "users", "payments", "payment_feed"]))


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return qc.check_primary_keys(_tables(Star(spark, root), PRIMARY_KEYS))


def check_unique_names(spark: SparkSession, root: str) -> DataFrame:
    return qc.check_unique_names(_tables(Star(spark, root), ["banks", "payment_modes"]))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return qc.null_counts(_tables(Star(spark, root), PRIMARY_KEYS))


def orphan_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return qc.orphan_foreign_keys(star.payments, _lookups(star))


def status_domain_violations(spark: SparkSession, root: str) -> DataFrame:
    return qc.status_domain_violations(Star(spark, root).payments)


def text_length_violations(spark: SparkSession, root: str) -> DataFrame:
    return qc.text_length_violations(_tables(Star(spark, root), PRIMARY_KEYS))


def reason_consistency(spark: SparkSession, root: str) -> DataFrame:
    return qc.reason_consistency(_settled(Star(spark, root)))


# --- raw feed -------------------------------------------------------------------

def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return fd.feed_quarantine(star.payment_feed, _lookups(star))


def feed_type_violations(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return fd.feed_type_violations(star.payment_feed, _lookups(star))


def feed_batch_audit(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return fd.feed_batch_audit(star.payment_feed, _lookups(star), star.payments)


def upsert_feed_into_payments(spark: SparkSession, root: str) -> DataFrame:
    """Publish the current payments, merge every valid feed row into them, return the merged table."""
    star = Star(spark, root)
    base = new_run_dir(spark, "merged_payments")
    fl.publish_payments(spark, vx.current_payments(star.payments), base)
    valid = fd.ingest_payment_feed(star.payment_feed, _lookups(star))
    fl.merge_feed_into_payments(spark, base, valid)
    return read_published(spark, base, "payments", PAYMENTS)


def feed_correction_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which columns each correction in the feed changed."""
    star = Star(spark, root)
    return fd.correction_changes(vx.current_payments(star.payments),
                                 fd.ingest_payment_feed(star.payment_feed, _lookups(star)))


def ingest_payment_feed(spark: SparkSession, root: str) -> DataFrame:
    """Load every batch of the feed into typed and quarantine tables; return the typed rows."""
    star = Star(spark, root)
    target = new_run_dir(spark, "feed")
    fl.ingest_feed_batches(spark, star.payment_feed, _lookups(star), target)
    return fl.read_ingested(spark, target)


def repair_quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Load the feed, then repair and load what was quarantined only for the way it was written."""
    star, target = Star(spark, root), new_run_dir(spark, "feed")
    fl.ingest_feed_batches(spark, star.payment_feed, _lookups(star), target)
    return fl.repair_quarantined_lines(spark, star.payment_feed, _lookups(star), target)


def monthly_close_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Each month's figures at its close and now."""
    star = Star(spark, root)
    return rs.monthly_close_restatement(star.payments, fd.ingest_payment_feed(star.payment_feed, _lookups(star)))


# --- causes of failures ---------------------------------------------------------

def failure_pocket_search(spark: SparkSession, root: str) -> DataFrame:
    return pk.failure_pockets(_enriched(Star(spark, root)))


def fix_impact(spark: SparkSession, root: str) -> DataFrame:
    return pk.fix_impact(_enriched(Star(spark, root)))


def rate_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    return pk.rate_change_drivers(_enriched(Star(spark, root)))


def bank_worst_outages(spark: SparkSession, root: str) -> DataFrame:
    """Each bank's worst outage of every month."""
    star = Star(spark, root)
    return ou.worst_outages(_stored_settled(star), star.banks)


def payer_return_after_failure(spark: SparkSession, root: str) -> DataFrame:
    """How long payers stay away after failed and after successful payments."""
    star = Star(spark, root)
    return py.payer_return(_stored_settled(star), star.banks)


# --- series -------------------------------------------------------------------

def daily_failure_series(spark: SparkSession, root: str) -> DataFrame:
    return se.daily_failure_series(_settled(Star(spark, root)))


def hourly_anomaly_alerts(spark: SparkSession, root: str) -> DataFrame:
    return se.hourly_anomaly_alerts(_settled(Star(spark, root)))


# --- approximate and sampled ------------------------------------------------------

def approx_distinct_payers_by_bank(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return ap.approx_distinct_payers_by_bank(_settled(star), star.banks)


def approx_amount_quantiles_by_mode(spark: SparkSession, root: str) -> DataFrame:
    return ap.approx_amount_quantiles_by_mode(_enriched(Star(spark, root)))


def approx_top_failing_merchants(spark: SparkSession, root: str) -> DataFrame:
    return ap.approx_top_failing_merchants(_settled(Star(spark, root)))


def stratified_sample_payments(spark: SparkSession, root: str) -> DataFrame:
    return ap.stratified_sample_payments(_settled(Star(spark, root)), 0.01, seed=7)


def audit_sample_by_value(spark: SparkSession, root: str) -> DataFrame:
    """300 failed payments to audit, large amounts more often."""
    return ap.audit_sample(_settled(Star(spark, root)), k=300, seed=91)


# --- risk rules and synthetic payments ---------------------------------------------

def score_failure_risk(spark: SparkSession, root: str) -> DataFrame:
    return rk.score_failure_risk(_enriched(Star(spark, root)))


def reason_weights(spark: SparkSession, root: str) -> DataFrame:
    return rk.reason_weights(_enriched(Star(spark, root)))


def weighted_reason_choice(spark: SparkSession, root: str) -> DataFrame:
    view = _enriched(Star(spark, root))
    failed = rk.reason_weights(view.where("is_failed"))
    return rk.weighted_reason_choice(failed, seed=91)


def risk_calibration(spark: SparkSession, root: str) -> DataFrame:
    return rk.risk_calibration(_enriched(Star(spark, root)))


def assign_amount(spark: SparkSession, root: str) -> DataFrame:
    return sy.assign_amount(_enriched(Star(spark, root)), seed=91)


def assign_outcome(spark: SparkSession, root: str) -> DataFrame:
    return sy.assign_outcome(_enriched(Star(spark, root)), seed=91)


def _synthetic_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    star = Star(spark, root)
    return sy.synthesize_star(spark, _lookups(star), star.users.count(), seed=91)


def synthesize_star(spark: SparkSession, root: str) -> DataFrame:
    """The payments of a synthetic star with as many payers as the users table."""
    return _synthetic_star(spark, root)["payments"]


def synthetic_star_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Generates a star, loads it with all constraints checked, and compares its failure rates with the rules."""
    made, target = _synthetic_star(spark, root), new_run_dir(spark, "synthetic_star")
    made[sf.FACT] = made.pop("payments").drop("ingested_at")
    sf.publish_star(spark, made, target)
    loaded = {name: read_published(spark, target, name, schema) for name, schema in sf.FILE_SCHEMAS.items()}
    return sy.diagnose_star(loaded | {"payments": loaded[sf.FACT]})


# --- failure model ---------------------------------------------------------------

def learn_failure_model(spark: SparkSession, root: str) -> DataFrame:
    return ml.learn_failure_model(_enriched(Star(spark, root)))


def predict_failure_holdout(spark: SparkSession, root: str) -> DataFrame:
    return ml.predict_failure_holdout(_enriched(Star(spark, root)))


# --- jobs that write ------------------------------------------------------------

def load_star_all_or_nothing(spark: SparkSession, root: str) -> DataFrame:
    """Validate the star built from the raw feed and publish it; raises LoadRejected on any violation."""
    star = Star(spark, root)
    return ld.load_star_all_or_nothing(spark, star.payment_feed, _lookups(star), new_run_dir(spark, "star"))


def load_star_from_csv(spark: SparkSession, root: str) -> DataFrame:
    """Load the star delivered as CSV files and return its payments with their labels."""
    target = new_run_dir(spark, "star_from_csv")
    sf.load_star_from_csv(spark, Star(spark, root).table("star_files"), target)
    return sf.labelled_transactions(spark, target)


def export_payments_csv(spark: SparkSession, root: str) -> DataFrame:
    path = new_run_dir(spark, "payments_csv")
    ex.write_payments_csv(vx.current_payments(Star(spark, root).payments), path)
    return ex.read_payments_csv_text(spark, path)


def write_month_partitioned_payments(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "payments_by_month")
    ex.write_month_partitioned(spark, _settled(Star(spark, root)), base)
    return ex.read_month_partitioned(spark, base)


def filter_ready_payments(spark: SparkSession, root: str) -> DataFrame:
    """Store settled payments for filters on time, bank, mode or status; return what each file holds."""
    base = new_run_dir(spark, "filter_ready")
    lo.write_filter_ready(spark, _settled(Star(spark, root)), base)
    return lo.file_ranges(lo.read_filter_ready(spark, base))


def export_to_relational_db(spark: SparkSession, root: str) -> DataFrame:
    """Load into an embedded in-memory Derby database that only this process can see."""
    import uuid
    star = Star(spark, root)
    tables = _lookups(star)
    tables["payments"] = vx.current_payments(star.payments).withColumn("status", normalized_status("status"))
    url = f"jdbc:derby:memory:paysift_{uuid.uuid4().hex};create=true"
    return ex.export_to_relational_db(spark, tables, url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})


def failure_diagnostics_report(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return rp.write_failure_diagnostics(spark, _settled(star), _lookups(star), new_run_dir(spark, "diagnostics"))


def dashboard_datasets(spark: SparkSession, root: str) -> DataFrame:
    return rp.write_dashboard_datasets(spark, _enriched(Star(spark, root)), new_run_dir(spark, "dashboard"),
                                       SAMPLE_BANKS, SAMPLE_MODES)


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The quality report, written with the offending rows; returned rather than raised on."""
    star = Star(spark, root)
    tables = _tables(star, list(PRIMARY_KEYS) + ["payment_feed"])
    return rp.write_quality_report(spark, tables, _settled(star), new_run_dir(spark, "quality"),
                                   fail_on_error=False)


def incremental_daily_aggregates(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    valid = fd.ingest_payment_feed(star.payment_feed, _lookups(star))
    return inc.maintain_daily_aggregates(spark, vx.current_payments(star.payments), valid,
                                         new_run_dir(spark, "daily_aggregates"))


def selection_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Store the summary layer of the dashboard and answer all its selections."""
    target = new_run_dir(spark, "selection_summaries")
    sl.refresh_summaries(spark, _enriched(Star(spark, root)), target)
    return sl.selection_kpis(sl.read_summaries(spark, target))


def daily_load_runs(spark: SparkSession, root: str) -> DataFrame:
    """Load all arrivals into a new folder and return the figures after every day's run."""
    star = Star(spark, root)
    return dr.load_daily_runs(spark, star.payments, star.payment_feed, _lookups(star), new_run_dir(spark, "daily_runs"))


# --- streaming (run over what the source holds, then read the kept state) ----------

def stream_ingest_payments(spark: SparkSession, root: str) -> DataFrame:
    return sv.stream_ingest_payments(spark, sv.source_glob(root), new_run_dir(spark, "stream_ingest"))


def stream_failure_windows(spark: SparkSession, root: str) -> DataFrame:
    return sa.stream_failure_windows(spark, sv.source_glob(root), new_run_dir(spark, "stream_windows"))


def stream_bank_totals(spark: SparkSession, root: str) -> DataFrame:
    return sa.stream_bank_totals(spark, sv.source_glob(root), new_run_dir(spark, "stream_bank_totals"),
                                 Star(spark, root).banks)


def stream_bank_alerts(spark: SparkSession, root: str) -> DataFrame:
    return sa.stream_bank_alerts(spark, sv.source_glob(root), new_run_dir(spark, "stream_bank_alerts"),
                                 Star(spark, root).banks)
