"""A daily (bank, mode) aggregate kept current as feed batches are merged into payments.

Every increment is one published version in the work folder and holds two tables: the payment versions that it made
current (the first one: all payments), and the aggregate after it, which is small (dates x banks x modes). An increment
of batches:

1. picks the newest version per txn_id within the increment;
2. looks up the current version of just those txn_ids in the versions of earlier increments;
3. turns every change into a retraction of the old version's contribution and an
   addition of the new one, aggregated by (date, bank, mode);
4. writes the changed versions and the merged aggregate, without groups that became empty, and publishes both together.

A run continues from what earlier runs have published in the same folder. Rows that were applied before are no newer
than the versions held, so repeated batches change nothing, and what a stopped run left unpublished is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions import is_settled, normalized_status
from paysift.operators.feed import VERSION_ORDER, latest_feed_versions, payment_versions, version_key
from paysift.operators.kernel import LOST_TYPE
from paysift.operators.versions import PAYMENT_COLUMNS, latest_per_key
from paysift.plans.publish import publish, published_versions, version_path

AGG_KEYS = ["txn_date", "bank_id", "mode_id"]


def contributions(rows: DataFrame, sign: int = 1) -> DataFrame:
    """Signed (date, bank, mode) counts of settled rows."""
    settled = rows.where(is_settled("status"))
    failed = normalized_status("status") == "FAILED"
    return settled.groupBy(F.to_date("txn_time").alias("txn_date"), "bank_id", "mode_id").agg(
        (F.lit(sign) * F.count(F.lit(1))).alias("total"),
        (F.lit(sign) * F.count_if(failed)).alias("failed"),
        (F.lit(sign) * F.coalesce(F.sum(F.when(failed, F.col("amount"))), F.lit(0))).alias("revenue_lost"),
    )


def aggregate_of(state: DataFrame) -> DataFrame:
    """The aggregate computed from scratch over a state table."""
    return _tidy(contributions(state))


def _tidy(agg: DataFrame) -> DataFrame:
    return agg.select(*AGG_KEYS, F.col("total").cast("long"), F.col("failed").cast("long"),
                      F.col("revenue_lost").cast(LOST_TYPE))


def apply_increment(state: DataFrame, agg: DataFrame, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(changed versions, new aggregate) after merging one increment of payment versions, at most one per txn_id.

    ``state`` holds the versions made current so far, of which the newest per payment counts; only those of the
    txn_ids that this increment touches are read. Each touched payment yields one
    row holding its old and new version; the signed contributions of both come out of
    a single explode and aggregation.
    """
    old = latest_per_key(state.join(incoming.select("txn_id"), "txn_id", "left_semi"), "txn_id", [version_key().desc()])
    cols = PAYMENT_COLUMNS + VERSION_ORDER[1:]
    prior = old.select(*[F.col(c).alias(f"old_{c}") for c in cols])
    pair = incoming.select(*cols).join(prior, F.col("txn_id") == F.col("old_txn_id"), "left")
    newer = F.col("old_txn_id").isNull() | (version_key() > version_key("old_"))
    changed_pairs = pair.where(newer)
    changed = changed_pairs.select(*cols)

    def side(prefix: str, sign: int):
        return F.struct(F.lit(sign).alias("sign"), *[F.col(f"{prefix}{c}").alias(c) for c in
                                                     ["txn_time", "bank_id", "mode_id", "status", "amount"]])
    signed = changed_pairs.select(F.explode(F.array(side("", 1), side("old_", -1))).alias("s")).select("s.*") \
        .where(F.col("txn_time").isNotNull() | F.col("status").isNotNull())
    settled = signed.where(is_settled("status"))
    failed = normalized_status("status") == "FAILED"
    delta = settled.groupBy(F.to_date("txn_time").alias("txn_date"), "bank_id", "mode_id").agg(
        F.sum("sign").alias("total"),
        F.sum(F.when(failed, F.col("sign")).otherwise(F.lit(0))).alias("failed"),
        F.coalesce(F.sum(F.when(failed, F.col("amount") * F.col("sign"))), F.lit(0)).alias("revenue_lost"))
    merged = agg.unionByName(_tidy(delta)).groupBy(*AGG_KEYS).agg(
        F.sum("total").alias("total"), F.sum("failed").alias("failed"), F.sum("revenue_lost").alias("revenue_lost"))
    return changed, _tidy(merged.where(F.col("total") != 0))


def _read(spark: SparkSession, work_dir: str, versions: list[str], table: str) -> DataFrame:
    return spark.read.parquet(*[version_path(work_dir, version, table) for version in versions])


def apply_to_folder(spark: SparkSession, work_dir: str, incoming: DataFrame,
                    touched: tuple[DataFrame, int] | None = None) -> None:
    """Merge one increment of payment versions into the tables of ``work_dir``, which may be new.

    ``touched`` can hold what the first so many increments have of the payments in ``incoming``, to be read instead of them.
    """
    done = published_versions(spark, work_dir)
    version = f"{len(done):08d}-{uuid.uuid4().hex[:8]}"
    if done:
        state, since = touched or (None, 0)
        if done[since:]:
            later = _read(spark, work_dir, done[since:], "versions")
            state = later if state is None else state.unionByName(later)
        changed, agg = apply_increment(state, _read(spark, work_dir, done[-1:], "aggregate"), incoming)
    else:
        changed, agg = incoming, None
    changed.write.parquet(version_path(work_dir, version, "versions"))
    if agg is None:
        agg = aggregate_of(_read(spark, work_dir, [version], "versions"))
    agg.write.parquet(version_path(work_dir, version, "aggregate"))
    publish(spark, work_dir, version, ["versions", "aggregate"])


def maintain_daily_aggregates(spark: SparkSession, current: DataFrame, valid_rows: DataFrame, work_dir: str,
                              increment: str = "month") -> DataFrame:
    """Fold payments and then the valid feed rows, one landing period (``day`` or ``month``) at a time, into the
    aggregate kept in ``work_dir``; returns it as it is now."""
    # Parse the feed once; every increment then reads its slice of the written rows.
    path = f"{work_dir}/valid/{uuid.uuid4().hex}"
    valid_rows.withColumn("_period", F.date_trunc(increment, F.col("landed_at"))).write.parquet(path)
    valid_rows = spark.read.parquet(path)
    periods = [r[0] for r in valid_rows.select("_period").distinct().orderBy("_period").collect()]
    apply_to_folder(spark, work_dir, payment_versions(current))
    # The feed touches few payments. Their versions are picked out once, so that increments don't each read all payments.
    done = published_versions(spark, work_dir)
    path = f"{work_dir}/touched/{uuid.uuid4().hex}"
    _read(spark, work_dir, done, "versions").join(valid_rows.select("txn_id"), "txn_id", "left_semi").write.parquet(path)
    touched = spark.read.parquet(path), len(done)
    for p in periods:
        apply_to_folder(spark, work_dir, latest_feed_versions(valid_rows.where(F.col("_period") == F.lit(p))), touched)
    return _read(spark, work_dir, published_versions(spark, work_dir)[-1:], "aggregate")
