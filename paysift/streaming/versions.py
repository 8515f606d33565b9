"""Continuous resolution of payment versions, with retractions for running aggregates.

A payment counts by its latest delivered row, and a later row may replace it (a PENDING
row settling, a correction). Running totals therefore need to retract the old version
when a new one arrives. Spark's streaming aggregations cannot retract, so every
micro-batch adds the versions that it made current to a log in the stream's checkpoint
folder, each with the version that it replaced, and the sink emits signed contributions
of both. The log is a table on disk, so the number of payments isn't bounded by the
memory of the executors. Of earlier versions, only those of payments in the micro-batch
are looked up.

Sinks write one partition per micro-batch (epoch), overwrite only that partition and look
up versions of earlier epochs only, so a micro-batch replayed after a failure rewrites the
same output: restarts from the checkpoint neither lose nor double rows. No watermark is
set, so rows arriving any time later still replace older versions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.operators.versions import PAYMENT_COLUMNS, latest_per_key
from paysift.schemas import PAYMENTS

PAYLOAD = [f.name for f in PAYMENTS.fields if f.name not in ("txn_id", "ingested_at")]


def source_glob(root: str, table: str = "payments") -> str:
    """A glob naming one table's files under ``root`` (the file source wants a folder or glob)."""
    name = f"{table}.parquet"
    return f"{root.rstrip('/')}/{name[:-1]}[{name[-1]}]"


def payment_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Payments read as a stream, files in arrival order."""
    reader = spark.readStream.schema(PAYMENTS).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def latest_versions(rows: DataFrame) -> DataFrame:
    """The row with the greatest ``ingested_at`` per txn_id; the other columns decide between equal ones."""
    return latest_per_key(rows, "txn_id", [F.col(c).desc() for c in
                                           ("ingested_at", *[c for c in PAYLOAD if c in rows.columns])])


def write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """Write a micro-batch's output as partition ``epoch=<id>``, replacing only that partition."""
    df.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path)


def record_changes(batch: DataFrame, log: str, epoch: int) -> DataFrame:
    """Add each payment whose latest version changes with a micro-batch to ``log``; returns what was added.

    Rows hold the version ``new`` and the one it replaces, ``old``, which is NULL for a payment first seen now.
    """
    spark, columns = batch.sparkSession, [c for c in batch.columns if c != "txn_id"]
    new = latest_versions(batch).select("txn_id", F.struct(*columns).alias("new"))
    kind = new.schema["new"].dataType
    schema = T.StructType([new.schema["txn_id"], T.StructField("new", kind), T.StructField("old", kind),
                           T.StructField("epoch", T.LongType())])
    if epoch:
        earlier = spark.read.schema(schema).parquet(log).where(F.col("epoch") < epoch).select("txn_id", "new.*")
        touched = new.select(F.col("txn_id").alias("touched"))
        earlier = earlier.join(touched, F.col("txn_id").eqNullSafe(F.col("touched")), "left_semi")
        old = latest_versions(earlier).select(F.col("txn_id").alias("old_id"), F.struct(*columns).alias("old"))
        changed = new.join(old, F.col("txn_id").eqNullSafe(F.col("old_id")), "left").drop("old_id").where(
            F.col("old").isNull() | (F.col("new.ingested_at") > F.col("old.ingested_at")))
    else:
        changed = new.withColumn("old", F.lit(None).cast(kind))
    write_epoch(changed, log, epoch)
    return spark.read.schema(schema).parquet(log).where(F.col("epoch") == epoch)


def run_available(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                  once: bool = True):
    """Start the stream with ``sink`` per micro-batch; with ``once``, process what is
    available and wait for it to finish."""
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


# --- latest row per payment ---------------------------------------------------

def ingest_sink(target: str) -> Callable[[DataFrame, int], None]:
    """Sink writing the latest row of every payment in a micro-batch to ``target`` by epoch."""
    def sink(batch: DataFrame, epoch: int) -> None:
        write_epoch(latest_versions(batch), target, epoch)
    return sink


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The table of current payments: for each txn_id, its latest row; of equally late ones, the first delivered."""
    log = spark.read.parquet(target)
    return latest_per_key(log, "txn_id", [F.col("ingested_at").desc(), F.col("epoch")]).select(*PAYMENT_COLUMNS)


def stream_ingest_payments(spark: SparkSession, source: str, work_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingest stream over what ``source`` holds now, then return the current table."""
    target = f"{work_dir}/current"
    run_available(payment_stream(spark, source, max_files_per_trigger), ingest_sink(target), f"{work_dir}/checkpoint")
    return read_current(spark, target)


# --- running aggregates --------------------------------------------------------

def delta_sink(target: str, log: str, keys: Callable[[str], list[Column]]) -> Callable[[DataFrame, int], None]:
    """Sink adding each changed payment's settled contribution and retracting its old one.

    ``keys(side)`` gives the grouping columns computed from the struct column ``side``
    ('new' or 'old'). Deltas are aggregated by key before they are written. ``log`` keeps the versions.
    """
    def contribution(ch: DataFrame, side: str, sign: int) -> DataFrame:
        status = F.upper(F.trim(F.col(f"{side}.status")))
        settled = ch.where(F.col(side).isNotNull() & status.isin("SUCCESS", "FAILED"))
        failed = status == "FAILED"
        amount = F.col(f"{side}.amount")
        return settled.select(
            *keys(side),
            F.lit(sign).cast("long").alias("total"),
            F.when(failed, F.lit(sign)).otherwise(F.lit(0)).cast("long").alias("failed"),
            F.when(failed & amount.isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast("long").alias("lost_rows"),
            (F.when(failed, amount).otherwise(F.lit(0)) * F.lit(sign)).cast("decimal(22,2)").alias("lost"))

    def sink(batch: DataFrame, epoch: int) -> None:
        ch = record_changes(batch, log, epoch)
        both = contribution(ch, "new", 1).unionByName(contribution(ch, "old", -1))
        names = [c for c in both.columns if c not in ("total", "failed", "lost_rows", "lost")]
        delta = both.groupBy(*names).agg(*[F.sum(c).alias(c) for c in ("total", "failed", "lost_rows", "lost")])
        write_epoch(delta, target, epoch)
    return sink


def read_totals(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """Current totals per key: the deltas of every epoch summed, empty keys dropped."""
    log = spark.read.parquet(target)
    return log.groupBy(*keys).agg(
        F.sum("total").cast("long").alias("total"), F.sum("failed").cast("long").alias("failed"),
        F.sum("lost_rows").cast("long").alias("lost_rows"), F.sum("lost").cast("decimal(22,2)").alias("lost")) \
        .where(F.col("total") != 0)
