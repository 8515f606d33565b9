"""Labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.tables import find_package, fold, settled


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                    per_value: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of about ``per_value`` documents, or all, for each value of column
    ``label``, and ``stands_for``, the number of labelled documents that each one represents.

    The fold ``held_out`` of ``folds`` (see :func:`paysift.llm.tables.fold`) never takes part. Documents are picked
    by a hash of their id, so the pick is fair and repeatable, and its expected size is bounded however large the
    tables are.
    Null ids, labels and texts are left out. If a document has several labels, the highest counts.
    """
    find_package(docs.sparkSession)
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
             .where(fold(F.col("doc_id"), folds) != held_out)
             .groupBy("doc_id").agg(F.max(label).alias("label")))
    known = settled(known)
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not sizes:
        return docs.select("doc_id", "text", F.lit(None).cast(known.schema["label"].dataType).alias("label"),
                           F.lit(1.0).alias("stands_for")).limit(0)
    share = F.create_map(*[F.lit(x) for label, n in sizes.items() for x in (label, min(1.0, per_value / n))])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    own = F.element_at(share, F.col("label"))
    picked = F.broadcast(known.where(place < own).withColumn("stands_for", 1 / own))
    return docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(picked, "doc_id")
