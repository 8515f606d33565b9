"""Quality ranking learns from every labelled document."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from paysift.llm import quality
from paysift.llm.tables import fold


def test_every_labelled_document_counts(spark):
    # Texts made up for the test: numbered words, repeated in bad ones.
    kinds = F.when(F.col("doc_id") % 4 == 0, F.repeat(F.lit("again "), 12)).otherwise(
        F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.col("doc_id") % 30 + 5), lambda i: F.concat(F.lit("w"), i))))
    docs = spark.range(9000).withColumnRenamed("id", "doc_id").withColumn("text", kinds)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("quality"))
    model = quality.learn_quality(docs, labels)
    taught = docs.where(fold(F.col("doc_id"), quality.FOLDS) != quality.HELD_OUT).toPandas()
    assert np.allclose(model.mean, quality.measured(taught["text"]).mean(0))
    scored = quality.score_quality(docs, labels).join(labels, "doc_id")
    assert scored.where("predicted <> quality").count() == 0
