"""A logistic model of failure on bank, mode, device label and hour of day.

All features are indicators of categorical values, so the mean log loss over payments
equals a weighted log loss over feature cells: one row per (bank, mode, device, hour)
combination with weight = failures (label 1) and weight = successes (label 0). The fit
therefore reads the payments once, in a partially aggregated group-by, and MLlib's
logistic regression runs over at most a few thousand weighted rows whatever the data
volume. The objective is mean log loss + ``l2`` x sum of squared non-intercept
coefficients (MLlib's regParam / 2 with standardization off).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

FEATURE_COLUMNS = ["bank_name", "mode_name", "device", "hour"]
L2 = 0.0005
HOLDOUT_START = "2025-08-01 00:00:00"


@dataclass
class FailureModel:
    """Fitted coefficients keyed by 'column=value', plus the intercept."""

    intercept: float
    coefficients: dict[str, float]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [("intercept", float(self.intercept))] + sorted(self.coefficients.items())
        return spark.createDataFrame(rows, "feature STRING, coefficient DOUBLE")

    def linear_score(self, columns: list[str] = FEATURE_COLUMNS) -> Column:
        """intercept + the coefficient of each row's value; values never seen add nothing."""
        pairs = []
        for name, value in self.coefficients.items():
            pairs += [F.lit(name), F.lit(value)]
        table = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,double>")
        total = F.lit(self.intercept)
        for c in columns:
            total = total + F.coalesce(table[F.concat(F.lit(c + "="), F.col(c).cast("string"))], F.lit(0.0))
        return total


def feature_cells(view: DataFrame, columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """One row per feature combination present: rows and failures."""
    return view.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"), F.count_if("is_failed").alias("failed"))


def fit_failure_model(view: DataFrame, l2: float = L2, columns: list[str] = FEATURE_COLUMNS,
                      max_iter: int = 1000, tol: float = 1e-9) -> FailureModel:
    """Minimise mean log loss + ``l2`` x sum of squared coefficients (intercept free)."""
    cells = feature_cells(view, columns).cache()
    try:
        # Distinct values per feature column, in one job: bounded by the label sets, not the data.
        found = cells.agg(*[F.array_sort(F.collect_set(F.col(c).cast("string"))).alias(c) for c in columns]).first()
        levels = {c: sorted(found[c]) for c in columns}
        names = [f"{c}={v}" for c in columns for v in levels[c]]
        indicators = [(F.col(c).cast("string") == F.lit(v)).cast("double") for c in columns for v in levels[c]]
        vec = array_to_vector(F.array(*indicators)) if indicators else None
        positive = cells.select(vec.alias("features"), F.lit(1.0).alias("label"),
                                F.col("failed").cast("double").alias("w"))
        negative = cells.select(vec.alias("features"), F.lit(0.0).alias("label"),
                                (F.col("n") - F.col("failed")).cast("double").alias("w"))
        # At most two rows per feature cell, however large the data: one cached partition
        # keeps each optimiser iteration to a single small task.
        data = positive.unionByName(negative).where(F.col("w") > 0).coalesce(1).cache()
        lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="w", regParam=2 * l2,
                                elasticNetParam=0.0, standardization=False, fitIntercept=True,
                                maxIter=max_iter, tol=tol, family="binomial")
        fitted = lr.fit(data)
        coefs = dict(zip(names, (float(x) for x in fitted.coefficients.toArray())))
        data.unpersist()
        return FailureModel(float(fitted.intercept), coefs)
    finally:
        cells.unpersist()


def learn_failure_model(view: DataFrame, l2: float = L2) -> DataFrame:
    """Coefficients of the fitted model: 'intercept' and one row per 'column=value'."""
    model = fit_failure_model(view, l2)
    return model.to_frame(view.sparkSession)


def holdout_metrics(model: FailureModel, test: DataFrame) -> DataFrame:
    """Rows, failure rate, mean log loss and AUC of ``model`` on ``test``.

    Scored per feature cell; AUC counts, for each distinct score, the failures above
    the successes scored lower (ties count half), over one row per distinct score. It is NULL when the test period
    has only failures or only successes.
    """
    cells = feature_cells(test).withColumn("p", F.lit(1.0) / (F.lit(1.0) + F.exp(-model.linear_score())))
    loss = F.sum(-(F.col("failed") * F.log(F.col("p")) + (F.col("n") - F.col("failed")) * F.log1p(-F.col("p"))))
    totals = cells.agg(F.sum("n").alias("rows"), F.sum("failed").alias("pos"), loss.alias("loss"))
    by_score = cells.groupBy("p").agg(F.sum("failed").alias("pos_s"), F.sum(F.col("n") - F.col("failed")).alias("neg_s"))
    below = F.coalesce(F.sum("neg_s").over(W.partitionBy().orderBy("p").rowsBetween(W.unboundedPreceding, -1)),
                       F.lit(0))
    pairs = by_score.select((F.col("pos_s") * (below + F.lit(0.5) * F.col("neg_s"))).alias("won")) \
        .agg(F.sum("won").alias("won"))
    return totals.crossJoin(pairs).select(
        F.col("rows").cast("long").alias("test_rows"),
        (F.lit(100.0) * F.col("pos") / F.col("rows")).alias("test_failure_rate"),
        (F.col("loss") / F.col("rows")).alias("test_log_loss"),
        F.try_divide("won", F.col("pos").cast("double") * (F.col("rows") - F.col("pos"))).alias("test_auc"),
    )


def predict_failure_holdout(view: DataFrame, split: str = HOLDOUT_START, l2: float = L2) -> DataFrame:
    """Train on payments before ``split``, report log loss and AUC on payments from then on."""
    cut = F.lit(split).cast("timestamp_ntz")
    train = view.where(F.col("txn_time") < cut)
    test = view.where(F.col("txn_time") >= cut)
    model = fit_failure_model(train, l2)
    train_rows = train.agg(F.count(F.lit(1)).cast("long").alias("train_rows"))
    return train_rows.crossJoin(holdout_metrics(model, test)).select(
        "train_rows", "test_rows", "test_failure_rate", "test_log_loss", "test_auc")
