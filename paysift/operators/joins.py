"""Joining lookups onto the fact.

No join here forces a broadcast. Spark broadcasts a lookup whose measured size is below
``spark.sql.autoBroadcastJoinThreshold``, which holds for banks or modes, and plans a
shuffle join for one that has grown beyond it; adaptive execution corrects the choice at
run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Equi-join ``dim`` onto ``fact`` by ``key``."""
    return fact.join(dim, on=key, how=how)


def flag_known(fact: DataFrame, dim: DataFrame, fact_col: str, dim_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``fact_col`` matches some ``dim_key`` (NULL when fact_col is NULL).

    The lookup keys are deduplicated first, so repeated keys never repeat fact rows.
    """
    keys = dim.select(F.col(dim_key).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    keys = keys.withColumn("__hit", F.lit(True))
    joined = fact.join(keys, F.col(fact_col) == F.col("__key"), "left")
    return joined.withColumn(
        flag, F.when(F.col(fact_col).isNull(), F.lit(None)).otherwise(F.coalesce(F.col("__hit"), F.lit(False)))
    ).drop("__key", "__hit")
