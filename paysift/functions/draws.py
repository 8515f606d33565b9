"""Repeatable random draws hashed from a key.

``F.rand(seed)`` depends on how rows fall into partitions; these draws depend only on
(seed, key, stream name), so a rerun on differently split data gives the same values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform(seed: int, key: Column | str, stream: str) -> Column:
    """Uniform value in the open interval (0, 1) from 64-bit xxhash of (seed, key, stream)."""
    h = F.xxhash64(F.lit(int(seed)), _col(key), F.lit(stream))
    top53 = F.shiftrightunsigned(h, 11)
    return (top53.cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def standard_normal(seed: int, key: Column | str, stream: str) -> Column:
    """Standard normal value by the Box-Muller transform of two hashed uniforms."""
    u1 = uniform(seed, key, stream + ":u1")
    u2 = uniform(seed, key, stream + ":u2")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def weighted_index(u: Column, weights: Column | Sequence[float]) -> Column:
    """1-based index i with probability weights[i] / sum(weights), given u in (0, 1).

    The pick is the first i whose cumulative weight exceeds u * total. Weights that are the same for all rows are best
    given as numbers: their sums are then computed once, not per row.
    """
    if not isinstance(weights, Column):
        sums = list(accumulate(weights, initial=0.0))[1:]
        target, pick = u * F.lit(sums[-1]), F
        for i, upto in enumerate(sums, 1):
            pick = pick.when(F.lit(upto) > target, i)
        return pick.otherwise(len(sums)).cast("int")
    total = F.aggregate(weights, F.lit(0.0), lambda acc, w: acc + w)
    start = F.struct((u * total).alias("target"), F.lit(0.0).alias("sum"), F.lit(0).alias("at"),
                     F.lit(None).cast("int").alias("pick"))

    def step(acc: Column, w: Column) -> Column:
        upto, at = acc["sum"] + w, acc["at"] + 1
        return F.struct(acc["target"].alias("target"), upto.alias("sum"), at.alias("at"),
                        F.coalesce(acc["pick"], F.when(upto > acc["target"], at)).alias("pick"))

    return F.coalesce(F.aggregate(weights, start, step, lambda acc: acc["pick"]), F.size(weights)).cast("int")
