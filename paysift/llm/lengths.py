"""Exact histogram of encoded lengths, and what every context limit would keep of the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.tables import texts
from paysift.llm.tokens import encoder, read_vocabulary


def encoded_lengths(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id`` and ``tokens``, the number of ids of its whole text, for every document."""
    vocabulary = read_vocabulary(tokenizer_dir)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = encoder(vocabulary).encode
        for batch in batches:
            yield batch[["doc_id"]].assign(tokens=[len(ids_of(text)) // 4 for text in batch["text"].array])

    return texts(docs).mapInPandas(count, "doc_id long, tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """A row per encoded length, with the totals of the corpus at that context limit.

    - ``documents``: documents of exactly this length
    - ``documents_within``, ``share_within``: those no longer than it; the share is the length's quantile
    - ``tokens_within``: their tokens
    - ``documents_over``: longer ones, which the limit would cut
    - ``truncated_tokens``: tokens left when every document is cut at this length

    Documents are counted by length first, so the sums run over one small row per length, not over documents.
    Repeated rows count each time. An empty table gives no rows.
    """
    counts = lengths.groupBy("tokens").agg(F.count("*").alias("documents"))
    up = Window.orderBy("tokens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.orderBy("tokens").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = counts.select(
        "tokens", "documents",
        F.sum("documents").over(up).alias("documents_within"),
        F.sum(F.col("tokens") * F.col("documents")).over(up).alias("tokens_within"),
        F.sum("documents").over(whole).alias("every"))
    return sums.select(
        "tokens", "documents", "documents_within", (F.col("documents_within") / F.col("every")).alias("share_within"),
        "tokens_within", (F.col("every") - F.col("documents_within")).alias("documents_over"),
        (F.col("tokens_within") + F.col("tokens") * (F.col("every") - F.col("documents_within")))
        .alias("truncated_tokens"))


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Tokens that remain of the corpus when documents are cut at each of ``limits``, whether or not one is that long.

    ``limit``, ``documents_over`` and ``truncated_tokens``; no rows for an empty histogram.
    """
    over = [F.sum(F.when(F.col("tokens") > n, F.col("documents")).otherwise(0)) for n in limits]
    kept = [F.sum(F.least("tokens", F.lit(n)) * F.col("documents")) for n in limits]
    rows = F.array(*[F.struct(F.lit(n).cast("long").alias("limit"), o.alias("documents_over"),
                              k.alias("truncated_tokens")) for n, o, k in zip(limits, over, kept)])
    return histogram.agg(rows.alias("rows")).select(F.inline("rows")).where(F.col("truncated_tokens").isNotNull())
