"""Prepares a document corpus for training: a folder's documents go through all stages in order.

Each stage takes the documents that the one before has kept and returns those that it keeps itself, with the same
columns; the last returns packed token sequences. Stages read labels and the benchmark from the corpus folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm import boilerplate, decontamination, near_duplicates, packing, quality
from paysift.llm.tables import read
from paysift.sources.storage import new_run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality ranking rejects."""
    return quality.good_documents(docs, read(spark, folder, "labels"))


def cut_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts lines that many sites share out of the texts; ``n_chars`` follows.

    Near copies of a document, which the next stage drops, count as one, so that they don't lose what they share.
    """
    cleaned = boilerplate.remove_boilerplate(docs, counted=near_duplicates.one_of_each_group(docs))
    cleaned = cleaned.withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_duplicates.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, read(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs what is left into sequences of at most 2048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("boilerplate", cut_boilerplate),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents; each result is written to the shared folder and read again."""
    docs, target = read(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{target}/stage_{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
