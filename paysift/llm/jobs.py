"""Queries over the tables of a corpus folder; each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.llm import (boilerplate, decontamination, fingerprints, language, lengths, lexical, near_duplicates,
                         packing, pages, quality, toxicity, urls)
from paysift.llm.tables import read


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into training sequences of at most 2048 tokens; a row per piece."""
    return packing.pack(read(spark, folder, "documents"))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals, quantiles and truncated totals of all documents at every encoded length."""
    return lengths.length_histogram(lengths.encoded_lengths(read(spark, folder, "documents")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document, by pairwise ranking learned from labels."""
    return quality.score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document, with disguised spelling restored first."""
    return toxicity.score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from word-by-word labels."""
    return language.identify_languages(read(spark, folder, "documents"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sites share, and how many lines went."""
    cleaned = boilerplate.remove_boilerplate(read(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "lines_removed")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for the address of every page, by the longest rule or else by its words."""
    return urls.judge_urls(read(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items and how similar the passages are."""
    leaks = decontamination.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return leaks.select("doc_id", "item_id", "similarity")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates for every document."""
    return near_duplicates.group_near_duplicates(read(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its edited version, and their likeness."""
    return fingerprints.fingerprint_edits(read(spark, folder, "documents"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of every page, without menus, adverts, comments and markup."""
    return pages.extract_main_text(read(spark, folder, "pages"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, by exact lexical scores."""
    return lexical.rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
