"""Corpus jobs by name: each reads its tables from a folder and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitepulse.llm import decontamination, filter_audit, language, licences, line_dedup, mixing, quality, toxicity, url_filter
from sitepulse.llm.near_duplicates import near_duplicate_groups
from sitepulse.llm.passage_dedup import without_repeated_passages
from sitepulse.llm.repeated_text import without_repeated_text


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item."""
    return decontamination.contaminated_documents(
        _table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark")
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity.document_toxicity(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    return mixing.document_mix(_table(spark, source_dir, "documents"))


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document."""
    return language.document_languages(_table(spark, source_dir, "documents"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to crawl or keep each page, by its url."""
    return url_filter.judge_urls(_table(spark, source_dir, "pages"))


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that each document names."""
    return licences.scan_licences(_table(spark, source_dir, "documents"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts of each document and whether to keep it."""
    return quality.document_quality(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return near_duplicate_groups(_table(spark, source_dir, "documents"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of each document that repeat an earlier line, but for one word at most."""
    return line_dedup.line_report(_table(spark, source_dir, "documents"))


def repeated_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier."""
    return without_repeated_text(_table(spark, source_dir, "documents"), digest=True)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that also stand elsewhere."""
    return without_repeated_passages(_table(spark, source_dir, "documents"), digest=True)


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each of five filters removes, by source, for every order of applying them."""
    return filter_audit.audit_text_filters(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))
