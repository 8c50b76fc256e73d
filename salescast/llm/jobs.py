"""Jobs over a data folder, each (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.llm import decontaminate, digest, html_text, langid, licences, line_runs, pieces, quality, simhash, toxicity
from salescast.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold benchmark questions or answers, and where."""
    return decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return langid.languages(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the examples that speak for it."""
    return toxicity.toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, compared with each other and with the next document's."""
    return digest.fingerprints(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.page_texts(read_table(spark, folder, "pages"))


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    return line_runs.deduplicated(read_table(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names, and where."""
    return licences.document_licences(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids of the SentencePiece model in the folder that TOKENIZER_DIR names."""
    return pieces.tokenized(read_table(spark, folder, "documents"))
