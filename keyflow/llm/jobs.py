"""Ready-to-run jobs over a folder of tables (documents, pages, labels, embeddings, benchmark)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import bpe, clusters, exact, language, lm, mixing, near, packing, passages, quality, search, urls, warc
from keyflow.llm.common import table

#: Hosts and paths that are always blocked or always allowed.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share four fifths of their five-word shingles."""
    return near.near_groups(table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives, read them back and describe each page."""
    return warc.archive_round_trip(table(spark, tables_dir, "pages"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block or allow every page by rules and host reputation.

    A page's outcome is the quality label with the page's id."""
    outcomes = table(spark, tables_dir, "labels").select(F.col("doc_id").alias("page_id"), F.col("quality").alias("good"))
    return urls.judge_urls(table(spark, tables_dir, "pages"), outcomes, URL_RULES)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    return packing.packed_layout(table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json", tokenizers))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document."""
    return language.held_out_languages(table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every passage of 400 bytes that occurs more than once in all documents."""
    return passages.removal_report(table(spark, tables_dir, "documents"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents with equal texts; the one with the largest id stays."""
    return exact.copy_groups(table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure and judge the quality of every document."""
    return quality.quality_report(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a language model learned from the others."""
    return lm.held_out_scores(table(spark, tables_dir, "documents"))


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document with a word-level BPE vocabulary."""
    return bpe.token_digests(table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json", tokenizers))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster all embeddings around eight centroids."""
    return clusters.cluster_vectors(table(spark, tables_dir, "embeddings"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents so that their sources meet target shares."""
    return mixing.mix_documents(table(spark, tables_dir, "documents"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search.ranked_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
