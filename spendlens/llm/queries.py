"""Ready-to-run corpus jobs: each takes (spark, tables_dir) and reads its whole tables.

Tokenizer files are looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import (
    co_training,
    contamination,
    licenses,
    line_dedup,
    main_text,
    packing,
    quality_rules,
    similar_documents,
    tokens,
    toxicity,
    url_filter,
    whitening,
)
from spendlens.llm.words import limit_batches
from spendlens.sources.tables import read_table

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
LONG_DOCUMENT_TOKENS = 512


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of texts of any length, which Python workers get in batches of limited size."""
    limit_batches(spark)
    return read_table(spark, tables_dir, name)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    return line_dedup.remove_repeated_lines(text_table(spark, tables_dir, "documents").select("doc_id", "text"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict for every page's address."""
    pages = text_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a short context."""
    docs = text_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = tokens.with_token_counts(docs, tokenizer_file("byte_bpe_50k.json"), LONG_DOCUMENT_TOKENS)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    packed = packing.pack_documents(text_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = text_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text.with_main_text(pages).select("page_id", "url", "text", "n_chars")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is made of benchmark passages, and of which items."""
    return contamination.contamination_report(text_table(spark, tables_dir, "documents"), text_table(spark, tables_dir, "benchmark"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar_documents.similar_groups(text_table(spark, tables_dir, "documents"))


def quality_rule_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts behind the quality rules for every document, and whether it is kept."""
    return quality_rules.quality_report(text_table(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document mentions."""
    return licenses.license_report(text_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality by its text, by its metadata and by both."""
    scored = co_training.with_quality(text_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", *co_training.SCORES, "good")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's coordinates on the four leading components, scaled to variance one."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, with the labelled examples that say so."""
    scored = toxicity.with_toxicity(text_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted", "evidence")
