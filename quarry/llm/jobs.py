"""Corpus jobs of ``(spark, base_dir)`` over the tables ``documents`` and ``pages``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..session import run_dir
from . import bpe, exact, language, lines, mixing, near, passages, phrases, quality, warc, wrappers


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.assess(_table(spark, base_dir, "documents")).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken")


def line_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document loses when lines that many documents share stay in one of them."""
    return lines.label_common_lines(_table(spark, base_dir, "documents"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy that is kept of its text."""
    return exact.label_copies(_table(spark, base_dir, "documents"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labels."""
    return language.label_languages(_table(spark, base_dir, "documents"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates."""
    return near.label_near_copies(_table(spark, base_dir, "documents"))


def web_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Captures of all pages, written to archives in the shared folder and read back."""
    return warc.archived_pages(_table(spark, base_dir, "pages"), run_dir(spark, "warc"))


def tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of every document and of what its tokens decode to."""
    return bpe.round_trip(_table(spark, base_dir, "documents"), vocabulary())


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every page."""
    return wrappers.page_texts(_table(spark, base_dir, "pages"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words that a weighted mix of the sources takes of every document."""
    return mixing.mix(_table(spark, base_dir, "documents")).select("doc.doc_id", "size", "source_size", "target", "taken")


def passage_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document loses when passages go that occur again anywhere."""
    return passages.label_repeated_passages(_table(spark, base_dir, "documents"))


def collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words go together most, against chance."""
    return phrases.collocations(_table(spark, base_dir, "documents"))
