"""From raw documents to training tokens.

Quality rules drop junk, exact and near copies are reduced to one document, the
sources are mixed to their target weights, and the result is tokenized. Every
stage takes (spark, docs, base_dir) and works on all documents that the one
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import bpe, exact, jobs, mixing, near, quality
from quarry.session import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality.assess(docs).where("kept").select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group whose texts differ at most in white space."""
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return near.drop_near_copies(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in the amounts that the weights of their sources ask for; repeats are rows of their own."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document and the text that they decode to: doc_id, n_tokens, token_ids, decoded."""
    return bpe.encode(docs, jobs.vocabulary(), decoded=True)


STAGES = [
    ("quality rules", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``base_dir``; each is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
