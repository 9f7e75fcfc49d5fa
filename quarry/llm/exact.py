"""Exact duplicates by progressive refinement.

Texts are equal when they are the same without white space. Documents are
grouped by length and a hash of the first characters; only groups of two or
more have their whole content hashed. Counts, keepers and links are grouped
and joined on hashes, so no task ever holds a group of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .text import squeezed, text_of

#: Characters in the prefix whose hash splits texts of one length.
PREFIX = 256


def content_hash(text: Column) -> Column:
    """SHA-256 of the text without white space, in lowercase hex; null reads as empty."""
    return F.sha2(F.encode(squeezed(text_of(text)), "UTF-8"), 256)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document that has a copy: doc_id, content, times, keep_id, group_size.

    Of equal texts the one with the most characters is kept, then the smallest
    id. Null texts count as empty and are copies of each other. Documents
    without a copy are not returned, and an empty table gives no rows. Rows that
    repeat an id count as documents of their own; those with equal texts are
    returned as one row, with their number in ``times``.
    """
    text = text_of(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), squeezed(text).alias("body"))
    sized = rows.select("doc_id", "text", F.length("body").alias("size"),
                        F.xxhash64(F.left("body", F.lit(PREFIX))).alias("head"))
    # A prefix group lies within one length, so one count refines by both. It is
    # written, as are the groups below: joined straight from its grouping, it would
    # keep Spark from splitting the documents of a hot group.
    several = materialize(sized.groupBy("size", "head").count().where("count > 1").select("size", "head"))
    hashed = materialize(
        sized.join(several, ["size", "head"], "left_semi")
        .select("doc_id", F.length("text").alias("n_chars"), content_hash(F.col("text")).alias("content"))
        .groupBy("doc_id", "content").agg(F.max("n_chars").alias("n_chars"), F.count("*").alias("times")))
    groups = materialize(
        hashed.groupBy("content")
        .agg(F.max(F.struct("n_chars", (-F.col("doc_id")).alias("id"))).alias("best"), F.sum("times").alias("group_size"))
        .where("group_size > 1")
        .select("content", (-F.col("best.id")).alias("keep_id"), "group_size"))
    return hashed.select("doc_id", "content", "times").join(groups, "content")


def label_copies(docs: DataFrame) -> DataFrame:
    """Every document with its keeper: doc_id, keep_id, group_size, kept, text_sha256."""
    every = docs.select("doc_id", content_hash(F.col("text")).alias("content"))
    keep = F.coalesce("keep_id", "doc_id")
    return every.join(find_copies(docs), ["doc_id", "content"], "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("doc_id") == keep).alias("kept"), F.col("content").alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns.

    Rows are told apart by id and text, so different texts under one id are judged
    each for itself. Of rows that repeat both, the one with the most characters stays.
    """
    copies = materialize(find_copies(docs).select(
        F.col("doc_id").alias("copy_id"), F.col("content").alias("copy_content"), "times", (F.col("doc_id") == F.col("keep_id")).alias("best")))
    content = content_hash(docs["text"])
    same = lambda some: (docs["doc_id"] == some["copy_id"]) & (content == some["copy_content"])
    gone = copies.where("NOT best OR times > 1").select("copy_id", "copy_content")
    out = docs.join(gone, same(gone), "left_anti")
    again = copies.where("best AND times > 1").select("copy_id", "copy_content")
    if again.isEmpty():
        return out
    # Spark keeps the first row of each task before it moves any, so no task gets all repeats.
    order = Window.partitionBy("copy_id", "copy_content").orderBy(F.length("row.text").desc(), F.xxhash64("row"))
    repeated = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["doc_id"].alias("copy_id"), content.alias("copy_content"))
    return out.union(repeated.join(again, ["copy_id", "copy_content"], "left_semi")
                     .withColumn("place", F.row_number().over(order)).where("place = 1").select("row.*"))
