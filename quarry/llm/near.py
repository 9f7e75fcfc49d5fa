"""Near-duplicate documents by one-permutation MinHash.

A text becomes the set of its word shingles. One hash per shingle fills the
bins of a sketch with their smallest values; empty bins borrow from full ones
(optimal densification). Bands of bins are the buckets in which candidates meet.

Members of a bucket are first compared with one of them, its centre: the member
that meets the most others. In a group of edited copies this is the text least
edited, which is similar to most of them, so a group of n copies costs a multiple
of n comparisons. Where a bucket still holds several groups, all links between
them are then found by a prefix join of the full sets, which misses no similar pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .components import connected
from .text import text_of

#: Bins of a sketch.
BINS = 256

#: Accepted chance that a pair at the threshold meets in no bucket.
MISS = 1e-4

#: For each bin, the order in which it looks for a full one to borrow from.
_BORROW = np.stack([np.random.default_rng(i).permutation(BINS) for i in range(BINS)])


def band_rows(threshold: float) -> int:
    """The most bins per band that keep the chance of a miss at the threshold under MISS."""
    return max(r for r in range(1, BINS + 1) if r == 1 or (1 - threshold ** r) ** (BINS // r) <= MISS)


def shingles(text: str, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``width`` words, A-Z in lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    n = len(words) - width + 1
    mixed = np.full(n, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ ids[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * np.uint64(0xD6E8FEB86659FD93))


def sketch(values: np.ndarray) -> np.ndarray:
    """The smallest value in each bin, where the top bits of a value name its bin."""
    edges = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)
    first = np.searchsorted(values, edges)
    full = first < np.append(first[1:], len(values))
    source = np.arange(BINS)
    empty = np.flatnonzero(~full)
    source[empty] = _BORROW[empty, full[_BORROW[empty]].argmax(axis=1)]
    return values[first[source]]


def bands(values: np.ndarray, rows: int) -> np.ndarray:
    """One bucket key per band of the sketch."""
    n = BINS // rows
    table = sketch(values)[:n * rows].reshape(n, rows)
    keys = np.arange(1, n + 1, dtype=np.uint64)
    for i in range(rows):
        keys = (keys ^ table[:, i]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def _sketches(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """doc_id, n_shingles, set_hash (null for an empty set) and band keys of every document."""
    rows = band_rows(threshold)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [shingles(text, width) for text in frame["text"]]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"], "n_shingles": [len(s) for s in sets],
                "set_hash": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "bands": [bands(s, rows) if len(s) else np.empty(0, np.int64) for s in sets]})

    return docs.select("doc_id", text_of("text").alias("text")).mapInPandas(
        run, "doc_id long, n_shingles long, set_hash binary, bands array<long>")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id and the whole shingle set of every document."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"],
                                "shingles": [shingles(text, width).view(np.int64) for text in frame["text"]]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, shingles array<long>")


def similar(a: Column, b: Column, threshold: float) -> Column:
    """Whether two sets share ``threshold`` of their union, compared in whole hundredths."""
    common = F.size(F.array_intersect(a, b))
    return 100 * common >= round(100 * threshold) * (F.size(a) + F.size(b) - common)


def _confirm(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The (a, b) pairs whose full sets are similar."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    return (pairs.join(right, "b").join(left, "a")
            .where(similar(F.col("of_a"), F.col("of_b"), threshold)).select("a", "b"))


def _with_centres(members: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of the centre of a bucket and another member, where their sizes allow a link."""
    centres = materialize(members.groupBy("bucket").agg(F.min(F.struct(
        (-F.col("met")).alias("x"), F.xxhash64("doc_id").alias("y"), "doc_id", "n_shingles")).alias("centre")))
    small, large = F.least("n_shingles", "centre.n_shingles"), F.greatest("n_shingles", "centre.n_shingles")
    return (members.join(centres, "bucket").where("doc_id <> centre.doc_id")
            .where(100 * small >= round(100 * threshold) * large)
            .select(F.least("doc_id", "centre.doc_id").alias("a"), F.greatest("doc_id", "centre.doc_id").alias("b")).distinct())


def _across_labels(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) that hold every similar pair of different labels among sets (doc_id, label, shingles).

    Only shingles that several labels have can be common to such a pair. They are put
    in one order for all documents, rarest first. From the first one that two similar
    sets share, each has at least as many left as they must have in common.
    """
    share = round(100 * threshold)
    terms = sets.select("doc_id", "label", F.size("shingles").alias("n"), F.explode("shingles").alias("term"))
    shared = materialize(
        terms.groupBy("term", "label").agg(F.count("*").alias("n"))
        .groupBy("term").agg(F.sum("n").alias("holders"), F.max_by("label", "n").alias("most"), F.count("*").alias("labels"))
        .where("labels > 1").drop("labels"))
    # The list is part of one document's set.
    ordered = terms.join(shared, "term").groupBy("doc_id", "label", "n").agg(
        F.sort_array(F.collect_list(F.struct("holders", "term", "most"))).alias("terms"))
    first = materialize(
        ordered.select("doc_id", "label", "n", F.size("terms").alias("all"), F.posexplode("terms").alias("place", "at"))
        .select("doc_id", "label", "n", "at.term", "at.most", (F.col("all") - F.col("place")).alias("left"))
        .where(100 * F.col("left") >= share * F.col("n")))
    # One of two labels is not the most frequent one of the shingle, so a large group never meets itself.
    a, b = first.where("label <> most").alias("a"), first.alias("b")
    return (a.join(b, F.col("a.term") == F.col("b.term"))
            .where("a.label <> b.label AND (b.label = b.most OR a.doc_id < b.doc_id)")
            .where((100 + share) * F.least("a.left", "b.left") >= share * (F.col("a.n") + F.col("b.n")))
            .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct())


def _groups(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """doc_id, n_shingles and component_id of documents (doc_id, text) of which no two share an id."""
    sketches = materialize(_sketches(docs, width, threshold))
    # Equal sets are one node from here on, named by their smallest id.
    # Grouped rows are written before a join, so that Spark can split hot sets and buckets in it.
    nodes = materialize(sketches.where("set_hash IS NOT NULL").groupBy("set_hash").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("n")).where("n > 1").drop("n"))
    named = materialize(sketches.select("doc_id", "n_shingles", "set_hash").join(nodes, "set_hash", "left")
                        .select("doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node")))
    alone = named.where("doc_id = node AND n_shingles > 0").select("doc_id").distinct()
    keys = (sketches.join(alone, "doc_id", "left_semi")
            .select("doc_id", "n_shingles", F.explode("bands").alias("bucket")))
    shared = materialize(keys.groupBy("bucket").agg(F.count("*").alias("met")).where("met > 1"))
    # A document has one bucket per band at most, so its list of them is short.
    members = materialize(
        keys.join(shared, "bucket").groupBy("doc_id", "n_shingles")
        .agg(F.sum("met").alias("met"), F.collect_list("bucket").alias("buckets"))
        .select("doc_id", "n_shingles", "met", F.explode("buckets").alias("bucket")))

    # Only documents that share a bucket are read again, for their full sets.
    sets = materialize(_sets(docs.select("doc_id", text_of("text").alias("text")).join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"), width))

    found = materialize(_confirm(_with_centres(members, threshold), sets, threshold))
    labels = connected(found)
    labelled = materialize(members.join(labels, members["doc_id"] == labels["id"], "left")
                           .select("bucket", "doc_id", F.coalesce("label", "doc_id").alias("label")))
    several = materialize(labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"))
                          .where("low < high").select("bucket"))
    apart = labelled.join(several, "bucket", "left_semi").select("doc_id", "label").distinct()
    more = materialize(_confirm(_across_labels(sets.join(apart, "doc_id"), threshold), sets, threshold))
    if not more.isEmpty():
        labels = connected(more.union(labels))
    return named.join(labels, named["node"] == labels["id"], "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "node").alias("component_id"))


def _ids_repeat(docs: DataFrame) -> bool:
    return not docs.groupBy("doc_id").count().where("count > 1").isEmpty()


def _with_key(docs: DataFrame) -> DataFrame:
    """The documents with a hash of id and text, which tells them apart where ids repeat."""
    return docs.select(F.xxhash64("doc_id", text_of("text")).alias("key"), F.struct("*").alias("doc"))


def _keyed_groups(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """key, n_shingles, component_id and ``best`` (whether it stays for its group) of every different document."""
    rows = _with_key(docs).select("key", "doc.doc_id", "doc.text").dropDuplicates(["key"])
    groups = materialize(_groups(rows.select(F.col("key").alias("doc_id"), "text"), width, threshold)
                         .select(F.col("doc_id").alias("key"), "n_shingles", F.col("component_id").alias("group")))
    named = materialize(rows.select("key", "doc_id").join(groups, "key"))
    first = materialize(named.groupBy("group").agg(F.min(F.struct("doc_id", "key")).alias("first"), F.count("*").alias("n"))
                        .where("n > 1").drop("n"))
    return materialize(named.join(first, "group", "left").select(
        "key", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        (F.coalesce("first.key", "key") == F.col("key")).alias("best")))


def near_groups(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Every document with its group: doc_id, n_shingles, component_id.

    Documents are linked when their sets of ``width``-word shingles have at least
    ``threshold`` in common, and ``component_id`` is the smallest id reachable over
    links. Null texts and texts without words are linked with nothing. Where an id
    repeats, each of its texts is a document of its own.
    """
    if not _ids_repeat(docs):
        return _groups(docs, width, threshold)
    return _with_key(docs).select("key", "doc.doc_id").join(_keyed_groups(docs, width, threshold), "key").select(
        "doc_id", "n_shingles", "component_id")


def label_near_copies(docs: DataFrame) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, with the one that stays."""
    return near_groups(docs, width=3, threshold=0.85).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_copies(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """One document of each group, with all its columns; of rows that repeat id and text, any one."""
    if not _ids_repeat(docs):
        gone = _groups(docs, width, threshold).where("doc_id <> component_id").select(F.col("doc_id").alias("gone"))
        return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")
    best = _keyed_groups(docs, width, threshold).where("best").select("key")
    return _with_key(docs).join(best, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")
