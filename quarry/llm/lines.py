"""Reversible de-duplication of lines that many documents share.

The index holds, for every long line, the number of documents with it and the
largest of their ids. Lines in enough documents also stand in cuckoo filters,
one per shard of the key space. Documents can be added and removed: counts go up
and down, and the filters follow. To clean documents, the filters sort out the
lines that occur rarely, nearly all, and only the rest is joined with the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from . import cuckoo
from .text import let, text_of

#: Shards of the key space; each has a filter of its own.
SHARDS = 64

#: Bytes of filters that are sent to every task. Lines of shards beyond this bound all go to the exact counts.
FILTER_BYTES = 64 << 20


@dataclass(frozen=True)
class LineIndex:
    """counts: key, n_docs, last_doc. filters: shard, cells (of keys in ``min_docs`` documents or more)."""

    counts: DataFrame
    filters: DataFrame
    min_docs: int
    min_chars: int


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line without outer white space and with A-Z in lower case; None for short lines."""
    line = line.strip().lower()
    if len(line) < min_chars or len(line.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def _lines(docs: DataFrame, min_chars: int, filters: dict[int, np.ndarray | None] | None = None) -> DataFrame:
    """(doc_id, version, key, places) for every distinct long line of a document, unless its filter knows it to be rare.

    ``version`` is a hash of the text, which tells rows with the same id apart.
    """
    sent = docs.sparkSession.sparkContext.broadcast(filters)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, versions, keys, places = [], [], [], []
            for doc_id, version, text in zip(frame["doc_id"], frame["version"], frame["text"]):
                found: dict[bytes, list[int]] = {}
                for at, line in enumerate(text.encode().split(b"\n")):
                    if len(line) >= min_chars and (key := line_key(line, min_chars)):
                        found.setdefault(key, []).append(at)
                ids += [doc_id] * len(found)
                versions += [version] * len(found)
                keys += found
                places += found.values()
            out = pd.DataFrame({"doc_id": ids, "version": versions, "key": keys, "places": places})
            if sent.value is not None:
                out = out[_may_repeat(sent.value, out["key"])]
            if len(out):
                yield out

    text = text_of("text")
    return docs.select("doc_id", F.xxhash64(text).alias("version"), text.alias("text")).mapInPandas(
        run, "doc_id long, version long, key binary, places array<int>")


def _halves(keys: pd.Series) -> np.ndarray:
    """The two 64-bit halves of each key: one names the shard, the other goes to its filter."""
    return np.frombuffer(b"".join(keys), ">i8").reshape(-1, 2)


def _may_repeat(filters: dict[int, np.ndarray | None], keys: pd.Series) -> np.ndarray:
    """False for keys that are surely in no filter; None stands for a filter that was not sent."""
    if not len(keys):
        return np.zeros(0, bool)
    halves = _halves(keys)
    shards, out = halves[:, 0] % SHARDS, np.zeros(len(keys), bool)
    for shard, table in filters.items():
        own = shards == shard
        out[own] = True if table is None else cuckoo.contains(table, halves[own, 1])
    return out


def _common(counts: DataFrame, min_docs: int) -> DataFrame:
    """(shard, key) of the lines in ``min_docs`` documents or more."""
    shard = F.pmod(F.conv(F.hex(F.substring("key", 8, 1)), 16, 10).cast("int"), F.lit(SHARDS))
    return counts.where(F.col("n_docs") >= min_docs).select(shard.alias("shard"), "key")


def _build(frame: pd.DataFrame) -> pd.DataFrame:
    """The filter of one shard."""
    keys, room = np.unique(_halves(frame["key"])[:, 1]), len(frame)
    while not cuckoo.insert(table := cuckoo.empty(room), keys):
        room *= 2
    return pd.DataFrame({"shard": frame["shard"].iloc[:1], "cells": [table.tobytes()]})


def _filters(counts: DataFrame, min_docs: int) -> DataFrame:
    return _common(counts, min_docs).groupBy("shard").applyInPandas(_build, "shard int, cells binary")


def _follow(old: DataFrame, before: DataFrame, after: DataFrame, min_docs: int) -> DataFrame:
    """The filters after the lines that became common were inserted and those that became rare deleted."""
    was, now = (_common(x, min_docs) for x in (before, after))
    change = (was.join(now, ["shard", "key"], "left_anti").withColumn("added", F.lit(False))
              .union(now.join(was, ["shard", "key"], "left_anti").withColumn("added", F.lit(True))))

    def update(filters: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
        if not len(changes):
            return filters
        if not len(filters):
            return _build(changes)
        table = np.frombuffer(filters["cells"].iloc[0], np.uint16).reshape(-1, cuckoo.SLOTS).copy()
        halves, added = _halves(changes["key"])[:, 1], changes["added"].to_numpy(bool)
        cuckoo.delete(table, halves[~added])
        fits = cuckoo.insert(table, halves[added])
        return pd.DataFrame({"shard": changes["shard"].iloc[:1], "cells": [table.tobytes() if fits else b""]})

    moved = materialize(old.groupBy("shard").cogroup(change.groupBy("shard")).applyInPandas(update, "shard int, cells binary"))
    # A filter that ran full is built anew from the counts.
    full = moved.where("length(cells) = 0").select("shard")
    return moved.where("length(cells) > 0").union(
        now.join(full, "shard", "left_semi").groupBy("shard").applyInPandas(_build, "shard int, cells binary"))


def build_index(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> LineIndex:
    """Index the lines of at least ``min_chars`` characters. Every row counts as one document."""
    counts = materialize(_lines(docs, min_chars).groupBy("key").agg(
        F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")))
    return LineIndex(counts, materialize(_filters(counts, min_docs)), min_docs, min_chars)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with the lines of new documents."""
    new = build_index(docs, index.min_docs, index.min_chars).counts
    counts = materialize(index.counts.union(new).groupBy("key").agg(
        F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")))
    return LineIndex(counts, _follow(index.filters, index.counts, counts, index.min_docs), index.min_docs, index.min_chars)


def remove_documents(index: LineIndex, gone: DataFrame, left: DataFrame) -> LineIndex:
    """The index without the lines of the documents ``gone``; ``left`` are the documents that stay.

    Only lines of which the largest document went are looked up in ``left``.
    """
    less = build_index(gone, index.min_docs, index.min_chars).counts.select(
        "key", F.col("n_docs").alias("less"), F.col("last_doc").alias("gone_doc"))
    open_keys = index.counts.join(less, "key").where("last_doc = gone_doc AND n_docs > less").select("key")
    heirs = (_lines(left, index.min_chars).join(open_keys, "key", "left_semi")
             .groupBy("key").agg(F.max("doc_id").alias("heir")))
    counts = materialize(index.counts.join(less, "key", "left").join(heirs, "key", "left").select(
        "key", (F.col("n_docs") - F.coalesce("less", F.lit(0))).alias("n_docs"), F.coalesce("heir", "last_doc").alias("last_doc"))
        .where("n_docs > 0"))
    return LineIndex(counts, _follow(index.filters, index.counts, counts, index.min_docs), index.min_docs, index.min_chars)


def _sent_filters(index: LineIndex) -> dict[int, np.ndarray | None]:
    """The filters by shard; None for those beyond FILTER_BYTES."""
    sizes = sorted(map(tuple, index.filters.select("shard", F.length("cells")).collect()))
    reach = dict(zip((shard for shard, _ in sizes), accumulate(size for _, size in sizes)))
    sent = index.filters.where(F.col("shard").isin([shard for shard, total in reach.items() if total <= FILTER_BYTES]))
    return dict.fromkeys(reach) | {r.shard: np.frombuffer(r.cells, np.uint16).reshape(-1, cuckoo.SLOTS) for r in sent.collect()}


def drop_common_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with its text after the lines of the index went.

    A line in ``min_docs`` documents or more stays only in the largest id that
    holds it. Columns: doc, n_lines (before), n_dropped, kept_text. A null or
    empty text is one empty line. Rows that repeat an id are cleaned each by its
    own text.
    """
    common = index.counts.where(F.col("n_docs") >= index.min_docs)
    drops = (_lines(docs, index.min_chars, _sent_filters(index)).join(common, "key").where("doc_id <> last_doc")
             .groupBy("doc_id", "version").agg(F.flatten(F.collect_set("places")).alias("drops"))
             .select(F.col("doc_id").alias("id"), F.col("version").alias("of"), "drops"))
    text = text_of("text")
    rows = docs.select(F.struct("*").alias("doc"), text.alias("text"), F.xxhash64(text).alias("version"))
    lines = F.split("text", "\n")
    # Places are compared as sets, as a long text may lose very many lines.
    left = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("drops"))
    kept = F.when(F.col("drops").isNull(), lines).otherwise(
        let(lines, lambda every: F.transform(left(every), lambda at: F.get(every, at))))
    return (rows.join(drops, (rows["doc.doc_id"] == drops["id"]) & (rows["version"] == drops["of"]), "left")
            .select("doc", F.size(lines).cast("long").alias("n_lines"), kept.alias("kept"))
            .select("doc", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
                    F.array_join("kept", "\n").alias("kept_text")))


def label_common_lines(docs: DataFrame) -> DataFrame:
    """Lines of 40 characters in 5 documents go: doc_id, n_lines, n_dropped, kept_sha256."""
    return drop_common_lines(docs, build_index(docs)).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
