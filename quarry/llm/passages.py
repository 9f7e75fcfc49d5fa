"""Passages that occur more than once, found with sharded FM-indexes.

A passage is a window of ``length`` words. Every window has an anchor, the phrase
in it with the smallest hash, so equal windows have equal anchors. Neighbouring
windows with one anchor form a piece of text. Only pieces whose anchor occurs again
are looked at; equal ones are counted once, and the anchor names the shard, so
each shard can tell alone which of its windows occur again. It indexes its pieces
(:mod:`fmindex`), and every piece is then streamed through the index backwards to
get its matching statistics: the longest repeated match from each of its words on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_dir
from .fmindex import FMIndex
from .tables import Workspace, merged_spans, written
from .text import text_of, words_of

#: Words of an anchor.
ANCHOR = 8

#: Words in the pieces of one shard, copies included, and so about the most that one task indexes.
SHARD_WORDS = 1_500_000

#: Different pieces around one anchor beyond which each of their windows becomes a piece with a shard of its own.
CROWD = 2_000

#: Texts are read in groups of so many characters.
CHUNK = 4 << 20

#: What tells a document from the others; its text is part of it, in case that an id is repeated.
DOC = ["id", "body"]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the first smallest value in every window of ``width``."""
    at, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        a, b = at[:-step], at[step:]
        at = np.where(values[a] <= values[b], a, b)
        span += step
    return at


def cut(texts: list[str], length: int) -> tuple[list[bytes], pd.DataFrame]:
    """All words of the texts in a row, and the pieces of at least ``length`` words that share an anchor.

    Columns: text, low (first word within the text), at (the same within all words), n
    (windows), anchor. Each window belongs to one piece.
    """
    split = [text.encode().split() for text in texts]
    words = [word for text in split for word in text]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    width = min(ANCHOR, length)
    none = pd.DataFrame({name: np.empty(0, np.int64) for name in ("text", "low", "at", "n", "anchor")})
    if len(words) < length:
        return words, none
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    phrases = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        phrases = (phrases ^ ids[i:i + len(phrases)]) * np.uint64(0x9E3779B97F4A7C15)
        phrases ^= phrases >> np.uint64(32)
    anchors = _smallest(phrases, length - width + 1)
    begins = sizes.cumsum() - sizes
    text = np.repeat(np.arange(len(texts)), sizes)[:len(anchors)]
    at = np.flatnonzero(np.arange(len(anchors)) + length <= (begins + sizes)[text])
    if not len(at):
        return words, none
    new = np.flatnonzero(np.append(True, (np.diff(anchors[at]) != 0) | (np.diff(at) != 1)))
    first = at[new]
    return words, pd.DataFrame({"text": text[first], "low": first - begins[text[first]], "at": first,
                                "n": np.diff(np.append(new, len(at))), "anchor": phrases[anchors[first]].view(np.int64)})


def _chunks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for _, rows in frame.groupby(frame["text"].str.len().cumsum() // CHUNK):
            yield rows.reset_index(drop=True)


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """id, body, low, n and anchor of every piece."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _chunks(frames):
            pieces = cut(list(rows["text"]), length)[1]
            yield rows[DOC].take(pieces["text"]).reset_index(drop=True).join(pieces[["low", "n", "anchor"]])

    return docs.mapInPandas(run, "id long, body long, low int, n int, anchor long")


def _pieces(docs: DataFrame, length: int) -> DataFrame:
    """The pieces of ``docs`` that lie in its column ``spans``, with their words in ``piece``."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _chunks(frames):
            words, pieces = cut(list(rows["text"]), length)
            edges = [[edge for span in spans for edge in (span["low"], span["high"])] for spans in rows["spans"]]
            # Places within all texts, far enough apart to sort them together.
            far = 1 << 40
            flat = np.concatenate([np.array(e, np.int64) + i * far for i, e in enumerate(edges)])
            inside = np.searchsorted(flat, pieces["text"] * far + pieces["low"], side="right") % 2 == 1
            pieces = pieces[inside].reset_index(drop=True)
            out = rows[DOC].take(pieces["text"]).reset_index(drop=True).join(pieces[["low", "n", "anchor"]])
            out["piece"] = [b" ".join(words[a:a + n + length - 1]) for a, n in zip(pieces["at"], pieces["n"])]
            yield out

    return docs.mapInPandas(run, "id long, body long, low int, n int, anchor long, piece binary")


def _search(length: int):
    """A function that finds the repeated windows among the pieces of one shard."""
    def run(shard: pd.DataFrame) -> pd.DataFrame:
        tokens = (b"\n " + b" \n ".join(shard["piece"]) + b" \n").split(b" ")
        symbols = pa.array(tokens, pa.binary()).dictionary_encode().indices.to_numpy()[1:]
        del tokens
        ends = np.flatnonzero(symbols == 0)
        sizes = np.diff(ends, prepend=-1) - 1
        found = FMIndex(symbols, int(sizes.max()), matching=True).matching_statistics(symbols, ends, sizes) >= length
        # All windows of a piece that occurs twice do so, too.
        for i in np.flatnonzero(shard["copies"] > 1):
            found[ends[i] - sizes[i]:ends[i] - length + 1] = True
        change = np.diff(found.astype(np.int8), prepend=0, append=0)
        low, high = np.flatnonzero(change == 1), np.flatnonzero(change == -1) + length - 1
        piece = np.searchsorted(ends, low)
        begins = (ends - sizes)[piece]
        return shard[["anchor", "code"]].take(piece).reset_index(drop=True).assign(first=low - begins, last=high - begins)

    return run


def repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """The words of each document that lie in a passage which occurs again anywhere.

    Returns id, body (a hash of id and text) and ``spans``, sorted structs of low
    and high (exclusive) places of words, for documents that have any. A passage
    occurs again at every other place where it starts, in the same document too.
    Null and short texts have none; rows that repeat an id count by themselves.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").alias("id"), _body().alias("body"), text_of("text").alias("text"))
    with Workspace(spark, "passages") as work:
        anchors = work.write(_anchors(texts, length))
        again = work.write(anchors.groupBy("anchor").count().where("count > 1").select("anchor"))
        spans = work.write(merged_spans(
            anchors.join(again, "anchor", "left_semi").select(*DOC, "low", (F.col("low") + F.col("n")).alias("high")), DOC))
        pieces = work.write(_pieces(texts.join(_renamed(spans), _same_doc(texts), "inner").select(*DOC, "text", "spans"), length)
                            .withColumn("code", F.xxhash64("piece")))
        crowded = work.write(pieces.select("anchor", "code").distinct().groupBy("anchor").count()
                             .where(F.col("count") > CROWD).select("anchor", F.lit(True).alias("crowded")))
        parts = _parts(pieces.join(crowded, "anchor", "left"), length)
        words = pieces.agg(F.sum(F.col("n") + length)).first()[0] or 0
        shard = F.pmod("anchor", F.lit(1 + words // SHARD_WORDS)).alias("shard")
        found = work.write(
            parts.groupBy("anchor", "code", "piece").agg(F.count("*").alias("copies")).select("*", shard)
            .groupBy("shard").applyInPandas(_search(length), "anchor long, code long, first int, last int"))
        covered = parts.drop("piece").join(found, ["anchor", "code"]).select(
            *DOC, (F.col("low") + F.col("first")).alias("low"), (F.col("low") + F.col("last")).alias("high"))
        return written(merged_spans(covered, DOC), run_dir(spark, "repeated"))


def _body() -> Column:
    return F.xxhash64("doc_id", "text")


def _renamed(spans: DataFrame) -> DataFrame:
    return spans.select(F.col("id").alias("span_id"), F.col("body").alias("span_body"), "spans")


def _same_doc(docs: DataFrame) -> Column:
    return docs["id"].eqNullSafe(F.col("span_id")) & (docs["body"] == F.col("span_body"))


def _parts(pieces: DataFrame, length: int) -> DataFrame:
    """The pieces, those around crowded anchors cut into their windows."""
    words = F.split(F.col("piece").cast("string"), " ")
    window = lambda i: F.array_join(F.slice(words, i + 1, F.lit(length)), " ").cast("binary")
    windows = F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda i: F.struct(
        (F.col("low") + i).alias("low"), F.xxhash64(window(i)).alias("anchor"), F.xxhash64(window(i)).alias("code"),
        window(i).alias("piece")))
    whole = F.array(F.struct("low", "anchor", "code", "piece"))
    return pieces.select(*DOC, F.explode(F.when(F.col("crowded"), windows).otherwise(whole)).alias("part")).select(*DOC, "part.*")


def drop_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with its text after all repeated passages went.

    Columns: doc, n_words (before), n_removed, kept_text (the other words, joined by
    one space). Every copy of a passage goes; none stays behind. A null text has no words.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), _body().alias("body"))
    # Texts are split behind the join, which moves them as they are.
    found = (rows.join(_renamed(repeated_passages(docs, length)), _same_doc(rows), "left")
             .select("doc", "spans", words_of(text_of("doc.text")).alias("words")))
    gaps = F.arrays_zip(F.concat(F.array(F.lit(0)), F.col("spans.high")).alias("low"),
                        F.concat(F.col("spans.low"), F.array(F.size("words"))).alias("high"))
    left = F.flatten(F.transform(gaps, lambda gap: F.slice("words", gap["low"] + 1, gap["high"] - gap["low"])))
    return (found.select("doc", F.size("words").cast("long").alias("n_words"),
                         F.when(F.col("spans").isNull(), F.col("words")).otherwise(left).alias("left"))
            .select("doc", "n_words", (F.col("n_words") - F.size("left")).alias("n_removed"),
                    F.array_join("left", " ").alias("kept_text")))


def label_repeated_passages(docs: DataFrame) -> DataFrame:
    """What each document loses with the passages of 35 words that occur again: doc_id, n_words, n_removed, kept_sha256."""
    return drop_repeated_passages(docs).select(
        "doc.doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
