"""Language identification by rank-order profiles.

A profile lists the most frequent character n-grams of a language by rank. A
document is given the language whose profile its own ranking is closest to: the
distance adds up how far each n-gram is out of place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .text import text_of

#: N-grams in a language's profile, and the most that a document is ranked by.
PROFILE = 1000

#: Longest n-gram.
LONGEST = 3

#: The most labelled texts, without copies, from which the profile of a language is learned.
SAMPLE = 2000

#: Parts in which the n-grams of one language are ranked before the last ranking.
PARTS = 64

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text as 64-bit codes, with their counts; empty without a letter.

    Letters are lower-cased and everything else becomes one space, which marks
    where words begin and end. A code holds up to three code points of 21 bits.
    """
    clean = _NOT_LETTERS.sub(" ", text.lower()).strip()
    if not clean.replace(" ", "").isalpha():
        # Python counts signs for numbers, such as fractions and Roman numerals, among the word characters.
        clean = " ".join("".join(c if c.isalpha() else " " for c in clean).split())
    if not clean:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    points = np.frombuffer(f" {clean} ".encode("utf-32-le"), np.uint32).astype(np.int64)
    codes, parts = points, [points[points != 32]]
    for n in range(1, LONGEST):
        codes = (codes[:-1] << 21) | points[n:]
        parts.append(codes)
    return np.unique(np.concatenate(parts), return_counts=True)


def _sample(docs: DataFrame, label_col: str, size: int) -> DataFrame:
    """Up to ``size`` different texts per label: those with the smallest hashes, so that reruns agree.

    Only hashes are ranked; of the texts, no more than the chosen ones and their copies move.
    """
    labelled = docs.select(F.col(label_col).alias("lang"), text_of("text").alias("text")).where("lang IS NOT NULL")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = (labelled.select("lang", F.xxhash64("text").alias("hash")).distinct()
              .withColumn("place", place).where(F.col("place") <= size).select("lang", "hash"))
    return (labelled.withColumn("hash", F.xxhash64("text")).join(materialize(chosen).hint("broadcast"), ["lang", "hash"], "left_semi")
            .dropDuplicates(["lang", "hash"]).select("lang", "text"))


def learn(docs: DataFrame, label_col: str = "lang", sample: int = SAMPLE) -> DataFrame:
    """Profiles from labelled documents: lang and codes, the most frequent n-gram first.

    Each language learns from a bounded sample. Null labels and texts without a
    letter teach nothing; a table without labels gives no profile.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                codes, counts = ngrams(" ".join(texts))
                yield pd.DataFrame({"lang": lang, "code": codes, "n": counts})

    top = lambda pairs: F.slice(F.sort_array(pairs, asc=False), 1, PROFILE)
    counted = (_sample(docs, label_col, sample).mapInPandas(count, "lang string, code long, n long")
               .groupBy("lang", "code").agg(F.struct(F.sum("n").alias("n"), "code").alias("pair")))
    part = F.pmod(F.xxhash64("code"), F.lit(PARTS))
    parts = counted.groupBy("lang", part.alias("part")).agg(top(F.collect_list("pair")).alias("pairs"))
    return parts.groupBy("lang").agg(top(F.flatten(F.collect_list("pairs")))["code"].alias("codes"))


def predict(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with lang_pred and a score from 0 to 1.

    The score is 1 when the rankings agree and 0 when they share no n-gram. Null
    texts and texts without a letter are ``und`` with score 0. Equal distances go
    to the language that comes first by name. The driver holds PROFILE numbers
    per language.
    """
    learned = sorted((r.lang, r.codes) for r in profiles.collect())
    names = [lang for lang, _ in learned]
    known = np.unique(np.concatenate([np.array(codes, np.int64) for _, codes in learned])) if learned else np.empty(0, np.int64)
    # Rank of every known n-gram in every language; PROFILE where it is missing. The last column is for unknown ones.
    ranks = np.full((len(names), len(known) + 1), PROFILE, np.int32)
    for row, (_, codes) in zip(ranks, learned):
        row[np.searchsorted(known, codes)] = np.arange(len(codes))
    sent = docs.sparkSession.sparkContext.broadcast((names, known, ranks))

    def classify(text: str | None) -> tuple[str, float]:
        names, known, ranks = sent.value
        codes, counts = ngrams(text or "")
        if not len(codes) or not names:
            return "und", 0.0
        codes = codes[np.lexsort((codes, -counts))][:PROFILE]
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        at[known[at] != codes] = len(known)
        theirs = ranks[:, at]
        away = np.where(theirs == PROFILE, PROFILE, np.abs(theirs - np.arange(len(codes)))).sum(axis=1)
        best = int(away.argmin())
        return names[best], 1.0 - float(away[best]) / (PROFILE * len(codes))

    @F.pandas_udf("lang_pred string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([classify(x) for x in texts], columns=["lang_pred", "score"])

    return docs.select(F.struct("*").alias("doc"), guess("text").alias("g")).select("doc", "g.lang_pred", "g.score")


def label_languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred, score; documents whose id hashes to a fixed quarter are not learned from."""
    held_out = lambda doc_id: F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2
    profiles = materialize(learn(docs.where(~held_out("doc_id"))))
    return predict(docs.select("doc_id", "text"), profiles).select(
        "doc.doc_id", held_out("doc.doc_id").alias("held_out"), "lang_pred", "score")
