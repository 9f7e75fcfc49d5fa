"""Mixing sources to target weights.

Every source gets a word budget in proportion to its weight. Its documents are
taken in the order of a random key (a hash, so a rerun agrees) until the budget
is used up exactly; a budget above the source's size starts another epoch.

The order is never built for a whole source. Words are summed per range of the
key, the sums are added up over the ranges, and only the range in which the
budget ends is sorted. The result per source is one cut key, against which
every document decides for itself how many words it gives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .text import BLANK, text_of, words_of

#: Key ranges per source; one task sorts the rows of a single range.
RANGES = 1024


def _targets(totals: DataFrame, weights, share: float, epochs: int) -> DataFrame:
    """Add each source's target words to (source, source_size).

    Sources are numbered by code point, null last, and the weights repeat in
    that order. A target stops at ``epochs`` times the source's size; what is
    left goes to the others by weight. With sources in the order in which they
    reach that limit, the words per unit of weight are the highest level that
    any split into full and open sources gives. There is one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights))
    full = (epochs * F.col("source_size")).cast("double")
    order = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("full").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (totals.withColumn("weight", weight).withColumn("full", full).withColumn("level", level)
            .withColumn("target", F.least("full", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def _range_of(key: str) -> Column:
    """The range of a 64-bit key: equal parts of the key space, in its order."""
    return F.floor((F.col(key) / 2.0 ** 64 + 0.5) * RANGES).cast("int")


def source_cuts(rows: DataFrame, weights=(3, 1, 2), share: float = 1.5, epochs: int = 2) -> DataFrame:
    """Where each source's budget ends, from rows of (source, size, key).

    Columns: source, source_size, target, whole (epochs taken in full), cut_key
    and cut_words (the document at the cut, and the words it still gives).
    """
    sums = materialize(rows.groupBy("source", _range_of("key").alias("part")).agg(F.sum("size").alias("words")))
    totals = sums.groupBy("source").agg(F.sum("words").alias("source_size"))
    budget = F.round("target").cast("long")
    whole = F.coalesce(F.try_divide(budget, F.col("source_size")).cast("long"), F.lit(0))
    plan = materialize(_targets(totals, weights, share, epochs)
                       .withColumn("whole", whole)
                       .withColumn("rest", budget - F.col("whole") * F.col("source_size")))
    ahead = lambda *order: Window.partitionBy("source").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    done = F.coalesce(F.sum("words").over(ahead("part")), F.lit(0))
    ends = (plan.alias("p").join(sums.withColumn("done", done).alias("s"), F.expr("p.source <=> s.source"))
            .where("rest > done AND rest <= done + words")
            .select("p.source", "part", (F.col("rest") - F.col("done")).alias("rest")))
    last = (rows.alias("r").join(ends.alias("e"), (_range_of("r.key") == F.col("e.part")) & F.expr("r.source <=> e.source"))
            .groupBy("r.source", "key", "rest").agg(F.sum("size").alias("words"), F.count("*").alias("n")))
    cuts = (last.withColumn("done", F.coalesce(F.sum("words").over(ahead("key")), F.lit(0)))
            .where("rest > done AND rest <= done + words")
            .select("source", F.col("key").alias("cut_key"), F.expr("(rest - done) div n").alias("cut_words")))
    # Written, because Spark can split a hot source in a join only when neither side is tied to its partitioning.
    return materialize(plan.alias("p").join(cuts.alias("c"), F.expr("p.source <=> c.source"), "left").select(
        "p.source", "source_size", "target", "whole", "cut_key", "cut_words"))


def mix(docs: DataFrame, weights=(3, 1, 2), share: float = 1.5, epochs: int = 2) -> DataFrame:
    """Every row of ``docs`` as struct ``doc`` with the words that the mix takes of it.

    Columns: doc, size, source_size, target, taken. ``taken`` counts repeats and
    is at most ``epochs`` times the size; over a source it adds up to the
    rounded target. A null or empty text has size 0 and gives nothing; a null
    source is a source of its own. Rows that repeat an id and text share one key
    and, at the cut, share its words evenly.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.size(words_of(text_of("text"))).cast("long").alias("size"),
                       F.col("source"), F.xxhash64("doc_id", "text").alias("key"))
    cuts = source_cuts(rows.select("source", "size", "key"), weights, share, epochs)
    part = (F.when(F.col("key") < F.col("cut_key"), F.col("size"))
            .when(F.col("key") == F.col("cut_key"), F.least("size", "cut_words")).otherwise(F.lit(0)))
    return rows.alias("r").join(cuts.alias("c"), F.expr("r.source <=> c.source"), "left").select(
        "doc", "size", "source_size", "target", (F.col("size") * F.col("whole") + part).alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: one row per copy, the last one cut after its last word.

    Has the columns of ``docs``; ``n_chars``, where there is one, follows the text.
    """
    copies = (mix(docs, **options).where("taken > 0")
              .select("doc", "size", "taken", F.explode(F.expr("sequence(0L, (taken - 1) div size)")).alias("copy")))
    words = F.least("size", F.col("taken") - F.col("copy") * F.col("size"))
    # Each piece is a word with the white space behind it; the first may start with some.
    pieces = F.split(F.col("doc.text"), f"(?<={BLANK})(?=[^ \\t-\\r])")
    lead = F.col("doc.text").rlike(f"^{BLANK}").cast("int")
    text = F.when(words == F.col("size"), F.col("doc.text")).otherwise(
        F.array_join(F.slice(pieces, F.lit(1), words.cast("int") + lead), ""))
    cut = copies.select("doc", text.alias("cut_text"))
    new = {"text": F.col("cut_text"), "n_chars": F.length("cut_text").cast("long")}
    return cut.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
