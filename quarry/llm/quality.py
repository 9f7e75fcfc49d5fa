"""Quality rules: a table of thresholds, compiled into one projection.

Each rule bounds one measure of a text. Their counts are computed with
Spark's own expressions, and :func:`assess` adds the names of the rules that a
text breaks. There is no shuffle and no user function, so the work is
one pass over the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import BLANK, let, text_of, words_of

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine für ist im mit nicht und von zu "
    "au avec dans de du elle est et la le les pas pour que qui sur un une "
    "al con del el en es las los no para por se su y"
).split()

#: Words per window when looking for passages that a text repeats.
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A text passes when ``at_least <= measure <= at_most``; None leaves a side open."""

    name: str
    measure: str
    at_least: float | None = None
    at_most: float | None = None


#: Rules that hold for any corpus, whatever its language.
BASE_RULES = (
    Rule("too_short", "n_words", at_least=20),
    Rule("repeats_itself", "repeat_ratio", at_most=0.30),
)

#: Rules on what running prose looks like.
PROSE_RULES = (
    Rule("word_length", "mean_word_chars", at_least=2, at_most=20),
    Rule("symbols", "symbol_ratio", at_most=0.30),
    Rule("shouting", "exclamation_ratio", at_most=0.50),
    Rule("no_stop_words", "stop_word_ratio", at_least=0.01),
    Rule("duplicate_lines", "dup_line_ratio", at_most=0.50),
)


def _windows(parts: Column, apart: int, times: int) -> Column:
    """Hashes of every window that joins ``times`` of the parts, ``apart`` places from each other."""
    span = (times - 1) * apart
    starts = F.sequence(F.lit(0), F.size(parts) - 1 - span)
    return F.when(F.size(parts) > span, F.transform(
        starts, lambda i: F.xxhash64(*[F.get(parts, i + k * apart) for k in range(times)]))
    ).otherwise(F.array().cast("array<bigint>"))


def _repeat_words(words: Column) -> Column:
    """Words inside windows of WINDOW words that the text holds twice or more.

    A text that repeats a window repeats half of it too, so most texts stop
    after their half windows.
    """
    half = WINDOW // 2
    unique = lambda x: F.size(F.array_distinct(x)) == F.size(x)
    whole = lambda halves: let(_windows(halves, half, 2), lambda w: F.when(unique(w), 0).otherwise(_covered_words(w)))
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return let(let(hashed, lambda h: _windows(h, 1, half)), lambda x: F.when(unique(x), 0).otherwise(whole(x)))


def _covered_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more, the first time included."""
    def starts_of(ordered):
        same = F.filter(ordered, lambda s, i: (
            F.coalesce(F.get(ordered, i - 1)["hash"] == s["hash"], F.lit(False))
            | F.coalesce(F.get(ordered, i + 1)["hash"] == s["hash"], F.lit(False))))
        return F.sort_array(F.transform(same, lambda s: s["at"]))

    def covered(at):
        # Each start covers the words up to the next start, at most a window.
        spans = F.transform(at, lambda a, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - a, F.lit(WINDOW))))
        return F.aggregate(spans, F.lit(0), lambda total, n: total + n)

    placed = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    return let(F.sort_array(placed), lambda ordered: let(starts_of(ordered), covered))


def _counts(text: Column) -> Column:
    """The counts that rules are built on, as a struct."""
    def of_words(words):
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            _repeat_words(words).cast("long").alias("n_repeat_words"))

    def of_lines(lines):
        return F.struct(F.size(lines).cast("long").alias("n_lines"),
                        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    return F.struct(
        let(words_of(text), of_words).alias("words"), let(lines, of_lines).alias("lines"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, "[^!]+", "")).cast("long").alias("n_exclamations"),
        # Spark would copy these expressions into a later filter, once for each use,
        # were it not for a value that it may compute only once.
        F.monotonically_increasing_id().alias("row"))


def _broken(rules, value) -> Column:
    """Names of the rules that the measures break."""
    def breaks(rule):
        x = value[rule.measure]
        low = x < rule.at_least if rule.at_least is not None else F.lit(False)
        high = x > rule.at_most if rule.at_most is not None else F.lit(False)
        return F.when(low | high, F.lit(rule.name))
    return F.array_compact(F.array(*[breaks(r) for r in rules])) if rules else F.array().cast("array<string>")


def assess(docs: DataFrame, text_col: str = "text", base=BASE_RULES, rules=PROSE_RULES) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with its measures and the rules it breaks.

    Columns: doc, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, broken. A null or empty text has no words and so breaks
    the length rule. Repeated rows are judged alike. Other columns of the input
    stay inside ``doc`` and cannot clash.
    """
    read = (docs.select(F.struct("*").alias("doc"), _counts(text_of(text_col)).alias("m"))
            .select("doc", "m.words.*", "m.lines.*", "m.n_symbols", "m.n_exclamations"))
    per_word = lambda n: F.col(n) / F.greatest("n_words", F.lit(1))
    value = {
        "n_words": F.col("n_words"),
        "repeat_ratio": per_word("n_repeat_words"),
        "mean_word_chars": per_word("word_chars"),
        "symbol_ratio": per_word("n_symbols"),
        "exclamation_ratio": per_word("n_exclamations"),
        "stop_word_ratio": per_word("n_stop_words"),
        "dup_line_ratio": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }
    judged = read.select("doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         _broken(base, value).alias("broken_base"), _broken(rules, value).alias("broken_rules"))
    failed = F.size("broken_base") > 0
    return judged.select("doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.size("broken_rules") == 0)).alias("kept"),
                         F.concat("broken_base", "broken_rules").alias("broken"))
