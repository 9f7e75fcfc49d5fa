"""Phrases whose words go together more often than chance, per language.

Texts are dealt into blocks, each a shard with its own FM-index over word numbers.
The first pass lists the words and word pairs of every block and adds up their
counts, so that each block learns which of its pairs are frequent in all texts. A
longer phrase can only be frequent where all its pairs are. The second pass indexes
what is left in both directions and grows phrases to the right and to the left in
turn, while their intervals in both indexes are kept. Counts travel as packed arrays of
hashes; what is frequent in the end is spelled out by one of the blocks that hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_dir
from .fmindex import FMIndex
from .tables import Workspace, written
from .text import text_of

#: Characters of text in a block; a longer text is a block of its own.
BLOCK_CHARS = 4 << 20

#: Characters of all texts per bucket in which the counts of pairs are added up.
BUCKET_CHARS = 16 << 20

#: A-Z in lower case, and one mark for all characters that end a piece of text.
READ = bytes.maketrans(b",;:!?\n\x0b\x0c\r" + bytes(range(65, 91)), b"." * 9 + bytes(range(97, 123)))

BLOCKS = "lang string, block long, bucket int, content binary, words binary"
PHRASES = "lang string, words array<long>, word string, n long"


def tokenize(texts: list[str]) -> tuple[np.ndarray, list[bytes]]:
    """All words as numbers from 1, with 0 behind each piece of text, and the word of each number (0: a dot)."""
    tokens = b" . ".join([b".", *(text.encode().translate(READ).replace(b".", b" . ") for text in texts), b""]).split()
    coded = pa.array(tokens, pa.binary()).dictionary_encode()
    ids = coded.indices.to_numpy()
    # Pieces without words are left out.
    return ids[1:][(ids[1:] > 0) | (ids[:-1] > 0)], coded.dictionary.to_pylist()


def _word_keys(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _phrase_keys(words: np.ndarray) -> np.ndarray:
    """One hash per row of word hashes; a single word keeps its own."""
    keys = words[:, 0]
    for column in words.T[1:]:
        keys = (keys * np.uint64(0x9E3779B97F4A7C15)) ^ column
        keys = (keys ^ keys >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        keys ^= keys >> np.uint64(29)
    return keys


def pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted 64-bit keys with their counts: the steps between keys, byte by byte, as those at the top are mostly 0."""
    planes = lambda numbers: numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return zstandard.compress(planes(np.diff(keys, prepend=np.uint64(0))) + planes(counts), 1)


def unpack(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts of :func:`pack`."""
    planes = np.frombuffer(zstandard.decompress(content), np.uint8).reshape(2, 8, -1)
    steps, counts = (np.ascontiguousarray(half.T).view("<u8").ravel() for half in planes)
    return steps.cumsum(dtype=np.uint64), counts


def _rows(lang: str, block: int, symbols: np.ndarray, words: list[bytes], keys: np.ndarray, counts: np.ndarray, buckets: int) -> list[tuple]:
    """One block as rows of BLOCKS: its text (``bucket`` -1), and the counts of its phrases by ranges of their keys."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    edges = [*np.searchsorted(keys, np.array([(i << 64) // buckets for i in range(buckets)], np.uint64)).tolist(), len(keys)]
    return [(lang, block, -1, zstandard.compress(symbols.astype("<i4").tobytes()), zstandard.compress(b" ".join(words))),
            *((lang, block, i, pack(keys[a:b], counts[a:b]), None) for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b)]


def _blocks(docs: DataFrame, buckets: int) -> DataFrame:
    """The texts in blocks, with the counts of their words and pairs."""
    def block(lang: str, number: int, texts: list[str]) -> pd.DataFrame:
        symbols, words = tokenize(texts)
        found, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        if len(symbols):
            index, keys = FMIndex(symbols, 2), _word_keys(words)
            owner, symbol, low, high = index.distinct(index.first[1:-1], index.first[2:])
            pair = symbol > 0
            found = np.concatenate([keys[1:], _phrase_keys(np.column_stack([keys[symbol[pair]], keys[owner[pair] + 1]]))])
            counts = np.concatenate([np.diff(index.first)[1:], (high - low)[pair]])
        return pd.DataFrame(_rows(lang, number, symbols, words, found, counts, buckets), columns=["lang", "block", "bucket", "content", "words"])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[str, list[str]] = {}
        sizes: dict[str, int] = {}
        number = TaskContext.get().partitionId() << 32
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                waiting.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text)
                if sizes[lang] >= BLOCK_CHARS or sum(sizes.values()) >= 4 * BLOCK_CHARS:
                    largest = max(sizes, key=sizes.get)
                    del sizes[largest]
                    yield block(largest, number, waiting.pop(largest))
                    number += 1
        for lang, texts in waiting.items():
            yield block(lang, number, texts)
            number += 1

    return docs.mapInPandas(run, BLOCKS)


def _frequent(blocks: DataFrame, least: int, once: bool) -> DataFrame:
    """The frequent phrases with their counts in all blocks, packed for every block that holds them, or for one of those."""
    def run(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.sort_values("block")
        own = [unpack(content) for content in bucket["content"]]
        every = np.concatenate([keys for keys, _ in own])
        order = np.argsort(every, kind="stable")
        begins = np.flatnonzero(np.append(True, np.diff(every[order]) != 0))
        sums = np.add.reduceat(np.concatenate([counts for _, counts in own])[order], begins)
        # The empty phrase stands for all words and always counts.
        often = (sums >= least) | (every[order[begins]] == 0)
        keys, sums, first = every[order[begins[often]]], sums[often], order[begins[often]]
        content, passed = [], 0
        for mine, _ in own:
            if once:
                here = (first >= passed) & (first < passed + len(mine))
            else:
                here = np.isin(keys, mine, assume_unique=True)
            content.append(pack(keys[here], sums[here]) if here.any() else None)
            passed += len(mine)
        return bucket[["block"]].assign(content=content).dropna()

    return (blocks.where("bucket >= 0").select("lang", "bucket", "block", "content")
            .groupBy("lang", "bucket").applyInPandas(run, "block long, content binary"))


def grow(symbols: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All phrases of 2 to ``longest`` words, by length: their words and counts."""
    # One index lets phrases grow to the left, the other, over the words in reverse, to the right.
    indexes = FMIndex(np.append(symbols[:-1][::-1], 0), longest), FMIndex(symbols, longest)
    words = np.arange(1, len(indexes[0].first) - 1)[:, None]
    low, size = [index.first[1:-1] for index in indexes], np.diff(indexes[0].first)[1:]
    for step in range(longest - 1):
        side = step % 2
        owner, symbol, begin, end = indexes[side].distinct(low[side], low[side] + size)
        size = end - begin
        # In the other index, the extensions of a phrase lie within its interval, in the order of the new word.
        passed = size.cumsum() - size
        other = low[1 - side][owner] + passed - passed[np.searchsorted(owner, owner)]
        goes_on = symbol > 0
        owner, symbol, size = owner[goes_on], symbol[goes_on], size[goes_on]
        if not len(size):
            return
        low[side], low[1 - side] = begin[goes_on], other[goes_on]
        words = np.column_stack([symbol, words[owner]] if side else [words[owner], symbol])
        yield words, size


def _known(keys: np.ndarray, often: np.ndarray) -> np.ndarray:
    """Which of the keys are in a sorted list."""
    return often[np.minimum(np.searchsorted(often, keys), len(often) - 1)] == keys if len(often) else np.zeros(len(keys), bool)


def _read(texts: pd.DataFrame, replies: pd.DataFrame) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
    """Text and words of a block, and the phrases that it was told, in order of their keys."""
    content, words = texts["content"].iloc[0], texts["words"].iloc[0]
    told = [unpack(x) for x in replies["content"]] or [(np.empty(0, np.uint64),) * 2]
    keys, counts = (np.concatenate(column) for column in zip(*told))
    order = np.argsort(keys)
    return np.frombuffer(zstandard.decompress(content), "<i4"), zstandard.decompress(words).split(b" "), keys[order], counts[order]


def _narrow(longest: int, buckets: int):
    """A function that cuts the text of a block at its rare pairs, and counts all phrases in what is left."""
    def run(texts: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        symbols, words, often, _ = _read(texts, replies)
        keys = _word_keys(words)
        counts = np.bincount(symbols, minlength=len(words))
        good = _known(keys, often)
        good[0] = False
        pair = np.append(good[symbols[:-1]] & good[symbols[1:]], False)
        at = np.flatnonzero(pair)
        pair[at] = _known(_phrase_keys(np.column_stack([keys[symbols[at]], keys[symbols[at + 1]]])), often)
        kept = pair | np.append(False, pair[:-1])[:len(pair)]
        cut = np.column_stack([symbols, np.zeros_like(symbols)])[np.column_stack([kept, kept & ~pair])] if len(symbols) else symbols
        grown = [(_phrase_keys(keys[phrase]), size) for phrase, size in grow(cut, longest)] if len(cut) else []
        found = [(np.zeros(1, np.uint64), counts[1:].sum(keepdims=True)), (keys[good], counts[good]), *grown]
        rows = _rows(texts["lang"].iloc[0], texts["block"].iloc[0], cut, words, *(np.concatenate(x) for x in zip(*found)), buckets)
        return pd.DataFrame(rows, columns=["lang", "block", "bucket", "content", "words"])

    return run


def _spell(longest: int):
    """A function that gives the words of the phrases which a block was told, see PHRASES."""
    def run(texts: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        symbols, words, often, counts = _read(texts, replies)
        keys, rows = _word_keys(words), []
        if len(often) and often[0] == 0:
            rows.append(([], None, counts[0]))
        single = np.flatnonzero(_known(keys, often) & (np.arange(len(words)) > 0))
        levels = [single[:, None], *(phrases for phrases, _ in (grow(symbols, longest) if len(symbols) and len(often) else ()))]
        for level in levels:
            found = _phrase_keys(keys[level])
            here = _known(found, often)
            total = counts[np.searchsorted(often, found[here])]
            text = [words[i].decode() for i in level[here, 0]] if level.shape[1] == 1 else [None] * int(here.sum())
            rows += zip(keys[level[here]].view(np.int64).tolist(), text, total.tolist())
        return pd.DataFrame(rows, columns=["words", "word", "n"]).assign(lang=texts["lang"].iloc[0])

    return run


def count_phrases(docs: DataFrame, least: int = 100, longest: int = 5) -> DataFrame:
    """The phrases of up to ``longest`` words that occur ``least`` times in a language.

    Columns: lang, words (a 64-bit hash per word), word (the text of a single word) and n.
    A phrase without words has the number of all words. Null langs are ``und``, null texts empty.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_of("text").alias("text"))
    buckets = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // BUCKET_CHARS

    def with_replies(blocks: DataFrame, once: bool):
        return blocks.where("bucket < 0").groupBy("block").cogroup(_frequent(blocks, least, once).groupBy("block"))

    with Workspace(docs.sparkSession, "phrases") as work:
        blocks = work.write(_blocks(texts, buckets))
        narrow = work.write(with_replies(blocks, once=False).applyInPandas(_narrow(longest, buckets), BLOCKS))
        return written(with_replies(narrow, once=True).applyInPandas(_spell(longest), PHRASES), run_dir(docs.sparkSession, "phrase-counts"))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, first: int = 2000) -> DataFrame:
    """The ``first`` phrases of each language whose parts meet most often against chance.

    A phrase is cut in two where that makes the lowest score, floor(1000 * a * n / (l * r)): its
    count and that of all words against the counts of both parts. Phrases that only occur within
    one longer phrase are left out. Columns: lang, rank, phrase, a, l, r, n, score.
    """
    counts = count_phrases(docs, least, longest)
    totals = counts.where(F.size("words") == 0).select("lang", F.col("n").alias("total"))
    size = F.size("words")
    # If a longer phrase holds all occurrences of a phrase, so does one with a single word more, before or behind.
    holders = (counts.where(size > 2).select("lang", "n", F.explode(F.array(
        F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words")))
    phrases = counts.where(size > 1).join(holders, ["lang", "words", "n"], "left_anti").select("lang", "words", F.col("n").alias("a"))
    part = lambda side: counts.select("lang", F.col("words").alias(side), F.col("n").alias(side[0]))
    cuts = (phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .select("*", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("right"))
            .join(part("left"), ["lang", "left"]).join(part("right"), ["lang", "right"]).join(totals, "lang"))
    whole = lambda column: F.col(column).cast("decimal(19,0)")
    score = F.expr("(CAST(1000 AS DECIMAL(4,0)) * a * total) DIV (l * r)")
    scored = (cuts.withColumns({name: whole(name) for name in ("a", "l", "r", "total")}).withColumn("score", score)
              .groupBy("lang", "words", "a", "total").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    names = counts.where(F.size("words") == 1).select("lang", F.col("words")[0].alias("id"), "word")
    spelled = (scored.select("lang", "words", F.posexplode("words").alias("place", "id")).join(names, ["lang", "id"])
               .groupBy("lang", "words").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("spelled"))
               .select("lang", "words", F.array_join("spelled.word", " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    long = lambda column, name: F.col(column).cast("long").alias(name)
    return (scored.join(spelled, ["lang", "words"])
            .select("lang", "phrase", long("a", "a"), long("cut.l", "l"), long("cut.r", "r"), long("total", "n"), long("cut.score", "score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
