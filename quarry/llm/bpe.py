"""Byte-level BPE encoding and decoding with a published vocabulary.

A text is split into pieces by the vocabulary's pattern. The merges of a piece
come from a segment tree over its adjacent pairs: a leaf holds the rank of the
pair that starts there, and the root the lowest rank and its leftmost place.
Each merge changes three leaves and the nodes above them, so a piece of n bytes
takes n log n steps however long it is. The trees of all new pieces in a batch
are rows of one array and take their next merge together.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import text_of

#: How byte-level vocabularies split a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: The same for texts of LATIN characters alone, where the standard library's faster classes mean the same.
LATIN_PIECES = re.compile(r" ?[^\W\d_]+|'(?:[stmd]|re|ve|ll)| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
LATIN = re.compile("[\0-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f]*")

#: Pieces whose ids a Python worker remembers; beyond it, it starts afresh.
REMEMBERED = 1 << 18

#: Characters of text whose pieces are held at once.
CHUNK = 1 << 18

#: Stands for the rank of a pair that does not merge.
NONE = 1 << 62


def _byte_names() -> dict[int, str]:
    """The character that stands for each byte in vocabulary files: itself if printable, else one from 256 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class ByteBPE:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, spec: str) -> None:
        """``spec`` is the text of a tokenizer file with a byte-level BPE model."""
        spec = json.loads(spec)
        ids = spec["model"]["vocab"]
        names = _byte_names()
        values = {name: byte for byte, name in names.items()}
        self.bytes_of = {i: bytes(values[c] for c in token) for token, i in ids.items() if all(c in values for c in token)}
        self.byte_ids = np.array([ids[names[b]] for b in range(256)])
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = np.array([ids[left] << 32 | ids[right] for left, right in merges] + [NONE])
        #: Pairs of ids that merge, in order, with their ranks; and the merged id by rank.
        self.ranks = np.argsort(pairs)
        self.pairs = pairs[self.ranks]
        self.merged_ids = np.array([ids[left + right] for left, right in merges])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None
        self.remembered: dict[str, bytes] = {}

    def _leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Rank and place of each pair in one number, so that the smallest is the merge to take."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where((left >= 0) & (right >= 0) & (self.pairs[np.minimum(at, len(self.pairs) - 1)] == pair),
                        self.ranks[np.minimum(at, len(self.pairs) - 1)] << 32 | place, NONE)

    def _merge(self, pieces: list[bytes], size: int) -> list[bytes]:
        """The ids of pieces of at most ``size`` bytes, a power of two."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        # One more place behind each piece stands for what follows its end.
        ids = np.full((len(pieces), size + 1), -1)
        ids[np.arange(size + 1) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, size + 2), (len(pieces), 1))
        before = after - 2
        tree = np.full((len(pieces), 2 * size), NONE)
        tree[:, size:] = self._leaves(ids[:, :-1], ids[:, 1:], np.arange(size))
        for low in (size >> k for k in range(1, size.bit_length())):
            tree[:, low:2 * low] = tree[:, 2 * low:4 * low].reshape(-1, low, 2).min(axis=2)

        row = np.arange(len(pieces))
        while len(row := row[tree[row, 1] != NONE]):
            best = tree[row, 1]
            at = best & 0xFFFFFFFF
            gone = after[row, at]
            following = after[row, gone]
            ids[row, at] = merged = self.merged_ids[best >> 32]
            ids[row, gone] = -1
            after[row, at] = following = np.minimum(following, size)
            before[row, following] = at
            left = before[row, at]
            first = left < 0
            left[first] = at[first]
            tree[row, size + gone] = NONE
            tree[row, size + left] = self._leaves(ids[row, left], merged, left)
            tree[row, size + at] = self._leaves(merged, ids[row, following], at)
            nodes = size + np.stack([left, at, gone])
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[row, nodes] = np.minimum(tree[row, 2 * nodes], tree[row, 2 * nodes + 1])
        kept = ids >= 0
        flat, ends = ids[kept].astype("<u4").tobytes(), 4 * kept.sum(axis=1).cumsum()
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _remember(self, pieces: set[str]) -> None:
        """Merge the pieces that are new."""
        if len(self.remembered) + len(pieces) > REMEMBERED:
            self.remembered.clear()
        width = lambda piece: 1 << max(1, (len(piece[1]) - 1).bit_length())
        new = sorted(((p, p.encode()) for p in pieces if p not in self.remembered), key=width)
        for size, group in groupby(new, width):
            group = list(group)
            self.remembered.update(zip((p for p, _ in group), self._merge([b for _, b in group], size)))

    def _split(self, text: str) -> list[str]:
        """The pieces of a text, special tokens among them."""
        pieces = LATIN_PIECES if LATIN.fullmatch(text) else PIECES
        if not self.special or not self.split_special.search(text):
            return pieces.findall(text)
        return [p for part in self.split_special.split(text)
                for p in ([part] if part in self.special else pieces.findall(part))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as unsigned 32-bit integers; the strings of special tokens become their ids."""
        split = [self._split(text) for text in texts]
        self._remember(set().union(*split) - self.special.keys())
        self.remembered.update((token, np.array(i, "<u4").tobytes()) for token, i in self.special.items())
        return [b"".join(map(self.remembered.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


@lru_cache(4)
def _loaded(spec: str) -> ByteBPE:
    """One encoder per Python worker, which keeps its remembered pieces from task to task."""
    return ByteBPE(spec)


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer file that the driver can open."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: str, decoded: bool = False) -> DataFrame:
    """doc_id, n_tokens and token_ids (little-endian unsigned 32-bit integers) of every document.

    Null and empty texts have no tokens. Each row is encoded by itself and whole.
    With ``decoded``, a column of that name has the text that the ids decode to,
    from the same Python worker, which needs the vocabulary only once.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _loaded(sent.value)
        for frame in frames:
            part = frame["text"].str.len().cumsum() // CHUNK
            for _, rows in frame.groupby(part):
                ids = codec.encode(list(rows["text"]))
                out = {"doc_id": rows["doc_id"], "n_tokens": [len(x) // 4 for x in ids], "token_ids": ids}
                yield pd.DataFrame(out | ({"decoded": [codec.decode(x) for x in ids]} if decoded else {}))

    return docs.select("doc_id", text_of("text").alias("text")).mapInPandas(
        run, "doc_id long, n_tokens long, token_ids binary" + ", decoded string" * decoded)


def decode(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of ``tokens`` with their text in the column ``decoded``; null token_ids give null."""
    sent = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        codec = _loaded(sent.value)
        return ids.map(lambda x: None if x is None else codec.decode(x))

    return tokens.withColumn("decoded", text("token_ids"))


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    return encode(docs, vocabulary, decoded=True).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
