"""Repeated passages and collocations against plain-Python versions. All texts are made up for the tests."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from quarry.llm import passages, phrases
from quarry.llm.fmindex import FMIndex

SCHEMA = "doc_id long, text string, lang string, spans string, n long, anchor string, words string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choice("ab cd Ef gh. i,j kl\tm no! pq rs\nt".split(" ")) for _ in range(n))
    shared = [some(60) for _ in range(4)]
    out = [None, "", " \n\t", "x", some(34), "y " * 3000, shared[0], shared[0], shared[0] + " end", "Café naïve " * 30]
    for _ in range(40):
        out.append(" ".join([some(rng.randrange(50)), rng.choice(shared), some(rng.randrange(50)), rng.choice(shared)[:200]]))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, ["en", None, "fr"][i % 3], "x", 1, "x", "x") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[20], (20, "another text", "en", "x", 1, "x", "x")], SCHEMA).cache()


def test_index_finds_repeated_matches_and_extensions():
    rng = np.random.default_rng(1)
    for _ in range(60):
        pieces = [rng.integers(1, 4, rng.integers(0, 9)) for _ in range(rng.integers(1, 8))]
        symbols = np.concatenate([np.append(piece, 0) for piece in pieces])
        often = collections.Counter(tuple(p[i:j]) for p in pieces for i in range(len(p)) for j in range(i + 1, len(p) + 1))
        longest = [max([0, *(j - i for j in range(i + 1, len(p) + 1) if often[tuple(p[i:j])] > 1)]) for p in pieces for i in range(len(p) + 1)]
        ends, sizes = np.flatnonzero(symbols == 0), np.array([len(p) for p in pieces])
        assert FMIndex(symbols, 16, matching=True).matching_statistics(symbols, ends, sizes).tolist() == longest
        found = {tuple(words): int(n) for level in phrases.grow(symbols, 4) for words, n in zip(*level)}
        assert found == {words: n for words, n in often.items() if 2 <= len(words) <= 4}


@pytest.mark.parametrize("crowd, shard", [(2000, 1_500_000), (2, 3000)])
def test_repeated_passages(docs, monkeypatch, crowd, shard):
    monkeypatch.setattr(passages, "CROWD", crowd)
    monkeypatch.setattr(passages, "SHARD_WORDS", shard)
    rows = [(r.doc_id, (r.text or "").encode().split()) for r in docs.collect()]
    windows = collections.Counter(tuple(words[i:i + 35]) for _, words in rows for i in range(len(words) - 34))
    want = []
    for doc_id, words in rows:
        gone = {i + j for i in range(len(words) - 34) if windows[tuple(words[i:i + 35])] > 1 for j in range(35)}
        kept = b" ".join(word for i, word in enumerate(words) if i not in gone)
        want.append((doc_id, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, passages.label_repeated_passages(docs).collect())) == sorted(want)


def test_very_long_texts(spark):
    long = " ".join(map(str, range(600_000)))
    rows = spark.createDataFrame([(1, long), (2, long[-2000:])], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_removed) for r in passages.label_repeated_passages(rows).collect()}
    n = len(long[-2000:].split())
    # The shorter text starts within a word, which is repeated nowhere.
    assert got == {1: (600_000, n - (long[-2001] != " ")), 2: (n, n - (long[-2001] != " "))}


@pytest.mark.parametrize("least, block", [(10, 8 << 20), (25, 3000)])
def test_collocations(docs, monkeypatch, least, block):
    monkeypatch.setattr(phrases, "BLOCK_CHARS", block)
    monkeypatch.setattr(phrases, "BUCKET_CHARS", 4 * block)
    often, total = collections.defaultdict(collections.Counter), collections.Counter()
    for row in docs.collect():
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda c: c[0].lower(), row.text or "")):
            words = re.findall("[^ \t]+", piece)
            total[row.lang or "und"] += len(words)
            often[row.lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    want = []
    for lang, count in often.items():
        found = [p for p in count if len(p) > 1 and count[p] >= least]
        inner = {q[i:j] for q in found for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and count[q] == count[q[i:j]]}
        rows = []
        for p in set(found) - inner:
            score, k = min((1000 * count[p] * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        want += [(lang, i + 1, text.decode(), -a, left, right, total[lang], -score)
                 for i, (score, a, text, left, right) in enumerate(sorted(rows)[:30])]
    assert sorted(map(tuple, phrases.collocations(docs, least, first=30).collect())) == sorted(want) and want


def test_no_documents(docs):
    none = docs.limit(0)
    assert passages.label_repeated_passages(none).isEmpty() and phrases.collocations(none).isEmpty()
