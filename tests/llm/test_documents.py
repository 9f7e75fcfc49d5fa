"""Corpus operators on small tables, against plain-Python versions of what they promise.

All texts are made up for the tests. ``ODD`` holds nulls, empty and very long texts,
repeated rows and columns whose names clash with those that operators add.
"""

import collections
import hashlib
import os
import re

import numpy as np
import pytest

import corpus_pipeline
from quarry.llm import bpe, cuckoo, exact, language, lines, mixing, near, quality

SCHEMA = "doc_id long, text string, lang string, source string, size long, kept string, label string"
LINE = "this line of forty characters or more is on many documents"
PROSE = "the quick brown fox jumps over the lazy dog and runs to the river with a friend of his who is not as fast"
TEXTS = [
    None, "", " \n\t", "one", "one", "o n\ne", PROSE, PROSE + " today", PROSE + "\n", "x " * 5000, PROSE.upper(),
    *[f"{i} {PROSE}\n{LINE}\n  {LINE.upper()} \nend {i}" for i in range(6)], f"{PROSE} {PROSE}", "a b c d e f g h a b c d e f g h",
]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def odd(spark):
    sources = ["b", None, "a", ""]
    rows = [(i, text, ["en", None][i % 2], sources[i % 4], None, None, "x") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame, *columns):
    return {r[0]: tuple(r)[1:] for r in frame.select(*columns).collect()}


def test_quality_counts(odd):
    got = by_id(quality.assess(odd), "doc.doc_id", "n_words", "word_chars", "n_repeat_words", "n_dup_lines", "base_failed")
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        often = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        full = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert got[i] == (len(words), sum(map(len, words)), len(repeated), len(full) - len(set(full)),
                          len(words) < 20 or 100 * len(repeated) > 30 * len(words)), text


def test_quality_keeps_prose_and_drops_lists(spark):
    junk = " | ".join(f"item{i}" for i in range(40))
    rows = spark.createDataFrame([(1, PROSE), (2, junk)], "doc_id long, text string")
    assert by_id(quality.assess(rows), "doc.doc_id", "kept") == {1: (True,), 2: (False,)}


def test_exact_copies(odd):
    groups = collections.defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), hashlib.sha256(body.encode()).hexdigest()) for body, g in groups.items() for _, i in g}
    assert by_id(exact.label_copies(odd), "doc_id", "keep_id", "group_size", "text_sha256") == want
    assert {r.doc_id for r in exact.drop_copies(odd).collect()} == {keep for keep, _, _ in want.values()}


def test_texts_under_one_id_are_judged_each_for_itself(spark):
    """Id 2 has a copy of text 1 and a text of its own; row 3 is there three times."""
    other = " ".join(f"w{i}" for i in range(60))
    rows = [(1, PROSE, "a"), (2, PROSE, "b"), (2, "only here " + other[::-1], "c"), *[(3, other, "d")] * 3, (4, None, "e"), (5, PROSE[::-1], "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    want = sorted(["a", "c", "d", "e", "f"])
    for left in (exact.drop_copies(docs), near.drop_near_copies(docs), near.drop_near_copies(exact.drop_copies(docs))):
        assert left.columns == docs.columns and sorted(r.source for r in left.collect()) == want
    groups = sorted((r.doc_id, r.component_id) for r in near.near_groups(docs).collect())
    assert groups == [(1, 1), (2, 1), (2, 2), (3, 3), (3, 3), (3, 3), (4, 4), (5, 5)]


def test_lines_go_only_from_the_text_that_holds_them(spark):
    own = "a line of more than forty characters that one text has"
    rows = [(i, f"{LINE}\n{i}") for i in range(6)] + [(0, f"{own}\nx"), (0, f"{LINE}\n0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = lines.drop_common_lines(docs, lines.build_index(docs))
    assert sorted(r.kept_text for r in got.collect()) == sorted(["0", "0", "1", "2", "3", "4", f"{LINE}\n5", f"{own}\nx"])


def test_common_lines_stay_once_and_come_back(odd):
    index = lines.build_index(odd)
    got = by_id(lines.drop_common_lines(odd, index), "doc.doc_id", "n_dropped", "kept_text")
    holders = range(11, 17)
    for i, text in enumerate(TEXTS):
        if i in holders and i != 16:
            own = text.split("\n")
            assert got[i] == (2, f"{own[0]}\n{own[3]}")
        else:
            assert got[i] == (0, text or "")
    gone, left = odd.where("doc_id = 16"), odd.where("doc_id <> 16")
    less = lines.remove_documents(index, gone, left)
    assert sum(n for n, _ in by_id(lines.drop_common_lines(left, less), "doc.doc_id", "n_dropped", "kept_text").values()) == 8
    less = lines.remove_documents(less, left.where("doc_id = 15"), left.where("doc_id <> 15"))
    assert lines.drop_common_lines(left, less).where("n_dropped > 0").isEmpty()
    again = lines.add_documents(less, odd.where("doc_id IN (15, 16)"))
    assert by_id(lines.drop_common_lines(odd, again), "doc.doc_id", "n_dropped", "kept_text") == got


def test_cuckoo_filter():
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 60_000)
    table = cuckoo.empty(40_000)
    assert cuckoo.insert(table, keys[:40_000])
    assert cuckoo.contains(table, keys[:40_000]).all() and cuckoo.contains(table, keys[40_000:]).mean() < 0.001
    cuckoo.delete(table, keys[:20_000])
    assert cuckoo.contains(table, keys[20_000:40_000]).all() and cuckoo.contains(table, keys[:20_000]).mean() < 0.01


def test_near_copies_match_all_pairs(spark, odd):
    rng = np.random.default_rng(2)
    rows = []
    for group in range(12):
        words = [f"w{x}" for x in rng.integers(0, 500, 120)]
        for copy in range(6):
            changed = list(words)
            for at in rng.integers(0, 120, copy):
                changed[at] = f"n{rng.integers(0, 10**6)}"
            rows.append((len(rows), " ".join(changed)))
    for docs, texts in ((spark.createDataFrame(rows, "doc_id long, text string"), dict(rows)), (odd, dict(enumerate(TEXTS)))):
        sets = {i: set(near.shingles(text or "", 3).tolist()) for i, text in texts.items()}
        label = {i: i for i in sets}
        for _ in sets:
            for a in sets:
                for b in sets:
                    if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                        label[a] = label[b] = min(label[a], label[b])
        assert by_id(near.label_near_copies(docs), "doc_id", "n_shingles", "component_id") == {i: (len(s), label[i]) for i, s in sets.items()}


def test_near_copies_within_a_large_family(spark):
    """Every text has one near copy; all 800 come from one base and often meet in the same buckets."""
    rng = np.random.default_rng(3)

    def edited(words):
        out = list(words)
        for at in rng.choice(np.arange(2, 198, 4), 5, replace=False):
            out[at] = f"n{rng.integers(0, 10**9)}"
        return out

    base, rows = [f"w{i}" for i in range(200)], []
    for i in range(0, 800, 2):
        text = edited(base)
        rows += [(i, " ".join(text)), (i + 1, " ".join(edited(text)))]
    got = by_id(near.label_near_copies(spark.createDataFrame(rows, "doc_id long, text string")), "doc_id", "component_id")
    assert got == {i: (i - i % 2,) for i in range(800)}


def test_mix_meets_every_budget(odd):
    rows = mixing.mix(odd).select("doc.source", "doc.text", "size", "target", "taken").collect()
    taken, target = collections.Counter(), {}
    for r in rows:
        assert r["size"] == len(WORD.findall(r.text or "")) and 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert len(rows) == len(TEXTS) and all(abs(taken[s] - target[s]) <= 1 for s in target)
    texts = mixing.mixed_documents(odd)
    assert texts.columns == odd.columns
    words = collections.Counter()
    for r in texts.collect():
        words[r.source] += len(WORD.findall(r.text))
    assert words == +taken


def test_language_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    rows = language.label_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97 and all(0 <= r.score <= 1 for r in rows)


def test_language_without_letters(odd):
    got = by_id(language.label_languages(odd), "doc_id", "lang_pred")
    assert [got[i][0] for i in (0, 1, 2)] == ["und"] * 3 and got[6][0] == "en"


def test_language_equals_plain_ranking(spark):
    def ranked(texts):
        count = collections.Counter()
        for text in texts:
            clean = " " + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) + " "
            count.update(clean[i:i + n] for n in (1, 2, 3) for i in range(len(clean) - n + 1) if clean[i:i + n] != " ")
        # Equal counts go by code, in which a longer n-gram is larger.
        code = lambda gram: sum(ord(c) << 21 * i for i, c in enumerate(reversed(gram)))
        return count, code

    texts = {"en": [PROSE, "an apple a day"], "xx": ["zyx wvu zyx", "vuts zy zy"]}
    rows = [(i, text, lang) for i, (lang, text) in enumerate((lang, text) for lang, own in texts.items() for text in own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = {}
    for lang, own in texts.items():
        count, code = ranked([" ".join(own)])
        profiles[lang] = {g: i for i, g in enumerate(sorted(count, key=lambda g: (-count[g], -code(g))))}
    for row in language.predict(docs, language.learn(docs)).collect():
        count, code = ranked([row.doc.text])
        mine = sorted(count, key=lambda g: (-count[g], code(g)))
        away = {lang: sum(abs(p[g] - i) if g in p else language.PROFILE for i, g in enumerate(mine)) for lang, p in profiles.items()}
        assert row.lang_pred == min(away, key=away.get) == row.doc.lang
        assert row.score == pytest.approx(1 - min(away.values()) / (language.PROFILE * len(mine)), abs=0.02)


def test_language_samples_are_bounded_and_hold_every_language(spark):
    rows = [(i, PROSE, "en") for i in range(300)] + [(i, f"zyx wvu {'y' * (i % 40)}", "xx") for i in range(300, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sizes = {r["lang"]: r["count"] for r in language._sample(docs, "lang", 25).groupBy("lang").count().collect()}
    assert sizes == {"en": 1, "xx": 25}
    signs = spark.createDataFrame([(1, "\u00bd \u00b2 \u2167 12"), (2, "the lazy dog")], "doc_id long, text string")
    assert by_id(language.predict(signs, language.learn(docs)), "doc.doc_id", "lang_pred") == {1: ("und",), 2: ("en",)}


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_tokens_equal_the_library(vocabulary):
    tokenizers = pytest.importorskip("tokenizers")
    texts = [t or "" for t in TEXTS] + ["a" * 3000, "été 😀 don't ²³ Ⅷ 12\x1c\x85 ", "<|endoftext|>x <|endoftext|>", "\r\n\n  x  \n "]
    library = tokenizers.Tokenizer.from_str(vocabulary)
    codec = bpe.ByteBPE(vocabulary)
    for text, ids in zip(texts, codec.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text


def test_tokens_round_trip(odd, vocabulary):
    got = by_id(bpe.decode(bpe.encode(odd, vocabulary), vocabulary), "doc_id", "decoded")
    assert got == {i: (text or "",) for i, text in enumerate(TEXTS)}


def test_pipeline_returns_what_its_tokens_decode_to(spark, odd):
    got = by_id(corpus_pipeline.tokenize(spark, odd, ""), "doc_id", "decoded")
    assert got == {i: (text or "",) for i, text in enumerate(TEXTS)}


def test_tables_without_rows(none, vocabulary):
    results = [quality.assess(none), exact.label_copies(none), lines.label_common_lines(none), near.label_near_copies(none),
               mixing.mix(none), mixing.mixed_documents(none), language.label_languages(none), bpe.round_trip(none, vocabulary)]
    assert [r.count() for r in results] == [0] * len(results)
