"""Repairs of conversations against all edit sequences. The conversations are made up for the tests."""

import hashlib
import itertools
import re

import pytest

from quarry.llm import roles

SHAPE = re.compile(r"(s?(ua)+)?")
NAMES = {"s": "system", "u": "user", "a": "assistant"}


def cheapest(rows):
    """(cost, audit, repaired lines) by trying every edit. Two inserted turns cost more than to delete up to four."""
    best = None
    places = len(rows) + 1
    for gaps in [[""] * places, *([""] * i + [turn] + [""] * (places - 1 - i) for i in range(places) for turn in "ua")]:
        for edits in itertools.product("KDua", repeat=len(rows)):
            cost, audit, lines = 5 * sum(map(len, gaps)), "I" * len(gaps[0]), [NAMES[i] + ":" for i in gaps[0]]
            for (role, text, fault), edit, gap in zip(rows, edits, gaps[1:]):
                if edit != "D" and fault in ("blank", "duplicate"):
                    break
                cost += {"K": 0, "D": 2}.get(edit, 1) + 5 * (fault == "truncated" and edit != "D")
                audit += {"K": "K", "D": "D"}.get(edit, "R") + "I" * len(gap)
                lines += [] if edit == "D" else [f"{NAMES.get(edit, role)}:{text}"]
                lines += [NAMES[i] + ":" for i in gap]
            else:
                if SHAPE.fullmatch("".join(line[:1] for line in lines)) and (best is None or (cost, audit) < best[:2]):
                    best = cost, audit, lines
    return best


@pytest.mark.parametrize("length", range(4))
def test_cheapest_edits(length):
    turns = [("system", "S.", None), ("user", "U.", None), ("assistant", "A", "truncated"), ("assistant", "B.", None), ("", "x", "duplicate")]
    for rows in itertools.product(turns, repeat=length):
        repair = roles.Repair()
        for role, text, fault in rows:
            repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")
        cost, edits = repair.finish()
        lines = [f"{e.role}:{e.text}" for e in edits if e.kind != "D"]
        assert (cost, "".join(e.kind for e in edits), lines) == cheapest(rows), rows


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations(spark):
    rows = [(1, 1, "user", "Hi.", "x"), (1, 2, "assistant", "Hello!", "x"), (1, 5, "user", "Hi.", "x"), (1, 5, "assistant", " \n", "x"),
            (2, None, None, None, "x"), (3, 0, "assistant", "Yes", "x"), (3, 0, "assistant", "Yes", "x"),
            (None, 3, "system", "Be kind. ", "x"), (None, 4, "user", "Why?", "x"), (None, 6, "user", "Because.", "x")]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost string")
    got = {r.conv_id: tuple(r)[1:] for r in roles.repair_conversations(messages).collect()}
    assert got == {
        1: (4, 2, 1, 1, 0, 1, 4, "KKDD", sha("user:Hi.\nassistant:Hello!")),
        2: (1, 0, 1, 0, 0, 0, 2, "D", sha("")), 3: (2, 0, 0, 1, 1, 1, 4, "DD", sha("")),
        None: (3, 1, 0, 0, 0, 1, 1, "KKR", sha("system:Be kind. \nuser:Why?\nassistant:Because."))}
    turns = roles.repaired_turns(messages).where("conv_id IS NULL").orderBy("place").collect()
    assert [(t.place, t.edit, t.role, t.text) for t in turns] == [
        (0, "K", "system", "Be kind. "), (1, "K", "user", "Why?"), (2, "R", "assistant", "Because.")]
    assert roles.repair_conversations(messages.limit(0)).isEmpty() and roles.repaired_turns(messages.limit(0)).isEmpty()


def test_long_conversations_are_settled_on_the_way(spark):
    rows = [(7, i, "user" if i % 2 == 0 or i == 501 else "assistant", f"{i}.") for i in range(3000)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    row = roles.repair_conversations(messages).first()
    assert (row.n_turns, row.cost, row.illegal, row.audit) == (3000, 1, 2, "K" * 501 + "R" + "K" * 2498)
    lines = [f"{'user' if i % 2 == 0 else 'assistant'}:{i}." for i in range(3000)]
    assert row.repaired_sha256 == sha("\n".join(lines)) and roles.repaired_turns(messages).count() == 3000
