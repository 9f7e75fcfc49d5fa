"""Repairs the turn structure of conversations with a generalised LR parser.

A conversation is well formed when it is empty, or one optional system turn and then
pairs of user and assistant turns. The parser follows all ways to edit the turns into
that shape at once: turns can be kept, deleted or given another role, and empty turns
can be inserted. Stacks share their lower parts, and of equal stacks only the cheapest
goes on, with the edits whose initials come first in ASCII order among equals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text import text_of

#: The LR(0) table of: start -> empty | talk | s talk, talk -> pair | talk pair, pair -> u a.
GOTO = {(0, "s"): 1, (0, "u"): 5, (1, "u"): 5, (2, "u"): 5, (3, "u"): 5, (5, "a"): 6, (0, "pair"): 4, (1, "pair"): 4,
        (2, "pair"): 7, (3, "pair"): 7, (0, "talk"): 2, (1, "talk"): 3}
REDUCE = {6: ("pair", 2), 4: ("talk", 1), 7: ("talk", 2)}
COMPLETE = {0, 2, 3}

#: What the edits cost. A truncated turn that stays costs UNFINISHED more.
KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 1, 2, 5, 5

#: Roles that edits can give.
ROLES = {"u": "user", "a": "assistant"}

#: Turns after which the parser looks for edits that can no longer change.
SETTLE = 256

RESULT = ("conv_id long, n_turns long, gaps long, blank long, duplicate long, truncated long, illegal long, "
          "cost long, audit string, repaired_sha256 string")
TURNS = "conv_id long, place long, edit string, role string, text string"


def shift(stack: tuple, symbol: str) -> tuple | None:
    """The stack after a role's initial, with all reductions done; None where the grammar forbids it."""
    state = GOTO.get((stack[0], symbol))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        symbol, length = REDUCE[stack[0]]
        for _ in range(length):
            stack = stack[1]
        stack = (GOTO[stack[0], symbol], stack)
    return stack


class Edit:
    """One edit behind another; chains share what they have in common."""

    __slots__ = ("before", "kind", "role", "text")

    def __init__(self, before: Edit | None, kind: str, role: str = "", text: str = ""):
        self.before, self.kind, self.role, self.text = before, kind, role, text


def _earlier(a: Edit, b: Edit) -> bool:
    """Whether the initials of chain ``a`` come before those of ``b``. Equal costs rule out that one starts the other."""
    ours, theirs, seen = [], [], set()
    x, y = a, b
    while x is not None:
        seen.add(id(x))
        x = x.before
    while y is not None and id(y) not in seen:
        theirs.append(y.kind)
        y = y.before
    while a is not y:
        ours.append(a.kind)
        a = a.before
    return ours[::-1] < theirs[::-1]


class Repair:
    """The cheapest edits of one conversation, turn by turn."""

    def __init__(self):
        self.tops: dict[tuple, tuple[int, Edit | None]] = {(0, None): (0, None)}
        self.turns = 0

    def _offer(self, tops: dict, stack: tuple | None, cost: int, edit: Edit) -> bool:
        if stack is None:
            return False
        old = tops.get(stack)
        if old and (old[0] < cost or old[0] == cost and not _earlier(edit, old[1])):
            return False
        tops[stack] = cost, edit
        return True

    def _insert(self) -> None:
        """Follow empty turns in front of the next one."""
        todo = list(self.tops)
        while todo:
            stack = todo.pop()
            cost, last = self.tops[stack]
            for initial, role in ROLES.items():
                new = shift(stack, initial)
                if self._offer(self.tops, new, cost + INSERT, Edit(last, "I", role)):
                    todo.append(new)

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        self._insert()
        tops: dict = {}
        for stack, (cost, last) in self.tops.items():
            self._offer(tops, stack, cost + DELETE, Edit(last, "D"))
            if must_go:
                continue
            stays = cost + UNFINISHED * truncated
            self._offer(tops, shift(stack, role[:1]), stays + KEEP, Edit(last, "K", role, text))
            for initial, other in ROLES.items():
                if initial != role[:1]:
                    self._offer(tops, shift(stack, initial), stays + REROLE, Edit(last, "R", other, text))
        self.tops = tops
        self.turns += 1

    def settled(self) -> list[Edit]:
        """Edits that all stacks have in common, each handed out once."""
        if self.turns % SETTLE:
            return []
        return self._cut(list(zip(*(self._chain(last) for _, last in self.tops.values()))))

    def finish(self) -> tuple[int, list[Edit]]:
        """The cost, and the edits not handed out yet."""
        self._insert()
        whole: dict = {}
        for stack, (cost, last) in self.tops.items():
            if stack[0] in COMPLETE:
                self._offer(whole, (), cost, last)
        cost, last = whole[()]
        return cost, self._chain(last)

    @staticmethod
    def _chain(last: Edit | None) -> list[Edit]:
        out = []
        while last is not None:
            out.append(last)
            last = last.before
        return out[::-1]

    @staticmethod
    def _cut(columns: list[tuple[Edit, ...]]) -> list[Edit]:
        common = []
        for column in columns:
            if any(edit is not column[0] for edit in column):
                break
            common.append(column[0])
        # The last common edit stays, so that chains still meet in it.
        if len(common) > 1:
            common[-1].before = None
        return common[:-1]


def mark_faults(messages: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and the first fault of each message: blank, duplicate, truncated or null.

    A blank message has no word, a duplicate has role and text of an earlier one of its
    conversation, and a truncated one does not end in ``.``, ``!`` or ``?``. Null roles and texts are empty.
    """
    rows = messages.select("conv_id", "turn", text_of("role").alias("role"), text_of("text").alias("text"))
    copies = Window.partitionBy("conv_id", F.xxhash64("role", "text"), "role", "text").orderBy(F.col("turn").asc_nulls_first())
    return rows.withColumn("copy", F.row_number().over(copies)).select(
        "conv_id", "turn", "role", "text",
        F.when(~F.col("text").rlike("[^ \\t-\\r]"), "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike("[.!?][ \\t-\\r]*\\z"), "truncated").alias("fault"))


def _in_order(messages: DataFrame) -> DataFrame:
    """All messages of a conversation in one partition, by turn; equal turns by role and text."""
    return mark_faults(messages).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    rows = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(batch.num_columns))))
    return groupby(rows, key=lambda row: row[0])


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    block = []
    for row in rows:
        block.append(row)
        if len(block) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block), schema.types)], schema=schema)
            block = []
    if block:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block), schema.types)], schema=schema)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def _summary(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
    """One row of RESULT. Memory is bounded but for one letter of ``audit`` per edit."""
    repair, digest, audit = Repair(), hashlib.sha256(), []
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    n = illegal = distinct = 0
    first = last = initial = None
    empty = True

    def take(edits: list[Edit]) -> None:
        nonlocal empty
        audit.append("".join(edit.kind for edit in edits))
        for edit in edits:
            if edit.kind != "D":
                digest.update(f"{'' if empty else chr(10)}{edit.role}:{edit.text}".encode())
                empty = False

    for _, turn, role, text, fault in rows:
        if fault:
            faults[fault] += 1
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        illegal += n > 0 and initial + role[:1] not in ("su", "ua", "au")
        initial, n = role[:1], n + 1
        repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")
        take(repair.settled())
    cost, edits = repair.finish()
    take(edits)
    gaps = last - first + 1 - distinct if distinct else 0
    return conv_id, n, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def repair_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: its faults and its cheapest repair, see RESULT.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not
    follow each other, ``audit`` has one initial per edit (Keep, Rerole, Delete, Insert),
    and the digest is that of the repaired ``role:text`` lines. Blank and repeated messages are always deleted.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_summary(conv_id, rows) for conv_id, rows in _conversations(batches)), _schema(RESULT))

    return _in_order(messages).mapInArrow(run, RESULT)


def repaired_turns(messages: DataFrame) -> DataFrame:
    """The messages of all repaired conversations, numbered from 0, each with its edit, see TURNS."""
    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in _conversations(batches):
            repair, place = Repair(), 0

            def placed(edits: list[Edit]) -> Iterator[tuple]:
                nonlocal place
                for edit in edits:
                    if edit.kind != "D":
                        yield conv_id, place, edit.kind, edit.role, edit.text
                        place += 1

            for _, _, role, text, fault in rows:
                repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")
                yield from placed(repair.settled())
            yield from placed(repair.finish()[1])

    return _in_order(messages).mapInArrow(lambda batches: _batches(turns(batches), _schema(TURNS)), TURNS)
