"""Repair of broken conversations at the lowest cost of edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. The cheapest edits are found by a Viterbi search over the turns in order: for
each state that the repaired turns can be in, one survivor is kept, the cheapest edits that lead
there. Survivors are leaves of a tree of back-pointers. A branch is dropped when no survivor refers
to it any more, and as soon as all survivors share an ancestor, the edits up to it are settled and
leave the tree. So memory holds only the turns still in question, a few in practice; turns that
have no usable role at all stay in question until the conversation ends.

Equally cheap edits are told apart by their initials, whole against whole. Survivors are kept in
the order of their complete unresolved edits, so that a tie needs no second look at them.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RETYPE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
_BLANKS = " \t\n\x0b\x0c\r"
_EDITS = "conv_id bigint, edit string, turn bigint, old_role string, fault string, role string, text string"
_SUMMARY = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
            "cost bigint, audit string, repaired_sha256 string")

# States of the repaired turns: none yet, after the system's, after a user's, after an assistant's.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_KEEP = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
_NEXT = [_USER, _USER, _ASSISTANT, _USER]  # the state after a turn of the role that is due
_DUE = ["user", "user", "assistant", "user"]
# What it costs at most to end from the row's state as one could from the column's state.
_CATCH_UP = [[0, 0, 5, 0], [10, 0, 5, 10], [7, 5, 0, 5], [2, 0, 5, 0]]


def _after_inserts(state: int) -> Iterator[tuple[int, int]]:
    """States within reach of up to two inserted turns."""
    for inserted in range(3):
        yield state, inserted
        state = _NEXT[state]


@cache
def _advance(survivors: tuple[tuple[int, int], ...], initial: str, fault: str | None) -> tuple[tuple, tuple]:
    """One turn further. ``survivors`` are (state, cost above the cheapest) in the order of their
    edits; the result is the same for the new ones, and for each its predecessor and new edits."""
    best: dict[int, tuple[int, int, str]] = {}
    for origin, (before, cost) in enumerate(survivors):
        for state, inserted in _after_inserts(before):
            total = cost + INSERT * inserted
            moves = [(total + DELETE, "D", state)]
            if fault not in ("blank", "duplicate"):
                total += TRUNCATED * (fault == "truncated")
                moves.append((total + RETYPE, "R", _NEXT[state]))
                if (state, initial) in _KEEP:
                    moves.append((total, "K", _KEEP[state, initial]))
            for price, edit, after in moves:
                found = (price, origin, "I" * inserted + edit)
                best[after] = min(best.get(after, found), found)
    hopeless = [s for s in best if any(best[t][0] + _CATCH_UP[t][s] < best[s][0] for t in best)]
    left = sorted((origin, edits, state, price) for state, (price, origin, edits) in best.items() if state not in hopeless)
    least = min(price for *_, price in left)
    return tuple((state, price - least) for *_, state, price in left), tuple((origin, edits) for origin, edits, *_ in left)


class _Node:
    """Edits of one turn, after those of ``parent``."""

    __slots__ = ("children", "edits", "parent")

    def __init__(self, parent: _Node | None, edits: str):
        self.parent, self.edits, self.children = parent, edits, []
        if parent is not None:
            parent.children.append(self)


class TurnRepair:
    """Takes one conversation's turns in order and gives back edits as they are settled."""

    def __init__(self) -> None:
        self._root = _Node(None, "")
        self._leaves, self._survivors = [self._root], ((_START, 0),)
        self._turns: deque[tuple] = deque()
        self._state = _START

    def add(self, turn: tuple) -> Iterator[tuple]:
        """``turn`` is (turn, role, text, fault)."""
        self._turns.append(turn)
        self._survivors, links = _advance(self._survivors, (turn[1] or "")[:1], turn[3])
        leaves = [_Node(self._leaves[origin], edits) for origin, edits in links]
        for leaf in self._leaves:
            while not leaf.children and leaf.parent is not None:
                leaf.parent.children.remove(leaf)
                leaf = leaf.parent
        self._leaves = leaves
        return self._settled()

    def end(self) -> Iterator[tuple]:
        """The remaining edits, when no turn is left."""
        ends = {_START: "", _SYSTEM: "II", _USER: "I", _ASSISTANT: ""}
        _, place, state = min((cost + INSERT * len(ends[state]), i, state) for i, (state, cost) in enumerate(self._survivors))
        node, edits = self._leaves[place], [ends[state]]
        while node is not self._root:
            edits.append(node.edits)
            node = node.parent
        return self._made("".join(reversed(edits)))

    def _settled(self) -> Iterator[tuple]:
        while len(self._root.children) == 1:
            self._root = self._root.children[0]
            self._root.parent = None
            yield from self._made(self._root.edits)

    def _made(self, edits: str) -> Iterator[tuple]:
        for edit in edits:
            due = _DUE[self._state]
            if edit == "I":
                self._state = _NEXT[self._state]
                yield edit, None, None, None, due, ""
                continue
            turn, role, text, fault = self._turns.popleft()
            if edit == "D":
                yield edit, turn, role, fault, None, None
            elif edit == "R":
                self._state = _NEXT[self._state]
                yield edit, turn, role, fault, due, text
            else:
                self._state = _KEEP[self._state, role[:1]]
                yield edit, turn, role, fault, role, text


def find_faults(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` → the same with ``fault``: ``blank`` without a visible
    character, ``duplicate`` if role and text came before in the conversation, ``truncated`` if the
    last visible character ends no sentence; the first that applies, else null. A null text is empty.

    Conversations are hashed to partitions once; within them, rows end up in the order of turn
    (nulls first), role and text."""
    text = F.coalesce("text", F.lit(""))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                        "role", text.alias("text")).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    visible = F.rtrim("text", F.lit(_BLANKS))
    fault = (F.when(visible == "", "blank").when(F.col("_seen"), "duplicate")
             .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return (rows.withColumn("_seen", seen).select("conv_id", "turn", "role", "text", fault.alias("fault"))
            .sortWithinPartitions("conv_id", "turn", "role", "text"))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, tuple]]:
    """Rows, each with whether a new conversation begins with it."""
    last: tuple = ()
    for batch in batches:
        for row in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            yield row[:1] != last, row
            last = row[:1]


def repair(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` → one row for each edit, in order within a conversation:
    ``edit`` (K keep, R give another role, D delete, I insert), ``turn``, ``old_role`` and ``fault`` of
    the turn it concerns (null if inserted), and ``role`` and ``text`` as repaired (null if deleted).

    Keeping costs nothing, another role 1, deleting 2, inserting an empty turn 5, and a truncated turn
    that stays 5 more. Blank and duplicate turns must go. Of equally cheap repairs, the one with the
    smallest initials is made. A null id is a conversation of its own, a null or empty role can't be
    kept, repeated rows are duplicates, other columns are ignored. All turns of a conversation pass
    through one task, as a stream."""
    schema = pa.schema([("conv_id", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("old_role", pa.string()),
                        ("fault", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        open_id, search = None, None
        for begins, (conv_id, *turn) in _conversations(batches):
            if begins:
                if search is not None:
                    out += [(open_id, *edit) for edit in search.end()]
                open_id, search = conv_id, TurnRepair()
            out += [(open_id, *edit) for edit in search.add(tuple(turn))]
            if len(out) >= 4096:
                yield _batch(out, schema)
                out = []
        if search is not None:
            yield _batch(out + [(open_id, *edit) for edit in search.end()], schema)

    return find_faults(turns).mapInArrow(edits, _EDITS)


class _Summary:
    """Figures of one conversation, from its edits in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.faults, self.illegal, self.cost = conv_id, dict.fromkeys(("blank", "duplicate", "truncated", None), 0), 0, 0
        self.first = self.last = None
        self.turns, self.initial, self.audit = 0, None, []
        self.lines, self.digest = 0, hashlib.sha256()

    def add(self, edit: str, turn: int | None, old_role: str | None, fault: str | None, role: str | None, text: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": RETYPE, "D": DELETE, "I": INSERT}[edit] + TRUNCATED * (edit != "D" and fault == "truncated")
        if edit != "I":
            self.faults[fault] += 1
            before, self.initial = self.initial, (old_role or "")[:1]
            self.illegal += before is not None and before + self.initial not in ("su", "ua", "au")
            if turn is not None:
                self.turns += turn != self.last
                self.first, self.last = turn if self.first is None else self.first, turn
        if edit != "D":
            self.digest.update(f"{'\n' * (self.lines > 0)}{role}:{text}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, self.faults["blank"], self.faults["duplicate"], self.faults["truncated"], self.illegal,
                self.cost, "".join(self.audit), self.digest.hexdigest())


def summarise(edits: DataFrame) -> DataFrame:
    """The result of ``repair``, still in its order → per conversation ``gaps`` (missing turn numbers),
    its turns by fault, ``illegal`` (neighbours whose roles don't follow each other), ``cost``, ``audit``
    (the edits' initials) and the SHA-256 of the repaired turns as ``role:text`` lines."""
    schema = pa.schema([(c.split()[0], pa.int64() if c.endswith("bigint") else pa.string()) for c in _SUMMARY.split(", ")])

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        current = None
        for begins, (conv_id, *edit) in _conversations(batches):
            if begins:
                if current is not None:
                    out.append(current.row())
                current = _Summary(conv_id)
            current.add(*edit)
            if len(out) >= 4096:
                yield _batch(out, schema)
                out = []
        if current is not None:
            yield _batch([*out, current.row()], schema)

    return edits.mapInArrow(summaries, _SUMMARY)


def repaired_summary(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``summarise`` for every id in ``conversations(conv_id)``, also those without turns: zeros, an
    empty ``audit`` and the digest of no text."""
    ids = conversations.select(F.col("conv_id").cast("bigint").alias("_id")).distinct()
    found = summarise(repair(turns))
    none = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return (ids.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("_id").alias("conv_id"), *[F.coalesce(c, none.get(c, F.lit(0))).alias(c) for c in found.columns[1:]]))
