"""Repair of broken conversations by the cheapest edits, with an audit of what was done.

A conversation should be an optional system turn and then user and assistant turns in pairs.  Dynamic
programming over its rows finds the cheapest keeps, role changes, deletions and insertions that make it so.
The audits of all states are strings that share most of their beginning, so they are kept as linked nodes:
each knows its ancestors at distances 1, 2, 4, ... and a rolling hash of its string.  Of two audits
with equal cost the lesser one counts, which the first difference decides, and that is found by jumping
back over ancestors with equal hashes.

Conversations are read as a stream of sorted rows.  Once all states agree on the edits of earlier rows,
those are applied and forgotten, so a task holds little more than the undecided rows of one conversation,
however long it is.
"""

from __future__ import annotations

from collections import deque
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DELETE, INSERT, KEEP, REROLE = "DIKR"
_COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
_BASE, _MODULUS = 1_000_003, (1 << 61) - 1
_SPACE = " \t\n\x0b\x0c\r"
#: Undecided edits from which it pays to look whether some are decided by now.
SETTLE = 1000
#: Last initial of what is written so far -> the one that a user or assistant turn has next.
_NEXT = {"": "u", "s": "u", "a": "u", "u": "a"}
_ROLE = {"u": "user", "a": "assistant"}
_OUT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Edits:
    """The last edit of an audit, linked to those before it."""

    __slots__ = ("edit", "depth", "hash", "up")

    def __init__(self, before: Edits | None = None, edit: str = ""):
        self.edit, self.depth, self.hash, self.up = edit, 0, 0, []
        if before is not None:
            self.depth, self.hash = before.depth + 1, (before.hash * _BASE + ord(edit)) % _MODULUS
            at = before
            while True:
                self.up.append(at)
                if len(at.up) < len(self.up):
                    break
                at = at.up[len(self.up) - 1]

    def at(self, depth: int) -> Edits:
        """The ancestor that has ``depth`` edits."""
        node, back = self, self.depth - depth
        while back:
            jump = back.bit_length() - 1
            node, back = node.up[jump], back - (1 << jump)
        return node

    def text(self) -> str:
        out, node = [], self
        while node.up:
            out.append(node.edit)
            node = node.up[0]
        return "".join(reversed(out))

    def same(self, other: Edits) -> bool:
        """Whether both have the same edits; equal hashes are checked edit by edit up to a shared node."""
        a, b = self, other
        if (a.depth, a.hash) != (b.depth, b.hash):
            return False
        while a is not b and a.up:
            if a.edit != b.edit:
                return False
            a, b = a.up[0], b.up[0]
        return True

    def __lt__(self, other: Edits) -> bool:
        depth = min(self.depth, other.depth)
        a, b = self.at(depth), other.at(depth)
        if a.same(b):
            return self.depth < other.depth
        for jump in reversed(range(len(a.up))):
            # Jump back while the strings still differ there; a node has all ancestors its depth allows.
            if jump < len(a.up) and a.up[jump].hash != b.up[jump].hash:
                a, b = a.up[jump], b.up[jump]
        if a.up[0].same(b.up[0]):
            return a.edit < b.edit
        return self.text() < other.text()  # two strings with one hash: compare them in full


def _offer(states: dict, state: str, cost: int, before: Edits, edit: str) -> None:
    """Put an edit into ``states`` if it reaches ``state`` at less cost, or at the same with a lesser audit."""
    best = states.get(state)
    if best is None or cost <= best[0]:
        node = Edits(before, edit)
        if best is None or cost < best[0] or node < best[1]:
            states[state] = cost, node


def _inserted(states: dict) -> dict:
    """``states`` and what inserting turns makes of them."""
    for target in "ua":
        for state in [s for s in states if _NEXT[s] == target]:
            _offer(states, target, states[state][0] + _COST[INSERT], states[state][1], INSERT)
    return states


def _step(states: dict, initial: str, broken: bool, truncated: bool) -> dict:
    after: dict = {}
    for state, (cost, node) in states.items():
        _offer(after, state, cost + _COST[DELETE], node, DELETE)
        if not broken:
            fits = initial == _NEXT[state]
            _offer(after, _NEXT[state], cost + _COST[KEEP if fits else REROLE] + truncated, node, KEEP if fits else REROLE)
            if state == "" and initial == "s":
                _offer(after, "s", cost + truncated, node, KEEP)
    return _inserted(after)


class _Writer:
    """Applies edits to the rows that wait for them and digests the result."""

    def __init__(self):
        self.rows, self.digest, self.audit, self.last = deque(), sha256(), [], None

    def write(self, edits: str) -> None:
        self.audit.append(edits)
        for edit in edits:
            role, text = ("", "") if edit == INSERT else self.rows.popleft()
            if edit != DELETE:
                role = role if edit == KEEP else _ROLE[_NEXT[self.last or ""]]
                self.digest.update(f"{'' if self.last is None else chr(10)}{role}:{text}".encode("utf-8", "replace"))
                self.last = role[0]


def _settled(states: dict, writer: _Writer) -> dict:
    """Write the edits that all states share, and start their audits behind those."""
    texts = {state: node.text() for state, (_, node) in states.items()}
    done = commonprefix(list(texts.values()))
    writer.write(done)
    fresh = {}
    for state, text in texts.items():
        node = Edits()
        for edit in text[len(done) :]:
            node = Edits(node, edit)
        fresh[state] = states[state][0], node
    return fresh


def repaired(rows) -> tuple:
    """Result columns for one conversation, from (turn, role, text, blank, seen, ended) in order."""
    states, writer, faults, illegal = _inserted({"": (0, Edits())}), _Writer(), dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0
    initial, low, high, turns, undecided = None, None, None, 0, SETTLE
    for turn, role, text, blank, seen, ended in rows:
        fault = "blank" if blank else "duplicate" if seen else None if ended else "truncated"
        if fault:
            faults[fault] += 1
        if turn is not None:
            low, turns, high = turn if low is None else low, turns + (turn != high), turn
        before, initial = initial, role[:1]
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        writer.rows.append((role, text))
        states = _step(states, initial, blank or seen, fault == "truncated")
        if len(writer.rows) >= undecided:
            states = _settled(states, writer)
            undecided = 2 * len(writer.rows) + SETTLE
    cost, best = min(states[s] for s in ("", "a") if s in states)
    writer.write(best.text())
    gaps = 0 if low is None else high - low + 1 - turns
    return gaps, *faults.values(), illegal, cost, "".join(writer.audit), writer.digest.hexdigest()


def _repairs(schema: pa.Schema):
    def run(batches):
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        found = []
        for conv, own in groupby(rows, itemgetter(0)):
            found.append((conv, *repaired(row[1:] for row in own)))
            if len(found) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema)

    return run


def repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation in ``turns`` (conv_id, turn, role, text), other columns ignored.

    Rows are in order of turn, null first, then of role and text.  A null role or text is read as a single
    space.  The first fault of a row counts: ``blank`` without anything but white space, ``duplicate`` if an
    earlier row has the same role and text, ``truncated`` if it doesn't end in ``.``, ``!`` or ``?``.
    ``gaps`` counts missing turn numbers, ``illegal`` the neighbours whose roles may not follow each other.

    Edits cost: keep 0, role change 2, deletion 3, insertion of an empty turn 2, and 1 for each truncated row
    that stays; blank and duplicate rows must go.  ``cost`` is the least total that leaves nothing or an
    optional system turn and then pairs of user and assistant, ``audit`` the initials of those edits in
    order, the first of several in ASCII order, and ``repaired_sha256`` digests the lines ``role:text`` left.
    """
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    trimmed = F.rtrim(F.col("text"), F.lit(_SPACE))
    # Dealt out by conversation once: the window needs no further shuffle.
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    marked = rows.select("*", (trimmed == "").alias("blank"), seen.alias("seen"), F.right(trimmed, F.lit(1)).isin(".", "!", "?").alias("ended"))
    out = StructType([turns.schema["conv_id"], *StructType.fromDDL(_OUT)])
    return marked.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_repairs(to_arrow_schema(out)), out)
