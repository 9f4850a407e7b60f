"""Repairs against a search through all edits, and comparisons of linked audits against plain strings."""

import random
import re
from hashlib import sha256
from heapq import heappop, heappush

import pytest
from pyspark.sql import functions as F

from pressroom.llm import repair

NAMES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """(cost, audit, repaired lines) by taking partial repairs in order of cost and audit; rows are (role, text, must go, truncated)."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, initials, lines = heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, lines
        if (at, initials[-1:]) in done:
            continue
        done.add((at, initials[-1:]))
        wanted = "a" if initials[-1:] == "u" else "u"
        heappush(heap, (cost + 2, audit + "I", at, initials + wanted, (*lines, NAMES[wanted] + ":")))
        if at < len(rows):
            role, text, gone, truncated = rows[at]
            heappush(heap, (cost + 3, audit + "D", at + 1, initials, lines))
            if not gone:
                heappush(heap, (cost + 2 + truncated, audit + "R", at + 1, initials + wanted, (*lines, f"{NAMES[wanted]}:{text}")))
                if role[:1] == wanted or role[:1] == "s" and not initials:
                    heappush(heap, (cost + truncated, audit + "K", at + 1, initials + role[:1], (*lines, f"{role}:{text}")))


def brute(turns):
    """The result row of one conversation given as (turn, role, text)."""
    order = lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode())
    turns = sorted([(t, " " if role is None else role, " " if text is None else text) for t, role, text in turns], key=order)
    rows, seen, counts = [], set(), [0, 0, 0]
    for _, role, text in turns:
        solid = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = 0 if not solid else 1 if (role, text) in seen else 2 if solid[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            counts[fault] += 1
        rows.append((role, text, fault in (0, 1), fault == 2))
    cost, audit, lines = cheapest(rows)
    numbers = [t for t, *_ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return gaps, *counts, illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("settle", [1, 1000])
def test_repairs_are_the_cheapest_and_least(monkeypatch, settle):
    monkeypatch.setattr(repair, "SETTLE", settle)
    pick = random.Random(settle)
    for _ in range(1500):
        rows = [(pick.choice(["user", "assistant", "assistant", "system", "tool", ""]), pick.choice(["a.", "b", "c!", "d?", "e", "f.", " "])) for _ in range(pick.randrange(0, 9))]
        turns = [(k, *r) for k, r in enumerate(rows)]
        got = repair.repaired([(k, role, text, text == " ", (role, text) in rows[:k], text[-1] in ".!?") for k, role, text in turns])
        assert got == brute(turns)


def test_linked_audits_compare_like_strings(monkeypatch):
    def linked(text):
        node = repair.Edits()
        for edit in text:
            node = repair.Edits(node, edit)
        return node

    pick = random.Random(4)
    pairs = [("".join(pick.choices("DK", k=pick.randrange(9))), "".join(pick.choices("DK", k=pick.randrange(9)))) for _ in range(2000)]
    for modulus in (repair._MODULUS, 7):  # with few hash values most comparisons meet a collision
        monkeypatch.setattr(repair, "_MODULUS", modulus)
        assert all((linked(a) < linked(b)) == (a < b) and linked(a).text() == a for a, b in pairs)


def test_tables_with_odd_rows(spark):
    pick = random.Random(9)
    texts = ["Yes.", "No", None, "", " \t\n", "Done! \n", "x ", "\\", "é?", "w " * 20_000 + "."]  # made-up turns
    rows = [(c if c else None, pick.choice([None, *range(6)]), pick.choice(["user", "assistant", "system", None, "Übersetzer"]), pick.choice(texts)) for c in range(120) for _ in range(pick.randrange(1, 12))]
    rows += [(500, k, "user", f"Turn {k}.") for k in range(3000)] + [(501, 1 << 60, "user", "Hi."), (501, 1 << 60, "user", "Hi.")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, blank int")
    got = {r.conv_id: tuple(r)[1:] for r in repair.repairs(df).collect()}
    assert got == {c: brute([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert repair.repairs(df.limit(0)).count() == 0
    assert repair.repairs(df.withColumn("conv_id", F.col("conv_id").cast("string"))).schema["conv_id"].dataType.simpleString() == "string"
