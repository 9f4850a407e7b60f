"""Substring deduplication by hashing lines, the sentences in them and parts of long sentences.

Passages are pasted into lines as often as between them, so the units are lines cut at sentence
ends, and long sentences are cut again at words that their own surroundings pick.  Each unit is
normalised and hashed, digests are grouped over the whole corpus, the earliest occurrence stays, and
every later one is cut out of its document.  A passage seldom begins and ends with a unit, so each cut
grows word by word as long as the text around it is that around the earliest occurrence in another document.  What stays
keeps its place in the original text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pressroom.llm.shared import UNSPACED, stored

_DENSE = re.compile(f"[{UNSPACED}]")
_WORD = re.compile(rf"[{UNSPACED}]|[^\s{UNSPACED}]+")
_BREAK = re.compile(r"[.!?]\s+|[。！？]\s*|\n\s*|\Z")
_SOLID = re.compile(r"\S+")
_BLANKS = re.compile(r"[^\S\n]*")
_SPANS = "array<struct<start:int,end:int>>"
#: Of so many words in a row without a sentence end, one ends a unit.
WINDOW = 20


def _code(word: str) -> int:
    return crc32(word.lower().encode("utf-8", "replace"))


def _picked(codes: list[int]) -> list[int]:
    """Positions of the least code of every ``WINDOW`` codes in a row, the last one if equal."""
    out, at = [], -1
    for end in range(WINDOW, len(codes) + 1):
        start = end - WINDOW
        if at < start:
            least = min(codes[start:end])
            at = end - 1 - codes[start:end][::-1].index(least)
        elif codes[end - 1] <= codes[at]:
            at = end - 1
        else:
            continue
        out.append(at)
    return out


def _pieces(text: str):
    """(start, end, words, end if cut) of each piece of a text that has words."""
    at, fresh, dense = 0, True, _DENSE.search(text) is not None
    for m in _BREAK.finditer(text):
        line_end, end = "\n" in m[0], m.end()
        part = text[at:end]
        words = _WORD.findall(part.lower()) if dense else part.lower().split()
        if words:
            # The white space behind goes along, but not the break of a line that keeps its beginning.
            last = m.start() + (m[0][0] != "\n") if line_end and not fresh else end
            if len(words) >= WINDOW:
                spans, done = [w.start() + at for w in _WORD.finditer(part)] if dense else [w.start() + at for w in _SOLID.finditer(part)], 0
                for k in _picked([_code(w) for w in words]):
                    if k + 1 < len(words):
                        yield at, spans[k + 1], words[done : k + 1], spans[k + 1]
                        at, done = spans[k + 1], k + 1
                words = words[done:]
            yield at, end, words, last
        at, fresh = end, line_end


def _length(words: list[str]) -> float:
    """Words of a piece; two letters of a script without blanks count as one."""
    return len(words) - sum(map(bool, map(_DENSE.match, words))) / 2 if _DENSE.match(words[0]) or _DENSE.match(words[-1]) else len(words)


def _units(text: str, min_words: int) -> tuple[list[int], list[int], list[int]]:
    """Starts, ends and digests of a text's units.

    A digest covers ``min_words`` words at least: a shorter unit is hashed together with as many of
    those before it as that takes.  So a short sentence counts as a repeat inside a repeated
    passage only.  Units at the beginning of a text that have too little before them are left out.
    """
    starts, ends, digests, back, have = [], [], [], [], 0
    for at, _, words, last in _pieces(text):
        back.append((words, _length(words)))
        have += back[-1][1]
        while have - back[0][1] >= min_words:
            have -= back.pop(0)[1]
        if have >= min_words:
            whole = " ".join(words) if len(back) == 1 else " ".join(w for unit, _ in back for w in unit)
            starts.append(at)
            ends.append(last)
            digests.append(xxh3_64_intdigest(whole.encode("utf-8", "replace")))
    return starts, ends, digests


def _around(min_words: int):
    """Codes of the words before (nearest first) and behind the units that begin at given offsets.

    Words before reach over the units that are too short to be found by themselves, and one more.
    """

    def codes(words: list[str]) -> np.ndarray:
        return np.fromiter(map(_code, words), np.uint32, len(words)).view(np.int32)

    def run(texts: pd.Series, starts: pd.Series) -> pd.Series:
        rows = []
        for text, wanted in zip(texts, starts):
            pieces, wanted, found = list(_pieces(text or "")), set(wanted.tolist()), []
            for k, piece in enumerate(pieces):
                if piece[0] in wanted:
                    before, have, i = [], 0, k
                    while i and have < min_words:
                        i -= 1
                        before += pieces[i][2][::-1]
                        have += _length(pieces[i][2])
                    behind = pieces[k + 1][2] if k + 1 < len(pieces) else []
                    found.append({"start": piece[0], "before": codes(before), "behind": codes(behind)})
            rows.append(found)
        return pd.Series(rows)

    return F.pandas_udf(run, "array<struct<start:int,before:array<int>,behind:array<int>>>")


def _hashed(min_words: int):
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = [_units(t or "", min_words) for t in texts]
        return pd.DataFrame(
            {
                "start": [np.array(r[0], np.int32) for r in rows],
                "digest": [np.array(r[2], np.uint64).view(np.int64) for r in rows],
            }
        )

    return F.pandas_udf(run, "start array<int>, digest array<long>")


def _same(words: list[tuple[int, int]], text: str, codes) -> int:
    """How many of ``words`` have the given codes, up to the first that differs."""
    n = 0
    for (a, b), code in zip(words, codes.view(np.uint32).tolist()):
        if _code(text[a:b]) != code:
            break
        n += 1
    return n


def _removed(text: str, later: dict, min_words: int) -> list[dict]:
    """Spans to cut out of a text, given its later copies of units by (start, digest)."""
    starts, ends, digests = _units(text, min_words)
    digests = np.array(digests, np.uint64).view(np.int64).tolist()
    copies = [later.get(key) for key in zip(starts, digests)]
    words = [w.span() for w in (_WORD if _DENSE.search(text) else _SOLID).finditer(text)]
    firsts, removed = [a for a, _ in words], []
    for k, (start, end, c) in enumerate(zip(starts, ends, copies)):
        if c is None:
            continue
        if c["before"] is not None and not (k and copies[k - 1]):
            i = bisect_left(firsts, start)
            n = _same(words[max(0, i - len(c["before"])) : i][::-1], text, c["before"])
            start = firsts[i - n] if n else start
        if c["behind"] is not None and not (k + 1 < len(copies) and copies[k + 1]):
            i = bisect_left(firsts, end)
            n = _same(words[i : i + len(c["behind"])], text, c["behind"])
            end = _BLANKS.match(text, words[i + n - 1][1]).end() if n else end
        if removed and removed[-1]["end"] >= start:
            removed[-1]["end"] = max(end, removed[-1]["end"])
        else:
            removed.append({"start": start, "end": end})
    return removed


def _cut(min_words: int):
    def run(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, later in zip(texts, cuts):
            if text is None or later is None:
                rows.append((text, [{"start": 0, "end": len(text)}] if text else [], []))
                continue
            removed = _removed(text, {(c["start"], c["digest"]): c for c in later}, min_words)
            edges = [0, *(x for r in removed for x in (r["start"], r["end"])), len(text)]
            kept = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2]) if a < b]
            rows.append(("".join(text[k["start"] : k["end"]] for k in kept), kept, removed))
        return pd.DataFrame(rows, columns=["text", "kept", "removed"])

    # Declared so, a filter on the result is not pushed below it, which would run it twice.
    return F.pandas_udf(run, f"text string, kept {_SPANS}, removed {_SPANS}").asNondeterministic()


def without_repeats(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with repeated units cut out of ``text``.

    Units are compared in lower case with white space collapsed.  The first occurrence by
    (doc_id, offset) stays whole.  Adds ``kept`` and ``removed``: spans of the original text as code point
    offsets, the end excluded; the new text is its kept spans put together.  Null texts stay null.
    Rows that share a doc_id are one document, so copies of a row keep the same text; rows without
    doc_id rank first and are told apart by their text.  Columns of the input named like the added ones are
    replaced.

    A very frequent unit is a partial aggregate first and then one side of a join that Spark can
    split.  Only the ends of a run of copies look at the words around their earliest occurrence, and only
    if that is in another document: growing within one could eat what others are a copy of.
    """
    doc = F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("own"))
    hashed = docs.select(doc.alias("doc"), _hashed(min_words)("text").alias("u"))
    hashed = hashed.select("doc", F.posexplode(F.arrays_zip("u.start", "u.digest")).alias("n", "u"))
    units = stored(hashed.select("doc", "n", "u.start", "u.digest"), "text-units")
    at = F.struct("doc", "start")
    repeated = units.groupBy("digest").agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first <> last")
    repeated = stored(repeated.select("digest", "first"), "repeated-units")  # so that the join has no aggregate in it
    run = Window.partitionBy("doc").orderBy("n")
    begins, ends = ~(F.col("n") - F.lag("n").over(run)).eqNullSafe(1), ~(F.lead("n").over(run) - F.col("n")).eqNullSafe(1)
    later = units.join(repeated, "digest").where(at != F.col("first")).select("doc", "start", "digest", "first", begins.alias("begins"), ends.alias("ends"))
    later = stored(later, "later-copies")

    grows = "(begins or ends) and first.doc <> doc"
    edges = later.where(grows)
    wanted = edges.groupBy(F.col("first.doc").alias("doc")).agg(F.collect_set("first.start").alias("starts"))
    around = docs.select(doc.alias("doc"), "text").join(wanted, "doc").select("doc", F.explode(_around(min_words)("text", "starts")).alias("a"))
    around = around.groupBy(F.struct("doc", "a.start").alias("first")).agg(F.first("a.before").alias("before"), F.first("a.behind").alias("behind"))
    grown = edges.join(around, "first", "left").select("doc", "start", "digest", F.expr("if(begins, before, null)").alias("before"), F.expr("if(ends, behind, null)").alias("behind"))
    nothing = F.lit(None).cast("array<int>")
    copies = grown.union(later.where(f"not ({grows})").select("doc", "start", "digest", nothing, nothing))
    cuts = copies.groupBy(F.col("doc").alias("cut_doc")).agg(F.collect_set(F.struct("start", "digest", "before", "behind")).alias("cuts"))
    # The row is packed so that no name of the input can clash with one used here.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), doc.alias("doc"))
    done = rows.join(cuts, F.col("doc") == F.col("cut_doc"), "left").select("row", _cut(min_words)(F.col("row.text"), F.col("cuts")).alias("done"))
    columns = [F.col("done.text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c not in ("kept", "removed")]
    return done.select(*columns, "done.kept", "done.removed")
