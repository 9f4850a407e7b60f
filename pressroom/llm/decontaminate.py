"""Benchmark items inside documents: MinHash containment search, partitioned by size.

MinHash estimates resemblance, which is tiny between a test item of 30 words and a document of
20,000.  So items are partitioned by their number of shingles, and for each partition documents are
looked at in segments of about that size.  An item that shares one of its minima with a segment is a
candidate, and is verified by exact containment of its shingles in the whole document.  The shortest items
are candidates wherever one of their shingles is.

The items are a stated query set: they are taken in blocks of bounded size, and each block visits
all documents in one pass without a shuffle.
"""

from __future__ import annotations

import re
import string
import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.llm.shared import UNSPACED

#: Characters of benchmark text that one block holds at most, single longer items aside.
BLOCK_CHARS = 4_000_000
GROUP_BYTES = 1 << 20
MINIMA = 32
SMALLEST = 8
#: Items of up to so many shingles are looked up by each of them, as minima of a segment could miss them.
FEW = 4

_RANDOM = np.random.default_rng(11)
_BYTE_VALUES = _RANDOM.integers(0, 1 << 63, 256, np.uint64) << np.uint64(1) | np.uint64(1)
_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)
_SALTS = _RANDOM.integers(0, 1 << 63, MINIMA, np.uint64)
_FACTORS = _RANDOM.integers(0, 1 << 62, MINIMA, np.uint64) << np.uint64(1) | np.uint64(1)
_LETTERS = bytes(c if chr(c) in string.ascii_letters + string.digits or c > 127 else 32 for c in range(256))
_OTHER = re.compile(r"[^\x00-\x7f]+")
_UNSPACED = re.compile(f"[{UNSPACED}]")


class _Plain(dict):
    """For each character met so far: itself, a blank if it is no letter, mark or number, or a word of its own."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        kind = unicodedata.category(c)[0]
        self[code] = " " if kind not in "LMN" else f" {c} " if _UNSPACED.match(c) else c
        return self[code]


_PLAIN = _Plain()


def _encoded(text: str) -> bytes:
    text = text.lower()
    if not text.isascii():
        text = _OTHER.sub(lambda m: m[0].translate(_PLAIN), text)
    return text.encode("utf-8", "replace").translate(_LETTERS) + b" "


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(n, base, np.uint64))))


_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_TABLES = {}


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word of ``data``, which separates words by blanks and ends in one.

    A word's hash is a difference of running sums, so no loop runs over words.
    """
    a = np.frombuffer(data, np.uint8)
    if len(_TABLES.get("up", ())) < len(a) + 1:
        _TABLES.update(up=_powers(_BASE, len(a)), down=_powers(_INVERSE, len(a)))
    solid = np.concatenate(([False], a != 32))
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[a] * _TABLES["up"][: len(a)], dtype=np.uint64)))
    return _mixed((sums[ends] - sums[starts]) * _TABLES["down"][starts]), starts


def shingles(texts: list[str], words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all word shingles of the texts, and how many each text has.

    Words are runs of letters, marks and numbers in lower case.  In scripts without blanks between words
    each letter is one.
    """
    encoded = [_encoded(t) for t in texts]
    data, bounds = b"".join(encoded), np.cumsum([0, *map(len, encoded)])
    words, at, a = [], [], 0
    while a < len(data):
        b = data.find(b" ", min(a + GROUP_BYTES, len(data) - 1)) + 1
        h, s = _word_hashes(data[a:b])
        words.append(h)
        at.append(s + a)
        a = b
    words = np.concatenate(words) if words else np.zeros(0, np.uint64)
    first = np.searchsorted(np.concatenate(at) if at else np.zeros(0), bounds)
    full = max(0, len(words) - words_each + 1)
    h = np.zeros(full, np.uint64)
    for k in range(words_each):
        h = h * _STEP + words[k : k + full]
    counts = np.maximum(np.diff(first) - words_each + 1, 0)
    inside = np.repeat(first[:-1] - np.cumsum(np.concatenate(([0], counts[:-1]))), counts) + np.arange(counts.sum())
    return _mixed(h[inside]), counts


def _permuted(hashes: np.ndarray, k: int) -> np.ndarray:
    return (hashes ^ _SALTS[k]) * _FACTORS[k]


def _lookup(values: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A bitmap that tells most other values apart, the values in order, and the member of each."""
    order = np.argsort(values, kind="stable")
    seen = np.zeros(1 << max(16, (8 * len(values)).bit_length()), bool)
    seen[values & np.uint64(len(seen) - 1)] = True
    return seen, values[order], members[order]


def _hits(lookup: tuple[np.ndarray, np.ndarray, np.ndarray], values: np.ndarray):
    """(position, members) of each of ``values`` that the lookup holds."""
    seen, known, members = lookup
    hits = np.flatnonzero(seen[values & np.uint64(len(seen) - 1)])
    left, right = np.searchsorted(known, values[hits]), np.searchsorted(known, values[hits], "right")
    for h, a, b in zip(hits[left < right], left[left < right], right[left < right]):
        yield h, members[a:b]


class ItemIndex:
    """The minima of a block of items by size partition, and each item's shingles."""

    def __init__(self, ids: list, texts: list[str], words_each: int):
        hashes, counts = shingles(texts, words_each)
        parts = np.split(hashes, np.cumsum(counts)[:-1]) if len(counts) else []
        self.words_each = words_each
        self.items = [(i, np.unique(p)) for i, p in zip(ids, parts) if len(p)]
        self.minima = {}
        by_size = {}
        few = [n for n, (_, p) in enumerate(self.items) if len(p) <= FEW]
        self.few = _lookup(np.concatenate([self.items[n][1] for n in few]), np.repeat(few, [len(self.items[n][1]) for n in few])) if few else None
        for n in sorted(set(range(len(self.items))) - set(few)):
            p = self.items[n][1]
            by_size.setdefault(max(SMALLEST, 1 << (len(p) - 1).bit_length()), []).append(n)
        for size, members in sorted(by_size.items()):
            for k in range(MINIMA):
                values = np.array([_permuted(self.items[n][1], k).min() for n in members], np.uint64)
                self.minima[size, k] = _lookup(values, np.array(members))

    def find(self, texts: list[str], threshold: float) -> list[list[tuple]]:
        """For each text the (item, containment) pairs that reach ``threshold``."""
        hashes, counts = shingles(texts, self.words_each)
        found, offsets = [[] for _ in texts], np.cumsum(np.concatenate(([0], counts)))
        if not len(hashes) or not self.items:
            return found
        pairs = set()
        if self.few:
            for h, members in _hits(self.few, hashes):
                doc = int(np.searchsorted(offsets, h, "right")) - 1
                pairs.update((doc, int(n)) for n in members)
        if self.minima:
            pairs |= self._by_minima(hashes, counts, offsets)
        for doc, n in sorted(pairs):
            item, own = self.items[n]
            share = float(np.isin(own, hashes[offsets[doc] : offsets[doc + 1]]).mean())
            if share >= threshold:
                found[doc].append((item, share))
        return found

    def _by_minima(self, hashes: np.ndarray, counts: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) wherever a segment of the text and the item share a minimum."""
        least = min(size for size, _ in self.minima)
        pieces = -(-counts // least)
        owner = np.repeat(np.arange(len(counts)), pieces)
        piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        # One column for each piece of a text; the last piece repeats its last shingle.
        rows = offsets[owner] + np.minimum(piece * least + np.arange(least)[:, None], counts[owner] - 1)
        laid = hashes[rows]
        heads = {size: np.flatnonzero(piece % (size // least) == 0) for size, _ in self.minima}
        pairs = set()
        for k in range(MINIMA):
            small = _permuted(laid, k).min(axis=0)
            for size in heads:
                low = np.minimum.reduceat(small, heads[size])
                for h, members in _hits(self.minima[size, k], low):
                    pairs.update((int(owner[heads[size][h]]), int(n)) for n in members)
        return pairs


def _finder(index: ItemIndex, threshold: float):
    def run(texts: pd.Series) -> pd.Series:
        out, group, size = [], [], 0
        for k, text in enumerate(texts):
            group.append(text or "")
            size += len(group[-1])
            if size >= GROUP_BYTES or k == len(texts) - 1:
                out += index.find(group, threshold)
                group, size = [], 0
        return pd.Series([[{"item_id": i, "containment": c} for i, c in row] for row in out])

    return F.pandas_udf(run, "array<struct<item_id:long,containment:double>>")


def with_matches(docs: DataFrame, benchmark: DataFrame, name: str = "matches", threshold: float = 0.8, words_each: int = 5) -> DataFrame:
    """``docs`` with the benchmark items (item_id, text) that each text contains, in column ``name``.

    An item is contained if the text has a share ``threshold`` or more of its distinct word
    shingles.  Null texts, and items or texts of fewer than ``words_each`` words, match nothing.
    Items without item_id count and are reported with a null id; repeated items are reported once.
    A column of ``docs`` called ``name`` is replaced.
    """
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        index = ItemIndex([r["item_id"] for r in rows], [r["text"] for r in rows], words_each)
        found.append(_finder(index, threshold)("text"))
    none = F.array().cast("array<struct<item_id:long,containment:double>>")
    return docs.withColumn(name, F.concat(*found) if found else none)


def contaminations(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, words_each: int = 5) -> DataFrame:
    """(doc_id, item_id, containment) for every item found in a document, one row for each row of ``docs``."""
    found = with_matches(docs.select("doc_id", "text"), benchmark, "m", threshold, words_each)
    return found.select("doc_id", F.explode("m").alias("m")).select("doc_id", "m.item_id", "m.containment")
