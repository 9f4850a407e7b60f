"""Packing token streams into training sequences with a controlled mixture of sources.

Deficit round-robin: in each round a source earns its target share of one sequence in tokens, and
serves from its queue whatever its credit covers.  What it can't spend yet is carried on, so small
sources are served a piece worth reading every few sequences.  Credit is a running total, so the round
that serves a piece follows from the tokens queued up to its end alone, and windows and partitions
pass on deficits without any task seeing a whole queue.  Pieces are laid out round by round and cut where a
sequence is full.
"""

from __future__ import annotations

import re
from functools import lru_cache
from struct import pack
from unicodedata import is_normalized

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from pressroom.llm.shared import running_totals, settled, stored

#: Words whose ids a worker remembers; beyond it, it starts anew.
REMEMBERED = 1_000_000
#: Documents whose ids are unpacked at the same time.
AT_ONCE = 100
#: A mark behind a letter counts as a word of its own, so that the word is the same whatever follows it.
_MARK = re.compile(rb"[.,;:!?$](?=\s)(?<=[A-Za-z].)")


def _bytes(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


class _Letters(dict):
    """What a vocabulary's model sees of each letter."""

    def __init__(self, tokenizer: Tokenizer):
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, letter: str) -> str:
        seen = self[letter] = "".join(part for part, _ in self._split(letter))
        return seen


class WordEncoder(dict):
    """Ids of texts by a vocabulary that drops white space and never joins letters to punctuation.

    Such a vocabulary encodes a text word by word, so each distinct word is encoded once.  Strings of
    special tokens count as ordinary text.  The entries are little-endian unsigned 32-bit ids by word.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        letters = "abcdefghijklmnopqrstuvwxyz"
        self._caseless = self._ids(" ".join(letters)) == self._ids(" ".join(letters.upper()))
        # Where words of lower-case letters reach the model letter by letter, it is asked directly, which is faster.
        self._letters = _Letters(self._tokenizer)
        self._direct = all(self._ids(w) == self._model_ids(w) for w in ("a", "the", "été", "größe", letters))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _model_ids(self, word: str) -> list[int]:
        return [token.id for token in self._tokenizer.model.tokenize("".join(map(self._letters.__getitem__, word)))]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        direct = self._direct and text.isalpha() and text.islower() and is_normalized("NFC", text)
        ids = self[word] = _bytes((self._model_ids if direct else self._ids)(text))
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        data = _MARK.sub(rb" \g<0>", text.encode("utf-8", "replace"))
        return b"".join(map(self.__getitem__, (data.lower() if self._caseless else data).split()))


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _tokens(vocabulary: str, end: int):
    close = _bytes([end])

    def run(texts: pd.Series) -> pd.DataFrame:
        encode, rows = _encoder(vocabulary).encode, []
        for text in texts:
            ids = encode(text or "") + close
            rows.append((len(ids) // 4, pa.compress(ids, "zstd", asbytes=True)))
        return pd.DataFrame(rows, columns=["size", "ids"])

    return F.pandas_udf(run, "size long, ids binary")


def encoded(docs: DataFrame, vocabulary: str, end: int) -> DataFrame:
    """(doc_id, source, row, size, ids) for ``docs`` (doc_id, source, text), stored; ``ids`` are compressed.

    Each text is followed by the id ``end``; a null text is an empty one.  ``row`` tells rows apart.
    """
    found = docs.select("doc_id", F.col("source").cast("string").alias("source"), _tokens(vocabulary, end)("text").alias("t"))
    return stored(found.select("doc_id", "source", F.monotonically_increasing_id().alias("row"), "t.size", "t.ids"), "packing-tokens")


def _tail(total: int, length: int) -> list[int]:
    """Where the sequences behind the last full one begin: the rest in powers of two, largest first."""
    at, rest, starts = total // length * length, total % length, []
    for bit in reversed(range(rest.bit_length())):
        if rest >> bit & 1:
            starts.append(at)
            at += 1 << bit
    return starts


def layout(queue: DataFrame, length: int = 4096, piece: int = 512, weights: DataFrame | None = None) -> DataFrame:
    """(row, start, length, sequence_id, offset) of each piece of the documents in ``queue`` (source, doc_id, row, size).

    A document of more than ``piece`` tokens is served in steps of that many; steps that end up side by side
    are one piece.  ``weights`` (source, weight) are target proportions; a source without a positive one
    keeps its share of all tokens, as all do by default, which holds the mixture even to the end.  When
    a source runs out, the others share its place.  Behind the last full sequence come a few shorter
    ones whose lengths are powers of two, so none needs padding.
    """
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    lined_up = running_totals(queue.select(name.alias("queue"), "doc_id", "row", "size"), ["queue", "doc_id", "row"], "size")
    queues = settled(lined_up.groupBy("queue").agg(F.min("behind").alias("first"), F.sum("size").alias("weight")))
    total = queues.agg(F.sum("weight")).first()[0] or 0
    if weights is not None:
        own = weights.where("weight > 0").groupBy(name.alias("queue")).agg(F.max(F.col("weight").cast("double")).alias("own"))
        queues = settled(queues.join(own, "queue", "left"))
        scale = queues.where("own is not null").agg(F.sum("weight") / F.sum("own")).first()[0] or 1.0
        queues = queues.withColumn("weight", F.coalesce(F.col("own") * scale, "weight"))
    steps = lined_up.join(queues, "queue").select("*", F.explode(F.expr(f"sequence(0L, size - 1, {piece}L)")).alias("start"))
    steps = steps.withColumn("step", F.least(F.lit(piece), F.col("size") - F.col("start")))
    credit = F.col("behind") - F.col("first") + F.col("start") + F.col("step")
    served = F.ceil(credit * F.lit(float(total)) / (F.col("weight") * length))
    placed = running_totals(steps.select(served.alias("round"), "queue", credit.alias("credit"), "row", "start", "step"), ["round", "queue", "credit"], "step")

    full, tail = total // length * length, F.array(*[F.lit(t) for t in _tail(total, length)]).cast("array<long>")
    begun = F.filter(tail, lambda t: t <= F.col("from"))
    begin = F.when(F.col("from") < full, F.expr(f"`from` div {length} * {length}")).otherwise(F.array_max(begun))
    number = F.when(F.col("from") < full, F.expr(f"`from` div {length}")).otherwise(full // length + F.size(begun) - 1)
    bounds = F.concat(F.array("behind", F.expr(f"(behind div {length} + 1) * {length}")), tail)
    inside = F.array_sort(F.array_distinct(F.filter(bounds, lambda b: (b >= F.col("behind")) & (b < F.col("behind") + F.col("step")))))
    cut = placed.withColumn("cuts", inside).select("*", F.posexplode("cuts").alias("k", "from"))
    cut = cut.withColumn("size", F.coalesce(F.get("cuts", F.col("k") + 1), F.col("behind") + F.col("step")) - F.col("from"))
    cut = cut.select("row", number.cast("long").alias("sequence_id"), "from", (F.col("from") - begin).alias("offset"), (F.col("start") + F.col("from") - F.col("behind")).alias("start"), "size")
    # Steps of one document that are neighbours in a sequence differ by the same amount in both places.
    side_by_side = cut.groupBy("row", "sequence_id", (F.col("from") - F.col("start")).alias("shift"))
    return side_by_side.agg(F.min("start").alias("start"), F.sum("size").alias("length"), F.min("offset").alias("offset")).drop("shift")


def _cut(schema: pa.Schema):
    """(doc_id, size, ids, pieces) rows to one row for each piece, with its own ids."""

    def run(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, AT_ONCE):
                rows = []
                for doc, size, packed_ids, pieces in zip(*[c.to_pylist() for c in batch.slice(k, AT_ONCE).columns]):
                    ids = pa.decompress(packed_ids, 4 * size, "zstd", asbytes=True)
                    rows += [(doc, p["start"], p["length"], ids[4 * p["start"] : 4 * (p["start"] + p["length"])], size, p["sequence_id"], p["offset"]) for p in pieces]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return run


def packed(docs: DataFrame, vocabulary: str, end: int, length: int = 4096, piece: int = 512, weights: DataFrame | None = None) -> DataFrame:
    """Pieces of all documents in sequences of ``length`` tokens: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``docs`` has doc_id, source and text; other columns are ignored.  ``vocabulary`` is the path of a tokenizer
    file that fits ``WordEncoder``, and the id ``end`` closes each document.  ``ids`` are little-endian
    unsigned 32-bit numbers.  Every id of every row is in exactly one piece, repeated rows and null texts
    included, and offsets in a sequence have no gaps.  For the other parameters see ``layout``.
    """
    tokens = encoded(docs, vocabulary, end)
    pieces = layout(tokens.select("source", "doc_id", "row", "size"), length, piece, weights)
    own = pieces.groupBy("row").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces"))
    out = StructType([docs.schema["doc_id"], *StructType.fromDDL("start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")])
    return tokens.join(own, "row").select("doc_id", "size", "ids", "pieces").mapInArrow(_cut(to_arrow_schema(out)), out)
