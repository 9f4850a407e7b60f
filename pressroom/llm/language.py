"""Language identification: averaged embeddings of hashed subwords under a linear softmax.

A text is the mean of the embeddings of its byte 3- and 4-grams, taken inside words with their
borders.  The model is trained in numpy on a bounded sample of labelled rows.  Since the mean and
the softmax layer are both linear, prediction needs only one score per gram and language, so a
text is scored in one pass over all of its bytes, in blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BITS = 14
BUCKETS = 1 << BITS
BLOCK = 1 << 20
_SPACES = bytes.maketrans(b"\t\n\r\x0b\x0c", b"     ")


@dataclass(frozen=True)
class LanguageModel:
    """``scores`` has one row per gram bucket and one column per language; the last row is zero.

    ``temperature`` makes the probabilities match held-back accuracy.  ``threshold`` is the
    probability below which a prediction is rejected.
    """

    languages: tuple[str, ...]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float


def _grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the 3-gram and of the 4-gram that start at each byte; BUCKETS where a gram would
    span two words.  The last three bytes are only looked ahead at."""
    a = data.astype(np.uint32)
    solid = data != 32
    three = a[:-3] | a[1:-2] << 8 | a[2:-1] << 16
    four = three | a[3:] << 24
    inside = solid[1:-2]
    b3 = (three * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    b4 = (four * np.uint32(2246822519)) >> np.uint32(32 - BITS)
    return np.where(inside, b3, BUCKETS), np.where(inside & solid[2:-1], b4, BUCKETS)


def _bytes(text: str) -> bytes:
    return b" " + text.lower().encode("utf-8", "replace").translate(_SPACES) + b"    "


def _joined(texts: list[str]):
    """All texts as one byte array with the offset at which each starts, three spare bytes last."""
    parts = [_bytes(t) for t in texts]
    starts = np.concatenate(([0], np.cumsum([len(p) for p in parts])))
    return np.frombuffer(b"".join(parts) + b"   ", np.uint8), starts


def _logits(model: LanguageModel, texts: list[str]) -> np.ndarray:
    data, starts = _joined(texts)
    sums, counts = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    for a in range(0, starts[-1], BLOCK):
        b = min(a + BLOCK, starts[-1])
        first, last = np.searchsorted(starts, a, "right") - 1, np.searchsorted(starts, b, "left")
        cuts = np.maximum(starts[first:last], a) - a
        for grams in _grams(data[a : b + 3]):
            counts[first:last] += np.add.reduceat((grams != BUCKETS).astype(np.float64), cuts)
            for k in range(len(model.languages)):
                sums[first:last, k] += np.add.reduceat(model.scores[:, k].take(grams), cuts)
    return (sums / np.maximum(counts, 1)[:, None] + model.bias) / model.temperature


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _histograms(texts: pd.Series) -> pd.DataFrame:
    """Of each whole text and of a few of its passages of 1 to 40 words: gram buckets and shares."""
    rows = []
    for text in texts:
        words, out = text.split(), []
        pick = np.random.default_rng(len(text))
        spans = [(i, i + int(n)) for n in (1, 2, 4, 8, 40) for i in pick.integers(0, max(len(words) - n, 0) + 1, 1)]
        for part in [text, *(" ".join(words[i:j]) for i, j in spans)]:
            grams = np.concatenate(_grams(np.frombuffer(_bytes(part), np.uint8)))
            ids, n = np.unique(grams[grams != BUCKETS], return_counts=True)
            out.append({"ids": ids.astype(np.int32), "shares": (n / max(n.sum(), 1)).astype(np.float32)})
        rows.append(out)
    return pd.Series(rows)


def training_sample(labelled: DataFrame, per_language: int) -> pd.DataFrame:
    """About ``per_language`` different texts of each language, picked by their hash, as gram histograms.

    This is all the driver sees, so its memory is bounded by the sample, not by the texts or their copies.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64("text").alias("at"))
    sizes = {r["lang"]: max(1, r["texts"]) for r in usable.groupBy("lang").agg(F.approx_count_distinct("at", 0.02).alias("texts")).collect()}
    if not sizes:
        return pd.DataFrame({"lang": [], "ids": [], "shares": []})
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))])
    picked = usable.where(F.pmod("at", F.lit(1_000_003)) / 1_000_003.0 < share[F.col("lang")]).dropDuplicates(["lang", "at"])
    histograms = F.pandas_udf(_histograms, "array<struct<ids:array<int>,shares:array<float>>>")
    rows = picked.select("lang", "at", F.explode(histograms("text")).alias("h"))
    frame = rows.select("lang", "at", "h.ids", "h.shares").toPandas()
    return frame.assign(n=frame["ids"].map(len)).sort_values(["at", "lang", "n"], kind="stable", ignore_index=True)


def train(labelled: DataFrame, per_language: int = 400, dims: int = 16, epochs: int = 6, rate: float = 0.2, keep: float = 0.999) -> LanguageModel:
    """Fit a model on (text, lang) rows.

    ``per_language`` bounds the sample.  A fifth of it is held back to calibrate: the temperature
    with the least log loss, then the threshold that still accepts a share ``keep`` of the right
    predictions.  Without any labelled row the model knows no language and rejects everything.
    """
    frame = training_sample(labelled, per_language)
    languages = tuple(sorted(frame["lang"].unique()))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS + 1, 0), np.float32), np.zeros(0), 1.0, 1.0)
    y = frame["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy()
    held = (frame["at"] % 5 == 0).to_numpy()
    if held.all() or not held.any():
        held = np.arange(len(frame)) % 5 == 0
    rng = np.random.default_rng(7)
    table = rng.normal(0, 0.1, (BUCKETS, dims)).astype(np.float32)
    layer, bias = np.zeros((dims, len(languages)), np.float32), np.zeros(len(languages), np.float32)

    def dense(rows):
        x = np.zeros((len(rows), BUCKETS), np.float32)
        for k, i in enumerate(rows):
            x[k, frame["ids"][i]] = frame["shares"][i]
        return x

    rows = np.flatnonzero(~held) if (~held).any() else np.arange(len(frame))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(rows), max(1, len(rows) // 64)):
            x = dense(batch)
            used = np.flatnonzero(x.any(axis=0))
            x = x[:, used]
            mean = x @ table[used]
            error = _softmax(mean @ layer + bias)
            error[np.arange(len(batch)), y[batch]] -= 1
            # A gram holds a small part of a text, so its embedding takes the summed error, not the mean.
            table[used] -= step * (x.T @ (error @ layer.T))
            layer -= step * (mean.T @ error)
            bias -= step * error.mean(axis=0) * 0.1

    held_rows = np.flatnonzero(held)
    z = np.concatenate([dense(r) @ table @ layer + bias for r in np.array_split(held_rows, max(1, len(held_rows) // 64))])
    truth = y[held_rows]
    loss = lambda t: -np.log(np.maximum(_softmax(z / t)[np.arange(len(truth)), truth], 1e-12)).mean()
    temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
    p = _softmax(z / temperature)
    right = p.max(axis=1)[p.argmax(axis=1) == truth]
    threshold = float(np.quantile(right, 1 - keep)) if len(right) else 0.0
    scores = np.vstack([table @ layer, np.zeros((1, len(languages)), np.float32)])
    return LanguageModel(languages, scores, bias, temperature, threshold)


def predict(model: LanguageModel, text: Column) -> Column:
    """struct(lang, score, accepted) for a text column.

    Null texts and texts without a letter get ``und``, score 0, and are not accepted.  All others
    get the most likely language and its calibrated probability; ``accepted`` says whether that
    reaches the model's threshold.
    """

    def run(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0, "accepted": False})
        rows = [i for i, t in enumerate(texts) if t is not None and any(map(str.isalpha, t))] if model.languages else []
        group, size = [], 0
        for k, i in enumerate(rows):
            group.append(i)
            size += len(texts.iat[i])
            if size >= BLOCK or k == len(rows) - 1:
                p = _softmax(_logits(model, [texts.iat[j] for j in group]))
                out.loc[group, "lang"] = [model.languages[j] for j in p.argmax(axis=1)]
                out.loc[group, "score"] = p.max(axis=1)
                group, size = [], 0
        out["accepted"] = (out["lang"] != UNKNOWN) & (out["score"] >= model.threshold)
        return out

    return F.pandas_udf(run, "lang string, score double, accepted boolean")(text)
