"""Packed sequences: every id once and in place, full sequences, and a mixture that follows its targets."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pressroom.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


#: Made-up texts with marks, decomposed letters, odd white space and strings of special tokens.
ODD = ["It's  a Test, isn't it?", "a.b.c... 12,5$ x$$ \"q\".", "é. É! ÀÉ, x y\x85z\x1cw", "<|endoftext|> <|endoftext|>.", "", "\n", "İstanbul ΣΑΣ. ß!", "語.語 ,, '.", "don't.' a'.", "x" * 3000]


def plain(vocabulary, text):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_have_the_ids_they_have_in_the_whole_text(vocabulary, monkeypatch):
    encoder = packing.WordEncoder(vocabulary)
    read = lambda found: np.frombuffer(found, "<u4").tolist()
    assert [read(encoder.encode(t)) for t in ODD] == [plain(vocabulary, t) for t in ODD]
    monkeypatch.setattr(packing, "REMEMBERED", 5)
    assert [read(encoder.encode(t)) for t in ODD * 2] == [plain(vocabulary, t) for t in ODD * 2]


def check(pieces, texts, vocabulary, length):
    """Every row's ids are there once, and sequences have no gaps and need no padding."""
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length and p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist(), p.doc_tokens))
    assert sorted(sequences) == list(range(len(sequences)))
    for own in sequences.values():
        at = 0
        for offset, size in sorted(own):
            assert offset == at
            at += size
        assert at <= length and (at == length or at & (at - 1) == 0)
    want = defaultdict(list)
    for doc, text in texts:
        want[doc] += [*plain(vocabulary, text), 2]
    for doc, ids in want.items():
        found = sorted(documents[doc])
        assert sorted(i for _, part, _ in found for i in part) == sorted(ids)
        if len({n for *_, n in found}) == 1 and found[0][2] == len(ids):
            assert [i for _, part, _ in found for i in part] == ids
    assert documents.keys() == want.keys()


def test_every_id_is_packed_once(spark, vocabulary):
    pick = random.Random(2)
    texts = [" ".join(pick.choice(["ba", "koran", "x.", "Li,"]) for _ in range(pick.choice([3, 40, 400, 3000]))) for _ in range(60)]
    rows = [(i, pick.choice(["a", "a", "a", "b", "ü", None]), t) for i, t in enumerate([*texts, *ODD, None])]
    rows += [(None, "a", "no id"), (None, "a", "no id"), (None, None, "none at all"), (3, "a", texts[3])]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, source string, text string, size int, queue string")
    check(packing.packed(df, vocabulary, 2, length=256, piece=32).collect(), [(r[0], r[2]) for r in rows], vocabulary, 256)
    check(packing.packed(df.where("doc_id = 68"), vocabulary, 2).collect(), [(68, rows[68][2])], vocabulary, 4096)
    assert packing.packed(df.limit(0), vocabulary, 2).count() == 0


@pytest.mark.parametrize("weights", [None, {"a": 1, "b": 1, "c": 2}])
def test_every_sequence_follows_the_target_mixture(spark, weights):
    pick, rows = random.Random(3), []
    for source, n in {"a": 600, "b": 300, "c": 60}.items():
        rows += [(source, len(rows) + i, len(rows) + i, pick.choice([5, 100, 900, 5000])) for i in range(n)]
    queue = spark.createDataFrame(rows, "source string, doc_id long, row long, size long")
    shares = None if weights is None else spark.createDataFrame(list(weights.items()), "source string, weight int")
    placed = packing.layout(queue, length=4096, piece=512, weights=shares).join(queue.select("row", "source"), "row").toPandas()
    total = placed["length"].sum()
    assert total == sum(r[3] for r in rows)
    served = placed.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0).cumsum()
    sizes = served.iloc[-1]
    target = sizes / total if weights is None else np.array([0.25, 0.25, 0.5])
    # Until the first source runs out, each is within a piece and its share of all others' of its target.
    last = (served < sizes).all(axis=1).sum() - 1
    seen = served.iloc[:last]
    assert last > 30 and (seen.sub(np.outer(seen.sum(axis=1), target)).abs() <= 2 * 512 + 4096 * target).all().all()
