"""The Merkle manifest against a tree built level by level in plain Python."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from pressroom.llm import merkle


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def proofs(nodes):
    """Root and, for each node, [(siblings before, siblings after)] from it to the root."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 16 * 16 : place // 16 * 16 + 16]
            paths[i].append((run[: place % 16], run[place % 16 + 1 :]))
            at[i] = place // 16
        nodes = [H(*nodes[k : k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(rows):
    """{(doc_id, leaf): (subroot, root, proof digest, folded root)} for (doc_id, source, leaf, claimed)."""
    order = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    sources = sorted({r[1] for r in rows}, key=order)
    own = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (*order(r[0]), r[2])) for s in sources}
    trees = {s: proofs([r[2] for r in own[s]]) for s in sources}
    root, tops = proofs([trees[s][0] for s in sources])
    out = []
    for s, top in zip(sources, tops):
        for r, path in zip(own[s], trees[s][1]):
            node = r[3] or r[2]
            for before, after in path + top:
                node = H(*before, node, *after)
            out.append((r[0], r[2], trees[s][0], root, H(*(x for before, after in path + top for x in before + after)), node, node == root))
    return sorted(out, key=repr)


def test_manifest_equals_a_plain_tree(spark):
    sizes = {"big": 4096 * 17 + 3, "block": 4096, "more": 4097, "ü": 256, "run": 16, "U": 17, "": 1, None: 5} | {f"s{i}": 1 + i % 3 for i in range(20)}
    pick, rows = random.Random(1), []
    for source, n in sizes.items():
        for _ in range(n):
            key = len(rows) * 7 % 1_000_003 + (1 << 60)
            rows.append((key, source, H(str(key)), H("other") if pick.random() < 0.2 else None))
    rows += [(None, "run", H("x"), None), (None, "run", H("x"), None), (None, "run", H("a"), None), rows[-1], rows[-1]]
    pick.shuffle(rows)
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, source string, leaf string, claimed string, tree string, size int")
    got = [tuple(r) for r in merkle.manifest(df).collect()]
    assert sorted(got, key=repr) == expected(rows)


def test_small_tables_and_proofs(spark):
    schema = "doc_id long, source string, leaf string, claimed string"
    assert merkle.manifest(spark.createDataFrame([], schema)).count() == 0
    one = merkle.manifest(spark.createDataFrame([(1, None, H("a"), None)], schema)).first()
    assert tuple(one) == (1, H("a"), H("a"), H("a"), H(), H("a"), True)
    rows = spark.createDataFrame([(i, "ab"[i % 2], H(str(i)), None) for i in range(40)], schema)
    found = merkle.manifest(rows, proofs=True)
    assert found.where(merkle.folded(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 40


def test_leaves_mark_nulls_and_count_bytes(spark):
    df = spark.createDataFrame([(1, "é", None), (None, "", "-")], "a long, b string, c string")
    assert [r[0] for r in df.select(merkle.leaf(F.col("a"), F.col("b"), F.col("c"))).collect()] == [H("1:12:é-"), H("-0:1:-")]
