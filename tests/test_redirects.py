import random

from pressroom.operators import redirects, traffic


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_paths_are_those_of_brute_force(spark):
    # made-up addresses: a few letters, so that many are near each other
    rng = random.Random(3)
    live = {f"{folder}{''.join(rng.choice('abÉ-') for _ in range(rng.randint(1, 24)))}" for folder in ("", "grapher/", "a/b/") for _ in range(150)}
    dead = set()
    for path in sorted(live):
        text = list(path.swapcase() if rng.random() < 0.2 else path)
        for _ in range(rng.randint(1, 5)):
            at = rng.randrange(len(text) + 1)
            text[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "b"])
        dead.add("".join(text))
    dead -= {""}
    got = redirects.similar_paths(spark.createDataFrame([(p,) for p in dead], "path string"), spark.createDataFrame([(p,) for p in live], "path string"))
    want = {}
    for p in dead:
        near = min((_distance(p.lower(), q.lower()), q.encode(), q) for q in live)
        if near[0] <= len(p) // 5:
            want[p] = (near[2], near[0])
    assert len(want) > 100
    assert {r.path: (r.suggestion, r.distance) for r in got.collect()} == want


def test_steps_into_a_page_equal_steps_out_of_it(spark):
    # made-up views: a visit over an hour's end, a pause of exactly 30 minutes, one of more, and a redelivery
    at = ["10:50:00", "10:55:00", "11:05:00", "11:35:00", "12:05:01"]
    pages = ["a", "a", "b", "a", "c"]
    rows = [(f"v{i}", f"2026-01-01 {t}", f"https://site.example.org/{p}", "x", "reader") for i, (t, p) in enumerate(zip(at, pages))]
    views = spark.createDataFrame(rows + rows[:2], "viewId string, t string, url string, userAgent string, visitorId string")
    views = views.selectExpr("viewId", "to_timestamp_ntz(t) ts", "to_timestamp_ntz(t) receivedAt", "url", "userAgent", "visitorId")
    got = {(r.fromPath, r.toPath): r.steps for r in traffic.page_transitions(views).collect()}
    assert got == {(None, "a"): 1, ("a", "b"): 1, ("b", "a"): 1, ("a", None): 1, (None, "c"): 1, ("c", None): 1}


def test_near_pairs_only_leave_the_search(spark, monkeypatch):
    # made-up addresses that share most of their text; the blocks are small, so that several meet
    monkeypatch.setattr(redirects, "LIVE_BLOCK", 100)
    monkeypatch.setattr(redirects, "DEAD_BLOCK", 50)
    live = [f"grapher/share-of-people-with-{a}-{b}" for a in ("water", "power", "schools") for b in range(100, 200)]
    dead = [f"grapher/share-of-people-with-{a}-{b}" for a in ("wäter", "roads") for b in range(150, 250)] + ["x" * 70 + "-long"]
    sides = [spark.createDataFrame([(p,) for p in side], "path string") for side in (dead, live + ["x" * 70 + "-lang"])]
    got = {r.path: (r.suggestion, r.distance) for r in redirects.similar_paths(*sides).collect()}
    want = {p: min((_distance(p, q), q) for q in live + ["x" * 70 + "-lang"])[::-1] for p in dead}
    assert got == {p: (q, n) for p, (q, n) in want.items() if n <= len(p) // 5}
    looked = sides[0].selectExpr("path low", "cast(length(path) / 5 as int) k", "2 radius")
    pairs = redirects.near_pairs(looked, len(dead), sides[1].selectExpr("path low", "path"), len(live) + 1)
    assert {(r.low, r.near) for r in pairs.collect() if len(r.low) <= 64} == {(p, q) for p in dead for q in live if _distance(p, q) <= 2}
