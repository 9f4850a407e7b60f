"""Corpus operators against brute force, round trips and held-out accuracy, on small rows with odd ones."""

import gzip
import hashlib
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pressroom.llm import article, chat, decontaminate, language, mixing, repeats, shared, simhash, tokens, vectors, warc

WORDS = [a + b + c for a in ("ba", "ko", "li", "mu", "te") for b in ("ran", "sil", "von", "pex") for c in ("do", "ga", "ni", "ru", "zy")]


def prose(seed: int, words: int = 60) -> str:
    """Made-up text."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words)).capitalize() + "."


def grouped(pairs):
    """{node: least node reachable} of linked nodes, by repeated passes."""
    root = {x: x for p in pairs for x in p}
    while True:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
        if not changed:
            return root


def test_components_of_chains_stars_and_loops(spark):
    pick = random.Random(5)
    pairs = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(pick.randrange(200, 400), pick.randrange(200, 400)) for _ in range(120)]
    got = shared.components(spark.createDataFrame([*pairs, (7, 7), (None, 3)], "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == grouped([p for p in pairs if p[0] != p[1]])


def test_fingerprints_and_groups_match_brute_force(spark):
    base = prose(1, 400)
    texts = [base, base, base.replace("bara", "Bara", 1), base + " end", prose(2), prose(3), "", None, " \t\n", "Two words", "two  WORDS", "ÀB c", prose(4) + "\u00a0x"]
    texts += [" ".join(w if i != k else "changed" for i, w in enumerate(base.split())) for k in range(0, 390, 13)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(4, texts[4]), (None, texts[4]), (None, "alone " * 9)]

    def brute(text):
        words = bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode()).split()
        parts = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
        h = [xxh64_intdigest(p, seed=42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = [brute(t) for _, t in rows]
    close = [(i, j) for i, j in combinations(range(len(rows)), 2) if (prints[i] ^ prints[j]).bit_count() <= 3]
    root, want = grouped(close), []
    for i, (doc, _) in enumerate(rows):
        ids = [rows[k][0] for k in range(len(rows)) if root.get(k, k) == root.get(i, i) and rows[k][0] is not None]
        want.append((doc, f"{prints[i]:016x}", min(ids, default=None)))
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, f long, component_id long")
    got = [tuple(r) for r in simhash.near_duplicates(df.select("doc_id", "text", "f", "component_id")).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert simhash.near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize("max_bits", [2, 3, 5])
def test_ball_links_connect_whatever_is_close(spark, max_bits):
    pick, values = random.Random(max_bits), set()
    for _ in range(12):
        centre = pick.getrandbits(64)
        for _ in range(25):
            values.add(centre ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(0, 5))))
    values = [v - (1 << 64) if v >> 63 else v for v in values]
    close = [(a, b) for a, b in combinations(values, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits]
    if max_bits == 5:
        values = values[:40]
        close = [p for p in close if p[0] in values and p[1] in values]
    got = shared.components(simhash.links(spark.createDataFrame([(v,) for v in values], "f long"), max_bits))
    assert {r.node: r.component for r in got.collect()} == grouped(close)


def test_repeats_keep_the_first_and_offsets_fit(spark):
    passage = " ".join(prose(k, 12) for k in range(5))
    rows = [(3, f"Own start here. {passage} Own end."), (1, passage), (2, f"{prose(9)}\n{passage}\n{prose(10)}"), (4, None), (5, ""), (6, "Short. Short. Short."), (1, passage), (None, prose(11))]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, kept string, cut_id string")
    got = repeats.without_repeats(df).collect()
    assert len(got) == len(rows) and set(got[0].asDict()) == {"doc_id", "text", "cut_id", "kept", "removed"}
    originals = dict(rows)
    for r in got:
        original = originals[r.doc_id]
        if original is not None:
            assert r.text == "".join(original[s.start : s.end] for s in r.kept)
            assert sum(s.end - s.start for s in r.kept + r.removed) == len(original)
    text = {r.doc_id: r.text for r in got}
    assert text[1] == passage and text[6] == rows[5][1] and text[4] is None and text[5] == ""
    sentences = passage.split(". ")
    assert sum(s in text[3] for s in sentences) <= 1 and sum(s in text[2] for s in sentences) == 0
    assert text[2].startswith(prose(9)) and text[2].endswith(prose(10))
    assert repeats.without_repeats(df.limit(0)).count() == 0


def test_repeats_are_cut_to_the_word_wherever_they_are_pasted(spark):
    long, short = prose(21, 55)[:-1].lower(), "Ba ko. Li mu te. Ran sil. " + prose(22, 20)
    rows = [(1, f"{prose(23, 9)[:-1]} {long} {prose(24, 9)}"), (2, f"{prose(35, 30)[:-1]} {long} {prose(26, 30)}"), (3, prose(27, 9) + " " + short), (4, f"{prose(28, 9)[:-1]} {short} {prose(29, 9)}")]
    text = {r.doc_id: r.text for r in repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert text == {1: rows[0][1], 2: f"{prose(35, 30)[:-1]} {prose(26, 30)}", 3: rows[2][1], 4: f"{prose(28, 9)[:-1]} {prose(29, 9)}"}


def test_every_removed_passage_still_stands(spark):
    head, own, end = prose(51, 30)[:-1], prose(52, 30)[:-1], " one two three four"
    rows = [(1, f"{head}{end} {own}{end} {own}{end}"), (2, "la " * 647), (3, "Ba ko li. " * 80), (4, f"{prose(53, 9)} {own}{end} {own} {prose(54, 9)}"), (5, " ".join([own, prose(55, 40), own, own, prose(55, 40)]))]
    rows += [(None, prose(56, 40)), (None, prose(57, 40) + " " + prose(56, 40)), (None, None)]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    runs = lambda text: {tuple(w[i : i + 4]) for w in [(text or "").lower().split()] for i in range(max(1, len(w) - 3))}
    left = {run for r in got for run in runs(r.text)}
    standing = {w for run in left for w in run}
    for r in got:
        original = next((t for d, t in rows if d == r.doc_id and t and r.text in (t, "".join(t[s.start : s.end] for s in r.kept))), "")
        for s in r.removed:
            words = original[s.start : s.end].lower().split()
            inside = [tuple(words[i : i + 4]) for i in range(len(words) - 3)]
            assert set(words) <= standing and sum(run not in left for run in inside) <= 3 * (1 + len(inside) // 20)
    text = {r.doc_id: r.text for r in got if r.doc_id}
    assert text[1].startswith(f"{head}{end} {own}") and len(text[1]) < 650 and text[2].startswith("la la la la la la la la ")


def test_repeats_in_text_without_blanks(spark):
    pick = random.Random(31)
    han = lambda n: "".join(chr(pick.randrange(0x4E00, 0x9F00)) for _ in range(n))  # made-up text
    passage = "。".join(han(18) for _ in range(4)) + "。"
    rows = [(1, han(15) + "！" + passage + han(15)), (2, han(30) + "。" + passage + han(9) + "。"), (3, "\u0e01" + passage[:70])]
    text = {r.doc_id: r.text for r in repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert text == {1: rows[0][1], 2: rows[1][1].replace(passage, ""), 3: "\u0e01"}


def test_benchmark_items_are_found_like_by_brute_force(spark):
    items = [(i, prose(100 + i, 15 + 7 * i)) for i in range(12)] + [(50, None), (51, "too short"), (0, prose(100, 15))]
    docs = [(i, prose(i, 3000)[:-1] + " " + items[i][1].upper().replace(" ", " - ") + prose(i + 40, 50)) for i in range(12)]
    docs += [(20, None), (21, ""), (22, " ".join(items[5][1].split()[:45])), (23, " ".join(items[6][1].split()[:30])), (None, items[1][1])]

    def parts(text):
        words = "".join(c.lower() if c.isalnum() else " " for c in text or "").split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    want = {(d, i) for d, t in docs for i, q in items if parts(q) and len(parts(q) & parts(t)) >= 0.8 * len(parts(q))}
    df, bench = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, m int"), spark.createDataFrame(items, "item_id long, text string")
    got = [(r.doc_id, r.item_id) for r in decontaminate.contaminations(df, bench).collect()]
    assert set(got) == want and len(got) == len(want)
    assert decontaminate.contaminations(df, bench.limit(0)).count() == 0


def test_benchmark_items_match_whatever_their_punctuation(spark):
    item = "It's said that " + prose(60, 12)[:-1] + " \"isn't\" " + prose(61, 12)
    han = "".join(chr(0x4E00 + 37 * k) for k in range(20))  # made-up text
    docs = [(1, item.replace("'", "\u2019").replace('"', "\u201c").replace(" ", "\u00a0", 3)), (2, f"\u4e8c\u3002{han[:10]}\u3001{han[10:]}\u3002")]
    got = decontaminate.contaminations(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, item), (2, han)], "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 1.0), (2, 2, 1.0)]


def test_shortest_benchmark_items_are_never_missed():
    items = [" ".join(prose(1000 + i, 5 + i % 4).split()) for i in range(1000)]
    index = decontaminate.ItemIndex(list(range(1000)), items, 5)
    found = index.find([f"{prose(i, 20)} {item} {prose(i + 1, 20)}" for i, item in enumerate(items)], 0.8)
    assert all((i, 1.0) in row for i, row in enumerate(found))


def test_mixture_stays_within_a_block_of_every_share(spark):
    rows = [(i, "abcd"[i % 4] if i % 8 else "a") for i in range(4000)] + [(None, None), (7, "d"), (7, "d")]
    shares = {"a": 5, "b": 3, "c": 1}
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, slot string")
    got = mixing.mix(df, spark.createDataFrame(list(shares.items()), "source string, share int"), block_rows=10).toPandas()
    assert len(got) == len(rows) and got[["slot", "place"]].drop_duplicates().shape[0] == len(rows)
    assert (got.sort_values(["slot", "place"]).index == got.index).all()
    lane = got["source"].where(got["source"].isin(list(shares)), "")
    blocks = got.assign(lane=lane).drop_duplicates("slot")
    last = blocks.groupby("lane")["slot"].max().min()
    for name, share in (shares | {"": 1}).items():
        done = np.searchsorted(np.sort(blocks.loc[blocks["lane"] == name, "slot"]), np.arange(last + 1), "right")
        assert np.abs(done - (np.arange(last + 1) + 1) * share / 10).max() < 1
    assert mixing.mix(df.limit(0), mixing.power_shares(df.limit(0))).count() == 0


@pytest.mark.parametrize("sizes", [[4] * 1001, [1 + 3000 // (i + 1) for i in range(1200)], [900, 800, 1]])
def test_every_source_has_its_share_however_many_there_are(spark, sizes):
    rows = [(k, f"s{i}") for i, n in enumerate(sizes) for k in range(n)] + [(k, None) for k in range(30)]
    df = spark.createDataFrame(rows, "doc_id long, source string")
    got = mixing.mix(df, mixing.power_shares(df), block_rows=1).toPandas()
    assert len(got) == len(rows) and got["slot"].is_unique
    weights = {f"s{i}": n**0.5 for i, n in enumerate(sizes)} | {"": 30**0.5}
    total = sum(weights.values())
    for source, own in got.assign(source=got["source"].fillna("")).groupby("source"):
        at, share = np.sort(own["slot"].to_numpy()), weights[source] / total
        # Shares of a hundredth or more are rounded by a hundredth of themselves at most.
        assert (np.abs(np.arange(len(at)) + 0.5 - at * share) <= 2.5 + 0.011 * at * share).all()


def test_vectors_link_like_by_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 20))
    x = np.concatenate([np.repeat(centres, 60, axis=0) + rng.normal(size=(360, 20)) * 0.13, np.repeat(centres[:1], 5, axis=0)]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 20, 1), (902, [float("nan")] * 20, 1), (903, [None] * 20, 1), (904, rows[0][1], None), (905, [], 0), (906, [1.0, 2.0], 0), (None, rows[0][1], 0)]
    df = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>, label int")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2) & ~np.eye(len(x), dtype=bool)
    root = grouped([(int(a), int(b)) for a, b in zip(*np.nonzero(linked))])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicates(df).collect()}
    assert linked.sum() > 100 and len(got) == len(x) + len(odd)
    assert {i: got[i] for i in range(len(x))} == {i: (int(linked[i].sum()), root.get(i, i), root.get(i, i) == i) for i in range(len(x))}
    assert all(got[i] == (0, i, True) for i in range(900, 907)) and got[None] == (0, None, False)
    assert vectors.near_duplicates(df.limit(0)).count() == 0


def test_vectors_travel_a_few_times_and_link_across_blocks(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x = np.repeat(rng.normal(size=(400, 16)), 10, axis=0) + rng.normal(size=(4000, 16)) * 0.03
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    nodes = df.selectExpr("label", "size(embedding) as dims", "vec_id as node", "1L as weight", "embedding")
    assert vectors.block_pairs(nodes, nodes).count() <= 3 * len(x)
    whole = sorted(map(tuple, vectors.near_duplicates(df).collect()))
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    assert [r[1] for r in whole] == ((unit @ unit.T >= 0.98).sum(axis=1) - 1).tolist() and sum(r[3] for r in whole) <= 450
    monkeypatch.setattr(vectors, "BLOCK_VALUES", 10_000)
    assert vectors.block_pairs(nodes, nodes).count() == 7 * len(x)
    assert sorted(map(tuple, vectors.near_duplicates(df).collect())) == whole


def test_language_model_on_held_out_rows_and_odd_texts(spark):
    kinds = {"aa": "ba ka mo ti re", "bb": "xu zyq wro pli schn", "cc": "éa ñi ço üü ßa"}

    def text(kind, seed, n):
        pick = random.Random(seed)
        return " ".join("".join(pick.choice(kinds[kind].split()) for _ in range(pick.randrange(1, 4))) for _ in range(n))

    rows = [(text(k, f"{k}{i}", 5 + i % 60), k) for k in kinds for i in range(150)]
    model = language.train(spark.createDataFrame(rows + [(None, "aa"), ("12 34", "bb"), ("x", None)], "text string, lang string"))
    new = [(text(k, f"new {k}{i}", 3 + i % 40), k) for k in kinds for i in range(60)] + [(text("aa", "long", 400_000), "aa")]
    odd = [(t, "und") for t in (None, "", "123 !? 45")]
    df = spark.createDataFrame(new + odd, "text string, lang string")
    got = df.select("lang", language.predict(model, F.col("text")).alias("p")).collect()
    right = [r.p.lang == r.lang for r in got]
    assert sum(right) >= 0.98 * len(right) and all(0 <= r.p.score <= 1 for r in got)
    assert all(r.p.lang == "und" and r.p.score == 0 and not r.p.accepted for r in got if r.lang == "und")
    none = language.train(df.limit(0))
    assert {tuple(r.p) for r in df.select(language.predict(none, F.col("text")).alias("p")).collect()} == {("und", 0.0, False)}


def test_copies_of_a_text_are_sampled_once(spark):
    # made-up rows: one page in 20,000 copies among 2,000 different texts
    rows = spark.range(22000).selectExpr("'en' as lang", "if(id < 20000, 'the same page', concat('page ', id)) as text")
    assert 300 < language.training_sample(rows, 400)["at"].nunique() < 500
    copies = language.training_sample(rows.where("text = 'the same page'"), 400)
    assert copies["at"].nunique() == 1 and len(copies) == 6


def test_token_counts_match_a_plain_search(spark):
    scores = {"▁": -2.0, "a": -3.0, "b": -3.0, "ab": -4.0, "▁a": -3.5, "ba": -4.5, "abab": -6.0, "é": -5.0}

    def best(word):
        ways = {0: (0.0, 0)}
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            options = [(ways[end - 1][0] + size * tokens.BYTE_SCORE, ways[end - 1][1] - size)]
            options += [(ways[s][0] + scores[word[s:end]], ways[s][1] - 1) for s in range(end) if word[s:end] in scores]
            ways[end] = max(options)
        return -ways[len(word)][1]

    texts = ["a ab abab babba", "ééa €x ab", "", None, "  \n ", "ab " * 50, "abab" * 2000]
    got = tokens.token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), scores).collect()
    want = [(i, len((t or "").split()), sum(best("▁" + w) for w in (t or "").split())) for i, t in enumerate(texts)]
    assert sorted(map(tuple, got)) == want


def test_chats_are_folded_and_read_back(spark):
    log = [  # a made-up chat with every kind of event
        (1, 1, 0, "create", "user", "Hi"), (1, 2, 1, "create", "assistant", "He"), (1, 3, 1, "delta", None, "llo"), (1, 4, 2, "create", "user", "gone"),
        (1, 5, 1, "regenerate", None, ""), (1, 6, 1, "delta", None, "Good "), (1, 7, 1, "delta", None, "day"), (1, 8, 0, "edit", None, "Hi there"), (1, 9, 2, "create", "user", None),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, message long, action string, role string, text string")
    got = [tuple(r)[1:] for r in chat.fold(events).orderBy("message").collect()]
    assert got == [(0, "user", "Hi there"), (1, "assistant", "Good day"), (2, "user", "")]
    nasty = ["</turn>", "\\</turn>", "\\\\<turn user>\n", "\n</turn>\n", "end \\", "", None, "<turn", "a" * 50_000]  # made-up texts that look like the template
    turns = [(c, i, role, t) for c, role in ((1, "assistant"), (2, "u\\n\n>\nx"), (3, None)) for i, t in enumerate(nasty)] + [(4, None, "assistant", "x"), (4, None, "assistant", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.summary(chat.render(chat.fold(chat.turn_events(df)))).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in (1, 2, 3, 4):
        own = [(role or "", t or "") for c, _, role, t in turns if c == conv]
        loss = "".join(t for role, t in own if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (len(own), sha("".join(f"{a}\n{b}\n" for a, b in own)), len(loss), sha(loss))


def test_warc_derivatives_refer_to_their_response(spark):
    html = "<title>t</title><nav>Menu</nav><p>Caf&eacute; <b>one</b></p><p>two</p>".encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-Two:  a\r\n b\r\n\r\n" + html
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://e.example/\r\nWARC-Date: 2026-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:AAA\r\nContent-Length: {len(http)}\r\n\r\n".encode()
    records = [head + http + b"\r\n\r\n", None, b"", b"junk", head.replace(b"response", b"request") + http]
    got = {r.warc_type: r for r in warc.derivatives(spark.createDataFrame([(r,) for r in records], "record binary")).collect()}
    assert set(got) == {"metadata", "conversion"} and got["conversion"].block == "Menu\nCafé one\ntwo"
    assert "source-payload-digest: sha1:AAA" in got["metadata"].block and "http-x-two: a b" in got["metadata"].block
    for r in got.values():
        top, _, block = bytes(r.record).partition(b"\r\n\r\n")
        fields = warc.headers(top)
        assert fields["warc-refers-to"] == "<urn:uuid:1>" == r.refers_to and fields["warc-date"] == "2026-01-01T00:00:00Z"
        assert block == r.block.encode() + b"\r\n\r\n" and fields["warc-block-digest"] == warc.digest(r.block.encode()) and int(fields["content-length"]) == len(r.block.encode())


def test_packed_responses_give_their_text():
    # made-up page of random words, long enough for several steps
    words = " ".join(str(n * n % 99991) for n in range(60000))
    page = f"<p>{words}</p>".encode()
    raw = zlib.compressobj(wbits=-15)
    bare = raw.compress(page) + raw.flush()

    def text(coding: str, body: bytes) -> str:
        http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: " + coding.encode() + b"\r\n\r\n" + body
        return warc.derive(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\n\r\n" + http)[1]["block"]

    packed = gzip.compress(page)
    for coding, body in [("gzip", packed), ("x-gzip", packed), ("gzip", page), ("deflate", zlib.compress(page)), ("deflate", bare), ("deflate, gzip", gzip.compress(bare)), ("identity", page)]:
        assert text(coding, body) == words
    assert text("gzip", gzip.compress(page[:9999]) + gzip.compress(page[9999:])) == words
    half = text("gzip", packed[: len(packed) // 2])
    assert len(half) > len(words) // 3 and words.startswith(half)
    assert text("br", b"\x1b\x03\x00") == "" and text("gzip", b"") == ""


@pytest.mark.parametrize("html, text", [
    ("<body><nav><p>Menu, menu, menu</nav><article><h1>Title</h1><p><b>One,  two<br>three<p>Four &amp; five</article><footer>End</footer>", "Title\n\nOne, two three\n\nFour & five"),
    ("<div id=top><a href=x>Home</a> <a href=y>News</a></div><div class=story><p>A long enough line, with commas, and more.</p><p>Next.</p><ul><li>a<li>b</ul></div><div class='user comments'><p>First, first, first!</p></div>", "A long enough line, with commas, and more.\n\nNext.\n\na\n\nb"),
    ("<article><p>Text</p><script>var a='</p>';</script><aside>Ad</aside><form><p>Sign up</p></form><!-- <p>no</p> --></article>", "Text"),
    ("<div class='layout with-comments'><div class='elementor-widget elementor-widget-text-editor'><p>First part, of the text.</p></div><div class='elementor-widget'><p>Second part, of it.</p></div><div class='elementor-widget'><p>Third part, of it.</p></div><div class='elementor-widget'><p>Last part, of it.</p></div></div><div class='site-footer'><p>Imprint, and more</p></div>", "First part, of the text.\n\nSecond part, of it.\n\nThird part, of it.\n\nLast part, of it."),
    ("<div class=widget><p>A whole article, in a box with a misleading name, and long.</p><div class=share><p>Share</p></div></div>", "A whole article, in a box with a misleading name, and long."),
    # made-up pages: a short section beside a long one, a lead in a box of its own, sections that box their text, and comments longer than the article
    ("<div id=c><div><p>" + "Long, long text. " * 40 + "</p><p>More, of it.</p></div><div><p>Short end.</p></div><div><a href=x>Other</a></div></div>", ("Long, long text. " * 40).strip() + "\n\nMore, of it.\n\nShort end."),
    ("<div class=lead><p>Lead.</p></div><div class=outer><div class=text><p>One, two, three.</p><p>Four, five.</p></div></div>", "Lead.\n\nOne, two, three.\n\nFour, five."),
    ("<ul><li><a href=a>A</a></ul><section><h2>A</h2><div><p>One, two, three, four.</p><p>Five, six.</p></div></section><section><h2>B</h2><div><p>Seven.</p></div></section>", "A\n\nOne, two, three, four.\n\nFive, six.\n\nB\n\nSeven."),
    ("<div><h1>Title</h1><p>Short article.</p></div><div id=comments>" + "<p>First, of all, I think so, too.</p>" * 30 + "</div>", "Title\n\nShort article."),
    ("", ""), ("just text", "just text"), ("<p>" * 3000 + "deep", "deep"), ("<div>" * 3000 + "deep", "deep"), ("<a <b", "<a <b"), ("<script>never closed", ""),
])
def test_main_text(html, text):
    assert article.main_text(html) == text


def test_null_pages_are_empty(spark):
    df = spark.createDataFrame([(None,), ("<p>x</p>",)], "html string")
    assert [r[0] for r in df.select(article.extract(F.col("html"))).collect()] == ["", "x"]
