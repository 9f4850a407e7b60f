"""Searches by way of the substring index find the same posts as those that read every body."""

import re

import pytest
from pyspark.sql import functions as F

from pressroom.operators import posts, substring_index
from pressroom.plans import catalog, editorial

from tests.conftest import data_dir, spark_rows

TERMS = ["attention", "ATTENTION span", "the", "th", "", "a\n\n#", "no such text anywhere", "ß", "50%"]
PATTERNS = ["[Ss]atellite [a-z]+", "the|and", "(?i)THE [a-z]+", r"\d{4} \w+ in the", "popu?lation (of|in) ", r"[^\]]the [A-Z]", "x{0,2}yz", "."]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def indexed(spark, request, tmp_path_factory):
    root, folder = data_dir(request.param), str(tmp_path_factory.mktemp("index"))
    editorial.post_substring_index(spark, root, folder)
    return root, folder, catalog.posts_unified_with_content(spark, root).cache()


def test_searches_equal_full_scans(spark, indexed):
    _, folder, content = indexed
    for term in TERMS:
        assert spark_rows(substring_index.search(spark, folder, term)) == spark_rows(posts.search_posts(content, term)), term
    for pattern in PATTERNS:
        assert spark_rows(substring_index.regex(spark, folder, pattern)) == spark_rows(posts.regex_search(content, pattern)), pattern


def test_few_bodies_are_read(spark, indexed, monkeypatch):
    _, folder, content = indexed
    found, read = posts.search_posts(content, "attention").count(), substring_index.candidate_bodies(spark, folder, ["attention"])
    assert found <= read.count() < content.count() * 0.7
    assert "PushedFilters: [Or(In(gdocId" in read._jdf.queryExecution().toString()
    monkeypatch.setattr(substring_index, "NAMED", 0)
    assert substring_index.candidate_bodies(spark, folder, ["attention"]).count() == read.count()


@pytest.mark.parametrize("pattern, texts", [
    ("[Ss]atellite [a-z]+", ["atellite "]), ("abcd", ["abcd"]), ("abcd?e", ["abc"]), ("abcd*", ["abc"]), ("abcd+efg", ["abcd", "efg"]), ("abc|d", []),
    ("abc(def|g)hij", ["abc", "hij"]), ("(abc|def)", []), (r"1\.5 km\)", ["1.5 km)"]), (r"\Qabc\E", []), (r"abc\x41def", []), (r"abc\ddef", ["abc", "def"]),
    ("abcd{2,3}efg", ["abc", "efg"]), ("(?x)a b c", []), ("(?:abc)?defg", ["defg"]), ("[]abc]def", ["def"]), ("[a[bcd]efg]hij", ["hij"]), ("[abc", []), ("", []),
])
def test_required_texts(pattern, texts):
    assert substring_index.required_texts(pattern) == texts
    if texts:  # whatever matches has them
        for body in ("satellite data satellite x", "abcddefg abcdefg abcefg", "abcdefhij abcghij 1.5 km) abc5def hij", "abcddefg defg ]def bhij"):
            assert all(all(t in body for t in texts) for _ in re.finditer(pattern, body)) or pattern.startswith("[a[")


def test_pieces_of_a_post_stay_in_one_part(spark, tmp_path, monkeypatch):
    # made-up bodies that share their commonest pieces
    monkeypatch.setattr(substring_index, "BLOCK_CHARACTERS", 2000)
    rows = [(f"g{i:03}", None, "a", f"the common text of post {i}") for i in range(300)] + [(None, 7, "b", None), (None, 8, "b", "ab")]
    bodies = spark.createDataFrame(rows, "gdocId string, wordpressId long, slug string, markdown string")
    monkeypatch.setattr(substring_index.posts, "UNIFIED_KEY", ("gdocId", "wordpressId"))
    index = substring_index.write_index(bodies, str(tmp_path))
    want = {(r[3][at : at + 3], r[0], r[1]) for r in rows for at in range(len(r[3] or "") - 2)}
    assert sorted(map(tuple, index.collect()), key=repr) == sorted(want, key=repr)
    parts = index.withColumn("part", F.input_file_name())
    assert parts.select("part").distinct().count() > 2
    assert parts.groupBy("gdocId").agg(F.count_distinct("part").alias("n")).filter("n > 1").count() == 0
