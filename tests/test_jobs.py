"""Whole-job checks: stream restarts, snapshot commits, statistics refresh, graph jobs, near copies
and the held-out quality of the learned jobs."""

import os
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pressroom.operators import graph, links, posts, refresh, similarity, values
from pressroom.plans import  streams
from pressroom.sources.catalog import Catalog, SchemaMismatch, read_table
from pressroom.sources.snapshot import publish_snapshot
from pressroom.streaming import gdocs as gdocs_stream
from pressroom.streaming import pageviews as pv

from tests.conftest import data_dir


def split_files(table: pa.Table, folder, parts: int, prefix: str):
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    bounds = np.linspace(0, n, parts + 1).astype(int)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"{prefix}-{i:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), p)
        os.utime(p, (1_800_000_000 + 60 * i, 1_800_000_000 + 60 * i))
        paths.append(p)
    return paths


def first_deliveries(df: pd.DataFrame) -> pd.DataFrame:
    return df.sort_values(["receivedAt", "ts", "url"], kind="mergesort").drop_duplicates("viewId")


@pytest.fixture(scope="module")
def arrivals(tmp_path_factory):
    """The page-view log in arrival order, cut into several files as a feed would deliver it."""
    t = pq.read_table(os.path.join(data_dir("sf0.01"), "pageviews.parquet"))
    t = t.sort_by([("receivedAt", "ascending")])
    folder = tmp_path_factory.mktemp("arrivals")
    split_files(t, folder, 6, "pageviews")
    return str(folder), t.to_pandas()


def test_ingest_restart_equals_uninterrupted(spark, arrivals, tmp_path):
    folder, raw = arrivals
    whole = tmp_path / "whole"
    pv.ingest(pv.view_stream(spark, folder, "pageviews-*.parquet", files_per_batch=1), str(whole / "views"), str(whole / "cp"))
    # the same feed, stopped after three files and restarted from the saved progress
    partial = tmp_path / "partial_src"
    partial.mkdir()
    files = sorted(os.listdir(folder))
    for f in files[:3]:
        os.link(os.path.join(folder, f), partial / f)
    run = tmp_path / "run"
    pv.ingest(pv.view_stream(spark, str(partial), "pageviews-*.parquet", files_per_batch=1), str(run / "views"), str(run / "cp"))
    for f in files[3:]:
        os.link(os.path.join(folder, f), partial / f)
    pv.ingest(pv.view_stream(spark, str(partial), "pageviews-*.parquet", files_per_batch=1), str(run / "views"), str(run / "cp"))
    a = pv.read_views(spark, str(whole / "views")).toPandas().sort_values("viewId").reset_index(drop=True)
    b = pv.read_views(spark, str(run / "views")).toPandas().sort_values("viewId").reset_index(drop=True)
    expected = first_deliveries(raw).sort_values("viewId").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)
    assert len(a) == raw["viewId"].nunique()
    assert (a["receivedAt"].values == expected["receivedAt"].values).all()


def test_daily_and_hourly_streams_count_late_views(spark, arrivals, tmp_path):
    folder, raw = arrivals
    w = str(tmp_path)
    pv.daily_counts(pv.view_stream(spark, folder, "pageviews-*.parquet", files_per_batch=2), f"{w}/v1", f"{w}/daily", f"{w}/cp1")
    pv.hourly_counts(pv.view_stream(spark, folder, "pageviews-*.parquet", files_per_batch=2), f"{w}/v2", f"{w}/hourly", f"{w}/cp2")
    from pressroom.operators.traffic import site_views

    batch = spark.createDataFrame(raw)
    sv = site_views(batch, ("visitorId",), humans_only=False)
    want_daily = sv.groupBy(F.to_date("ts").alias("day"), "path").agg(F.count(F.lit(1)).alias("views"), F.count_distinct("visitorId").alias("visitors"))
    got_daily = pv.read_daily(spark, f"{w}/daily")
    assert got_daily.exceptAll(want_daily).count() == 0 and want_daily.exceptAll(got_daily).count() == 0
    total = pv.read_hourly(spark, f"{w}/hourly").agg(F.sum("views")).first()[0]
    assert total == sv.count()


def test_streams_keep_the_earliest_delivery_in_any_order(spark, arrivals, tmp_path):
    _, raw = arrivals
    # made-up redeliveries that came first, on the site's home page and on other days
    moved = raw.head(300).assign(url="https://site.example.org/", ts=lambda d: d["ts"] - pd.Timedelta(days=2), receivedAt=lambda d: d["receivedAt"] - pd.Timedelta(seconds=1))
    mixed = pd.concat([raw.sample(frac=1.0, random_state=3), moved])
    schema = pq.read_schema(os.path.join(data_dir("sf0.01"), "pageviews.parquet")).remove_metadata()
    split_files(pa.Table.from_pandas(mixed, schema, preserve_index=False), tmp_path / "src", 2, "pageviews")
    w, stream = str(tmp_path), lambda: pv.view_stream(spark, str(tmp_path / "src"), files_per_batch=1)
    pv.ingest(stream(), f"{w}/v", f"{w}/cp")
    got = pv.read_views(spark, f"{w}/v").toPandas().sort_values("viewId")
    want = first_deliveries(mixed).sort_values("viewId")
    assert (got["receivedAt"].values == want["receivedAt"].values).all() and (got["url"].values == want["url"].values).all()
    from pressroom.operators.traffic import site_views

    views = site_views(spark.createDataFrame(mixed), ("visitorId",), humans_only=False)
    pv.daily_counts(stream(), f"{w}/v1", f"{w}/daily", f"{w}/cp1")
    daily = views.groupBy(F.to_date("ts").alias("day"), "path").agg(F.count(F.lit(1)).alias("views"), F.count_distinct("visitorId").alias("visitors"))
    got = pv.read_daily(spark, f"{w}/daily")
    assert got.exceptAll(daily).count() == 0 and daily.exceptAll(got).count() == 0
    pv.hourly_counts(stream(), f"{w}/v2", f"{w}/hourly", f"{w}/cp2")
    hourly = views.groupBy(F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("windowStart"), pv.page_kind(F.col("path")).alias("kind")).agg(F.count(F.lit(1)).alias("views"))
    got = pv.read_hourly(spark, f"{w}/hourly").drop("windowEnd")
    assert got.exceptAll(hourly).count() == 0 and hourly.exceptAll(got).count() == 0


def test_gdocs_stream_ignores_older_and_repeated_revisions(spark, tmp_path):
    t = pq.read_table(os.path.join(data_dir("sf0.01"), "posts_gdocs.parquet")).to_pandas()
    shuffled = pd.concat([t, t.head(50)]).sample(frac=1.0, random_state=5)
    folder = tmp_path / "revs"
    split_files(pa.Table.from_pandas(shuffled, preserve_index=False), folder, 4, "posts_gdocs")
    w = str(tmp_path)
    gdocs_stream.maintain_current(gdocs_stream.revision_stream(spark, str(folder), "posts_gdocs-*.parquet", 1), f"{w}/state", f"{w}/cp")
    got = gdocs_stream.read_current(spark, f"{w}/state")
    want = posts.gdocs_current(spark.read.parquet(os.path.join(data_dir("sf0.01"), "posts_gdocs.parquet")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_declared_schema_is_enforced(spark, tmp_path):
    bad = tmp_path / "cat"
    bad.mkdir()
    pq.write_table(pa.table({"id": pa.array(["1"]), "name": pa.array(["x"])}), bad / "tags.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(bad), "tags")


@pytest.mark.parametrize("job, table", [
    (streams.pageviews_ingest, "pageviews"), (streams.pageviews_daily_stream, "pageviews"), (streams.pageviews_hourly_stream, "pageviews"),
    (streams.pageviews_watermarked_hourly, "pageviews"), (streams.gdocs_revision_stream, "posts_gdocs"),
])
def test_streams_read_tables_of_several_files(spark, tmp_path, job, table):
    source = data_dir("sf0.001")
    rows = spark.read.parquet(f"{source}/{table}.parquet")
    rows.repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert job(spark, str(tmp_path)).count() == job(spark, source).count() > 0


def test_statistics_refresh_tracks_changes(spark, tmp_path):
    dv = Catalog(spark, data_dir("sf0.01")).data_values
    store = str(tmp_path / "stats")

    def same(a, b):
        x = a.toPandas().sort_values("variableId").reset_index(drop=True)
        y = b.toPandas().sort_values("variableId").reset_index(drop=True)
        pd.testing.assert_frame_equal(x, y[x.columns], check_exact=False, rtol=1e-9)
        return True

    got = refresh.refresh_statistics(spark, dv, store)
    assert same(got, values.variable_statistics(dv))
    assert refresh._versions(spark, store) == [1]
    refresh.refresh_statistics(spark, dv, store)
    assert refresh._versions(spark, store) == [1]
    changed = dv.filter(F.col("variableId") != 2).withColumn(
        "value", F.when(F.col("variableId") == 3, F.lit("12.5")).otherwise(F.col("value"))
    )
    got = refresh.refresh_statistics(spark, changed, store)
    assert same(got, values.variable_statistics(changed))
    assert refresh._versions(spark, store) == [1, 2]


def test_refresh_deals_out_the_observations_of_a_variable(spark, tmp_path):
    """A join by variable before the counting would put the largest variable into one task."""
    dv = spark.range(3000).selectExpr("if(id < 2900, 1, id) as variableId", "id as entityId", "cast(id % 50 as int) as year", "cast(id as string) as value").repartition(4)
    covered = spark.createDataFrame([(1,), (2950,), (7,)], "variableId long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = refresh.fingerprinted_statistics(dv, covered)._jdf.queryExecution().executedPlan().toString()
        got = refresh.refresh_statistics(spark, dv, str(tmp_path / "stats"), covered)
        assert {(r.variableId, r.nValues) for r in got.collect()} == {(1, 2900), (2950, 1)}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(r"hashpartitioning\(variableId#\d+L, entityId#\d+L, year#\d+, ", plan)


def test_ranks_do_not_pass_through_the_driver(spark, monkeypatch):
    rounds = []

    def kept(df):
        out = df.checkpoint()
        if "old" in df.columns:
            rounds.append(df._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(graph, "cut_lineage", kept)
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "node string")
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a")], "src string, dst string")
    assert graph.link_rank(nodes, edges, tol=1e-2).count() == 3
    assert rounds and not any("Broadcast" in plan for plan in rounds)


def test_near_copies_against_brute_force(spark):
    rng = random.Random(11)
    vocab = [f"w{i}" for i in range(400)]
    base = [rng.choice(vocab) for _ in range(120)]
    near = list(base)
    near[60] = "changed"
    far = list(base[:60]) + [rng.choice(vocab) for _ in range(60)]
    shifted = base[:10] + base[11:]
    docs = {"a": base, "b": list(base), "c": near, "d": far, "e": [rng.choice(vocab) for _ in range(120)], "f": base[:3], "g": shifted}
    # made-up post bodies for the test
    rows = [(None, i, " ".join(words)) for i, words in enumerate(docs.values())]
    df = spark.createDataFrame(rows, "gdocId string, wordpressId bigint, markdown string")
    got = {(r.postA, r.postB): r.similarity for r in similarity.near_duplicate_posts(df).collect()}

    def shingles(ws):
        return {" ".join(ws[i:i + 5]) for i in range(len(ws) - 4)}

    keys = [f"w:{i}" for i in range(len(rows))]
    sets = [shingles(d) for d in docs.values()]
    for i in range(len(keys)):
        for j in range(i + 1, len(keys)):
            if len(docs[list(docs)[i]]) < 5 or len(docs[list(docs)[j]]) < 5:
                continue
            jac = len(sets[i] & sets[j]) / len(sets[i] | sets[j])
            pair = tuple(sorted((keys[i], keys[j])))
            if jac >= 0.9:
                assert got[pair] == pytest.approx(jac)
            if jac < 0.7:
                assert pair not in got
    assert got[("w:0", "w:1")] == 1.0
    assert ("w:0", "w:6") in got
