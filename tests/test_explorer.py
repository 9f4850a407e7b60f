"""Totals, pages and facet counts by bitmaps equal direct counts under any combination of filters."""

import random

import pytest

from pressroom.operators import explorer
from pressroom.operators.charts import facet_counts
from pressroom.plans import catalog

from tests.conftest import data_dir


@pytest.fixture(scope="module")
def table(spark):
    pick, rows = random.Random(8), []
    for key in sorted(pick.sample(range(-70_000, 400_000), 900)) + [0, 1, 32_768, 32_769, -32_768, 5_000_000_000]:
        rows.append((key, f"name {key}", pick.choice(["a", "b", "", None]), pick.choice([1, 2, 3, None])))
    rows = list({r[0]: r for r in rows}.values())
    return spark.createDataFrame(rows, "id long, name string, kind string, level long").cache(), rows


@pytest.mark.parametrize("selected", [{}, {"kind": "a"}, {"kind": "", "level": 2}, {"level": "9"}])
def test_counts_and_pages_equal_direct_ones(table, selected):
    df, rows = table
    index = explorer.facet_index(df, ["kind", "level"])
    filtered = df.filter("id % 3 <> 0")
    want = sorted((r for r in rows if r[0] % 3 and all(str(r[{"kind": 2, "level": 3}[f]]) == str(v) for f, v in selected.items())), reverse=True)
    direct = filtered
    for facet, value in selected.items():
        direct = direct.filter(direct[facet].cast("string") == str(value))
    counts = {(r.facet, r["rank"], r.value, r.n) for r in facet_counts(direct, ["kind", "level"]).collect()}
    seen = []
    for number in range(1, len(want) // 170 + 3):
        got = explorer.explore(df, filtered, index, selected, "name", 170, number).collect()
        assert [r.n for r in got if r.part == "total"] == [len(want)]
        assert {(r.facet, r.position, r.value, r.n) for r in got if r.part == "facet"} == counts
        seen += sorted((r.position, int(r.value), r.label) for r in got if r.part == "row")
    assert seen == [(k + 1, r[0], r[1]) for k, r in enumerate(want)]


def test_a_selected_value_has_its_total(spark):
    root = data_dir("sf0.01")
    top = catalog.variable_explorer(spark, root).filter("facet = 'unit' and position = 1").first()
    assert catalog.variable_explorer(spark, root, selected={"unit": top.value}).filter("part = 'total'").first().n == top.n
