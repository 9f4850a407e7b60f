"""Frequent topic combinations equal a count over all subsets of every chart's topics."""

import math
from collections import Counter
from itertools import combinations

import pytest

from pressroom.plans import catalog

from tests.conftest import data_dir


def brute(spark, root, percent):
    above = {}
    for r in catalog.tag_ancestors(spark, root).collect():
        above.setdefault(r.tagId, set()).add(r.ancestorId)
    charts = {}
    for r in catalog.tagged_charts(spark, root).collect():
        charts.setdefault(r.chartId, set()).update({r.tagId} | above.get(r.tagId, set()))
    n, counts = len(charts), Counter()
    single = Counter(t for topics in charts.values() for t in topics)
    for topics in charts.values():
        for size in range(2, len(topics) + 1):
            counts.update(c for c in combinations(sorted(topics), size) if not any(b in above.get(a, ()) for a in c for b in c))
    chance = lambda c: math.prod(single[t] / n for t in c)
    return {",".join(map(str, c)): (len(c), k, round(k / n / chance(c), 9)) for c, k in counts.items() if k >= 3 and k >= n * percent / 100}


@pytest.mark.parametrize("scale, percent", [("sf0.01", 1), ("sf0.01", 3), ("odd", 2.5), ("sf0.001", 1)])
def test_combinations_equal_brute_force(spark, scale, percent):
    got = catalog.topic_combinations(spark, data_dir(scale), percent).collect()
    assert {r.tagIds: (r["size"], r.charts, round(r.lift, 9)) for r in got} == brute(spark, data_dir(scale), percent)
    assert len(got) == len({r.tagIds for r in got})
