"""Editorial, update, export and browsing jobs against their DuckDB statements, and their laws."""

import pytest
from pyspark.sql import functions as F

from pressroom.operators import search_index, updates
from pressroom.plans import catalog


def test_updates_in_parts_and_twice_end_in_the_same_table(spark):
    at = [f"2026-01-0{d} 00:00:00" for d in range(1, 5)]
    log = [
        (1, 1, 1, 2000, "5", at[0]), (2, 1, 1, 2000, None, at[1]), (3, 1, 2, 2000, "7", at[2]), (3, 1, 2, 2000, "7", at[2]),
        (4, 1, 2, 2000, "8", at[2]), (5, 9, 1, 2000, None, at[3]), (6, 1, 3, 2000, "x", at[3]),
    ]
    log = spark.createDataFrame(log, "updateId long, variableId long, entityId long, year int, value string, at string")
    log = log.withColumn("loadedAt", F.to_timestamp_ntz("at")).drop("at")
    variables = spark.createDataFrame([(1,)], "id long")
    clean = spark.createDataFrame([(1, 1, 2000, 1.0), (1, 3, 2000, None)], "variableId long, entityId long, year int, value double")
    checked = updates.checked_updates(log, variables)
    assert {(r.updateId, r.reason) for r in checked.filter("reason is not null").collect()} == {(5, "unknown_variable"), (6, "not_a_number")}
    start = updates.stored_observations(clean)
    whole = updates.merge_updates(start, checked)
    assert {(r.entityId, r.value) for r in updates.current_values(whole).collect()} == {(2, 8.0), (3, None)}
    late, early = checked.filter("updateId % 2 = 0"), checked.filter("updateId % 2 = 1")
    parts = updates.merge_updates(updates.merge_updates(updates.merge_updates(start, late), early), late)
    assert parts.exceptAll(whole).count() == whole.exceptAll(parts).count() == 0


def test_ranked_search_prefers_posts_about_the_words(spark):
    # made-up bodies for the test
    rows = [(None, 1, "Malaria deaths and malaria nets"), (None, 2, "deaths in the world"), (None, 3, "the the the"), ("a", None, "")]
    index = search_index.search_index(spark.createDataFrame(rows, "gdocId string, wordpressId long, markdown string"))
    assert [r.wordpressId for r in search_index.ranked_search(index, "MALARIA deaths").collect()] == [1, 2]
    assert index.groupBy("wordpressId").agg(F.sum("occurrences")).filter("wordpressId = 1").first()[1] == 5
