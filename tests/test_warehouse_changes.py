"""Exports of changed rows, and merging them any number of times."""

from __future__ import annotations

from marketlake.sources.warehouse import changed_rows, merge_changes

COLUMNS = "symbol string, ts long, close double, volume long"
NAN, INF = float("nan"), float("inf")


def test_merging_changes_gives_the_new_state(spark):
    before = [("A", 1, 1.0, 5), ("A", 2, NAN, 5), ("A", 3, None, 5), ("A", 4, INF, 5), ("A", 5, 1.0, 5), ("A", 6, 1.0, None), ("A", 7, 2.0, 1)]
    after = [("A", 1, 1.0 + 1e-8, 5), ("A", 2, NAN, 5), ("A", 3, None, 5), ("A", 4, INF, 5), ("A", 5, NAN, 5), ("A", 6, 1.0, 0), ("A", 7, 2.1, 1), ("B", 1, None, None)]
    old, new = (spark.createDataFrame(rows, COLUMNS) for rows in (before, after))
    changes = changed_rows(old, new, ["symbol", "ts"])
    assert sorted((r.symbol, r.ts, r.change) for r in changes.collect()) == [("A", 5, "update"), ("A", 6, "update"), ("A", 7, "update"), ("B", 1, "insert")]
    once = merge_changes(old, changes, ["symbol", "ts"])
    twice = merge_changes(once, changes, ["symbol", "ts"])
    for merged in once, twice:
        assert merged.count() == len(after) and changed_rows(merged, new, ["symbol", "ts"]).isEmpty()
