"""Average ranks against a plain count."""

from __future__ import annotations

import random

from marketlake.plans.research import average_ranks


def test_columns_are_ranked_together_with_ties_across_slices(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), rng.choice([0.0, 0.0, rng.random(), -rng.random()]), float(rng.randrange(20))) for _ in range(600)]
    got = average_ranks(spark.createDataFrame(rows, "k string, x double, y double"), ["k"], {"x": "rank_x", "y": "rank_y"}, slices=8)

    def rank(row, c):
        values = [r[c] for r in rows if r[0] == row[0]]
        return sum(v < row[c] for v in values) + (values.count(row[c]) + 1) / 2

    assert sorted(map(tuple, got.select("k", "x", "y", "rank_x", "rank_y").collect())) == sorted((*r, rank(r, 1), rank(r, 2)) for r in rows)
