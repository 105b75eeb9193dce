"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Groups(dict):
    """Union-find; the smallest member stands for its group."""

    def root(self, x):
        parent = self.setdefault(x, x)
        while parent != self[parent]:
            self[x] = parent = self[parent]
        return parent

    def join(self, a, b) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self[max(a, b)] = min(a, b)


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each batch by as few that connect the same."""
    for batch in batches:
        groups = Groups()
        for a, b in zip(*(c.to_pylist() for c in batch.columns)):
            groups.join(a, b)
        pairs = [(x, r) for x in groups if (r := groups.root(x)) != x]
        yield pa.RecordBatch.from_arrays(
            [pa.array([p[k] for p in pairs], t) for k, t in enumerate(batch.schema.types)], batch.schema.names
        )


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every id in `links` (columns a, b): id and component, its smallest id.

    Alternates two steps until nothing moves: each id hands its larger
    neighbours, then its smaller ones, to the smallest id it knows. Chains
    shorten by half at least, and no id gathers its neighbours in one place."""
    kind = links.schema["a"].dataType.simpleString()
    links = links.where("a != b").mapInArrow(_contract, f"a {kind}, b {kind}").distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        down = links.join(least, "a")
        links = down.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
