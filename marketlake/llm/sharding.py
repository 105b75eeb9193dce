"""Random order of a corpus too large to sort in memory, dealt into shards.

A two-pass external shuffle. The first pass scatters the rows by a seeded hash
into buckets that fit in a task's memory; the second puts each bucket in
random order (Spark's `shuffle` is a Fisher-Yates shuffle) and deals its rows
to the shards in turn, going on where the bucket before it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def shuffle_into_shards(
    docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text", seed: int = 1, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Add shard and slot: every row's place in one random order of all rows.

    Shards differ by one row at most and their slots have no gaps. All columns
    are kept; a shard or slot column of the input is replaced. Buckets and their
    rows are sorted before they are shuffled, so that a task that is repeated
    gives every row the same place, in whatever order the rows arrive."""
    names = [c for c in docs.columns if c not in ("shard", "slot")]
    size = F.coalesce(F.octet_length(text_column), F.lit(0)) + 100
    buckets = (docs.agg(F.sum(size)).first()[0] or 0) // bucket_bytes + 1
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(buckets))
    # one row for each bucket
    before = docs.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n")).select(
        "bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("before")
    )
    place = F.col("before") + F.col("nth")
    return (
        docs.select(F.struct(*names).alias("row"), bucket.alias("bucket"))
        .repartition("bucket")
        .groupBy("bucket").agg(F.collect_list("row").alias("rows"))
        .join(before, "bucket").sortWithinPartitions("bucket")
        .select("before", F.posexplode(F.shuffle(F.sort_array("rows"), seed)).alias("nth", "row"))
        .select("row.*", (place % shards).cast("int").alias("shard"), F.floor(place / shards).cast("long").alias("slot"))
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder for each shard, rows in slot order within each file."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
