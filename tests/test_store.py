"""Tables that streaming batches add to: repeated, failed and late batches."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.streaming import jobs, store

SCHEMA = "k bigint, v string, day date"
D, E = dt.date(2025, 3, 3), dt.date(2025, 3, 4)


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="store-") + "/t"


def rows(df):
    return sorted((r["k"], r["v"]) for r in df.collect())


def test_table_without_batches_is_empty(spark, root):
    assert rows(store.current(store.read_batches(spark, root, SCHEMA), ["k"])) == []
    store.write_batch(spark.createDataFrame([], SCHEMA), root, 0, "day")
    assert rows(store.read_batches(spark, root, SCHEMA)) == []


def test_repeated_batch_replaces_what_it_wrote(spark, root):
    store.write_batch(spark.createDataFrame([(1, "a", D), (2, "half done", E)], SCHEMA), root, 0, "day")
    for _ in range(2):
        store.write_batch(spark.createDataFrame([(1, "a", D), (3, "c", D)], SCHEMA), root, 0, "day")
    assert rows(store.read_batches(spark, root, SCHEMA)) == [(1, "a"), (3, "c")]


def test_failed_batch_leaves_the_others_alone(spark, root):
    store.write_batch(spark.createDataFrame([(1, "a", D)], SCHEMA), root, 0, "day")
    batch = spark.createDataFrame([(1, "b", D), (2, "c", D)], SCHEMA)
    broken = batch.withColumn("v", F.when(F.col("k") == 2, F.raise_error(F.lit("lost"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="lost"):
        store.write_batch(broken, root, 1, "day")
    assert rows(store.current(store.read_batches(spark, root, SCHEMA), ["k"])) == [(1, "a")]
    store.write_batch(batch, root, 1, "day")
    assert rows(store.current(store.read_batches(spark, root, SCHEMA), ["k"])) == [(1, "b"), (2, "c")]


def test_unseen_keys_come_once(spark, root):
    store.write_batch(spark.createDataFrame([(1, "a", D), (2, "b", None)], SCHEMA), root, 0, "day")
    again = spark.createDataFrame([(1, "a", D), (2, "b", None), (3, "c", E), (3, "c", E)], SCHEMA)
    assert rows(store.unseen(again, [store.read_batches(spark, root, SCHEMA)], "k", "day")) == [(3, "c")]


def test_unseen_spreads_many_rows_over_tasks(spark, root, monkeypatch):
    monkeypatch.setattr(store, "ROWS_PER_TASK", 100)
    days = F.lit(D).alias("day")
    store.write_batch(spark.range(300).select(F.col("id").alias("k"), F.lit("old").alias("v"), days), root, 0, "day")
    again = spark.range(2000).select((F.col("id") % 1000).alias("k"), F.lit("new").alias("v"), days)
    new = store.unseen(again, [store.read_batches(spark, root, SCHEMA)], "k", "day")
    sizes = [r["count"] for r in new.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 700 and max(sizes) < 100


PRINTS = "trade_id bigint, symbol string, ts timestamp, price double, size bigint"


def at(minute: int, day: int = 3) -> dt.datetime:
    return dt.datetime(2025, 3, day, 15, minute, tzinfo=dt.timezone.utc)


def test_bars_after_a_batch_that_died_between_its_tables(spark, root, monkeypatch):
    def land(*prints):
        spark.createDataFrame(prints, PRINTS).coalesce(1).write.mode("append").parquet(f"{root}/landing")

    def run():
        return jobs.minute_bars(spark, f"{root}/landing", f"{root}/lake", f"{root}/checkpoint", T.StructType.fromDDL(PRINTS))

    land((1, "A", at(0), 10.0, 5), (2, "A", at(1), 11.0, 5))
    run()
    land((1, "A", at(0), 10.0, 5), (3, "A", at(0), 12.0, 7), (4, "A", at(0, 4), 9.0, 1))  # a copy, a late print, a new day
    write = store.write_batch

    def dies(df, folder, *args):
        if folder.endswith("/bars"):
            raise RuntimeError("executor lost")
        write(df, folder, *args)

    monkeypatch.setattr(store, "write_batch", dies)
    with pytest.raises(Exception, match="lost"):
        run()
    monkeypatch.undo()
    got = sorted((r["ts"].day, r["ts"].minute, r["high"], r["volume"], r["trades"]) for r in run().collect())
    assert got == [(3, 0, 12.0, 12, 2), (3, 1, 11.0, 5, 1), (4, 0, 9.0, 1, 1)]
