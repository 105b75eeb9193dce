"""The indicator table kept by the stream: equal to a whole recomputation, and sparing with writes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.operators.cleaning import latest_bar_revision
from marketlake.operators.indicators import indicators_over_history
from marketlake.plans.lake_jobs import RAW_SCHEMA
from marketlake.session import new_run_dir
from marketlake.streaming import indicators
from tests.helpers import assert_same_rows

UTC = dt.timezone.utc


def deliveries(spark, bars, fetch_id, close=10.0):
    """Made-up deliveries of (symbol, day of March, minute)."""
    fetched = dt.datetime(2025, 4, 1, tzinfo=UTC) + dt.timedelta(hours=fetch_id)
    rows = []
    for symbol, day, minute in bars:
        ts = dt.datetime(2025, 3, day, 14, 30, tzinfo=UTC) + dt.timedelta(minutes=minute)
        price = close + minute % 7 + day
        rows.append((symbol, ts, price, price + 1, price - 1, price, 100 + minute, 0.0, 0.0, fetch_id, fetched, fetched.date()))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def check(spark, root, batches):
    everything = batches[0]
    for more in batches[1:]:
        everything = everything.union(more)
    expected = indicators_over_history(latest_bar_revision(everything).select(*indicators.BAR_COLUMNS))
    got = spark.read.parquet(f"{root}/indicators").select(expected.columns)
    assert_same_rows(got.toPandas(), expected.toPandas())


def test_only_reached_days_are_written(spark):
    root = new_run_dir(spark, "indicator-test")
    first = deliveries(spark, [(s, d, m) for s in "AB" for d in (3, 4, 5, 6) for m in range(20 if s == "A" else 5)], 1)
    day = lambda *days: [dt.date(2025, 3, d) for d in days]
    write = lambda rows, batch: sorted(indicators.refresh_batch(rows, batch, root))
    assert write(first, 0) == day(3, 4, 5, 6)
    again = deliveries(spark, [("A", 3, 19), ("B", 3, 4)], 2)
    assert write(again, 1) == []  # the same values once more
    early = deliveries(spark, [("A", 3, 2)], 3, close=50.0)
    assert write(early, 2) == day(3)  # 17 bars follow on the day itself
    late = deliveries(spark, [("A", 4, 10)], 4, close=50.0)
    assert write(late, 3) == day(4, 5)
    sparse = deliveries(spark, [("B", 3, 4)], 5, close=50.0)
    assert write(sparse, 4) == day(3, 4, 5, 6)  # 5 bars a day
    assert write(sparse, 4) == day(3, 4, 5, 6)  # repeated after a stop
    new = deliveries(spark, [("A", 4, 30), ("C", 10, 0)], 6)
    assert write(new, 5) == day(4, 5, 10)
    check(spark, root, [first, again, early, late, sparse, new])


@pytest.mark.parametrize("files", [2, 5])
def test_stream_equals_recomputation(spark, tiny, files):
    root = new_run_dir(spark, "indicator-test")
    bars = spark.read.schema(RAW_SCHEMA).parquet(f"{tiny}/vendor_bars.parquet")
    middle = dt.datetime(2025, 3, 14, tzinfo=UTC)
    for part in (F.col("fetched_at") < middle, F.col("fetched_at") >= middle):  # two runs on one checkpoint
        bars.where(part).repartitionByRange(files, "fetched_at").write.mode("append").parquet(f"{root}/landing")
        indicators.indicators_stream(spark, f"{root}/landing", f"{root}/table", f"{root}/checkpoint", RAW_SCHEMA, max_files=2)
    check(spark, f"{root}/table", [bars])
