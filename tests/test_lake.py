"""Zone writes and reads: guards, day rewrites, schema checks, pruning."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.sources import lake

ROWS = "symbol string, ts timestamp, close double, date_col date"


def frame(spark, days):
    return spark.createDataFrame(
        [("X", dt.datetime.combine(d, dt.time(15)), float(i), d) for i, d in enumerate(days)], ROWS
    )


def test_write_guards(spark):
    root = tempfile.mkdtemp(prefix="zone-")
    with pytest.raises(ValueError, match="no DataFrame"):
        lake.write_zone(None, root)
    with pytest.raises(ValueError, match="empty"):
        lake.write_zone(spark.createDataFrame([], ROWS), root)
    with pytest.raises(ValueError, match="outside"):
        lake.write_zone(frame(spark, [dt.date(2025, 3, 3)]), "invalid-test-path", allowed_roots=("s3a://",))
    with pytest.raises(ValueError, match="outside"):  # by the setting of the session
        lake.write_zone(frame(spark, [dt.date(2025, 3, 3)]), "/elsewhere/zone")


def test_allowed_roots_are_whole_folders():
    df = object()
    for root in ("/lake/raw", "file:///lake/raw/x", "/lake/raw/"):
        lake.check_target(df, root, ["/lake/raw"])
    lake.check_target(df, "s3a://bucket/zone", ["s3a://"])
    for root in ("/lake/raw2", "/lake", "/lake/raw/../other"):
        with pytest.raises(ValueError, match="outside"):
            lake.check_target(df, root, ["/lake/raw"])


def test_empty_write_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="zone-")
    rows = frame(spark, [dt.date(2025, 3, 3)])
    lake.write_zone(rows, root)
    for empty in (rows.where("close > 5"), rows.groupBy("date_col").agg(F.max("close").alias("close")).where("close > 5")):
        with pytest.raises(ValueError, match="empty"):
            lake.write_zone(empty, root)
    assert lake.read_zone(spark, root).count() == 1


def test_rewrite_one_day_keeps_the_others(spark):
    root = tempfile.mkdtemp(prefix="zone-")
    d1, d2 = dt.date(2025, 3, 3), dt.date(2025, 3, 4)
    lake.write_zone(frame(spark, [d1, d1, d2]), root)
    lake.rewrite_day(frame(spark, [d2, d2, d2]), root, d2)
    counts = {r["date_col"]: r["count"] for r in lake.read_zone(spark, root).groupBy("date_col").count().collect()}
    assert counts == {d1: 2, d2: 3}


def test_day_read_prunes_partitions(spark):
    root = tempfile.mkdtemp(prefix="zone-")
    lake.write_zone(frame(spark, [dt.date(2025, 3, 3), dt.date(2025, 3, 4)]), root)
    plan = lake.read_day(spark, root, dt.date(2025, 3, 4))._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters: ["):].split("]")[0]
    assert "date_col" in filters and "2025-03-04" in filters


def test_read_with_schema_errors_name_the_column(spark):
    root = tempfile.mkdtemp(prefix="schema-")
    spark.createDataFrame([(1, "a")], "volume int, symbol string").write.parquet(f"{root}/ok")
    declared = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("volume", T.LongType())])
    out = lake.read_with_schema(spark, f"{root}/ok", declared)
    assert out.schema == declared and out.count() == 1
    with pytest.raises(ValueError, match="'close'"):
        lake.read_with_schema(spark, f"{root}/ok", T.StructType([T.StructField("close", T.DoubleType())]))
    spark.createDataFrame([(1.5,)], "volume double").write.parquet(f"{root}/bad")
    with pytest.raises(ValueError, match="'volume'"):
        lake.read_with_schema(spark, f"{root}/bad", T.StructType([T.StructField("volume", T.LongType())]))


@pytest.mark.parametrize("schemes", [lake.ARROW_SCHEMES, ()])
def test_read_with_schema_looks_at_every_file(spark, monkeypatch, schemes):
    monkeypatch.setattr(lake, "ARROW_SCHEMES", schemes)
    root = tempfile.mkdtemp(prefix="schema of 100% ")
    declared = T.StructType([T.StructField("volume", T.LongType()), T.StructField("symbol", T.StringType()), T.StructField("date_col", T.DateType())])
    for day, (values, schema) in enumerate([((1, "a"), "volume int, symbol string"), ((1 << 40, "b", 2.0), "volume long, symbol string, more double")], 1):
        spark.createDataFrame([values], schema).write.parquet(f"{root}/date_col=2025-03-0{day}")
    rows = lake.read_with_schema(spark, root, declared).orderBy("volume")
    assert rows.schema == declared
    assert [tuple(r) for r in rows.collect()] == [(1, "a", dt.date(2025, 3, 1)), (1 << 40, "b", dt.date(2025, 3, 2))]
    spark.createDataFrame([(5,)], "volume long").write.parquet(f"{root}/date_col=2025-03-03")
    with pytest.raises(ValueError, match="'symbol' is missing.*date_col=2025-03-03"):
        lake.read_with_schema(spark, root, declared)


def test_read_with_schema_converts_what_all_files_share(spark):
    root = tempfile.mkdtemp(prefix="schema-")
    spark.sql("select DATE'2025-03-03' as ts, 1.5f as close").write.parquet(f"{root}/dates")
    declared = T.StructType([T.StructField("ts", T.TimestampType()), T.StructField("close", T.DoubleType())])
    assert [tuple(r) for r in lake.read_with_schema(spark, f"{root}/dates", declared).collect()] == [(dt.datetime(2025, 3, 3), 1.5)]


def test_two_row_round_trip(spark):
    root = tempfile.mkdtemp(prefix="zone-")
    df = spark.createDataFrame([(100.0, 110.0, dt.date(2025, 6, 12)), (105.0, 110.0, dt.date(2025, 6, 12))],
                               "open double, close double, date_col date")
    lake.write_zone(df, root)
    assert sorted(r["open"] for r in lake.read_zone(spark, root).collect()) == [100.0, 105.0]


def test_equal_bars_at_different_minutes_both_survive_cleaning(spark):
    from marketlake.operators.cleaning import clean_bars, latest_bar_revision

    schema = ("symbol string, ts timestamp, open double, high double, low double, close double, volume bigint, "
              "dividends double, stock_splits double, fetch_id bigint, fetched_at timestamp, date_col date")
    t = dt.datetime(2025, 3, 3, 15, 0)
    row = (1.0, 2.0, 0.5, 1.5, 10, 0.0, 0.0, 7, t + dt.timedelta(hours=1), t.date())
    df = spark.createDataFrame([("X", t, *row), ("X", t + dt.timedelta(minutes=1), *row)], schema)
    assert clean_bars(df).count() == 2
    assert latest_bar_revision(df).count() == 2


def test_cleaning_refuses_to_write_over_its_source(spark):
    from marketlake.plans.lake_jobs import clean_day

    with pytest.raises(ValueError, match="raw zone"):
        clean_day(spark, "/lake/raw", "/lake/raw/", dt.date(2025, 3, 3))


def test_daily_run_resumes_after_a_failed_step(spark, tiny):
    from marketlake.plans.lake_jobs import run_day

    lake_root = tempfile.mkdtemp(prefix="daily-")
    day = dt.date(2025, 3, 12)
    with pytest.raises(RuntimeError, match="after step clean"):
        run_day(spark, tiny, lake_root, day, table="resume_features", fail_after="clean")
    first = run_day(spark, tiny, lake_root, day, table="resume_features").toPandas()
    again = run_day(spark, tiny, lake_root, day, table="resume_features").toPandas()
    assert len(first) > 0
    fresh = run_day(spark, tiny, tempfile.mkdtemp(prefix="daily-"), day, table="fresh_features").toPandas()
    key = ["symbol", "ts"]
    assert first.sort_values(key).reset_index(drop=True).equals(fresh.sort_values(key).reset_index(drop=True))
    assert again.sort_values(key).reset_index(drop=True).equals(first.sort_values(key).reset_index(drop=True))


def test_cleaning_is_idempotent_and_dates_by_event(spark, odd):
    from marketlake.operators.cleaning import clean_bars, latest_bar_revision, stamp_partition_date
    from tests.helpers import assert_same_rows

    raw = spark.read.parquet(f"{odd}/vendor_bars.parquet")
    once = clean_bars(raw)
    assert_same_rows(clean_bars(once).toPandas(), once.toPandas())
    latest = latest_bar_revision(raw)
    assert_same_rows(latest_bar_revision(latest).toPandas(), latest.toPandas())
    stamped = stamp_partition_date(raw.limit(50)).collect()
    assert all(r["date_col"] == r["ts"].date() for r in stamped)
    fixed = stamp_partition_date(raw.limit(5), dt.date(2025, 6, 12)).collect()
    assert {r["date_col"] for r in fixed} == {dt.date(2025, 6, 12)}


def test_models_can_be_fitted_after_a_zone_write(spark):
    """Writing must leave nothing in the session that can't be sent to the executors."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    lake.write_zone(frame(spark, [dt.date(2025, 3, 3), dt.date(2025, 3, 4)]), tempfile.mkdtemp(prefix="zone-"))
    points = spark.range(20).selectExpr("cast(id % 2 as double) as label", "cast(id as double) as x")
    points = VectorAssembler(inputCols=["x"], outputCol="features").transform(points)
    fitted = LogisticRegression(maxIter=3).fit(points)
    assert fitted.transform(points).select("prediction").checkpoint().count() == 20
