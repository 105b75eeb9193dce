"""Request validation, vendor frame normalisation and providers."""

from __future__ import annotations

import datetime as dt
import tempfile

import pandas as pd
import pytest

from marketlake.sources import vendor

REQ = "request_id bigint, symbol string, period string, bar_interval string, as_of date"
DAY = dt.date(2025, 3, 12)


def test_validation_is_exact_and_ordered(spark):
    # Made-up requests as users type them.
    rows = [
        (1, "AAPL", "1d", "1m", DAY), (1, "AAPL", "1d", "1m", DAY), (2, "aapl", "1d", "1m", DAY),
        (3, " AAPL", "1d", "1m", DAY), (4, "AAPL​", "1d", "1m", DAY), (5, None, "1d", "1m", DAY),
        (6, "AAPL", "1D", "1hour", DAY), (7, "AAPL", "1d", "1m ", DAY), (8, "AAPL", None, "1m", DAY),
        (9, "HDFS", "1hour", "1hour", DAY),
    ]
    out = vendor.validate_requests(spark.createDataFrame(rows, REQ), ["AAPL", "AMZN"])
    got = {r["request_id"]: r["reject_reason"] for r in out.collect()}
    assert got == {1: None, 2: "symbol", 3: "symbol", 4: "symbol", 5: "symbol", 6: "period",
                   7: "interval", 8: "period", 9: "symbol"}
    symbols = spark.createDataFrame([("AAPL",)], "symbol string")
    assert vendor.validate_requests(spark.createDataFrame(rows, REQ), symbols).count() == 9


def test_normalize_frame():
    idx = pd.DatetimeIndex([pd.Timestamp("2025-03-12 14:30", tz="UTC")], name="Datetime")
    frame = pd.DataFrame({"Open": [100.0], "High": [101.0], "Low": [99.0], "Close": [101.0], "Volume": [5],
                          "Dividends": [0.0], "Stock Splits": [0.0]}, index=idx)
    out = vendor.normalize_frame(frame, "AMZN")
    assert list(out.columns) == vendor.BAR_COLUMNS
    assert out.iloc[0]["symbol"] == "AMZN" and out.iloc[0]["close"] == 101.0
    assert out.iloc[0]["date_col"] == DAY
    with pytest.raises(TypeError):
        vendor.normalize_frame(None, "AMZN")
    with pytest.raises(TypeError):
        vendor.normalize_frame(frame.iloc[0:0], "AMZN")


def test_callable_provider_runs_on_executors(spark):
    def fetch(symbol, period, interval, as_of):
        # A made-up vendor reply: two bars of the requested day.
        idx = pd.DatetimeIndex([pd.Timestamp(as_of).tz_localize("UTC") + pd.Timedelta(hours=14, minutes=30 + i)
                                for i in range(2)])
        return pd.DataFrame({"Open": [1.0, 2.0], "High": [2.0, 3.0], "Low": [0.5, 1.5], "Close": [1.5, 2.5],
                             "Volume": [10, 20], "Dividends": [0.0, 0.0], "Stock Splits": [0.0, 0.0]}, index=idx)

    wanted = spark.createDataFrame([("AAPL", DAY), ("AMZN", DAY)], "symbol string, as_of date")
    out = vendor.CallableProvider(fetch, partitions=2).fetch(wanted)
    assert out.count() == 4
    assert {r["date_col"] for r in out.collect()} == {DAY}


def test_first_ingest_into_an_empty_lake(spark):
    from marketlake.plans.lake_jobs import ingest

    def fetch(symbol, period, interval, as_of):
        # A made-up vendor: no bars for one symbol, and the interval it was asked for as volume.
        if symbol == "QUIET":
            return None
        idx = pd.DatetimeIndex([pd.Timestamp(as_of).tz_localize("UTC") + pd.Timedelta(hours=15)])
        return pd.DataFrame({"Open": [1.0], "High": [2.0], "Low": [0.5], "Close": [1.5], "Volume": [int(interval[:-1])],
                             "Dividends": [0.0], "Stock Splits": [0.0]}, index=idx)

    lake = tempfile.mkdtemp(prefix="new-lake-")
    requests = [(1, "AAPL", "5d", "5m", DAY), (2, "QUIET", "1d", "1m", DAY), (3, "AAPL", "1y", "5m", DAY), (4, "OTHER", "1d", "1m", DAY)]
    spark.createDataFrame(requests, REQ).write.parquet(f"{lake}/fetch_requests.parquet")
    out = ingest(spark, lake, f"{lake}/raw", provider=vendor.CallableProvider(fetch), symbols=["AAPL", "QUIET"],
                 periods=["1d", "5d"], intervals=["1m", "5m"])
    assert [(r["symbol"], r["volume"], r["date_col"]) for r in out.collect()] == [("AAPL", 5, DAY)]
    rejected = spark.read.parquet(f"{lake}/raw_rejected").collect()
    assert {r["request_id"]: r["reject_reason"] for r in rejected} == {3: "period", 4: "symbol"}
