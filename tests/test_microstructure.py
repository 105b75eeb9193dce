"""Trade direction, as-of quotes and spreads on small made-up feeds."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlake.operators import microstructure as ms

T0 = dt.datetime(2025, 3, 3, 15, 0)
PRINT = "trade_id bigint, symbol string, ts timestamp, price double, size bigint"
QUOTE = "quote_id bigint, symbol string, ts timestamp, bid double, ask double"


def s(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_tick_test_example(spark):
    prices = [10, 11, 11, 10, 10]
    df = spark.createDataFrame([(i, "X", s(i), float(p), 100) for i, p in enumerate(prices)], PRINT)
    out = ms.tick_test(df).orderBy("trade_id").collect()
    assert [r["tick"] for r in out] == [0, 1, 1, -1, -1]


def test_tick_test_carries_across_chunks_and_ties(spark):
    # Prints an hour apart land in different chunks; equal ts break ties by trade_id.
    rows = [(1, "X", s(0), 10.0, 1), (2, "X", s(0), 10.5, 1), (3, "X", s(3600), 10.5, 1),
            (4, "X", s(7200), 10.5, 1), (5, "X", s(7300), 10.0, 1), (6, "Y", s(7300), 3.0, 1)]
    out = {r["trade_id"]: r["tick"] for r in ms.tick_test(spark.createDataFrame(rows, PRINT), chunk_micros=60_000_000).collect()}
    assert out == {1: 0, 2: 1, 3: 1, 4: 1, 5: -1, 6: 0}


def test_asof_quote_lag_and_ties(spark):
    quotes = spark.createDataFrame([
        (1, "X", s(0), 9.0, 11.0),
        (3, "X", s(5), 9.5, 10.5),
        (2, "X", s(5), 9.0, 12.0),   # same ts, lower id: loses the tie
        (4, "X", s(9), 1.0, 2.0),    # too recent for a print at 12s
    ], QUOTE)
    prints = spark.createDataFrame([(10, "X", s(4), 10.0, 1), (11, "X", s(10), 10.0, 1),
                                    (12, "X", s(12), 10.0, 1), (13, "Y", s(20), 1.0, 1)], PRINT)
    out = {r["trade_id"]: r["quote_id"] for r in ms.asof_quote(prints, quotes).collect()}
    assert out == {10: None, 11: 3, 12: 3, 13: None}


def test_lee_ready_quote_then_tick(spark):
    quotes = spark.createDataFrame([(1, "X", s(0), 9.0, 11.0)], QUOTE)
    prints = spark.createDataFrame([
        (1, "X", s(10), 10.5, 1),   # above the mid: buy
        (2, "X", s(11), 9.5, 1),    # below: sell
        (3, "X", s(12), 10.0, 1),   # at the mid: tick test, up from 9.5
        (4, "X", s(1), 8.0, 1),     # no quote yet: tick test, first print
    ], PRINT)
    out = {r["trade_id"]: r["direction"] for r in ms.lee_ready(prints, quotes).collect()}
    assert out == {1: 1, 2: -1, 3: 1, 4: 0}


def test_imbalance_counts_direction_zero_on_neither_side(spark):
    rows = [(1, "X", s(0), 1.0, 100, 1), (2, "X", s(1), 1.0, 50, -1), (3, "X", s(2), 1.0, 70, 0),
            (4, "X", s(400), 1.0, 10, 0)]
    df = spark.createDataFrame(rows, PRINT + ", direction int")
    out = {r["bucket_start"]: r for r in ms.trade_imbalance(df).collect()}
    first = out[dt.datetime(2025, 3, 3, 15, 0)]
    assert (first["buy_volume"], first["sell_volume"], first["net_volume"]) == (100, 50, 50)
    assert first["imbalance"] == pytest.approx(50 / 150)
    assert out[dt.datetime(2025, 3, 3, 15, 5)]["imbalance"] is None


def test_quoted_spread_time_weighting(spark):
    quotes = spark.createDataFrame([
        (1, "X", dt.datetime(2025, 3, 3, 20, 59, 0), 10.0, 10.2),
        (2, "X", dt.datetime(2025, 3, 3, 20, 59, 30), 10.0, 10.1),
        (3, "X", dt.datetime(2025, 3, 3, 20, 59, 40), 10.0, 9.0),   # crossed: not valid
    ], QUOTE)
    row = ms.quoted_spread_stats(quotes).collect()[0]
    assert row["quotes"] == 2
    assert row["tw_spread"] == pytest.approx((0.2 * 30 + 0.1 * 30) / 60)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_chunk_size_does_not_change_labels(spark, request, folder):
    from marketlake.operators.bars import clean_prints

    path = request.getfixturevalue(folder)
    prints = clean_prints(spark.read.parquet(f"{path}/trade_ticks.parquet"))
    quotes = spark.read.parquet(f"{path}/quote_ticks.parquet")
    cols = ["trade_id", "tick", "quote_id", "direction"]
    fine = ms.lee_ready_with_quote(prints, quotes, chunk_micros=1_000_000).select(*cols).toPandas()
    coarse = ms.lee_ready_with_quote(prints, quotes, chunk_micros=86_400_000_000).select(*cols).toPandas()
    fine = fine.sort_values("trade_id").reset_index(drop=True)
    coarse = coarse.sort_values("trade_id").reset_index(drop=True)
    assert len(fine) == len(coarse) > 0
    assert fine.fillna(-999).equals(coarse.fillna(-999))


@pytest.mark.parametrize("lag", [5_000_000, -300_000_000])
def test_asof_quote_is_chunk_size_independent(spark, tiny, lag):
    from marketlake.operators.bars import clean_prints

    prints = clean_prints(spark.read.parquet(f"{tiny}/trade_ticks.parquet"))
    quotes = ms.usable_quotes(spark.read.parquet(f"{tiny}/quote_ticks.parquet"))
    fine = ms.asof_quote(prints, quotes, lag, chunk_micros=1_000_000).select("trade_id", "quote_id").toPandas()
    coarse = ms.asof_quote(prints, quotes, lag, chunk_micros=86_400_000_000).select("trade_id", "quote_id").toPandas()
    fine = fine.sort_values("trade_id").reset_index(drop=True).fillna(-1)
    coarse = coarse.sort_values("trade_id").reset_index(drop=True).fillna(-1)
    assert len(fine) > 0 and fine.equals(coarse)


def test_direction_dealt_to_given_tasks_drops_copies(spark):
    prints = spark.createDataFrame([(i, "XY"[i % 2], s(i * 400), 10.0 + i % 3, 100) for i in range(60)], PRINT)
    quotes = spark.createDataFrame([(i, "XY"[i % 2], s(i * 700), 10.0, 12.0) for i in range(40)], QUOTE)
    expected = ms.lee_ready(prints, quotes).select("trade_id", "direction").orderBy("trade_id").collect()
    dealt = ms.lee_ready_with_quote(prints.union(prints), quotes.union(quotes), tasks=5)
    assert dealt.select("trade_id", "direction").orderBy("trade_id").collect() == expected
    assert {r["direction"] for r in expected} == {-1, 0, 1}
