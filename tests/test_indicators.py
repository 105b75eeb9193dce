"""Indicator goldens, edge cases and the exactness of day-chunked windows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.operators import indicators
from marketlake.functions.timeutil import MICROS_PER_DAY
from tests.helpers import assert_same_rows

T0 = dt.datetime(2025, 6, 12, 14, 30)

# The golden fixture: (open, high, low, close, volume) and expected
# (rolling_returns, momentum, vwap, parkinson_volatility, rsi); None = not pinned.
GOLDEN = [
    ((100, 105, 98, 102, 10000), (None, None, 101.6666667, 0.04143444, 0.0)),
    ((102, 106, 101, 104, 11000), (2, None, 102.7142857, 0.03576921, 0.0)),
    ((104, 107, 103, 106, 9000), (2, None, 103.5, 0.03205426, 0.0)),
    ((106, 108, 104, 105, 9500), (-1, None, None, 0.02998393, 80.0)),
    ((105, 109, 103, 108, 9700), (3, None, None, 0.03082972, 87.5)),
    ((100, 105, 98, 102, 10000), (-6, None, None, 0.03283588, 50.0)),
    ((102, 106, 101, 104, 11000), (2, None, None, 0.03231813, 56.25)),
    ((104, 107, 103, 106, 9000), (2, None, None, 0.03129453, 61.11111111)),
    ((106, 108, 104, 105, 9500), (-1, None, None, 0.03045671, 57.89473684)),
    ((105, 109, 103, 108, 9700), (3, None, None, 0.03082972, 63.63636364)),
    ((105, 109, 103, 108, 9700), (0, 6, None, 0.02990671, 63.63636364)),
]

SCHEMA = "symbol string, ts timestamp, open double, high double, low double, close double, volume bigint, date_col date"


def bars(spark, rows, symbol="AAPL", start=T0, step=dt.timedelta(minutes=1)):
    data = [(symbol, start + i * step, *map(float, r[:4]), int(r[4]), (start + i * step).date())
            for i, r in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def test_golden_values(spark):
    out = indicators.indicators(bars(spark, [g[0] for g in GOLDEN])).orderBy("ts").collect()
    for row, (_, expected) in zip(out, GOLDEN):
        ret, mom, vwap, vol, rsi = expected
        assert row["rolling_returns"] == ret
        assert row["momentum"] == mom
        if vwap is not None:
            assert row["vwap"] == pytest.approx(vwap, rel=1e-4)
        assert row["parkinson_volatility"] == pytest.approx(vol, rel=1e-4)
        assert row["rsi"] == pytest.approx(rsi, rel=1e-4)


def test_rsi_default_frame_is_fourteen_rows(spark):
    # One loss, then 14 gains: the loss leaves the frame on the 14th gain.
    closes = [10, 9] + [9 + i for i in range(1, 15)]
    rows = [(c, c, c, c, 100) for c in closes]
    out = indicators.rsi(bars(spark, rows)).orderBy("ts").collect()
    assert out[14]["rsi"] > 0 and out[14]["rsi"] < 100
    assert out[15]["rsi"] == 0.0


def test_rsi_only_rises(spark):
    rows = [(c, c, c, c, 100) for c in range(1, 21)]
    df = bars(spark, rows)
    assert {r["rsi"] for r in indicators.rsi(df).collect()} == {0.0}
    last = indicators.rsi(df, no_loss_value=100.0).orderBy(F.col("ts").desc()).first()
    assert last["rsi"] == 100.0


def test_zero_volume_frame_gives_null_vwap(spark):
    rows = [(10, 11, 9, 10, 0)] * 3
    assert all(r["vwap"] is None for r in indicators.vwap(bars(spark, rows)).collect())


def test_nonpositive_low_is_left_out_of_volatility(spark):
    out = indicators.parkinson_volatility(bars(spark, [(10, 11, 0, 10, 5), (10, 12, 10, 11, 5)])).orderBy("ts").collect()
    assert out[0]["parkinson_volatility"] is None
    assert out[1]["parkinson_volatility"] == pytest.approx(np.sqrt(np.log(1.2) ** 2 / (4 * np.log(2))))


def test_symbols_do_not_affect_each_other(spark):
    a = bars(spark, [g[0] for g in GOLDEN], "AAA")
    b = bars(spark, [tuple(x * 2 for x in g[0]) for g in GOLDEN], "BBB", start=T0 + dt.timedelta(seconds=30))
    both = indicators.indicators(a.unionByName(b).repartition(3)).where("symbol = 'AAA'").toPandas()
    alone = indicators.indicators(a).toPandas()
    assert_same_rows(both, alone)


def _random_bars(spark, seed=3):
    rnd = random.Random(seed)
    rows = []
    for sym in ["AAA", "BBB", "QXM"]:
        t = T0
        price = 50.0
        for _ in range(rnd.randint(40, 200)):
            # Irregular gaps, often crossing days, and days with 1-3 bars.
            t += dt.timedelta(minutes=rnd.choice([1, 1, 2, 7, 600, 1500]))
            price = max(0.5, price + rnd.uniform(-1, 1))
            high, low = price + rnd.uniform(0, 1), max(0.0, price - rnd.uniform(0, 1))
            rows.append((sym, t, price, high, low, price, rnd.randint(0, 500), t.date()))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("chunk", [MICROS_PER_DAY, 60 * 60 * 1_000_000, 5 * 60 * 1_000_000])
def test_chunked_history_equals_whole_history(spark, chunk):
    df = _random_bars(spark)
    whole = indicators.indicators(df).toPandas()
    chunked = indicators.indicators_over_history(df.repartition(5), chunk_micros=chunk).toPandas()
    assert_same_rows(chunked[whole.columns.tolist()], whole)
