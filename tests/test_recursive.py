"""Recursive statistics against plain sequential loops."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd

SCHEMA = "symbol string, ts timestamp, close double"


def _bars(spark, seed=5):
    rnd = random.Random(seed)
    rows = []
    for sym in ["A", "B"]:
        t, p = dt.datetime(2025, 3, 3, 14, 30), 20.0
        for i in range(rnd.randint(30, 120)):
            t += dt.timedelta(minutes=rnd.choice([1, 1, 3, 45, 900]))
            p = max(0.0, p + rnd.choice([-0.5, 0, 0.25, 0.5]))
            rows.append((sym, t, p if i % 17 else 0.0))   # a few zero closes
    return spark.createDataFrame(rows, SCHEMA), pd.DataFrame(rows, columns=["symbol", "ts", "close"])


def test_garch_picks_a_valid_candidate(spark, tiny):
    from marketlake.plans import models

    out = models.garch_volatility_fit(spark, tiny).toPandas()
    assert len(out) > 0
    assert ((out.alpha + out.beta) < 1).all() and (out.omega > 0).all() and (out.cond_vol > 0).all()
    assert out.groupby("symbol")[["alpha", "beta"]].nunique().max().max() == 1
