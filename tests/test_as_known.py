"""Indicators as known at each run, against a recomputation from the rows of that time."""

from __future__ import annotations

import pandas as pd
import pytest

from marketlake.plans import bar_series
from tests.conftest import duck

COLUMNS = ["symbol", "ts", "close", "rolling_returns", "momentum", "vwap", "parkinson_volatility", "rsi"]


def recomputed(folder: str) -> pd.DataFrame:
    """The latest row of each symbol in bar_indicators over the rows up to each run hour."""
    con = duck(folder)
    con.execute("CREATE TABLE every_row AS SELECT * FROM vendor_bars")
    con.execute("DROP VIEW vendor_bars")
    hours = con.execute("SELECT DISTINCT date_trunc('hour', fetched_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR FROM every_row ORDER BY 1").fetchall()
    found = []
    for (hour,) in hours:
        con.execute(f"CREATE OR REPLACE VIEW vendor_bars AS SELECT * FROM every_row WHERE fetched_at <= '{hour}'")
        latest = con.execute(
            f"SELECT {', '.join(COLUMNS)} FROM ({bar_series.BAR_INDICATORS_SQL}) QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1"
        ).df()
        found.append(latest.assign(run_hour=hour))
    return pd.concat(found)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_rows_of_an_hour_come_from_what_was_delivered_by_then(spark, request, folder):
    folder = request.getfixturevalue(folder)
    got = bar_series.indicators_as_known(spark, folder).toPandas()
    expected = recomputed(folder)
    frames = []
    for df in (got, expected):
        df = df.assign(**{c: pd.to_datetime(df[c], utc=True) for c in ("run_hour", "ts")})
        frames.append(df[["run_hour", *COLUMNS]].sort_values(["run_hour", "symbol"], ignore_index=True))
    pd.testing.assert_frame_equal(*frames, check_dtype=False, atol=1e-6)
