"""Rolling bar indicators: returns, momentum, VWAP, Parkinson volatility, RSI.

Each operator appends one column named after it and keeps every input row
and column. Frames count rows, not minutes, and include the current row;
partial frames give values from the first row.

``keys`` and ``order_by`` choose the window: ``("symbol", "date_col")``
restarts every day (the daily feature job); ``indicators_over_history``
runs over each symbol's whole history in day chunks with a 14-bar halo, so
no task holds more than one symbol-day plus 14 bars.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketlake.functions.timeutil import MICROS_PER_DAY, floor_micros
from marketlake.operators.windows import CHUNK, HALO, with_lookback_halo

KEYS = ("symbol",)
ORDER = ("ts",)
INDICATOR_COLUMNS = ["rolling_returns", "momentum", "vwap", "parkinson_volatility", "rsi"]
# Rows before the current one that the default indicators can reach: RSI over
# 14 rows needs 14 returns, and the oldest return needs one more close.
LOOKBACK = 14

_FOUR_LN2 = 4.0 * math.log(2.0)


def _window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order_by)


def _frame(keys: Sequence[str], order_by: Sequence[str], n: int) -> WindowSpec:
    return _window(keys, order_by).rowsBetween(-(n - 1), Window.currentRow)


def returns_expr(keys=KEYS, order_by=ORDER, n: int = 1) -> Column:
    return F.col("close") - F.lag("close", n).over(_window(keys, order_by))


def vwap_expr(keys=KEYS, order_by=ORDER, n: int = 10) -> Column:
    w = _frame(keys, order_by, n)
    typical = (F.col("high") + F.col("low") + F.col("close")) / F.lit(3.0)
    num = F.sum(typical * F.col("volume")).over(w)
    den = F.sum(F.col("volume")).over(w).cast("double")
    return F.try_divide(num, den)


def parkinson_expr(keys=KEYS, order_by=ORDER, n: int = 10) -> Column:
    w = _frame(keys, order_by, n)
    positive = (F.col("high") > 0) & (F.col("low") > 0)
    sq = F.when(positive, F.pow(F.log(F.col("high") / F.col("low")), 2))
    return F.sqrt(F.avg(sq).over(w) / F.lit(_FOUR_LN2))


def rsi_expr(returns: Column, keys=KEYS, order_by=ORDER, n: int = 14, no_loss_value: float = 0.0) -> Column:
    w = _frame(keys, order_by, n)
    gain = F.when(returns >= 0, returns).otherwise(F.lit(0.0))
    loss = F.when(returns < 0, -returns).otherwise(F.lit(0.0))
    avg_gain = F.avg(gain).over(w)
    avg_loss = F.avg(loss).over(w)
    rs = avg_gain / avg_loss
    return F.when(avg_loss == 0, F.lit(float(no_loss_value))).otherwise(
        F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + rs)
    )


def rolling_returns(df: DataFrame, n: int = 1, keys=KEYS, order_by=ORDER) -> DataFrame:
    """Close minus the close ``n`` rows earlier (a price difference)."""
    return df.withColumn("rolling_returns", returns_expr(keys, order_by, n))


def momentum(df: DataFrame, n: int = 10, keys=KEYS, order_by=ORDER) -> DataFrame:
    """Close minus the close ``n`` rows earlier; NULL on the first ``n`` rows."""
    return df.withColumn("momentum", returns_expr(keys, order_by, n))


def vwap(df: DataFrame, n: int = 10, keys=KEYS, order_by=ORDER) -> DataFrame:
    """Volume-weighted typical price over the last ``n`` rows; NULL on zero volume."""
    return df.withColumn("vwap", vwap_expr(keys, order_by, n))


def parkinson_volatility(df: DataFrame, n: int = 10, keys=KEYS, order_by=ORDER) -> DataFrame:
    """Per-bar Parkinson volatility over the last ``n`` rows, not annualised.
    Bars whose high or low is not positive are left out of the mean."""
    return df.withColumn("parkinson_volatility", parkinson_expr(keys, order_by, n))


def rsi(df: DataFrame, n: int = 14, keys=KEYS, order_by=ORDER, no_loss_value: float = 0.0) -> DataFrame:
    """Simple-mean RSI over the last ``n`` rows.

    With no loss in the frame the value is ``no_loss_value`` (0.0 by default;
    100.0 gives the textbook value). Reads ``rolling_returns`` when present,
    otherwise derives it; a NULL return counts as no gain and no loss.
    """
    returns = F.col("rolling_returns") if "rolling_returns" in df.columns else returns_expr(keys, order_by)
    return df.withColumn("rsi", rsi_expr(returns, keys, order_by, n, no_loss_value))


def indicators(df: DataFrame, keys=KEYS, order_by=ORDER, no_loss_value: float = 0.0) -> DataFrame:
    """Append the five indicators in order. All windows share one partitioning
    and ordering, so the plan has a single exchange and sort."""
    df = df.withColumns({
        "rolling_returns": returns_expr(keys, order_by, 1),
        "momentum": returns_expr(keys, order_by, 10),
        "vwap": vwap_expr(keys, order_by, 10),
        "parkinson_volatility": parkinson_expr(keys, order_by, 10),
    })
    return df.withColumn("rsi", rsi_expr(F.col("rolling_returns"), keys, order_by, 14, no_loss_value))


def bollinger(df: DataFrame, n: int = 20, width: float = 2.0, keys=KEYS, order_by=ORDER) -> DataFrame:
    """Bollinger bands: the mean close of the last ``n`` rows plus and minus
    ``width`` population standard deviations. Partial frames give values
    from the first row, as for the other indicators."""
    w = _frame(keys, order_by, n)
    mid = F.avg("close").over(w)
    sd = F.stddev_pop("close").over(w)
    return df.withColumns({
        "band_mid": mid,
        "band_upper": mid + F.lit(width) * sd,
        "band_lower": mid - F.lit(width) * sd,
    })


def session_vwap(df: DataFrame, keys=("symbol", "date_col"), order_by=ORDER) -> DataFrame:
    """Cumulative volume-weighted typical price from the day's first bar to
    each bar; NULL while the day's volume is still 0."""
    w = _window(keys, order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    typical = (F.col("high") + F.col("low") + F.col("close")) / F.lit(3.0)
    num = F.sum(typical * F.col("volume")).over(w)
    den = F.sum(F.col("volume")).over(w).cast("double")
    return df.withColumn("session_vwap", F.try_divide(num, den))


def over_history(
    df: DataFrame,
    transform,
    lookback: int = LOOKBACK,
    chunk_micros: int = MICROS_PER_DAY,
    key: str = "symbol",
    order_by: str = "ts",
) -> DataFrame:
    """Run a row-frame transform per symbol over its whole history without
    putting a symbol's history in one task.

    Bars are split into chunks of ``chunk_micros`` (a day by default), each
    chunk gets copies of the ``lookback`` bars before it, ``transform`` runs
    with keys (symbol, chunk), and the copies are dropped. Exact for any
    frame reaching at most ``lookback`` rows back.
    """
    chunked = with_lookback_halo(df, [key], [order_by], floor_micros(order_by, chunk_micros), lookback)
    out = transform(chunked, (key, CHUNK), (order_by,))
    return out.where(~F.col(HALO)).drop(HALO, CHUNK)


def indicators_over_history(df: DataFrame, no_loss_value: float = 0.0, **kw) -> DataFrame:
    """The five indicators per symbol over its whole history, crossing days."""
    return over_history(df, lambda d, k, o: indicators(d, k, o, no_loss_value), **kw)
