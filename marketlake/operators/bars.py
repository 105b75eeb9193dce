"""OHLCV bars: built from trade prints, resampled, and rolled up by day.

Open and close are ``min_by`` / ``max_by`` over a (ts, tie-breaker) struct,
so every bar is one hash aggregation with map-side partial results; no sort
of a symbol's prints is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.quality import is_usable_price
from marketlake.functions.timeutil import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    floor_ts,
    session_bucket_ts,
    utc_date,
)

OHLCV = ["open", "high", "low", "close", "volume"]


PRINT_COLUMNS = ["trade_id", "symbol", "ts", "price", "size"]


def clean_prints(trades: DataFrame, columns: Sequence[str] | None = PRINT_COLUMNS) -> DataFrame:
    """Distinct trade prints with a usable price and a positive size, with
    the given ``columns`` (all columns when ``None``; trade_id must be one).

    Re-delivered prints are exact copies sharing a trade_id, so a distinct
    over any columns that include trade_id keeps one row per print; it is a
    hash aggregation with map-side combining. The filter and the column
    list both reach the Parquet scan.
    """
    usable = is_usable_price("price") & F.col("size").isNotNull() & (F.col("size") > 0)
    return trades.where(usable).select(*(columns or trades.columns)).distinct()


def ohlcv(
    df: DataFrame,
    group: Sequence[str | Column],
    price: str = "price",
    size: str = "size",
    order: Sequence[str] = ("ts", "trade_id"),
    count_name: str = "trades",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Open, high, low, close, volume and a row count per group, plus any
    ``extra`` aggregates computed in the same pass."""
    key = F.struct(*order)
    return df.groupBy(*group).agg(
        F.min_by(price, key).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, key).alias("close"),
        F.sum(size).cast("long").alias("volume"),
        F.count(F.lit(1)).cast("long").alias(count_name),
        *extra,
    )


def bars_from_prints(prints: DataFrame, interval_micros: int = MICROS_PER_MINUTE) -> DataFrame:
    """Fixed-interval bars, aligned to the epoch, from clean prints."""
    bucketed = prints.withColumn("_bucket", floor_ts("ts", interval_micros))
    bars = ohlcv(bucketed, ["symbol", "_bucket"])
    return bars.select("symbol", F.col("_bucket").alias("ts"), *OHLCV, "trades")


def bars_from_trades(trades: DataFrame, interval_micros: int = MICROS_PER_MINUTE) -> DataFrame:
    """One-minute (by default) OHLCV bars per symbol from raw trade ticks."""
    return bars_from_prints(clean_prints(trades), interval_micros)


def hourly_bars_from_trades(trades: DataFrame) -> DataFrame:
    """Hourly bars in the lake's bar layout, as input to the indicators."""
    bars = bars_from_trades(trades, MICROS_PER_HOUR)
    return bars.withColumns({
        "dividends": F.lit(0.0),
        "stock_splits": F.lit(0.0),
        "date_col": utc_date("ts"),
    })


def resample_bars(bars: DataFrame, minutes: Sequence[int] = (5, 15, 60)) -> DataFrame:
    """Resample one-minute bars into coarser bars aligned to the 14:30 UTC
    session open, one block of rows per interval.

    The intervals are stacked with ``explode`` so the input is scanned once
    and aggregated in a single pass.
    """
    intervals = F.explode(F.array(*[F.lit(int(m)) for m in minutes])).alias("interval_minutes")
    stacked = bars.select("symbol", "ts", *OHLCV, intervals)
    bucket = F.lit(None).cast("timestamp")
    for m in minutes:
        bucket = F.when(F.col("interval_minutes") == m, session_bucket_ts("ts", m)).otherwise(bucket)
    stacked = stacked.withColumn("_bucket", bucket)
    key = F.col("ts")
    out = stacked.groupBy("interval_minutes", "symbol", "_bucket").agg(
        F.min_by("open", key).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", key).alias("close"),
        F.sum("volume").cast("long").alias("volume"),
        F.count(F.lit(1)).cast("long").alias("bars"),
    )
    return out.select(
        F.col("interval_minutes").cast("int"), "symbol", F.col("_bucket").alias("ts"),
        "open", "high", "low", "close", "volume", "bars",
    )


def daily_rollup(bars: DataFrame) -> DataFrame:
    """Daily OHLCV per symbol and date_col from minute bars."""
    key = F.col("ts")
    return bars.groupBy("symbol", "date_col").agg(
        F.min_by("open", key).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", key).alias("close"),
        F.sum("volume").cast("long").alias("volume"),
        F.count(F.lit(1)).cast("long").alias("bars"),
        F.sum("dividends").alias("dividends"),
        F.max("stock_splits").alias("stock_splits"),
    )
