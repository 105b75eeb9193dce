"""Per-day reports over trade prints and quotes: data quality, daily
summaries, largest prints, sketches and audit samples.

All group-bys aggregate partially on the map side; ranking inside a
(symbol, day) uses the salted two-phase top-k so one busy symbol-day does
not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.quality import is_usable_price
from marketlake.functions.timeutil import MICROS_PER_HOUR, MICROS_PER_SECOND, floor_ts, seconds_between, utc_date
from marketlake.operators.bars import ohlcv
from marketlake.operators.windows import top_k_per_group

LATE_AFTER_MICROS = 60 * MICROS_PER_SECOND
ODD_LOT = 100


def trade_quality_report(trades: DataFrame) -> DataFrame:
    """Re-delivered, unusable, late and odd-lot prints per symbol and UTC date."""
    copies = trades.groupBy("trade_id", "symbol", "ts", "price", "size", "received_at").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    bad_price = ~is_usable_price("price")
    bad_size = F.col("size").isNull() | (F.col("size") <= 0)
    delay = seconds_between("received_at", "ts")
    late = F.col("received_at") > F.timestamp_micros(F.unix_micros("ts") + F.lit(LATE_AFTER_MICROS))
    odd = (F.col("size") >= 1) & (F.col("size") < ODD_LOT)
    out = copies.groupBy("symbol", utc_date("ts").alias("trade_date")).agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("prints"),
        F.count(F.when(bad_price, 1)).cast("long").alias("bad_price"),
        F.count(F.when(bad_size, 1)).cast("long").alias("bad_size"),
        F.count(F.when(late, 1)).cast("long").alias("late"),
        F.count(F.when(odd, 1)).cast("long").alias("odd_lot"),
        F.max(delay).alias("max_delay_seconds"),
    )
    return out.select(
        "symbol", "trade_date", "rows", "prints", (F.col("rows") - F.col("prints")).alias("repeated"),
        "bad_price", "bad_size", "late", "odd_lot", "max_delay_seconds",
    )


def quote_quality_report(quotes: DataFrame) -> DataFrame:
    """Repeated, incomplete, crossed, locked and zero-bid quotes per symbol and UTC date."""
    copies = quotes.groupBy("quote_id", "symbol", "ts", "bid", "ask").agg(F.count(F.lit(1)).alias("_copies"))
    bid, ask = F.col("bid"), F.col("ask")
    out = copies.groupBy("symbol", utc_date("ts").alias("quote_date")).agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("quotes"),
        F.count(F.when(bid.isNull() | ask.isNull(), 1)).cast("long").alias("null_side"),
        F.count(F.when(bid > ask, 1)).cast("long").alias("crossed"),
        F.count(F.when(bid == ask, 1)).cast("long").alias("locked"),
        F.count(F.when(bid == 0, 1)).cast("long").alias("zero_bid"),
    )
    return out.select(
        "symbol", "quote_date", "rows", "quotes", (F.col("rows") - F.col("quotes")).alias("repeated"),
        "null_side", "crossed", "locked", "zero_bid",
    )


def daily_trade_summary(prints: DataFrame) -> DataFrame:
    """Daily OHLC, volume, count, VWAP and odd-lot volume per symbol."""
    dated = prints.withColumn("trade_date", utc_date("ts"))
    out = ohlcv(dated, ["symbol", "trade_date"], extra=[
        F.sum(F.col("price") * F.col("size")).alias("_notional"),
        F.sum(F.when(F.col("size") < ODD_LOT, F.col("size")).otherwise(0)).cast("long").alias("odd_lot_volume"),
    ])
    return out.select(
        "symbol", "trade_date", "open", "high", "low", "close", "volume", "trades",
        (F.col("_notional") / F.col("volume")).alias("vwap"), "odd_lot_volume",
    )


def largest_prints(prints: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` prints by size per symbol and UTC date, ties by trade_id."""
    dated = prints.withColumn("trade_date", utc_date("ts"))
    top = top_k_per_group(
        dated, ["symbol", "trade_date"], [F.col("size").desc(), F.col("trade_id").asc()], k,
        salt=F.xxhash64("trade_id"), rank_col="rank",
    )
    return top.select("symbol", "trade_date", "rank", "trade_id", "size", "price", "ts")


def size_quantiles(prints: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile print size per symbol and
    date, from mergeable quantile summaries (rank error about 1/accuracy)."""
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    out = prints.groupBy("symbol", utc_date("ts").alias("trade_date")).agg(
        F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q")
    )
    return out.select(
        "symbol", "trade_date", "n",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def distinct_symbols_by_venue(prints: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct symbols per venue and hour."""
    out = prints.groupBy("venue", floor_ts("ts", MICROS_PER_HOUR).alias("hour_start")).agg(
        F.approx_count_distinct("symbol", rsd).cast("long").alias("est_symbols")
    )
    return out


def heavy_hitters(prints: DataFrame, share: float = 0.05) -> DataFrame:
    """Symbols holding at least ``share`` of a day's prints.

    Counts per (date, symbol) are exact: the group-by combines map-side, so
    its cost is one small row per task, day and symbol, which is below what
    a sketch would ship.
    """
    dated = prints.select("symbol", utc_date("ts").alias("trade_date"))
    per_symbol = dated.groupBy("trade_date", "symbol").agg(F.count(F.lit(1)).cast("long").alias("est_prints"))
    per_day = per_symbol.groupBy("trade_date").agg(F.sum("est_prints").alias("_n"))
    return (
        per_symbol.join(per_day, "trade_date")
        .where(F.col("est_prints") >= F.lit(share) * F.col("_n"))
        .select("trade_date", "symbol", "est_prints")
    )


def stratified_sample(prints: DataFrame, per_group: int = 100, seed: int = 7) -> DataFrame:
    """A uniform sample without replacement of ``per_group`` prints per
    symbol and date (all of them when fewer).

    Each print gets a pseudo-random key from a hash of (seed, trade_id), so
    the draw does not depend on partitioning or retries; the smallest keys
    of each group are kept with the salted two-phase top-k.
    """
    dated = prints.withColumn("trade_date", utc_date("ts")).withColumn(
        "_key", F.xxhash64(F.lit(seed), F.col("trade_id"))
    )
    top = top_k_per_group(
        dated, ["symbol", "trade_date"], [F.col("_key").asc(), F.col("trade_id").asc()], per_group,
        salt=F.xxhash64(F.lit(seed + 1), F.col("trade_id")),
    )
    return top.select("trade_id", "symbol", "trade_date", "ts", "price", "size")
