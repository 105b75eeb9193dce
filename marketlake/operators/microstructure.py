"""Trade microstructure: prevailing quotes, trade direction, spreads, imbalance.

The as-of join and the tick test are both "last value carried forward"
scans over a symbol's time line. They run per (symbol, time chunk) with a
per-chunk summary carried into later chunks (``operators.windows``), so a
symbol holding a large share of prints is spread over many tasks and no
inequality join is ever formed.

Lee and Ready, "Inferring Trade Direction from Intraday Data",
Journal of Finance 46(2), 1991: quote test against the lagged midpoint,
tick test at the midpoint or without a quote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.timeutil import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    epoch_micros,
    floor_micros,
    floor_ts,
    seconds_between,
    session_close_ts,
    utc_date,
)
from marketlake.operators.windows import CHUNK, carry_forward, next_in_group

QUOTE_LAG_MICROS = 5 * MICROS_PER_SECOND
# Time chunk of the per-symbol scans; bounds the rows one task windows.
SCAN_CHUNK_MICROS = 15 * MICROS_PER_MINUTE
PRICE_DECIMALS = 6


QUOTE_COLUMNS = ["quote_id", "symbol", "ts", "bid", "ask"]


def usable_quotes(quotes: DataFrame, columns: list[str] | None = QUOTE_COLUMNS) -> DataFrame:
    """Distinct quotes with both sides present, with the given ``columns``
    (all when ``None``); crossed, locked and zero quotes stay usable.
    Repeated quote_ids are exact copies, so a distinct over columns that
    include quote_id (a hash aggregation) removes them."""
    ok = F.col("bid").isNotNull() & F.col("ask").isNotNull()
    return quotes.where(ok).select(*(columns or quotes.columns)).distinct()


def valid_quotes(quotes: DataFrame) -> DataFrame:
    """Distinct quotes that form a proper market: bid > 0 and ask >= bid."""
    ok = F.col("bid").isNotNull() & F.col("ask").isNotNull() & (F.col("bid") > 0) & (F.col("ask") >= F.col("bid"))
    return quotes.where(ok).select(*QUOTE_COLUMNS).distinct()


def asof_quote(
    prints: DataFrame,
    quotes: DataFrame,
    lag_micros: int = QUOTE_LAG_MICROS,
    prefix: str = "",
    chunk_micros: int = SCAN_CHUNK_MICROS,
) -> DataFrame:
    """Attach to every print the symbol's latest quote with
    ``quote.ts + lag <= print.ts`` (the highest quote_id wins a tie).

    ``lag_micros`` may be negative to look ahead (a quote up to ``-lag``
    after the print). Adds ``{prefix}quote_id``, ``{prefix}bid`` and
    ``{prefix}ask``, NULL when no quote qualifies.

    Quotes are shifted by the lag and unioned with the prints into one time
    line per symbol; quotes sort before prints at equal times, and by
    quote_id among themselves, so the last quote carried forward is the
    prevailing one.
    """
    trade_cols = prints.columns
    q = quotes.select(
        "symbol",
        (epoch_micros("ts") + F.lit(lag_micros)).alias("_t"),
        F.lit(0).alias("_kind"),
        F.col("quote_id").alias("_id"),
        F.struct("quote_id", "bid", "ask").alias("_q"),
    )
    for c in trade_cols:
        if c != "symbol":
            q = q.withColumn(c, F.lit(None).cast(prints.schema[c].dataType))
    p = prints.select(
        *trade_cols,
        epoch_micros("ts").alias("_t"),
        F.lit(1).alias("_kind"),
        F.col("trade_id").alias("_id"),
        F.lit(None).cast("struct<quote_id:bigint,bid:double,ask:double>").alias("_q"),
    )
    line = p.unionByName(q)
    carried = carry_forward(
        line,
        keys=["symbol"],
        chunk=floor_micros(F.timestamp_micros(F.col("_t")), chunk_micros),
        order_by=["_t", "_kind", "_id"],
        value=F.col("_q"),
        out="_prevailing",
    )
    return carried.where(F.col("_kind") == 1).select(
        *trade_cols,
        F.col("_prevailing.quote_id").alias(f"{prefix}quote_id"),
        F.col("_prevailing.bid").alias(f"{prefix}bid"),
        F.col("_prevailing.ask").alias(f"{prefix}ask"),
    )


def tick_test(prints: DataFrame, chunk_micros: int = SCAN_CHUNK_MICROS, out: str = "tick") -> DataFrame:
    """Sign of the most recent non-zero price change up to and including each
    print, per symbol in (ts, trade_id) order; 0 when there is none.

    Prices are compared rounded to 6 decimals. Each (symbol, chunk) is
    scanned on its own; a per-chunk summary supplies the previous chunk's
    last price (for the chunk's first change) and the last known sign.
    """
    order = [F.col("ts"), F.col("trade_id")]
    key = F.struct("ts", "trade_id")
    p = prints.withColumn("_px", F.round("price", PRICE_DECIMALS)).withColumn(
        CHUNK, floor_micros("ts", chunk_micros)
    )
    w = Window.partitionBy("symbol", CHUNK).orderBy(*order)
    p = p.withColumn("_prev", F.lag("_px").over(w))
    p = p.withColumn(
        "_sign", F.when(F.col("_prev").isNotNull() & (F.col("_px") != F.col("_prev")),
                        F.signum(F.col("_px") - F.col("_prev")).cast("int"))
    )
    p = p.withColumn(
        "_local", F.last("_sign", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    has = F.col("_sign").isNotNull()
    summary = p.groupBy("symbol", CHUNK).agg(
        F.min_by("_px", key).alias("_first_px"),
        F.max_by("_px", key).alias("_last_px"),
        F.max_by(F.when(has, F.col("_sign")), F.when(has, key)).alias("_last_sign"),
    )
    sw = Window.partitionBy("symbol").orderBy(CHUNK)
    prev_last = F.lag("_last_px").over(sw)
    summary = summary.withColumn(
        "_boundary",
        F.when(prev_last.isNotNull() & (F.col("_first_px") != prev_last),
               F.signum(F.col("_first_px") - prev_last).cast("int")),
    )
    summary = summary.withColumn("_final", F.coalesce("_last_sign", "_boundary"))
    summary = summary.select(
        "symbol", CHUNK, "_boundary",
        F.last("_final", ignorenulls=True).over(sw.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    out_col = F.coalesce(F.col("_local"), F.col("_boundary"), F.col("_carry"), F.lit(0)).cast("int")
    return (
        p.join(summary, ["symbol", CHUNK])
        .withColumn(out, out_col)
        .drop("_px", "_prev", "_sign", "_local", "_boundary", "_carry", CHUNK)
    )


def _chunk_of(t: str, chunk_micros: int):
    return F.col(t) - F.pmod(F.col(t), F.lit(chunk_micros))


def _chunk_summary(prints: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per (symbol, chunk): the first and last print price, the sign of the
    chunk's last price change and its last quote, from aggregations alone.

    The last change of a chunk goes from the latest price different from
    the final one to the final price, so ranking each distinct price by its
    latest occurrence gives both ends. These aggregations read the same
    de-duplicated prints and quotes as the window pass (the exchange is
    reused), and combine map-side.
    """
    p, q = prints.select("symbol", CHUNK, "_t", "_id", "_px"), quotes.select("symbol", CHUNK, "_t", "_id", "_q")
    key = F.struct("_t", "_id")
    per_price = p.groupBy("symbol", CHUNK, "_px").agg(F.max(key).alias("_latest"))
    by_latest = Window.partitionBy("symbol", CHUNK).orderBy(F.col("_latest").desc())
    ranked = per_price.withColumn("_r", F.row_number().over(by_latest)).where(F.col("_r") <= 2)
    ends = ranked.groupBy("symbol", CHUNK).agg(
        F.max(F.when(F.col("_r") == 1, F.col("_px"))).alias("_last_px"),
        F.max(F.when(F.col("_r") == 2, F.col("_px"))).alias("_prev_px"),
    )
    ends = ends.withColumn(
        "_last_sign", F.when(F.col("_prev_px").isNotNull(), F.signum(F.col("_last_px") - F.col("_prev_px")).cast("int"))
    )
    firsts = p.groupBy("symbol", CHUNK).agg(F.min_by("_px", key).alias("_first_px"))
    lasts = q.groupBy("symbol", CHUNK).agg(F.max_by("_q", key).alias("_last_q"))
    chunks = firsts.join(ends, ["symbol", CHUNK]).join(lasts, ["symbol", CHUNK], "full_outer")
    return chunks.select("symbol", CHUNK, "_first_px", "_last_px", "_last_sign", "_last_q")


def _direction_scan(
    prints: DataFrame,
    quotes: DataFrame,
    lag_micros: int = QUOTE_LAG_MICROS,
    chunk_micros: int = SCAN_CHUNK_MICROS,
    seed: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Tick test and prevailing quote in one pass over a symbol's time line.

    Prints and lag-shifted quotes are unioned and windowed once per
    (symbol, chunk): within a chunk the previous print's price, the last
    non-zero price change and the last quote are running ``last`` values.
    One per-chunk summary (first and last print price, last sign, last
    quote) carries all three into later chunks. Adds ``tick``,
    ``quote_id``, ``bid`` and ``ask``.

    ``seed`` (one row per symbol: ``seed_px``, ``seed_sign``, ``seed_q``)
    gives the state before the first print and quote, so a scan can resume
    from a point in a symbol's history instead of its start.

    With ``tasks``, prints and quotes may still hold copies: they are dealt to
    so many tasks by symbol and chunk, where copies meet and are dropped.
    """
    trade_cols = prints.columns
    quote_type = "struct<quote_id:bigint,bid:double,ask:double>"
    p = prints.select(
        *trade_cols,
        epoch_micros("ts").alias("_t"), F.lit(1).alias("_kind"), F.col("trade_id").alias("_id"),
        F.round("price", PRICE_DECIMALS).alias("_px"), F.lit(None).cast(quote_type).alias("_q"),
    )
    q = quotes.select(
        "symbol",
        (epoch_micros("ts") + F.lit(lag_micros)).alias("_t"), F.lit(0).alias("_kind"),
        F.col("quote_id").alias("_id"), F.lit(None).cast("double").alias("_px"),
        F.struct("quote_id", "bid", "ask").alias("_q"),
    )
    for c in trade_cols:
        if c != "symbol":
            q = q.withColumn(c, F.lit(None).cast(prints.schema[c].dataType))
    p, q = (rows.withColumn(CHUNK, _chunk_of("_t", chunk_micros)) for rows in (p, q))
    if tasks:
        p, q = (rows.repartition(tasks, "symbol", CHUNK).distinct() for rows in (p, q))
    line = p.unionByName(q)
    if tasks:
        line = line.repartition(tasks, "symbol", CHUNK)
    order = ["_t", "_kind", "_id"]
    w = Window.partitionBy("symbol", CHUNK).orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    line = line.withColumn("_prev", F.last("_px", ignorenulls=True).over(before))
    is_print = F.col("_kind") == 1
    line = line.withColumn(
        "_sign", F.when(is_print & F.col("_prev").isNotNull() & (F.col("_px") != F.col("_prev")),
                        F.signum(F.col("_px") - F.col("_prev")).cast("int"))
    )
    line = line.withColumn("_local_sign", F.last("_sign", ignorenulls=True).over(upto)).withColumn(
        "_local_q", F.last("_q", ignorenulls=True).over(upto)
    )
    summary = _chunk_summary(p, q)
    if seed is None:
        summary = summary.select(
            "*", F.lit(None).cast("double").alias("seed_px"), F.lit(None).cast("int").alias("seed_sign"),
            F.lit(None).cast(quote_type).alias("seed_q"),
        )
    else:
        # One row per symbol.
        summary = summary.join(seed.select("symbol", "seed_px", "seed_sign", "seed_q"), "symbol", "left")
    earlier = Window.partitionBy("symbol").orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    prev_px = F.coalesce(F.last("_last_px", ignorenulls=True).over(earlier), F.col("seed_px"))
    summary = summary.withColumn(
        "_boundary", F.when(prev_px.isNotNull() & (F.col("_first_px") != prev_px),
                            F.signum(F.col("_first_px") - prev_px).cast("int"))
    ).withColumn("_final", F.coalesce("_last_sign", "_boundary"))
    summary = summary.select(
        "symbol", CHUNK, "_boundary",
        F.coalesce(F.last("_final", ignorenulls=True).over(earlier), F.col("seed_sign")).alias("_carry_sign"),
        F.coalesce(F.last("_last_q", ignorenulls=True).over(earlier), F.col("seed_q")).alias("_carry_q"),
    )
    joined = line.where(is_print).join(summary, ["symbol", CHUNK])
    tick = F.coalesce(F.col("_local_sign"), F.col("_boundary"), F.col("_carry_sign"), F.lit(0)).cast("int")
    quote = F.coalesce(F.col("_local_q"), F.col("_carry_q"))
    return joined.select(
        *trade_cols, tick.alias("tick"),
        quote.getField("quote_id").alias("quote_id"), quote.getField("bid").alias("bid"),
        quote.getField("ask").alias("ask"),
    )


def lee_ready(prints: DataFrame, quotes: DataFrame | None, lag_micros: int = QUOTE_LAG_MICROS) -> DataFrame:
    """Append ``direction`` (+1 buyer-, -1 seller-initiated, 0 unknown).

    With a prevailing quote (``quote.ts + lag <= print.ts``) the print is
    compared with the midpoint; at the midpoint, or without quotes, the tick
    test decides. ``quotes=None`` gives the tick test alone.
    """
    if quotes is None:
        return tick_test(prints).withColumnRenamed("tick", "direction")
    joined = _direction_scan(prints, usable_quotes(quotes), lag_micros)
    px = F.round("price", PRICE_DECIMALS)
    mid = F.round((F.col("bid") + F.col("ask")) / F.lit(2.0), PRICE_DECIMALS)
    has_quote = F.col("quote_id").isNotNull()
    direction = (
        F.when(has_quote & (px > mid), F.lit(1))
        .when(has_quote & (px < mid), F.lit(-1))
        .otherwise(F.col("tick"))
        .cast("int")
    )
    return joined.withColumn("direction", direction).drop("tick")


def lee_ready_with_quote(
    prints: DataFrame,
    quotes: DataFrame,
    lag_micros: int = QUOTE_LAG_MICROS,
    seed: DataFrame | None = None,
    chunk_micros: int = SCAN_CHUNK_MICROS,
    tasks: int | None = None,
) -> DataFrame:
    """``lee_ready`` keeping the tick test and the prevailing quote columns.
    ``seed`` resumes the scan from a saved state, and ``tasks`` deals usable
    prints and quotes to so many tasks (see ``_direction_scan``)."""
    joined = _direction_scan(prints, quotes if tasks else usable_quotes(quotes), lag_micros, chunk_micros, seed, tasks)
    px = F.round("price", PRICE_DECIMALS)
    mid = F.round((F.col("bid") + F.col("ask")) / F.lit(2.0), PRICE_DECIMALS)
    has_quote = F.col("quote_id").isNotNull()
    direction = F.when(has_quote & (px > mid), 1).when(has_quote & (px < mid), -1).otherwise(F.col("tick"))
    return joined.withColumn("direction", direction.cast("int"))


def _side_volume(sign: int):
    return F.sum(F.when(F.col("direction") == sign, F.col("size")).otherwise(F.lit(0))).cast("long")


def imbalance_expr(buy: str = "buy_volume", sell: str = "sell_volume"):
    total = F.col(buy) + F.col(sell)
    return F.when(total != 0, (F.col(buy) - F.col(sell)).cast("double") / total.cast("double"))


def trade_imbalance(directed: DataFrame, bucket_micros: int = 5 * MICROS_PER_MINUTE) -> DataFrame:
    """Buy, sell and net volume and imbalance per symbol and time bucket."""
    out = directed.groupBy("symbol", floor_ts("ts", bucket_micros).alias("bucket_start")).agg(
        _side_volume(1).alias("buy_volume"), _side_volume(-1).alias("sell_volume")
    )
    return out.select(
        "symbol", "bucket_start", "buy_volume", "sell_volume",
        (F.col("buy_volume") - F.col("sell_volume")).alias("net_volume"),
        imbalance_expr().alias("imbalance"),
    )


def trade_flow(directed: DataFrame) -> DataFrame:
    """Hourly trade count, volume, VWAP and signed volume per symbol."""
    out = directed.groupBy("symbol", floor_ts("ts", MICROS_PER_HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).cast("long").alias("trades"),
        F.sum("size").cast("long").alias("volume"),
        F.sum(F.col("price") * F.col("size")).alias("_notional"),
        _side_volume(1).alias("buy_volume"),
        _side_volume(-1).alias("sell_volume"),
    )
    return out.select(
        "symbol", "hour_start", "trades", "volume",
        (F.col("_notional") / F.col("volume")).alias("vwap"),
        "buy_volume", "sell_volume", imbalance_expr().alias("imbalance"),
    )


def direction_accuracy(directed: DataFrame) -> DataFrame:
    """Agreement of ``direction`` with the venue-reported aggressor side,
    per venue, over prints whose aggressor is exactly 'B' or 'S'."""
    labeled = directed.where(F.col("aggressor").isin("B", "S"))
    agree = ((F.col("direction") == 1) & (F.col("aggressor") == "B")) | (
        (F.col("direction") == -1) & (F.col("aggressor") == "S")
    )
    out = labeled.groupBy("venue").agg(
        F.count(F.lit(1)).cast("long").alias("labeled"),
        F.count(F.when(agree, 1)).cast("long").alias("agree"),
    )
    return out.withColumn("accuracy", F.col("agree") / F.col("labeled"))


def effective_spread(with_quote: DataFrame) -> DataFrame:
    """Size-weighted effective spread in basis points per symbol and date."""
    mid = (F.col("bid") + F.col("ask")) / F.lit(2.0)
    rows = with_quote.where(F.col("quote_id").isNotNull()).withColumn("_mid", mid).where(F.col("_mid") > 0)
    e = F.lit(2.0) * F.abs(F.col("price") - F.col("_mid")) / F.col("_mid")
    out = rows.groupBy("symbol", utc_date("ts").alias("trade_date")).agg(
        F.count(F.lit(1)).cast("long").alias("trades"),
        F.sum("size").cast("long").alias("volume"),
        F.sum(F.col("size") * e).alias("_w"),
    )
    return out.select(
        "symbol", "trade_date", "trades", "volume",
        (F.lit(10000.0) * F.col("_w") / F.col("volume")).alias("eff_spread_bps"),
    )


def realized_spread(directed: DataFrame, quotes: DataFrame, horizon_micros: int = 5 * MICROS_PER_MINUTE) -> DataFrame:
    """Size-weighted realised spread in basis points per symbol and date,
    against the midpoint of the latest quote at or before print + horizon."""
    signed = directed.where(F.col("direction") != 0).select("trade_id", "symbol", "ts", "price", "size", "direction")
    later = asof_quote(signed, usable_quotes(quotes), -horizon_micros, prefix="later_")
    mid5 = (F.col("later_bid") + F.col("later_ask")) / F.lit(2.0)
    rows = later.where(F.col("later_quote_id").isNotNull()).withColumn("_mid5", mid5).where(F.col("_mid5") > 0)
    rs = F.lit(2.0) * F.col("direction") * (F.col("price") - F.col("_mid5")) / F.col("_mid5")
    out = rows.groupBy("symbol", utc_date("ts").alias("trade_date")).agg(
        F.count(F.lit(1)).cast("long").alias("trades"),
        F.sum(F.col("size") * rs).alias("_w"),
        F.sum("size").alias("_size"),
    )
    return out.select(
        "symbol", "trade_date", "trades",
        (F.lit(10000.0) * F.col("_w") / F.col("_size")).alias("realized_spread_bps"),
    )


def quoted_spread_stats(quotes: DataFrame, chunk_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Simple and time-weighted quoted spread per symbol and UTC date.

    A valid quote is in force until the next valid quote of the symbol and
    date, the last one until 21:00 UTC (zero when it comes later).
    """
    q = valid_quotes(quotes).withColumn("quote_date", utc_date("ts"))
    q = next_in_group(
        q, ["symbol", "quote_date"], floor_micros("ts", chunk_micros),
        ["ts", "quote_id"], F.col("ts"), "_next_ts",
    )
    close = session_close_ts("ts")
    until_close = F.greatest(seconds_between(close, "ts"), F.lit(0.0))
    secs = F.when(F.col("_next_ts").isNotNull(), seconds_between("_next_ts", "ts")).otherwise(until_close)
    spread = F.col("ask") - F.col("bid")
    out = q.groupBy("symbol", "quote_date").agg(
        F.count(F.lit(1)).cast("long").alias("quotes"),
        F.avg(spread).alias("mean_spread"),
        F.sum(spread * secs).alias("_w"),
        F.sum(secs).alias("_t"),
    )
    return out.select(
        "symbol", "quote_date", "quotes", "mean_spread",
        F.when(F.col("_t") != 0, F.col("_w") / F.col("_t")).alias("tw_spread"),
    )


def depth_imbalance(quotes: DataFrame) -> DataFrame:
    """Top-of-book depth on both sides per symbol and UTC hour, and its imbalance.

    Quotes need both prices and both sizes, a bid above 0 and no crossed
    market; locked ones count. The imbalance is null without any depth."""
    sound = (
        (F.col("bid") > 0) & (F.col("ask") >= F.col("bid")) & ~F.isnan("bid") & ~F.isnan("ask")
        & (F.col("bid_size") >= 0) & (F.col("ask_size") >= 0)
    )
    hour = floor_ts("ts", MICROS_PER_HOUR).alias("hour_start")
    out = quotes.where(sound).select("quote_id", "symbol", hour, "bid_size", "ask_size").distinct().groupBy("symbol", "hour_start").agg(
        F.count("*").alias("quotes"), F.sum("bid_size").alias("bid_depth"), F.sum("ask_size").alias("ask_depth")
    )
    return out.withColumn("imbalance", imbalance_expr("bid_depth", "ask_depth"))
