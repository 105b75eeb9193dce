"""Analytics over the cleaned one-minute bar series.

Windows here are partitioned by (symbol, day) or run over per-day
aggregates, so their size is bounded by the minutes in a day or the days in
the history, never by a symbol's total row count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.timeutil import (
    MICROS_PER_MINUTE,
    SESSION_MINUTES,
    epoch_micros,
    minute_of_session,
)
from marketlake.operators.bars import daily_rollup
from marketlake.operators.windows import top_k_per_group
from marketlake.session import work_root


def realized_volatility_daily(bars: DataFrame) -> DataFrame:
    """sqrt of the sum of squared log returns between consecutive bars of a
    symbol within a day (bars with close above 0)."""
    b = bars.where(F.col("close") > 0)
    w = Window.partitionBy("symbol", "date_col").orderBy("ts")
    r = F.log(F.col("close") / F.lag("close").over(w))
    out = b.withColumn("_r", r).groupBy("symbol", "date_col").agg(
        F.count("_r").cast("long").alias("n_returns"), F.sum(F.col("_r") * F.col("_r")).alias("_ss")
    )
    return out.select(
        "symbol", "date_col", "n_returns",
        F.when(F.col("n_returns") > 0, F.sqrt("_ss")).alias("realized_vol"),
    )


def intraday_volume_profile(bars: DataFrame) -> DataFrame:
    """Share of each symbol's total volume traded in each minute of the session."""
    per_minute = bars.groupBy("symbol", minute_of_session("ts").alias("minute_of_session")).agg(
        F.sum("volume").cast("long").alias("volume")
    )
    # At most a day's minutes per symbol after the aggregation.
    total = F.sum("volume").over(Window.partitionBy("symbol"))
    return per_minute.withColumn("share", F.when(total != 0, F.col("volume") / total))


def bar_gap_report(bars: DataFrame) -> DataFrame:
    """Missing session minutes per symbol and day and the longest run of them."""
    m = minute_of_session("ts")
    on_minute = F.pmod(epoch_micros("ts"), F.lit(MICROS_PER_MINUTE)) == 0
    in_session = on_minute & (m >= 0) & (m < SESSION_MINUTES)
    tagged = bars.select("symbol", "date_col", "ts", F.when(in_session, m).alias("_m"))
    session = tagged.where(F.col("_m").isNotNull())
    w = Window.partitionBy("symbol", "date_col").orderBy("_m")
    gaps = session.withColumn("_gap", F.col("_m") - F.lag("_m").over(w) - 1)
    per_day = gaps.groupBy("symbol", "date_col").agg(
        F.count(F.lit(1)).alias("_present"),
        F.max("_gap").alias("_inner"),
        F.min("_m").alias("_first"),
        F.max("_m").alias("_last"),
    )
    days = bars.select("symbol", "date_col").distinct()
    out = days.join(per_day, ["symbol", "date_col"], "left")
    present = F.coalesce(F.col("_present"), F.lit(0)).cast("int")
    longest = F.when(
        present == 0, F.lit(SESSION_MINUTES)
    ).otherwise(
        F.greatest(F.col("_first"), F.lit(SESSION_MINUTES - 1) - F.col("_last"), F.coalesce("_inner", F.lit(0)))
    )
    return out.select(
        "symbol", "date_col", present.alias("present"),
        (F.lit(SESSION_MINUTES) - present).cast("int").alias("missing"),
        longest.cast("int").alias("longest_gap"),
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close daily return per symbol and day (NULL on the first day
    or after a zero close), from the daily rollup."""
    daily = daily_rollup(bars)
    # One row per symbol and day: the window holds a symbol's days only.
    prev = F.lag("close").over(Window.partitionBy("symbol").orderBy("date_col"))
    ret = F.when(prev != 0, F.col("close") / prev - F.lit(1.0))
    return daily.select("symbol", "date_col", ret.alias("ret"))


def top_movers(bars: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` symbols with the largest absolute daily return."""
    rets = daily_returns(bars).where(F.col("ret").isNotNull())
    top = top_k_per_group(
        rets, ["date_col"], [F.abs("ret").desc(), F.col("symbol").asc()], k,
        salt=F.xxhash64("symbol"), rank_col="rank",
    )
    return top.select("date_col", "rank", "symbol", "ret")


def corporate_actions(bars: DataFrame) -> DataFrame:
    """Bars carrying a dividend or a split."""
    return bars.where((F.col("dividends") != 0) | (F.col("stock_splits") != 0)).select(
        "symbol", "ts", "date_col", "dividends", "stock_splits"
    )


def split_factors(bars: DataFrame) -> DataFrame:
    """Cumulative back-adjustment factor per symbol and bar date.

    A split event is a date with a ``stock_splits`` value above 0 and not 1
    (the largest such value is its ratio). The factor of a date is the
    product of the ratios of the symbol's later events. Works on one row per
    (symbol, date), so the window spans a symbol's days only.
    """
    ratio = F.when((F.col("stock_splits") > 0) & (F.col("stock_splits") != 1), F.col("stock_splits"))
    days = bars.groupBy("symbol", "date_col").agg(F.max(ratio).alias("_ratio"))
    later = Window.partitionBy("symbol").orderBy(F.col("date_col").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ratios = F.collect_list("_ratio").over(later)
    factor = F.aggregate(ratios, F.lit(1.0), lambda acc, x: acc * x)
    return days.select("symbol", "date_col", factor.alias("factor"))


def split_adjusted(bars: DataFrame) -> DataFrame:
    """Prices divided and volume multiplied by the split factor.

    The factor table has one row per symbol and day; the join broadcasts it
    when the optimizer's size estimate allows, and shuffles otherwise.
    """
    factors = split_factors(bars)
    j = bars.join(factors, ["symbol", "date_col"])
    f = F.col("factor")
    return j.select(
        "symbol", "ts", "factor",
        (F.col("open") / f).alias("adj_open"),
        (F.col("high") / f).alias("adj_high"),
        (F.col("low") / f).alias("adj_low"),
        (F.col("close") / f).alias("adj_close"),
        (F.col("volume") * f).alias("adj_volume"),
    )


def minute_log_returns(bars: DataFrame) -> DataFrame:
    """ln(close_t / close_(t-1 minute)) for bars whose previous minute has a
    bar too (close above 0); an equi-join on (symbol, ts), no window."""
    b = bars.where(F.col("close") > 0).select("symbol", "ts", "close")
    prev = b.select(
        "symbol",
        F.timestamp_micros(epoch_micros("ts") + F.lit(MICROS_PER_MINUTE)).alias("ts"),
        F.col("close").alias("_prev"),
    )
    return b.join(prev, ["symbol", "ts"]).select("symbol", "ts", F.log(F.col("close") / F.col("_prev")).alias("r"))


_PAIR_SCHEMA = T.StructType([
    T.StructField("a", T.IntegerType()),
    T.StructField("b", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("sa", T.DoubleType()),
    T.StructField("sb", T.DoubleType()),
    T.StructField("saa", T.DoubleType()),
    T.StructField("sbb", T.DoubleType()),
    T.StructField("sab", T.DoubleType()),
    T.StructField("infinite", T.DoubleType()),
])

# Symbols per index block of the correlation job; a task holds the co-moment
# matrices of one block pair at a time, block_size x block_size each.
CORRELATION_BLOCK = 1024

# Few symbols give few block pairs; their days are then dealt to about this many tasks.
CORRELATION_TASKS = 16

# Minutes that a task lays out as a dense matrix at once.
_MINUTES_AT_ONCE = 512


def _block_moments(block_size: int):
    """Co-moment sums of (block_i, block_j) pairs of symbols, whose rows follow each other."""

    def dense(idx_lists, val_lists):
        lengths = [len(idx) for idx in idx_lists]
        row, idx, val = np.repeat(np.arange(len(lengths)), lengths), np.concatenate(idx_lists), np.concatenate(val_lists)
        x, m, inf = (np.zeros((len(lengths), block_size)) for _ in range(3))
        finite = np.isfinite(val)
        x[row, idx] = np.where(finite, val, 0.0)
        m[row, idx] = 1.0
        inf[row, idx] = ~finite
        return x, m, inf

    def pairs(key, sums):
        n, sa, sb, saa, sbb, sab, infinite = sums
        a, b = np.nonzero(n > 0)
        ga, gb = a + key[0] * block_size, b + key[1] * block_size
        keep = ga < gb
        a, b, ga, gb = a[keep], b[keep], ga[keep], gb[keep]
        for i in range(0, len(a), 100_000):
            at = slice(i, i + 100_000)
            c = a[at], b[at]
            yield pd.DataFrame({
                "a": ga[at].astype("int32"), "b": gb[at].astype("int32"), "n": n[c].astype("int64"),
                "sa": sa[c], "sb": sb[c], "saa": saa[c], "sbb": sbb[c], "sab": sab[c], "infinite": infinite[c],
            })

    def run(batches):
        current, sums = None, None
        for pdf in batches:
            for key, group in pdf.groupby(["bi", "bj"]):
                if key != current:
                    if current is not None:
                        yield from pairs(current, sums)
                    current, sums = key, [np.zeros((block_size, block_size)) for _ in range(7)]
                for i in range(0, len(group), _MINUTES_AT_ONCE):
                    g = group.iloc[i:i + _MINUTES_AT_ONCE]
                    xi, mi, fi = dense(g["idx_i"].tolist(), g["r_i"].tolist())
                    xj, mj, fj = dense(g["idx_j"].tolist(), g["r_j"].tolist())
                    products = [(mi, mj), (xi, mj), (mi, xj), (xi * xi, mj), (mi, xj * xj), (xi, xj)]
                    for total, (left, right) in zip(sums, products):
                        total += left.T @ right
                    if fi.any() or fj.any():
                        sums[6] += fi.T @ mj + mi.T @ fj
        if current is not None:
            yield from pairs(current, sums)

    return run


def return_correlations(bars: DataFrame, min_overlap: int = 30, block_size: int = CORRELATION_BLOCK) -> DataFrame:
    """Pearson correlation of one-minute log returns for every symbol pair,
    over the minutes where both have a return.

    Symbols get a dense index, cut into blocks of ``block_size``. Of each
    minute, a pair of blocks gets the returns of these two blocks only, and a
    task accumulates the co-moment matrices of a block pair with numpy (a Gram
    product, never a row per symbol pair and minute). With many blocks, each
    pair of symbols leaves its task as one row; with few, the days of a block
    pair are spread over tasks and their sums added up.
    """
    work_root(bars.sparkSession)
    rets = minute_log_returns(bars)
    # One row per symbol; the ordered window numbers the symbol universe.
    index = bars.select("symbol").distinct().withColumn(
        "idx", (F.dense_rank().over(Window.orderBy("symbol")) - 1).cast("int")
    ).checkpoint()
    n_blocks = -(-index.count() // block_size)
    spread = max(1, -(-CORRELATION_TASKS // max(1, n_blocks * (n_blocks + 1) // 2)))
    block = F.floor(F.col("idx") / block_size).cast("int").alias("block")
    per_block = rets.join(index, "symbol").groupBy("ts", block).agg(
        F.collect_list(F.struct((F.col("idx") % block_size).alias("idx"), "r")).alias("v")
    )
    per_minute = per_block.groupBy("ts").agg(F.collect_list(F.struct("block", "v")).alias("_blocks"))
    pairs = F.flatten(F.transform(
        F.col("_blocks"),
        lambda a: F.transform(
            F.filter(F.col("_blocks"), lambda b: b["block"] >= a["block"]), lambda b: F.struct(a.alias("i"), b.alias("j"))
        ),
    ))
    routed = (
        per_minute.select(F.pmod(F.unix_date(F.to_date("ts")), F.lit(spread)).alias("_days"), F.explode(pairs).alias("_p"))
        .select("_days", F.col("_p.i.block").alias("bi"), F.col("_p.j.block").alias("bj"),
                F.col("_p.i.v.idx").alias("idx_i"), F.col("_p.i.v.r").alias("r_i"),
                F.col("_p.j.v.idx").alias("idx_j"), F.col("_p.j.v.r").alias("r_j"))
        .repartition("bi", "bj", "_days").drop("_days").sortWithinPartitions("bi", "bj")
    )
    moments = routed.mapInPandas(_block_moments(block_size), _PAIR_SCHEMA)
    sums = moments.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ["n", "sa", "sb", "saa", "sbb", "sab", "infinite"]])
    n = F.col("n").cast("double")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    va = n * F.col("saa") - F.col("sa") * F.col("sa")
    vb = n * F.col("sbb") - F.col("sb") * F.col("sb")
    eps = F.lit(1e-12)
    # undefined if either return is infinite in a shared minute
    corr = F.when((F.col("infinite") == 0) & (va > eps * n * F.col("saa")) & (vb > eps * n * F.col("sbb")), cov / F.sqrt(va * vb))
    names_a = index.select(F.col("idx").alias("a"), F.col("symbol").alias("symbol_a"))
    names_b = index.select(F.col("idx").alias("b"), F.col("symbol").alias("symbol_b"))
    out = sums.where(F.col("n") >= min_overlap).withColumn("corr", corr)
    out = out.join(names_a, "a").join(names_b, "b")
    return out.select("symbol_a", "symbol_b", F.col("n").cast("long"), "corr")
