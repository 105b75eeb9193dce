"""Indicators as they were known at every hourly run, for tests without look-ahead.

Bars have two times: the minute they describe and the run that first could
read them. A bar may come late, and may come again with other values. At each
run a symbol's indicators follow from its last 15 bars as delivered by then.
Instead of computing histories anew for every run, each delivery is sent to
the runs whose last bars it is among; a bar is among them for one or two runs
as a rule, until enough newer bars have come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.timeutil import MICROS_PER_HOUR, epoch_micros, unix_day
from marketlake.operators.cleaning import drop_incomplete
from marketlake.operators.indicators import INDICATOR_COLUMNS, LOOKBACK, indicators
from marketlake.operators.windows import CHUNK, HALO, with_lookback_halo

_VALUES = ["open", "high", "low", "close", "volume"]


def _run_hour(fetched_at: str):
    """The first full hour, in hours since the epoch, that is not before a delivery."""
    return F.ceil(epoch_micros(fetched_at) / F.lit(MICROS_PER_HOUR)).cast("long")


def deliveries_by_run(bars: DataFrame) -> DataFrame:
    """Last complete version of each bar at each run that brought one, with
    `run`, the number of that run among those that brought the symbol anything,
    and `until`, the first run that has a newer version (null if none)."""
    latest = F.max(F.struct("fetched_at", "fetch_id", *_VALUES)).alias("v")
    versions = drop_incomplete(bars).groupBy("symbol", "ts", _run_hour("fetched_at").alias("hour")).agg(latest)
    hours = versions.select("symbol", "hour").distinct().withColumn("run", F.row_number().over(Window.partitionBy("symbol").orderBy("hour")))
    until = F.lead("run").over(Window.partitionBy("symbol", "ts").orderBy("run"))
    return versions.join(hours, ["symbol", "hour"]).select("symbol", "ts", "hour", "run", until.alias("until"), *(f"v.{c}" for c in _VALUES))


def outdated_at(versions: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """For each bar (symbol, ts) a run at which more than `lookback` newer bars
    are known, so that no window of the last bar reaches it; null if there is none.

    It is looked for among the next bars, twice as many as needed, so that a
    few late ones among them don't delay it."""
    ahead = 2 * (lookback + 1)
    known = versions.groupBy("symbol", "ts").agg(F.min("run").alias("known")).withColumn("back", -epoch_micros("ts"))
    chunked = with_lookback_halo(known, ["symbol"], ["back"], -unix_day("ts"), ahead)
    newer = Window.partitionBy("symbol", CHUNK).orderBy("back").rowsBetween(-ahead, -1)
    nth = F.get(F.sort_array(F.collect_list("known").over(newer)), F.lit(lookback))
    return chunked.withColumn("outdated", nth).where(~F.col(HALO)).select("symbol", "ts", "outdated")


def indicators_as_known(bars: DataFrame) -> DataFrame:
    """Per run hour and symbol the indicators of its latest bar, from the
    deliveries up to that hour alone.

    A run hour is a full hour at which some row of `bars` is new. A symbol
    without news repeats its last values; before its first complete bar it has
    no row. Returns run_hour, symbol, ts, close and the indicators."""
    versions = deliveries_by_run(bars)
    last_run = F.max("run").over(Window.partitionBy("symbol"))
    hours = versions.select("symbol", "hour", "run").distinct().withColumn("last", last_run)
    ends = hours.where("run = last").select("symbol", "last")
    # a symbol has one row in `ends`
    spans = versions.join(outdated_at(versions), ["symbol", "ts"]).join(ends, "symbol")
    end = F.least(F.coalesce("until", F.col("last") + 1), F.coalesce("outdated", F.col("last") + 1))
    sent = spans.where(F.col("run") < end).select("symbol", "ts", *_VALUES, F.explode(F.sequence("run", end - 1)).alias("run"))
    computed = indicators(sent, keys=("symbol", "run"))
    values = F.struct("ts", "close", *INDICATOR_COLUMNS)
    last_bars = computed.groupBy("symbol", "run").agg(F.max_by(values, "ts").alias("v"))

    # all runs in order: one row for each hour with a delivery
    everything = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = bars.select(_run_hour("fetched_at").alias("hour")).distinct().select(
        "hour", F.row_number().over(Window.orderBy("hour")).alias("nth"), F.count("*").over(everything).cast("int").alias("runs")
    )
    following = F.lead("nth").over(Window.partitionBy("symbol").orderBy("run"))
    news = hours.join(runs, "hour").select("symbol", "run", "nth", (F.coalesce(following, F.col("runs") + 1) - 1).alias("final"))
    repeated = last_bars.join(news, ["symbol", "run"]).select("symbol", "v", F.explode(F.sequence("nth", "final")).alias("nth"))
    run_hour = F.timestamp_seconds(F.col("hour") * 3600).alias("run_hour")
    return repeated.join(runs, "nth").select(run_hour, "symbol", "v.*")
