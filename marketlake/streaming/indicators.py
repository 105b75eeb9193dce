"""Bar indicators over whole histories, kept current as bars land.

A new, late or revised bar changes its own row and the up to 14 later bars of
its symbol whose windows reach back to it, on later days too. Each micro-batch
finds the days that hold such bars and rewrites these alone.

Three tables lie under one root:

* ``landed``: every complete delivery, partitioned by event date and batch. A
  repeated batch overwrites its own partitions, so nothing is counted twice.
* ``days``: bars of each symbol and day, so that a look back or ahead by a
  number of bars reads one small row for each day instead of the bars.
* ``indicators``: the result, partitioned by date.

What changed is found by comparing the deliveries up to a batch with those
before it. It doesn't depend on how far an interrupted batch came, so
repeating the batch repairs all of its days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.timeutil import utc_date
from marketlake.operators.cleaning import BAR_VALUES, drop_incomplete
from marketlake.operators.indicators import INDICATOR_COLUMNS, LOOKBACK, indicators_over_history
from marketlake.sources import lake
from marketlake.streaming.jobs import read_stream, run_available

BAR_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume", "date_col"]


def _overwrite(df: DataFrame, root: str, *partitions: str) -> None:
    """Replace the partitions that ``df`` contains; an empty one replaces none."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(root)


def _bars(landed: DataFrame, batch_id: int) -> DataFrame:
    """Each bar as of a batch and as of the one before it (null if it is new)."""
    delivery = F.struct("fetched_at", "fetch_id", *BAR_VALUES)
    return landed.where(F.col("batch") <= batch_id).groupBy("date_col", "symbol", "ts").agg(
        F.max(delivery).alias("now"), F.max(F.when(F.col("batch") < batch_id, delivery)).alias("before")
    )


def changed_days(bars: DataFrame, counts: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Days on which the windows of a symbol reach a changed bar.

    ``bars`` are those of ``_bars`` on all days that a batch touches; ``counts``
    has the bars of each symbol and day (``date_col``, ``bars``) on these and all later days."""
    values = [F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")) for c in BAR_VALUES]
    same = values[0]
    for v in values[1:]:
        same = same & v
    last_change = F.max(F.when(~same, F.col("ts"))).over(Window.partitionBy("symbol", "date_col"))
    # bars of the day after its last change
    rest = bars.select("symbol", "date_col", "ts", last_change.alias("changed")).where("changed is not null").groupBy("symbol", "date_col").agg(
        F.count_if(F.col("ts") > F.col("changed")).alias("rest")
    )
    by_day = Window.partitionBy("symbol").orderBy("date_col")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    counted = counts.join(rest, ["symbol", "date_col"], "left").withColumn("total", F.sum("bars").over(by_day))
    # bars up to the last change before the day: how many lie between is a difference of totals
    counted = counted.withColumn("until", F.max(F.col("total") - F.col("rest")).over(earlier))
    between = F.col("total") - F.col("bars") - F.col("until")
    return counted.where(F.col("rest").isNotNull() | (between < lookback)).select("date_col").distinct()


def source_days(counts: DataFrame, days: list[dt.date], lookback: int = LOOKBACK) -> DataFrame:
    """The symbol-days that windows on ``days`` read: these days, and before
    each as many as hold ``lookback`` bars. ``counts`` has the bars of each symbol and day."""
    wanted = F.col("date_col").isin(*days)
    later = Window.partitionBy("symbol").orderBy(F.desc("date_col"))
    run = counts.withColumn("wanted", wanted).withColumn("run", F.count_if("wanted").over(later))
    # bars between a day and the next wanted one
    gap = F.sum(F.when(~F.col("wanted"), F.col("bars")).otherwise(0)).over(Window.partitionBy("symbol", "run").orderBy(F.desc("date_col"))) - F.col("bars")
    return run.withColumn("gap", gap).where(F.col("wanted") | ((F.col("run") > 0) & (F.col("gap") < lookback))).select("symbol", "date_col")


def _dates(days: DataFrame) -> list[dt.date]:
    return [r[0] for r in days.select("date_col").distinct().collect()]


def refresh_batch(rows: DataFrame, batch_id: int, root: str) -> list[dt.date]:
    """Take in one batch of deliveries; gives the days whose indicators were written."""
    spark, landed_root, counts_root = rows.sparkSession, f"{root}/landed", f"{root}/days"
    complete = drop_incomplete(rows).withColumn("date_col", utc_date("ts")).withColumn("batch", F.lit(batch_id))
    _overwrite(complete, landed_root, "date_col", "batch")
    try:
        landed = spark.read.parquet(landed_root)
    except AnalysisException:  # no complete row so far
        return []
    touched = _dates(landed.where(F.col("batch") == batch_id))
    if not touched:
        return []
    bars = _bars(landed.where(F.col("date_col").isin(*touched)), batch_id)
    _overwrite(bars.groupBy("symbol", "date_col").agg(F.count("*").alias("bars")).repartition("date_col"), counts_root, "date_col")
    counts = spark.read.parquet(counts_root)
    days = _dates(changed_days(bars, counts.where(F.col("date_col") >= min(touched))))
    if not days:
        return []
    sources = source_days(counts.where(F.col("date_col") <= max(days)), days).checkpoint()
    needed = landed.where(F.col("date_col").isin(*_dates(sources))).join(sources, ["symbol", "date_col"], "left_semi")
    current = _bars(needed, batch_id).select("date_col", "symbol", "ts", "now.*").select(*BAR_COLUMNS)
    lake.write_zone(indicators_over_history(current).where(F.col("date_col").isin(*days)), f"{root}/indicators")
    return days


def indicators_stream(
    spark: SparkSession, landing: str, root: str, checkpoint: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    """Process the bars landed since the last run and return the indicator
    table: one row for each final complete bar, with windows over the
    symbol's whole history."""

    def batch(df: DataFrame, batch_id: int) -> None:
        refresh_batch(df, batch_id, root)

    run_available(read_stream(spark, landing, schema, max_files), checkpoint, batch)
    return lake.read_zone(spark, f"{root}/indicators").select(*BAR_COLUMNS, *INDICATOR_COLUMNS)
