"""Bar fetch requests and vendor providers.

Requests are validated against allow-lists, then fetched by a provider:

* ``ReplayProvider`` answers from a table of landed vendor bars with a
  semi-join, so a backfill of many symbol-days is one distributed join.
* ``CallableProvider`` runs a per-request Python fetch function (a live
  vendor client) on the executors with ``mapInPandas``; its pandas frames
  go through ``normalize_frame``.

Vendor frames have capitalised columns and the bar time as the index; the
lake's bar schema has lower-case columns, ``symbol``, ``ts`` and
``date_col``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.timeutil import MICROS_PER_MINUTE, utc_date

DEFAULT_PERIODS = ("1d",)
DEFAULT_INTERVALS = ("1m",)

# Vendor frame column -> lake column, in the lake's order.
VENDOR_COLUMNS = {
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Volume": "volume",
    "Dividends": "dividends",
    "Stock Splits": "stock_splits",
}

BAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("stock_splits", T.DoubleType()),
    T.StructField("date_col", T.DateType()),
])
BAR_COLUMNS = [f.name for f in BAR_SCHEMA.fields]
#: Bars of several sizes in one table also say which they have.
INTERVAL_BAR_SCHEMA = T.StructType([*BAR_SCHEMA.fields, T.StructField("bar_interval", T.StringType())])


def _allowed(col: Column, values: Iterable[str]) -> Column:
    return F.coalesce(col.isin(*list(values)), F.lit(False))


def validate_requests(
    requests: DataFrame,
    symbols: DataFrame | Iterable[str],
    periods: Iterable[str] = DEFAULT_PERIODS,
    intervals: Iterable[str] = DEFAULT_INTERVALS,
) -> DataFrame:
    """One row per distinct request_id with ``reject_reason``: the first of
    'symbol', 'period', 'interval' that fails its allow-list, NULL when all
    pass. Matching is exact (no trimming or case folding); NULL fails.

    ``symbols`` is a list or a one-column DataFrame of allowed symbols (the
    symbol universe, joined with a left join; the optimizer broadcasts it
    when its size estimate is small).
    """
    reqs = requests.dropDuplicates(["request_id"])
    if isinstance(symbols, DataFrame):
        allowed = symbols.select(F.col(symbols.columns[0]).alias("_allowed_symbol")).distinct()
        allowed = allowed.withColumn("_symbol_ok", F.lit(True))
        reqs = reqs.join(allowed, reqs["symbol"] == allowed["_allowed_symbol"], "left")
        symbol_ok = F.coalesce(F.col("_symbol_ok"), F.lit(False))
    else:
        symbol_ok = _allowed(F.col("symbol"), symbols)
    reason = (
        F.when(~symbol_ok, F.lit("symbol"))
        .when(~_allowed(F.col("period"), periods), F.lit("period"))
        .when(~_allowed(F.col("bar_interval"), intervals), F.lit("interval"))
    )
    out_cols = [c for c in requests.columns]
    return reqs.select(*out_cols, reason.alias("reject_reason"))


def normalize_frame(frame: pd.DataFrame | None, symbol: str) -> pd.DataFrame:
    """Turn one vendor frame (capitalised columns, bar time as index) into
    the lake's bar columns. A missing or empty frame is a ``TypeError``."""
    if frame is None or not isinstance(frame, pd.DataFrame):
        raise TypeError("expected a pandas DataFrame from the vendor, got None")
    if frame.empty:
        raise TypeError("the vendor returned an empty frame")
    ts = pd.to_datetime(frame.index, utc=True)
    out = pd.DataFrame({"symbol": symbol, "ts": ts})
    for src, dst in VENDOR_COLUMNS.items():
        values = frame[src].to_numpy() if src in frame.columns else None
        out[dst] = values
    out["volume"] = out["volume"].astype("Int64")
    for c in ("open", "high", "low", "close", "dividends", "stock_splits"):
        out[c] = out[c].astype("float64")
    out["date_col"] = out["ts"].dt.tz_convert("UTC").dt.date
    return out[BAR_COLUMNS]


def normalize_vendor_rows(frames: DataFrame, index_col: str = "Datetime", symbol_col: str = "symbol") -> DataFrame:
    """The Spark form of ``normalize_frame``: vendor-shaped rows (one
    frame's index as ``index_col``, its request symbol as ``symbol_col``)
    become lake bar rows with one ``select`` of renames and casts."""
    if frames is None:
        raise TypeError("expected vendor frames, got None")
    if frames.isEmpty():
        raise TypeError("the vendor frames are empty")
    cols = [F.col(symbol_col).cast("string").alias("symbol"), F.col(index_col).cast("timestamp").alias("ts")]
    for src, dst in VENDOR_COLUMNS.items():
        cols.append(F.col(f"`{src}`").cast(BAR_SCHEMA[dst].dataType).alias(dst))
    return frames.select(*cols).withColumn("date_col", utc_date("ts"))


class ReplayProvider:
    """A vendor that answers from landed vendor bars.

    Fetching (symbol S, day D) returns, for every distinct minute of S on
    UTC day D, the delivery with the latest (fetched_at, fetch_id), as it
    is (incomplete values included), in the lake's bar columns.
    """

    def __init__(self, vendor_bars: DataFrame):
        self.vendor_bars = vendor_bars

    def fetch(self, wanted: DataFrame) -> DataFrame:
        """``wanted`` has columns (symbol, as_of); one row per bar fetched."""
        bars = self.vendor_bars.withColumn("_day", utc_date("ts"))
        keys = wanted.select("symbol", F.col("as_of").alias("_day")).distinct()
        picked = bars.join(keys, ["symbol", "_day"], "left_semi")
        rest = [c for c in BAR_COLUMNS if c not in ("symbol", "ts", "date_col")]
        latest = picked.groupBy("symbol", "ts").agg(
            F.max_by(F.struct(*rest), F.struct("fetched_at", "fetch_id")).alias("_v")
        )
        return latest.select("symbol", "ts", "_v.*").withColumn("date_col", utc_date("ts")).select(*BAR_COLUMNS)


def _minutes(interval: str) -> Column:
    return F.regexp_extract(interval, "^([0-9]+)m$", 1).try_cast("long")


class LookbackProvider:
    """A vendor that answers from a series of minute bars, one row for each
    (symbol, ts), in each request's own period and interval.

    `1d` covers the day asked for; `5d`, say, the symbol's five latest days
    with bars up to that day. Bars of more than a minute join the minute bars
    from a multiple of their length on. Requests that overlap get a bar once."""

    def __init__(self, minute_bars: DataFrame):
        self.bars = minute_bars.withColumn("date_col", utc_date("ts"))

    def covered(self, wanted: DataFrame) -> DataFrame:
        """The distinct (symbol, date_col, bar_interval) that requests cover."""
        length = F.regexp_extract("period", "^([0-9]+)d$", 1).try_cast("int")
        wanted = wanted.select("symbol", "as_of", "bar_interval", length.alias("days"))
        single = wanted.where("days = 1").select("symbol", F.col("as_of").alias("date_col"), "bar_interval")
        # Days and requests of a symbol in one line: a request learns how many days lie behind it.
        days = self.bars.select("symbol", "date_col").distinct()
        line = days.withColumn("days", F.lit(None).cast("int")).withColumn("bar_interval", F.lit(None).cast("string")).unionByName(
            wanted.where("days > 1").withColumnRenamed("as_of", "date_col")
        )
        by_day = Window.partitionBy("symbol").orderBy("date_col", F.col("days").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
        line = line.withColumn("nth", F.count_if(F.col("days").isNull()).over(by_day))
        first = F.greatest(F.col("nth") - F.col("days") + 1, F.lit(1))
        reached = line.where("days is not null and nth > 0").select("symbol", "bar_interval", F.explode(F.sequence(first, "nth")).alias("nth"))
        several = reached.distinct().join(line.where("days is null").select("symbol", "nth", "date_col"), ["symbol", "nth"])
        return single.unionByName(several.select("symbol", "date_col", "bar_interval")).distinct()

    def fetch(self, wanted: DataFrame) -> DataFrame:
        step = _minutes("bar_interval") * MICROS_PER_MINUTE
        start = F.timestamp_micros(F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), step))
        bars = self.bars.join(self.covered(wanted), ["symbol", "date_col"])
        return (
            bars.groupBy("symbol", "bar_interval", "date_col", start.alias("start"))
            .agg(
                F.min_by("open", "ts").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"), F.max_by("close", "ts").alias("close"),
                F.sum("volume").alias("volume"), F.sum("dividends").alias("dividends"), F.max("stock_splits").alias("stock_splits"),
            )
            .withColumnRenamed("start", "ts").select(*INTERVAL_BAR_SCHEMA.names)
        )


class CallableProvider:
    """A vendor reached through a Python function run on the executors.

    ``fetch_fn(symbol, period, bar_interval, as_of)`` returns a vendor frame
    (capitalised columns, bar time as index). Requests are spread over
    ``partitions`` tasks, by default as many as run at once; each frame goes
    through ``normalize_frame``. A symbol-day without bars gives no rows. Rows
    carry the interval that was asked for.
    """

    def __init__(self, fetch_fn: Callable[[str, str, str, object], pd.DataFrame], partitions: int | None = None):
        self.fetch_fn = fetch_fn
        self.partitions = partitions

    def fetch(self, wanted: DataFrame) -> DataFrame:
        fetch_fn = self.fetch_fn

        def run(batches):
            for pdf in batches:
                for row in pdf.itertuples(index=False):
                    frame = fetch_fn(row.symbol, row.period, row.bar_interval, row.as_of)
                    if frame is not None and len(frame):
                        yield normalize_frame(frame, row.symbol).assign(bar_interval=row.bar_interval)

        cols = ["symbol", "period", "bar_interval", "as_of"]
        for c, default in (("period", DEFAULT_PERIODS[0]), ("bar_interval", DEFAULT_INTERVALS[0])):
            if c not in wanted.columns:
                wanted = wanted.withColumn(c, F.lit(default))
        partitions = self.partitions or wanted.sparkSession.sparkContext.defaultParallelism
        return wanted.select(*cols).repartition(partitions).mapInPandas(run, INTERVAL_BAR_SCHEMA)
