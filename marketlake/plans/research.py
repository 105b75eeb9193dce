"""Research on trades and indicators: toxic order flow, and how well indicators rank returns.

The ``*_SQL`` constants state the same results in plain SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.timeutil import MICROS_PER_HOUR, floor_micros, utc_date
from marketlake.operators.indicators import INDICATOR_COLUMNS
from marketlake.operators.windows import running_total
from marketlake.plans import bar_series, lake_jobs, trades
from marketlake.session import new_run_dir
from marketlake.sources.tables import VENDOR_BARS, read_table
from marketlake.sources.warehouse import changed_rows

BUCKETS_PER_DAY = 50


def order_flow_toxicity(spark: SparkSession, tables_dir: str, window: int = 50) -> DataFrame:
    """Volume-synchronised probability of informed trading (VPIN) per symbol.

    A symbol's prints, in order of time, fill buckets of equal volume, about
    ``BUCKETS_PER_DAY`` a day; a print at a border is split. vpin is the
    imbalance of the last ``window`` buckets as a share of their volume. Where
    a print lies follows from running totals by hour, so no task holds a
    symbol's history."""
    prints = trades.lee_ready_direction(spark, tables_dir).where("size > 0")
    days = prints.groupBy("symbol", utc_date("ts").alias("day")).agg(F.sum("size").alias("size"))
    sizes = days.groupBy("symbol").agg(F.sum("size").alias("total"), (BUCKETS_PER_DAY * F.count("*")).alias("buckets"))
    sizes = sizes.select("symbol", "total", F.expr("(total + buckets - 1) div buckets").alias("full"))
    placed = running_total(prints, ["symbol"], floor_micros("ts", MICROS_PER_HOUR), ["ts", "trade_id"], F.col("size"), "end").join(sizes, "symbol")
    start = F.col("end") - F.col("size")
    first, last = (F.expr(f"{x} div full") for x in ("(end - size)", "(end - 1)"))
    split = placed.select("*", start.alias("start"), F.explode(F.sequence(first, last)).alias("bucket")).where("(bucket + 1) * full <= total")
    upper = (F.col("bucket") + 1) * F.col("full")
    part = F.least("end", upper) - F.greatest("start", F.col("bucket") * F.col("full"))

    def volume(direction: int) -> Column:
        return F.sum(F.when(F.col("direction") == direction, part).otherwise(0))

    buckets = split.groupBy("symbol", "bucket", "full").agg(
        F.max(F.when(F.col("end") >= upper, F.col("ts"))).alias("end_ts"), volume(1).alias("buy_volume"), volume(-1).alias("sell_volume")
    )
    # some 50 rows a day
    recent = Window.partitionBy("symbol").orderBy("bucket").rowsBetween(1 - window, 0)
    vpin = F.sum(F.abs(F.col("buy_volume") - F.col("sell_volume"))).over(recent) / (F.col("full") * F.count("*").over(recent))
    return buckets.select("symbol", "bucket", "end_ts", "buy_volume", "sell_volume", vpin.alias("vpin"))


def average_ranks(df: DataFrame, keys: list[str], ranks: dict[str, str], slices: int = 64) -> DataFrame:
    """Add for each column in ``ranks``, under the name given there, the rank of
    its value among the rows of the keys; equal values share their average rank.

    Rows are ranked within slices of the value range, so a key that holds many
    rows is spread over tasks, and each column costs one shuffle of the rows.
    ``df`` is read once more for the borders of the slices and once for their sizes."""
    shares = [i / slices for i in range(1, slices)]
    borders = df.groupBy(*keys).agg(*(F.percentile_approx(c, shares, 1000).alias(f"_borders_{c}") for c in ranks))
    # one row for each combination of the keys
    out = df.join(F.broadcast(borders), keys)
    sliced = out = out.select(*df.columns, *(F.size(F.filter(f"_borders_{c}", lambda border: border < F.col(c))).alias(f"_slice_{c}") for c in ranks))
    for c, name in ranks.items():
        part = [*keys, f"_slice_{c}"]
        earlier = Window.partitionBy(*keys).orderBy(f"_slice_{c}").rowsBetween(Window.unboundedPreceding, -1)
        sizes = sliced.groupBy(*part).agg(F.count("*").alias("_n"))
        before = sizes.select(*part, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
        rank = F.rank().over(Window.partitionBy(*part).orderBy(c)) + (F.count("*").over(Window.partitionBy(*part, c)) - 1) / 2
        out = out.withColumn("_rank", rank).join(before, part).withColumn(name, F.col("_before") + F.col("_rank")).drop("_rank", "_before", f"_slice_{c}")
    return out


def _finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def indicator_predictive_power(spark: SparkSession, tables_dir: str, minutes: int = 30) -> DataFrame:
    """Spearman's rank correlation of each indicator with the symbol's return
    over the next half hour. Both are rounded to 9 places; null if one is constant."""
    bars = bar_series.bar_indicators(spark, tables_dir).where(_finite("close") & (F.col("close") > 0))
    closes = bar_series.cleaned_bars(spark, tables_dir).where(_finite("close") & (F.col("close") > 0))
    later = closes.select("symbol", (F.col("ts") - F.expr(f"interval {minutes} minutes")).alias("ts"), F.col("close").alias("later"))
    named = F.explode(F.array(*(F.struct(F.lit(c).alias("indicator"), F.round(c, 9).alias("x")) for c in INDICATOR_COLUMNS))).alias("i")
    pairs = bars.join(later, ["symbol", "ts"]).select("symbol", F.round(F.col("later") / F.col("close") - 1, 9).alias("y"), named)
    # adding 0.0 makes -0.0 equal to 0.0
    pairs = pairs.select("symbol", "i.indicator", (F.col("i.x") + 0.0).alias("x"), (F.col("y") + 0.0).alias("y")).where(_finite("x")).checkpoint()
    keys = ["symbol", "indicator"]
    ranked = average_ranks(pairs, keys, {"x": "rank_x", "y": "rank_y"})
    varies = (F.min("rank_x") < F.max("rank_x")) & (F.min("rank_y") < F.max("rank_y"))
    return ranked.groupBy(*keys).agg(F.count("*").alias("bars"), F.when(varies, F.corr("rank_x", "rank_y")).alias("rank_corr"))


DEFAULT_LAST_LOAD = dt.datetime(2025, 3, 20, 18, 0, tzinfo=dt.timezone.utc)


def warehouse_change_export(
    spark: SparkSession, tables_dir: str, last_load: dt.datetime = DEFAULT_LAST_LOAD, export_root: str | None = None
) -> DataFrame:
    """Feature rows that are new or different since the last load, written for
    another warehouse to merge by (symbol, ts), once or several times.

    Windows restart each day, so only symbol-days with a delivery since then
    are computed, before and after. The export of a load has its own folder,
    which a rerun overwrites."""
    bars = read_table(spark, tables_dir, VENDOR_BARS).withColumn("day", utc_date("ts"))
    since = F.lit(last_load).cast("timestamp")
    news = bars.where(F.col("fetched_at") >= since).select("symbol", "day").distinct()
    touched = bars.join(news, ["symbol", "day"], "left_semi").drop("day")

    def features(rows: DataFrame) -> DataFrame:
        return lake_jobs.daily_features(lake_jobs.latest_bar_revision(rows).select(*lake_jobs.BAR_COLUMNS))

    changes = changed_rows(features(touched.where(F.col("fetched_at") < since)), features(touched), ["symbol", "ts"])
    folder = f"{export_root or new_run_dir(spark, 'export')}/since={last_load:%Y%m%dT%H%M%S}"
    changes.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


ORDER_FLOW_TOXICITY_SQL = f"""
WITH d AS ({trades.LEE_READY_DIRECTION_SQL}),
v AS (
  SELECT symbol, CAST(ceil(sum(size) / (50.0 * count(DISTINCT CAST(timezone('UTC', ts) AS DATE)))) AS BIGINT) AS v, CAST(sum(size) AS BIGINT) AS total
  FROM d GROUP BY symbol
),
p AS (SELECT d.*, v, total, CAST(sum(size) OVER (PARTITION BY symbol ORDER BY ts, trade_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS e FROM d JOIN v USING (symbol)),
s AS (SELECT *, unnest(range((e - size) // v, (e - 1) // v + 1)) AS bucket FROM p WHERE size > 0),
b AS (
  SELECT symbol, bucket, v, max(ts) FILTER (WHERE e >= (bucket + 1) * v) AS end_ts,
         CAST(sum(CASE direction WHEN 1 THEN least(e, (bucket + 1) * v) - greatest(e - size, bucket * v) ELSE 0 END) AS BIGINT) AS buy_volume,
         CAST(sum(CASE direction WHEN -1 THEN least(e, (bucket + 1) * v) - greatest(e - size, bucket * v) ELSE 0 END) AS BIGINT) AS sell_volume
  FROM s WHERE (bucket + 1) * v <= total GROUP BY ALL
)
SELECT symbol, bucket, end_ts, buy_volume, sell_volume, sum(abs(buy_volume - sell_volume)) OVER w / (v * count(*) OVER w) AS vpin
FROM b WINDOW w AS (PARTITION BY symbol ORDER BY bucket ROWS 49 PRECEDING)
"""

INDICATOR_PREDICTIVE_POWER_SQL = f"""
WITH i AS (SELECT * FROM ({bar_series.BAR_INDICATORS_SQL}) WHERE isfinite(close) AND close > 0),
f AS (SELECT a.*, round(b.close / a.close - 1, 9) AS y FROM i a JOIN i b ON b.symbol = a.symbol AND b.ts = a.ts + INTERVAL 30 MINUTE),
x AS (
  SELECT symbol, indicator, round(x, 9) AS x, y
  FROM (UNPIVOT f ON {', '.join(INDICATOR_COLUMNS)} INTO NAME indicator VALUE x) WHERE isfinite(x)
),
r AS (
  SELECT symbol, indicator,
         rank() OVER (PARTITION BY symbol, indicator ORDER BY x) + (count(*) OVER (PARTITION BY symbol, indicator, x) - 1) / 2.0 AS rx,
         rank() OVER (PARTITION BY symbol, indicator ORDER BY y) + (count(*) OVER (PARTITION BY symbol, indicator, y) - 1) / 2.0 AS ry
  FROM x
)
SELECT symbol, indicator, count(*) AS bars, CASE WHEN min(rx) < max(rx) AND min(ry) < max(ry) THEN corr(rx, ry) END AS rank_corr
FROM r GROUP BY 1, 2
"""

_VALUES = [c for c in lake_jobs.FEATURE_COLUMNS if c not in ("symbol", "ts")]
_DIFFERS = " OR ".join(
    f"(a.{c} IS DISTINCT FROM b.{c}" + (f" AND NOT coalesce(abs(a.{c} - b.{c}) <= 0.000001, false))" if c not in ("volume", "date_col") else ")") for c in _VALUES
)
WAREHOUSE_CHANGE_EXPORT_SQL = f"""
WITH a AS ({lake_jobs.LOAD_FEATURE_WAREHOUSE_SQL}),
b AS ({lake_jobs.LOAD_FEATURE_WAREHOUSE_SQL.replace("FROM vendor_bars WHERE", "FROM vendor_bars WHERE fetched_at < TIMESTAMPTZ '2025-03-20 18:00:00+00' AND")})
SELECT a.symbol, a.ts, CASE WHEN b.symbol IS NULL THEN 'insert' ELSE 'update' END AS change, {', '.join('a.' + c for c in _VALUES)}
FROM a LEFT JOIN b ON a.symbol = b.symbol AND a.ts = b.ts
WHERE b.symbol IS NULL OR {_DIFFERS}
"""
