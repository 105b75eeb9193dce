"""The lake's batch jobs: request validation, ingest, the daily cleaning and
feature jobs, the feature warehouse and the resumable one-day run.

Zones and tables are written under folders taken as arguments; when none
is given, a fresh run folder under the session's shared work root is used.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.timeutil import utc_date
from marketlake.operators import indicators
from marketlake.operators.cleaning import drop_incomplete, latest_bar_revision, latest_complete_versions
from marketlake.session import new_run_dir, unique_name
from marketlake.sources import lake, warehouse
from marketlake.sources.tables import FETCH_REQUESTS, VENDOR_BARS, read_table, table_path
from marketlake.sources.vendor import (
    BAR_COLUMNS, BAR_SCHEMA, DEFAULT_INTERVALS, DEFAULT_PERIODS, ReplayProvider, validate_requests as validate,
)
from marketlake.streaming import store

DEFAULT_DAY = dt.date(2025, 3, 12)
DAY_KEYS = ("symbol", "date_col")
FEATURE_COLUMNS = [*BAR_COLUMNS, *indicators.INDICATOR_COLUMNS]

# Declared schema of the raw landing.
RAW_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("stock_splits", T.DoubleType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("date_col", T.DateType()),
])


# ------------------------------------------------------------------ requests

def validated_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate(read_table(spark, tables_dir, FETCH_REQUESTS), landed_symbols(spark, tables_dir))


def landed_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, VENDOR_BARS).select("symbol").distinct()


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validated_requests(spark, tables_dir).select("request_id", "symbol", "as_of", "reject_reason")


def request_fulfillment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid requested (symbol, day): request count, first and last
    request time, and the distinct bar minutes the vendor holds that day."""
    valid = validated_requests(spark, tables_dir).where(F.col("reject_reason").isNull())
    per = valid.groupBy("symbol", "as_of").agg(
        F.count_distinct("request_id").cast("long").alias("requests"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )
    bars = read_table(spark, tables_dir, VENDOR_BARS).select("symbol", "ts", utc_date("ts").alias("as_of"))
    bars = bars.join(per.select("symbol", "as_of"), ["symbol", "as_of"], "left_semi")
    held = bars.groupBy("symbol", "as_of").agg(F.count_distinct("ts").cast("long").alias("bars"))
    out = per.join(held, ["symbol", "as_of"], "left")
    return out.select(
        "symbol", "as_of", "requests", "first_requested_at", "last_requested_at",
        F.coalesce("bars", F.lit(0)).cast("long").alias("bars"),
    )


# ------------------------------------------------------------------ ingest

def ingest(
    spark: SparkSession,
    tables_dir: str,
    raw_root: str,
    day: dt.date | None = None,
    provider=None,
    report_root: str | None = None,
    symbols: DataFrame | Iterable[str] | None = None,
    periods: Iterable[str] = DEFAULT_PERIODS,
    intervals: Iterable[str] = DEFAULT_INTERVALS,
) -> DataFrame:
    """Validate requests (only those for ``day`` when given), fetch every
    distinct valid one from the provider and land the bars in the raw zone
    partitioned by event date, replacing only those days.

    ``symbols``, ``periods`` and ``intervals`` are the allow-lists. Without
    ``symbols``, those with landed bars are allowed; without a provider, the
    landed bars answer. Given both, a lake needs no bars to start with.
    Rejected requests are written to ``report_root`` with their reason.
    A bar that overlapping requests bring several times lands once; a provider
    of several bar sizes says in ``bar_interval`` which a bar has.
    Returns the written raw zone as read back.
    """
    reqs = read_table(spark, tables_dir, FETCH_REQUESTS)
    if day is not None:
        reqs = reqs.where(F.col("as_of") == F.lit(day))
    checked = validate(reqs, landed_symbols(spark, tables_dir) if symbols is None else symbols, periods, intervals)
    report_root = report_root or f"{raw_root.rstrip('/')}_rejected"
    rejected = checked.where(F.col("reject_reason").isNotNull())
    rejected.select("request_id", "symbol", "as_of", "reject_reason").write.mode("overwrite").parquet(report_root)
    wanted = checked.where(F.col("reject_reason").isNull()).select("symbol", "period", "bar_interval", "as_of").distinct()
    provider = provider or ReplayProvider(read_table(spark, tables_dir, VENDOR_BARS))
    bars = provider.fetch(wanted)
    bars = bars.dropDuplicates([c for c in ("symbol", "bar_interval", "ts") if c in bars.columns])
    lake.write_zone(bars, raw_root)
    return lake.read_zone(spark, raw_root).select(*bars.columns)


def ingest_requested_bars(spark: SparkSession, tables_dir: str, raw_root: str | None = None) -> DataFrame:
    raw_root = raw_root or new_run_dir(spark, "raw")
    return ingest(spark, tables_dir, raw_root)


def read_with_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake.read_with_schema(spark, table_path(tables_dir, VENDOR_BARS), RAW_SCHEMA)


# ------------------------------------------------------------------ cleaning

def read_event_day(
    spark: SparkSession, root: str, day: dt.date, event_partitioned: bool = False, bar_interval: str = DEFAULT_INTERVALS[0]
) -> DataFrame:
    """Rows of a zone whose bar minute falls on UTC ``day``; of one that holds
    bars of several sizes, those of ``bar_interval``.

    The predicate is a range on ``ts`` (pushed to the Parquet row groups);
    a zone partitioned by event date is also pruned to that partition.
    """
    start = dt.datetime.combine(day, dt.time(0), tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    df = lake.read_zone(spark, root)
    cond = (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end))
    if event_partitioned:
        cond = cond & (F.col("date_col") == F.lit(day))
    if "bar_interval" in df.columns:
        cond = cond & (F.col("bar_interval") == bar_interval)
    return df.where(cond)


def clean_day_rows(rows: DataFrame, day: dt.date) -> DataFrame:
    """Cleaning of one event day: drop rows with NULL or NaN anywhere, keep
    one row per (symbol, ts) (the latest delivery when deliveries are
    recorded), and date the rows by the day."""
    if "fetched_at" in rows.columns:
        kept = latest_complete_versions(rows)
    else:
        kept = drop_incomplete(rows).dropDuplicates(["symbol", "ts"])
    return kept.withColumn("date_col", F.lit(day)).select(*BAR_COLUMNS)


def clean_day(
    spark: SparkSession,
    raw_root: str,
    cleaned_root: str,
    day: dt.date,
    event_partitioned: bool = False,
) -> None:
    """Read one event day from the raw zone root, clean it and replace that
    day in the cleaned zone. Source and target must differ."""
    if raw_root.rstrip("/") == cleaned_root.rstrip("/"):
        raise ValueError("the cleaned zone must not be the raw zone")
    cleaned = clean_day_rows(read_event_day(spark, raw_root, day, event_partitioned), day)
    lake.write_zone(cleaned, cleaned_root)


def clean_raw_day(
    spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY, cleaned_root: str | None = None
) -> DataFrame:
    cleaned_root = cleaned_root or new_run_dir(spark, "cleaned")
    clean_day(spark, table_path(tables_dir, VENDOR_BARS), cleaned_root, day)
    return lake.read_day(spark, cleaned_root, day).select(*BAR_COLUMNS)


# ------------------------------------------------------------------ features

def daily_features(cleaned: DataFrame) -> DataFrame:
    """The five indicators per symbol, windows restarting every day."""
    return indicators.indicators(cleaned, keys=DAY_KEYS).select(*FEATURE_COLUMNS)


def feature_schema(spark: SparkSession) -> T.StructType:
    return daily_features(spark.createDataFrame([], BAR_SCHEMA)).schema


def build_features(spark: SparkSession, cleaned_root: str, table: str, table_root: str, day: dt.date) -> None:
    """Features of one cleaned day loaded into ``table``, replacing that day."""
    cleaned = lake.read_day(spark, cleaned_root, day).select(*BAR_COLUMNS)
    warehouse.ensure_table(spark, table, feature_schema(spark), table_root)
    warehouse.load_days(spark, table, daily_features(cleaned))


def build_daily_features(
    spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY, lake_root: str | None = None
) -> DataFrame:
    lake_root = lake_root or new_run_dir(spark, "features")
    cleaned_root = f"{lake_root}/cleaned"
    clean_day(spark, table_path(tables_dir, VENDOR_BARS), cleaned_root, day)
    table = unique_name("features")
    build_features(spark, cleaned_root, table, f"{lake_root}/feature_table", day)
    return spark.table(table).where(F.col("date_col") == F.lit(day)).select(*FEATURE_COLUMNS)


def load_feature_warehouse(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Features of every event day loaded into one partitioned table, then
    loaded again (the reload replaces each day with the same rows), and
    read back through parameterised SQL.

    All days run as one job: the cleaned bars of every day are the latest
    complete version of each bar, and the indicator windows are partitioned
    by (symbol, date_col), which is exactly the per-day job run for all days.
    """
    table = _load_features_twice(spark, tables_dir, lake_root)
    return warehouse.query(spark, f"SELECT {', '.join(FEATURE_COLUMNS)} FROM {table}")


def _load_features_twice(spark: SparkSession, tables_dir: str, lake_root: str | None) -> str:
    lake_root = lake_root or new_run_dir(spark, "warehouse")
    table = unique_name("features")
    features = daily_features(latest_bar_revision(read_table(spark, tables_dir, VENDOR_BARS)).select(*BAR_COLUMNS))
    warehouse.ensure_table(spark, table, feature_schema(spark), f"{lake_root}/features")
    warehouse.load_days(spark, table, features)
    warehouse.load_days(spark, table, features)
    return table


def warehouse_partition_stats(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """What each day of the stored feature table holds after a reload: rows,
    symbols, first and last bar. A reload that doubles or loses rows shows here."""
    table = _load_features_twice(spark, tables_dir, lake_root)
    return warehouse.query(
        spark,
        "SELECT date_col, count(*) AS rows, count(DISTINCT symbol) AS symbols, min(ts) AS first_ts, max(ts) AS last_ts "
        f"FROM {table} GROUP BY date_col",
    )


def upsert_bars(root: str, increment: DataFrame, number: int) -> None:
    """Merge one increment of landed bars into the cleaned bar table.

    Incomplete rows are skipped. Increments are numbered; one that is applied
    again takes its own place, so that changes nothing. A row counts for its
    (symbol, ts) if it has the largest (fetched_at, fetch_id) there."""
    store.write_batch(latest_bar_revision(increment), root, number, "date_col")


def upserted_bars(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned bar table after all increments: one row per (symbol, ts)."""
    return latest_complete_versions(store.read_batches(spark, root, RAW_SCHEMA).drop(store.BATCH))


# ------------------------------------------------------------------ one-day run

STEPS = ("ingest", "clean", "features")


def _done_steps(spark: SparkSession, state_root: str, day: dt.date) -> set[str]:
    try:
        rows = spark.read.parquet(state_root).where(F.col("day") == F.lit(day)).select("step").collect()
    except AnalysisException:
        return set()
    return {r[0] for r in rows}


def _mark_done(spark: SparkSession, state_root: str, step: str, day: dt.date) -> None:
    spark.createDataFrame([(step, day)], "step string, day date").write.mode("append").parquet(state_root)


def run_day(
    spark: SparkSession,
    tables_dir: str,
    lake_root: str,
    day: dt.date = DEFAULT_DAY,
    table: str = "daily_features",
    fail_after: str | None = None,
) -> DataFrame:
    """Ingest, clean and build features for one day, step by step.

    Each step replaces only ``day`` in its zone or table and records its
    completion under ``lake_root/_state``; a rerun skips completed steps and
    resumes at the first incomplete one. ``fail_after`` stops the run after
    the named step (to exercise resuming).
    """
    raw_root, cleaned_root = f"{lake_root}/raw", f"{lake_root}/cleaned"
    state_root = f"{lake_root}/_state"
    done = _done_steps(spark, state_root, day)
    for step in STEPS:
        if step in done:
            continue
        if step == "ingest":
            ingest(spark, tables_dir, raw_root, day=day, report_root=f"{lake_root}/rejected/day={day}")
        elif step == "clean":
            clean_day(spark, raw_root, cleaned_root, day, event_partitioned=True)
        else:
            build_features(spark, cleaned_root, table, f"{lake_root}/features", day)
        _mark_done(spark, state_root, step, day)
        if step == fail_after:
            raise RuntimeError(f"stopped after step {step}")
    warehouse.ensure_table(spark, table, feature_schema(spark), f"{lake_root}/features")
    spark.catalog.recoverPartitions(table)
    return spark.table(table).where(F.col("date_col") == F.lit(day)).select(*FEATURE_COLUMNS)


def daily_batch_run(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    return run_day(spark, tables_dir, new_run_dir(spark, "daily"), day, table=unique_name("daily_features"))


# ------------------------------------------------------------------ SQL users

WAREHOUSE_DAY_SQL = """
SELECT f.symbol, f.date_col, count(*) AS bars, avg(f.rsi) AS avg_rsi,
       max_by(f.close, f.ts) AS last_close, max(f.parkinson_volatility) AS max_volatility,
       max(t.volume) AS trade_volume, max(t.imbalance) AS trade_imbalance
FROM {features} f
LEFT JOIN (
  SELECT symbol, trade_date, sum(volume) AS volume,
         try_divide(sum(buy_volume) - sum(sell_volume), sum(buy_volume) + sum(sell_volume)) AS imbalance
  FROM {flow} GROUP BY symbol, trade_date
) t ON t.symbol = f.symbol AND t.trade_date = f.date_col
WHERE f.date_col BETWEEN coalesce(:first_day, f.date_col) AND coalesce(:last_day, f.date_col)
GROUP BY f.symbol, f.date_col
"""


def sql_over_warehouse(
    spark: SparkSession,
    tables_dir: str,
    sql: str = WAREHOUSE_DAY_SQL,
    args: dict | None = None,
    lake_root: str | None = None,
) -> DataFrame:
    """Load the feature and hourly trade-flow tables, then run a user's
    parameterised SQL over them. ``{features}`` and ``{flow}`` in the text
    name the two tables; values go through ``args`` as named markers."""
    from marketlake.plans.trades import trade_flow

    lake_root = lake_root or new_run_dir(spark, "sql")
    features = load_feature_warehouse(spark, tables_dir, f"{lake_root}/wh")
    features_table = unique_name("features_view")
    features.createOrReplaceTempView(features_table)
    flow_table = unique_name("trade_flow")
    flow = trade_flow(spark, tables_dir).withColumn("trade_date", utc_date("hour_start"))
    warehouse.ensure_table(spark, flow_table, flow.schema, f"{lake_root}/trade_flow", "trade_date")
    warehouse.load_days(spark, flow_table, flow)
    args = args or {"first_day": None, "last_day": None}
    return warehouse.query(spark, sql.format(features=features_table, flow=flow_table), args)


# ------------------------------------------------------------------ SQL forms

COMPLETE_BAR_SQL = (
    "symbol IS NOT NULL AND ts IS NOT NULL AND fetch_id IS NOT NULL AND fetched_at IS NOT NULL "
    "AND date_col IS NOT NULL AND volume IS NOT NULL "
    "AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high) "
    "AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close) "
    "AND dividends IS NOT NULL AND NOT isnan(dividends) "
    "AND stock_splits IS NOT NULL AND NOT isnan(stock_splits)"
)

VALIDATE_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM fetch_requests),
s AS (SELECT DISTINCT symbol FROM vendor_bars)
SELECT request_id, symbol, as_of,
       CASE WHEN symbol IS NULL OR symbol NOT IN (SELECT symbol FROM s) THEN 'symbol'
            WHEN period IS NULL OR period <> '1d' THEN 'period'
            WHEN bar_interval IS NULL OR bar_interval <> '1m' THEN 'interval' END AS reject_reason
FROM r
"""

REQUEST_FULFILLMENT_REPORT_SQL = f"""
WITH v AS ({VALIDATE_REQUESTS_SQL}),
r AS (SELECT DISTINCT ON (request_id) request_id, requested_at FROM fetch_requests),
ok AS (SELECT v.symbol, v.as_of, v.request_id, r.requested_at FROM v JOIN r USING (request_id)
       WHERE v.reject_reason IS NULL),
b AS (SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS as_of, count(DISTINCT ts) AS bars
      FROM vendor_bars GROUP BY 1, 2)
SELECT ok.symbol, ok.as_of, CAST(count(DISTINCT request_id) AS BIGINT) AS requests,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at,
       CAST(coalesce(any_value(b.bars), 0) AS BIGINT) AS bars
FROM ok LEFT JOIN b ON b.symbol = ok.symbol AND b.as_of = ok.as_of
GROUP BY ok.symbol, ok.as_of
"""

INGEST_REQUESTED_BARS_SQL = f"""
WITH v AS ({VALIDATE_REQUESTS_SQL}),
w AS (SELECT DISTINCT symbol, as_of FROM v WHERE reject_reason IS NULL)
SELECT b.symbol, b.ts, b.open, b.high, b.low, b.close, b.volume, b.dividends, b.stock_splits,
       CAST(timezone('UTC', b.ts) AS DATE) AS date_col
FROM vendor_bars b JOIN w ON b.symbol = w.symbol AND CAST(timezone('UTC', b.ts) AS DATE) = w.as_of
QUALIFY row_number() OVER (PARTITION BY b.symbol, b.ts ORDER BY b.fetched_at DESC, b.fetch_id DESC) = 1
"""

READ_WITH_SCHEMA_SQL = "SELECT * FROM vendor_bars"

CLEAN_RAW_DAY_SQL = f"""
SELECT symbol, ts, open, high, low, close, volume, dividends, stock_splits, DATE '2025-03-12' AS date_col
FROM vendor_bars
WHERE CAST(timezone('UTC', ts) AS DATE) = DATE '2025-03-12' AND {COMPLETE_BAR_SQL}
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

_FEATURES_BODY = """
r AS (
  SELECT *, close - lag(close) OVER w AS rolling_returns,
         close - lag(close, 10) OVER w AS momentum,
         sum((high + low + close) / 3 * volume) OVER w10
           / NULLIF(CAST(sum(volume) OVER w10 AS DOUBLE), 0) AS vwap,
         sqrt(avg(CASE WHEN high > 0 AND low > 0 THEN ln(high / low) ^ 2 END) OVER w10 / (4 * ln(2)))
           AS parkinson_volatility
  FROM c
  WINDOW w AS (PARTITION BY symbol, date_col ORDER BY ts),
         w10 AS (PARTITION BY symbol, date_col ORDER BY ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
),
g AS (
  SELECT *,
         avg(CASE WHEN rolling_returns >= 0 THEN rolling_returns ELSE 0 END) OVER w14 AS avg_gain,
         avg(CASE WHEN rolling_returns < 0 THEN -rolling_returns ELSE 0 END) OVER w14 AS avg_loss
  FROM r
  WINDOW w14 AS (PARTITION BY symbol, date_col ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT symbol, ts, open, high, low, close, volume, dividends, stock_splits, date_col,
       rolling_returns, momentum, vwap, parkinson_volatility,
       CASE WHEN avg_loss = 0 THEN 0.0 ELSE 100 - 100 / (1 + avg_gain / avg_loss) END AS rsi
FROM g
"""

BUILD_DAILY_FEATURES_SQL = f"WITH c AS ({CLEAN_RAW_DAY_SQL}), {_FEATURES_BODY}"

LOAD_FEATURE_WAREHOUSE_SQL = f"""
WITH c AS (
  SELECT symbol, ts, open, high, low, close, volume, dividends, stock_splits,
         CAST(timezone('UTC', ts) AS DATE) AS date_col
  FROM vendor_bars WHERE {COMPLETE_BAR_SQL}
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, fetch_id DESC) = 1
), {_FEATURES_BODY}"""

WAREHOUSE_PARTITION_STATS_SQL = f"""
SELECT date_col, count(*) AS rows, count(DISTINCT symbol) AS symbols, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({LOAD_FEATURE_WAREHOUSE_SQL}) GROUP BY date_col
"""

DAILY_BATCH_RUN_SQL = f"""
WITH v AS ({VALIDATE_REQUESTS_SQL}),
w AS (SELECT DISTINCT symbol, as_of FROM v WHERE reject_reason IS NULL AND as_of = DATE '2025-03-12'),
landed AS (
  SELECT b.symbol, b.ts, b.open, b.high, b.low, b.close, b.volume, b.dividends, b.stock_splits,
         CAST(timezone('UTC', b.ts) AS DATE) AS date_col
  FROM vendor_bars b JOIN w ON b.symbol = w.symbol AND CAST(timezone('UTC', b.ts) AS DATE) = w.as_of
  QUALIFY row_number() OVER (PARTITION BY b.symbol, b.ts ORDER BY b.fetched_at DESC, b.fetch_id DESC) = 1
),
c AS (
  SELECT * FROM landed
  WHERE open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
    AND volume IS NOT NULL AND dividends IS NOT NULL AND NOT isnan(dividends)
    AND stock_splits IS NOT NULL AND NOT isnan(stock_splits)
), {_FEATURES_BODY}"""
