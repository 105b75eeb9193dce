"""Jobs over the landed vendor bars: cleaning, audits and indicators.

Every job takes the session and the folder holding the landed tables and
returns a DataFrame. The ``*_SQL`` constants state the same results in plain
SQL over tables registered under their names; the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import as_known, cleaning, indicators
from marketlake.session import new_run_dir
from marketlake.sources.tables import VENDOR_BARS, read_table

BAR_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume", "date_col"]


def _vendor_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, VENDOR_BARS)


def cleaned_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned bar series of all days (final complete version of each bar)."""
    return cleaning.latest_bar_revision(_vendor_bars(spark, tables_dir))


def clean_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_bars(_vendor_bars(spark, tables_dir))


def latest_bar_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_bars(spark, tables_dir)


def stamp_event_date(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    return cleaning.stamp_partition_date(_vendor_bars(spark, tables_dir), run_date)


def quarantine_bad_bars(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tag every landed bar with the first rule it breaks, write accepted and
    quarantined rows to separate tables, and return both read back."""
    out_dir = out_dir or new_run_dir(spark, "quarantine")
    tagged = cleaning.with_quarantine_reason(_vendor_bars(spark, tables_dir))
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    # One pass over the input: the two tables are the two folders of one
    # write partitioned by status.
    tagged.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(out_dir)
    both = spark.read.parquet(out_dir)
    accepted = both.where(F.col("status") == "accepted")
    quarantined = both.where(F.col("status") == "quarantined")
    columns = [*cleaning.RAW_BAR_COLUMNS, "reason"]
    return accepted.select(*columns).unionByName(quarantined.select(*columns))


def bar_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.bar_quality_report(_vendor_bars(spark, tables_dir))


def revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.revision_audit(_vendor_bars(spark, tables_dir))


def _history(spark: SparkSession, tables_dir: str, transform, column: str) -> DataFrame:
    bars = cleaned_bars(spark, tables_dir).select(*BAR_COLUMNS)
    return indicators.over_history(bars, transform).select(*BAR_COLUMNS, column)


def rolling_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir, lambda d, k, o: indicators.rolling_returns(d, 1, k, o), "rolling_returns")


def momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir, lambda d, k, o: indicators.momentum(d, 10, k, o), "momentum")


def rolling_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir, lambda d, k, o: indicators.vwap(d, 10, k, o), "vwap")


def parkinson_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(
        spark, tables_dir, lambda d, k, o: indicators.parkinson_volatility(d, 10, k, o), "parkinson_volatility"
    )


def rsi(spark: SparkSession, tables_dir: str, no_loss_value: float = 0.0) -> DataFrame:
    return _history(spark, tables_dir, lambda d, k, o: indicators.rsi(d, 14, k, o, no_loss_value), "rsi")


def bar_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = cleaned_bars(spark, tables_dir).select(*BAR_COLUMNS)
    return indicators.indicators_over_history(bars).select(*BAR_COLUMNS, *indicators.INDICATOR_COLUMNS)


def indicators_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's latest indicators at every hourly run, from what had been
    delivered by then: history for a backtest without look-ahead."""
    return as_known.indicators_as_known(_vendor_bars(spark, tables_dir))


DEFAULT_SNAPSHOT_AT = dt.datetime(2025, 3, 20, 16, 0, tzinfo=dt.timezone.utc)


def feature_snapshot_asof(spark: SparkSession, tables_dir: str, at: dt.datetime = DEFAULT_SNAPSHOT_AT) -> DataFrame:
    """Latest indicator row per symbol with ts at or before ``at``.

    Indicator frames only look back, so bars after ``at`` are filtered out
    before any window runs (the predicate reaches the Parquet scan); the
    final pick is a ``max_by`` aggregation per symbol.
    """
    at_lit = F.lit(at).cast("timestamp")
    bars = cleaned_bars(spark, tables_dir).where(F.col("ts") <= at_lit).select(*BAR_COLUMNS)
    features = indicators.indicators_over_history(bars).select(*BAR_COLUMNS, *indicators.INDICATOR_COLUMNS)
    cols = [c for c in features.columns if c != "symbol"]
    latest = features.groupBy("symbol").agg(F.max_by(F.struct(*cols), F.col("ts")).alias("_r"))
    return latest.select("symbol", "_r.*")


def bollinger_bands(spark: SparkSession, tables_dir: str, n: int = 20, width: float = 2.0) -> DataFrame:
    """Bollinger bands over each symbol's whole history of cleaned bars,
    windowed per day chunk with an ``n - 1`` bar halo."""
    bars = cleaned_bars(spark, tables_dir).select(*BAR_COLUMNS)
    out = indicators.over_history(bars, lambda d, k, o: indicators.bollinger(d, n, width, k, o), lookback=n - 1)
    return out.select("symbol", "ts", "close", "band_mid", "band_upper", "band_lower")


def session_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running VWAP of each symbol's trading day over the cleaned bars."""
    bars = cleaned_bars(spark, tables_dir).select(*BAR_COLUMNS)
    return indicators.session_vwap(bars).select("symbol", "ts", "date_col", "close", "volume", "session_vwap")


def vwap_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = rolling_vwap(spark, tables_dir)
    deviation = F.when(F.col("vwap") != 0, (F.col("close") - F.col("vwap")) / F.col("vwap"))
    return v.select("symbol", "ts", "close", "vwap", deviation.alias("deviation"))


# ---------------------------------------------------------------- SQL forms

COMPLETE_BAR = (
    "symbol IS NOT NULL AND ts IS NOT NULL AND fetch_id IS NOT NULL AND fetched_at IS NOT NULL "
    "AND date_col IS NOT NULL AND volume IS NOT NULL "
    "AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high) "
    "AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close) "
    "AND dividends IS NOT NULL AND NOT isnan(dividends) "
    "AND stock_splits IS NOT NULL AND NOT isnan(stock_splits)"
)

LATEST_BARS_CTE = f"""latest AS (
  SELECT symbol, ts, open, high, low, close, volume, dividends, stock_splits, fetch_id, fetched_at,
         CAST(timezone('UTC', ts) AS DATE) AS date_col
  FROM vendor_bars
  WHERE {COMPLETE_BAR}
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""

CLEAN_BARS_SQL = f"""
SELECT DISTINCT symbol, ts, open, high, low, close, volume, dividends, stock_splits,
       fetch_id, fetched_at, date_col
FROM vendor_bars
WHERE {COMPLETE_BAR}
"""

LATEST_BAR_REVISION_SQL = f"WITH {LATEST_BARS_CTE} SELECT * FROM latest"

STAMP_EVENT_DATE_SQL = """
SELECT symbol, ts, open, high, low, close, volume, dividends, stock_splits, fetch_id, fetched_at,
       CAST(timezone('UTC', ts) AS DATE) AS date_col
FROM vendor_bars
"""

QUARANTINE_BAD_BARS_SQL = f"""
SELECT *,
  CASE
    WHEN NOT ({COMPLETE_BAR}) OR date_col IS NULL THEN 'incomplete'
    WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'nonpositive_price'
    WHEN high < low OR open < low OR open > high OR close < low OR close > high THEN 'inconsistent_range'
    WHEN volume < 0 THEN 'negative_volume'
  END AS reason
FROM vendor_bars
"""

BAR_QUALITY_REPORT_SQL = f"""
WITH rows AS (
  SELECT *, CAST(timezone('UTC', ts) AS DATE) AS bar_date,
         ({COMPLETE_BAR}) AS complete
  FROM vendor_bars
),
per_bar AS (
  SELECT symbol, ts, any_value(bar_date) AS bar_date,
         count(*) AS n_rows,
         count(DISTINCT (symbol, ts, open, high, low, close, volume, dividends, stock_splits,
                         fetch_id, fetched_at, date_col)) AS n_distinct,
         count(*) FILTER (WHERE NOT complete) AS n_incomplete,
         count(DISTINCT (open, high, low, close, volume, dividends, stock_splits))
           FILTER (WHERE complete) AS versions,
         count(*) FILTER (WHERE high < low) AS hbl,
         count(*) FILTER (WHERE low <= 0) AS nonpos_low,
         count(*) FILTER (WHERE volume = 0) AS zero_vol,
         CAST(timezone('UTC', min(fetched_at)) AS DATE) AS first_day
  FROM rows GROUP BY symbol, ts
)
SELECT symbol, bar_date,
       CAST(sum(n_rows) AS BIGINT) AS rows,
       CAST(sum(n_rows - n_distinct) AS BIGINT) AS repeated,
       CAST(count(*) AS BIGINT) AS bars,
       CAST(sum(n_incomplete) AS BIGINT) AS incomplete,
       CAST(count(*) FILTER (WHERE versions > 1) AS BIGINT) AS revised,
       CAST(sum(hbl) AS BIGINT) AS high_below_low,
       CAST(sum(nonpos_low) AS BIGINT) AS nonpositive_low,
       CAST(sum(zero_vol) AS BIGINT) AS zero_volume,
       CAST(count(*) FILTER (WHERE first_day > bar_date) AS BIGINT) AS late
FROM per_bar GROUP BY symbol, bar_date
"""

REVISION_AUDIT_SQL = f"""
WITH c AS (SELECT * FROM vendor_bars WHERE {COMPLETE_BAR})
SELECT symbol, ts,
       CAST(count(DISTINCT (open, high, low, close, volume, dividends, stock_splits)) AS BIGINT) AS versions,
       arg_min(fetched_at, (fetched_at, fetch_id)) AS first_fetched_at,
       arg_max(fetched_at, (fetched_at, fetch_id)) AS last_fetched_at,
       arg_min(close, (fetched_at, fetch_id)) AS first_close,
       arg_max(close, (fetched_at, fetch_id)) AS last_close,
       arg_min(volume, (fetched_at, fetch_id)) AS first_volume,
       arg_max(volume, (fetched_at, fetch_id)) AS last_volume
FROM c GROUP BY symbol, ts
HAVING count(DISTINCT (open, high, low, close, volume, dividends, stock_splits)) >= 2
"""

BAR_INDICATORS_SQL = f"""
WITH {LATEST_BARS_CTE},
r AS (
  SELECT symbol, ts, open, high, low, close, volume, date_col,
         close - lag(close) OVER w AS rolling_returns,
         close - lag(close, 10) OVER w AS momentum,
         sum((high + low + close) / 3 * volume) OVER w10
           / NULLIF(CAST(sum(volume) OVER w10 AS DOUBLE), 0) AS vwap,
         sqrt(avg(CASE WHEN high > 0 AND low > 0 THEN ln(high / low) ^ 2 END) OVER w10 / (4 * ln(2)))
           AS parkinson_volatility
  FROM latest
  WINDOW w AS (PARTITION BY symbol ORDER BY ts),
         w10 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
),
g AS (
  SELECT *,
         avg(CASE WHEN rolling_returns >= 0 THEN rolling_returns ELSE 0 END) OVER w14 AS avg_gain,
         avg(CASE WHEN rolling_returns < 0 THEN -rolling_returns ELSE 0 END) OVER w14 AS avg_loss
  FROM r
  WINDOW w14 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT symbol, ts, open, high, low, close, volume, date_col,
       rolling_returns, momentum, vwap, parkinson_volatility,
       CASE WHEN avg_loss = 0 THEN 0.0 ELSE 100 - 100 / (1 + avg_gain / avg_loss) END AS rsi
FROM g
"""

_INDICATOR_BASE = "symbol, ts, open, high, low, close, volume, date_col"
ROLLING_RETURNS_SQL = f"SELECT {_INDICATOR_BASE}, rolling_returns FROM ({BAR_INDICATORS_SQL})"
MOMENTUM_SQL = f"SELECT {_INDICATOR_BASE}, momentum FROM ({BAR_INDICATORS_SQL})"
ROLLING_VWAP_SQL = f"SELECT {_INDICATOR_BASE}, vwap FROM ({BAR_INDICATORS_SQL})"
PARKINSON_VOLATILITY_SQL = f"SELECT {_INDICATOR_BASE}, parkinson_volatility FROM ({BAR_INDICATORS_SQL})"
RSI_SQL = f"SELECT {_INDICATOR_BASE}, rsi FROM ({BAR_INDICATORS_SQL})"

FEATURE_SNAPSHOT_ASOF_SQL = f"""
SELECT * FROM ({BAR_INDICATORS_SQL})
WHERE ts <= TIMESTAMPTZ '2025-03-20 16:00:00+00'
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1
"""

VWAP_DEVIATION_SQL = f"""
SELECT symbol, ts, close, vwap,
       CASE WHEN vwap <> 0 THEN (close - vwap) / vwap END AS deviation
FROM ({BAR_INDICATORS_SQL})
"""

BOLLINGER_BANDS_SQL = f"""
WITH {LATEST_BARS_CTE}
SELECT symbol, ts, close,
       avg(close) OVER w AS band_mid,
       avg(close) OVER w + 2 * stddev_pop(close) OVER w AS band_upper,
       avg(close) OVER w - 2 * stddev_pop(close) OVER w AS band_lower
FROM latest
WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

SESSION_VWAP_SQL = f"""
WITH {LATEST_BARS_CTE}
SELECT symbol, ts, date_col, close, volume,
       sum((high + low + close) / 3 * volume) OVER w / NULLIF(CAST(sum(volume) OVER w AS DOUBLE), 0) AS session_vwap
FROM latest
WINDOW w AS (PARTITION BY symbol, date_col ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
