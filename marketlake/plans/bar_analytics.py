"""Jobs over the cleaned bar series: daily statistics, session coverage,
resampling, cross-sectional rankings, correlations and corporate actions.

Every job reads the landed vendor bars, cleans them to the final complete
version of each bar, and returns a DataFrame. ``*_SQL`` constants state the
same results in plain SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import bar_analytics as ba
from marketlake.operators.bars import daily_rollup, resample_bars
from marketlake.plans.bar_series import LATEST_BARS_CTE, cleaned_bars


def realized_volatility_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ba.realized_volatility_daily(cleaned_bars(spark, tables_dir))


def intraday_volume_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ba.intraday_volume_profile(cleaned_bars(spark, tables_dir))


def bar_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ba.bar_gap_report(cleaned_bars(spark, tables_dir))


def daily_ohlcv_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_rollup(cleaned_bars(spark, tables_dir))


def multi_interval_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resample_bars(cleaned_bars(spark, tables_dir), (5, 15, 60))


def top_movers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ba.top_movers(cleaned_bars(spark, tables_dir), 10)


def return_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ba.return_correlations(cleaned_bars(spark, tables_dir), 30)


def corporate_actions_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ba.corporate_actions(cleaned_bars(spark, tables_dir))


def split_adjusted_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ba.split_adjusted(cleaned_bars(spark, tables_dir))


# ---------------------------------------------------------------- SQL forms

REALIZED_VOLATILITY_DAILY_SQL = f"""
WITH {LATEST_BARS_CTE},
r AS (
  SELECT symbol, date_col, ln(close / lag(close) OVER (PARTITION BY symbol, date_col ORDER BY ts)) AS r
  FROM latest WHERE close > 0
)
SELECT symbol, date_col, CAST(count(r) AS BIGINT) AS n_returns,
       CASE WHEN count(r) > 0 THEN sqrt(sum(r * r)) END AS realized_vol
FROM r GROUP BY 1, 2
"""

INTRADAY_VOLUME_PROFILE_SQL = f"""
WITH {LATEST_BARS_CTE},
m AS (
  SELECT symbol,
         CAST(floor((epoch_us(ts) - (epoch_us(CAST(date_col AS TIMESTAMP)) + 52200000000)) / 60000000) AS INTEGER)
           AS minute_of_session,
         CAST(sum(volume) AS BIGINT) AS volume
  FROM latest GROUP BY 1, 2
)
SELECT symbol, minute_of_session, volume,
       CASE WHEN sum(volume) OVER (PARTITION BY symbol) <> 0
            THEN volume / sum(volume) OVER (PARTITION BY symbol) END AS share
FROM m
"""

BAR_GAP_REPORT_SQL = f"""
WITH {LATEST_BARS_CTE},
t AS (
  SELECT symbol, date_col,
         (epoch_us(ts) - (epoch_us(CAST(date_col AS TIMESTAMP)) + 52200000000)) AS d
  FROM latest
),
s AS (
  SELECT symbol, date_col, CAST(d / 60000000 AS INTEGER) AS m FROM t
  WHERE d >= 0 AND d < 23400000000 AND d % 60000000 = 0
),
g AS (
  SELECT symbol, date_col, count(*) AS present,
         max(m - prev - 1) AS inner_gap, min(m) AS first_m, max(m) AS last_m
  FROM (SELECT *, lag(m) OVER (PARTITION BY symbol, date_col ORDER BY m) AS prev FROM s)
  GROUP BY 1, 2
),
days AS (SELECT DISTINCT symbol, date_col FROM latest)
SELECT days.symbol, days.date_col, CAST(coalesce(present, 0) AS INTEGER) AS present,
       CAST(390 - coalesce(present, 0) AS INTEGER) AS missing,
       CAST(CASE WHEN present IS NULL THEN 390
                 ELSE greatest(first_m, 389 - last_m, coalesce(inner_gap, 0)) END AS INTEGER) AS longest_gap
FROM days LEFT JOIN g ON days.symbol = g.symbol AND days.date_col = g.date_col
"""

DAILY_OHLCV_ROLLUP_SQL = f"""
WITH {LATEST_BARS_CTE}
SELECT symbol, date_col, arg_min(open, ts) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, ts) AS close, CAST(sum(volume) AS BIGINT) AS volume, CAST(count(*) AS BIGINT) AS bars,
       sum(dividends) AS dividends, max(stock_splits) AS stock_splits
FROM latest GROUP BY 1, 2
"""

MULTI_INTERVAL_BARS_SQL = f"""
WITH {LATEST_BARS_CTE},
n AS (SELECT unnest([5, 15, 60]) AS interval_minutes),
b AS (
  SELECT CAST(n.interval_minutes AS INTEGER) AS interval_minutes, l.*,
         epoch_us(CAST(l.date_col AS TIMESTAMP)) + 52200000000 AS open_us
  FROM latest l CROSS JOIN n
)
SELECT interval_minutes, symbol,
       make_timestamptz(open_us + CAST(floor((epoch_us(ts) - open_us) / (interval_minutes * 60000000.0))
                        AS BIGINT) * interval_minutes * 60000000) AS ts,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, CAST(count(*) AS BIGINT) AS bars
FROM b GROUP BY interval_minutes, symbol, 3
"""

TOP_MOVERS_DAILY_SQL = f"""
WITH d AS ({DAILY_OHLCV_ROLLUP_SQL}),
r AS (
  SELECT symbol, date_col,
         CASE WHEN lag(close) OVER (PARTITION BY symbol ORDER BY date_col) <> 0
              THEN close / lag(close) OVER (PARTITION BY symbol ORDER BY date_col) - 1 END AS ret
  FROM d
),
k AS (
  SELECT date_col, CAST(row_number() OVER (PARTITION BY date_col ORDER BY abs(ret) DESC, symbol) AS INTEGER)
           AS rank, symbol, ret
  FROM r WHERE ret IS NOT NULL
)
SELECT * FROM k WHERE rank <= 10
"""

RETURN_CORRELATION_MATRIX_SQL = f"""
WITH {LATEST_BARS_CTE},
b AS (SELECT symbol, ts, close FROM latest WHERE close > 0),
r AS (
  SELECT b.symbol, b.ts, ln(b.close / p.close) AS r
  FROM b JOIN b p ON p.symbol = b.symbol AND p.ts = b.ts - INTERVAL 1 MINUTE
)
SELECT x.symbol AS symbol_a, y.symbol AS symbol_b, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN var_pop(x.r) > 0 AND var_pop(y.r) > 0 THEN corr(x.r, y.r) END AS corr
FROM r x JOIN r y ON x.ts = y.ts AND x.symbol < y.symbol
GROUP BY 1, 2 HAVING count(*) >= 30
"""

CORPORATE_ACTIONS_EXTRACT_SQL = f"""
WITH {LATEST_BARS_CTE}
SELECT symbol, ts, date_col, dividends, stock_splits FROM latest
WHERE dividends <> 0 OR stock_splits <> 0
"""

SPLIT_ADJUSTED_BARS_SQL = f"""
WITH {LATEST_BARS_CTE},
ev AS (
  SELECT symbol, date_col AS d, max(stock_splits) AS ratio FROM latest
  WHERE stock_splits > 0 AND stock_splits <> 1 GROUP BY 1, 2
),
f AS (
  SELECT l.symbol, l.ts, coalesce((SELECT product(ev.ratio) FROM ev
                                   WHERE ev.symbol = l.symbol AND ev.d > l.date_col), 1.0) AS factor,
         l.open, l.high, l.low, l.close, l.volume
  FROM latest l
)
SELECT symbol, ts, factor, open / factor AS adj_open, high / factor AS adj_high, low / factor AS adj_low,
       close / factor AS adj_close, volume * factor AS adj_volume
FROM f
"""
