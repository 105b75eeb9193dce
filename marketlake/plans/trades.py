"""Jobs over the trade and quote feeds: bars, trade direction, spreads,
imbalance, quality reports, sketches and samples.

Every job takes the session and the folder holding the landed tables. The
``*_SQL`` constants state results in plain SQL over the tables registered
under their names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.timeutil import utc_date
from marketlake.operators import bars as bar_ops
from marketlake.operators import microstructure as ms
from marketlake.operators import trade_reports as reports
from marketlake.operators.cleaning import latest_bar_revision
from marketlake.session import new_run_dir
from marketlake.sources.lake import write_zone
from marketlake.sources.tables import QUOTE_TICKS, TRADE_TICKS, VENDOR_BARS, read_table

DIRECTION_COLUMNS = ["trade_id", "symbol", "ts", "price", "size", "direction"]


def _trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRADE_TICKS)


def _quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, QUOTE_TICKS)


def clean_prints(spark: SparkSession, tables_dir: str, extra=()) -> DataFrame:
    """Clean prints with the core print columns plus ``extra`` ones."""
    return bar_ops.clean_prints(_trades(spark, tables_dir), [*bar_ops.PRINT_COLUMNS, *extra])


def bars_from_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bar_ops.bars_from_trades(_trades(spark, tables_dir))


def hourly_bars_from_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bar_ops.hourly_bars_from_trades(_trades(spark, tables_dir))


def prevailing_quote_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    prints = clean_prints(spark, tables_dir).select("trade_id", "symbol", "ts", "price", "size")
    return ms.asof_quote(prints, ms.usable_quotes(_quotes(spark, tables_dir)))


def tick_test_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    prints = clean_prints(spark, tables_dir).select("trade_id", "symbol", "ts", "price")
    return ms.tick_test(prints, out="direction").select("trade_id", "symbol", "ts", "price", "direction")


def _directed(spark: SparkSession, tables_dir: str, extra=()) -> DataFrame:
    prints = clean_prints(spark, tables_dir, extra)
    return ms.lee_ready(prints, _quotes(spark, tables_dir))


def lee_ready_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _directed(spark, tables_dir).select(*DIRECTION_COLUMNS)


def trade_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.trade_imbalance(_directed(spark, tables_dir))


def lee_ready_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.direction_accuracy(_directed(spark, tables_dir, extra=("venue", "aggressor")))


def effective_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.effective_spread(prevailing_quote_join(spark, tables_dir))


def realized_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.realized_spread(_directed(spark, tables_dir), _quotes(spark, tables_dir))


def quoted_spread_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.quoted_spread_stats(_quotes(spark, tables_dir))


def trade_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.trade_flow(_directed(spark, tables_dir))


def trade_flow_hourly(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Hourly trade flow, written as a table partitioned by trade date
    (reloading a day replaces only that day) and returned as read back."""
    root = table_root or new_run_dir(spark, "trade_flow_hourly")
    flow = trade_flow(spark, tables_dir).withColumn("trade_date", utc_date("hour_start"))
    write_zone(flow, root, partition_column="trade_date")
    return spark.read.parquet(root).drop("trade_date")


def trade_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trade_quality_report(_trades(spark, tables_dir))


def quote_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.quote_quality_report(_quotes(spark, tables_dir))


def daily_trade_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_trade_summary(clean_prints(spark, tables_dir))


def largest_prints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.largest_prints(clean_prints(spark, tables_dir))


def approx_trade_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.size_quantiles(clean_prints(spark, tables_dir))


def approx_distinct_symbols_by_venue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distinct_symbols_by_venue(clean_prints(spark, tables_dir, ("venue",)))


def heavy_hitter_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.heavy_hitters(clean_prints(spark, tables_dir))


def stratified_trade_sample(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    return reports.stratified_sample(clean_prints(spark, tables_dir), 100, seed)


def vendor_trade_bar_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor minute bars against minute bars built from prints, minute by
    minute, keeping minutes that only one side has (full outer join on the
    shared (symbol, ts) key; both sides are one row per key)."""
    vendor = latest_bar_revision(read_table(spark, tables_dir, VENDOR_BARS)).select(
        "symbol", "ts", F.col("close").alias("vendor_close"), F.col("volume").alias("vendor_volume")
    )
    built = bars_from_trades(spark, tables_dir).select(
        "symbol", "ts", F.col("close").alias("trade_close"), F.col("volume").alias("trade_volume")
    )
    joined = vendor.join(built, ["symbol", "ts"], "full_outer")
    return joined.select(
        "symbol", "ts", "vendor_close", "trade_close",
        (F.col("vendor_close") - F.col("trade_close")).alias("close_diff"),
        "vendor_volume", "trade_volume",
        (F.col("vendor_volume") - F.col("trade_volume")).alias("volume_diff"),
    )


# ---------------------------------------------------------------- SQL forms

CLEAN_PRINTS_CTE = """prints AS (
  SELECT DISTINCT ON (trade_id) * FROM trade_ticks
  WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0 AND size IS NOT NULL AND size > 0
)"""

USABLE_QUOTES_CTE = """usable AS (
  SELECT DISTINCT ON (quote_id) quote_id, symbol, ts, bid, ask FROM quote_ticks
  WHERE bid IS NOT NULL AND ask IS NOT NULL
),
top_quote AS (
  SELECT * FROM usable
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY quote_id DESC) = 1
)"""

_BARS_BODY = """
SELECT symbol, {bucket} AS ts,
       arg_min(price, (ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, trade_id)) AS close,
       CAST(sum(size) AS BIGINT) AS volume, CAST(count(*) AS BIGINT) AS trades
FROM prints GROUP BY 1, 2
"""

BARS_FROM_TRADES_SQL = f"WITH {CLEAN_PRINTS_CTE}" + _BARS_BODY.format(
    bucket="timezone('UTC', date_trunc('minute', timezone('UTC', ts)))"
)

HOURLY_BARS_FROM_TRADES_SQL = f"""
WITH {CLEAN_PRINTS_CTE},
b AS ({_BARS_BODY.format(bucket="timezone('UTC', date_trunc('hour', timezone('UTC', ts)))")})
SELECT *, 0.0 AS dividends, 0.0 AS stock_splits, CAST(timezone('UTC', ts) AS DATE) AS date_col FROM b
"""

PREVAILING_QUOTE_JOIN_SQL = f"""
WITH {CLEAN_PRINTS_CTE}, {USABLE_QUOTES_CTE},
q AS (SELECT symbol, ts + INTERVAL 5 SECOND AS eff, quote_id, bid, ask FROM top_quote)
SELECT p.trade_id, p.symbol, p.ts, p.price, p.size, q.quote_id, q.bid, q.ask
FROM prints p ASOF LEFT JOIN q ON p.symbol = q.symbol AND q.eff <= p.ts
"""

TICKS_CTE = """ticks AS (
  SELECT *, CAST(coalesce(last_value(chg IGNORE NULLS) OVER (
           PARTITION BY symbol ORDER BY ts, trade_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS INTEGER) AS tick
  FROM (
    SELECT *, CASE WHEN prev IS NOT NULL AND px <> prev THEN sign(px - prev) END AS chg
    FROM (SELECT *, round(price, 6) AS px,
                 lag(round(price, 6)) OVER (PARTITION BY symbol ORDER BY ts, trade_id) AS prev
          FROM prints)
  )
)"""

TICK_TEST_DIRECTION_SQL = f"""
WITH {CLEAN_PRINTS_CTE}, {TICKS_CTE}
SELECT trade_id, symbol, ts, price, tick AS direction FROM ticks
"""

DIRECTED_CTE = f"""{CLEAN_PRINTS_CTE}, {USABLE_QUOTES_CTE}, {TICKS_CTE},
q AS (SELECT symbol, ts + INTERVAL 5 SECOND AS eff, quote_id, bid, ask FROM top_quote),
directed AS (
  SELECT t.trade_id, t.symbol, t.ts, t.price, t.size, t.venue, t.aggressor,
         CAST(CASE
           WHEN q.quote_id IS NOT NULL AND round(t.price, 6) > round((q.bid + q.ask) / 2, 6) THEN 1
           WHEN q.quote_id IS NOT NULL AND round(t.price, 6) < round((q.bid + q.ask) / 2, 6) THEN -1
           ELSE t.tick END AS INTEGER) AS direction
  FROM ticks t ASOF LEFT JOIN q ON t.symbol = q.symbol AND q.eff <= t.ts
)"""

LEE_READY_DIRECTION_SQL = f"""
WITH {DIRECTED_CTE}
SELECT trade_id, symbol, ts, price, size, direction FROM directed
"""

TRADE_IMBALANCE_SQL = f"""
WITH {DIRECTED_CTE},
b AS (
  SELECT symbol, to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS bucket_start,
         CAST(sum(CASE WHEN direction = 1 THEN size ELSE 0 END) AS BIGINT) AS buy_volume,
         CAST(sum(CASE WHEN direction = -1 THEN size ELSE 0 END) AS BIGINT) AS sell_volume
  FROM directed GROUP BY 1, 2
)
SELECT symbol, bucket_start, buy_volume, sell_volume, buy_volume - sell_volume AS net_volume,
       CASE WHEN buy_volume + sell_volume <> 0
            THEN (buy_volume - sell_volume) / (buy_volume + sell_volume) END AS imbalance
FROM b
"""

LEE_READY_ACCURACY_SQL = f"""
WITH {DIRECTED_CTE}
SELECT venue, CAST(count(*) AS BIGINT) AS labeled,
       CAST(count(*) FILTER (WHERE (direction = 1 AND aggressor = 'B') OR (direction = -1 AND aggressor = 'S'))
            AS BIGINT) AS agree,
       count(*) FILTER (WHERE (direction = 1 AND aggressor = 'B') OR (direction = -1 AND aggressor = 'S'))
         / count(*) AS accuracy
FROM directed WHERE aggressor IN ('B', 'S') GROUP BY venue
"""

EFFECTIVE_SPREAD_SQL = f"""
WITH j AS ({PREVAILING_QUOTE_JOIN_SQL}),
m AS (SELECT *, (bid + ask) / 2 AS mid FROM j WHERE quote_id IS NOT NULL)
SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS trade_date,
       CAST(count(*) AS BIGINT) AS trades, CAST(sum(size) AS BIGINT) AS volume,
       10000 * sum(size * 2 * abs(price - mid) / mid) / sum(size) AS eff_spread_bps
FROM m WHERE mid > 0 GROUP BY 1, 2
"""

REALIZED_SPREAD_SQL = f"""
WITH {DIRECTED_CTE},
later AS (SELECT symbol, ts - INTERVAL 5 MINUTE AS eff, quote_id, bid, ask FROM top_quote),
j AS (
  SELECT d.*, (l.bid + l.ask) / 2 AS mid5, l.quote_id AS later_id
  FROM (SELECT * FROM directed WHERE direction <> 0) d
  ASOF LEFT JOIN later l ON d.symbol = l.symbol AND l.eff <= d.ts
)
SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS trade_date, CAST(count(*) AS BIGINT) AS trades,
       10000 * sum(size * 2 * direction * (price - mid5) / mid5) / sum(size) AS realized_spread_bps
FROM j WHERE later_id IS NOT NULL AND mid5 > 0 GROUP BY 1, 2
"""

QUOTED_SPREAD_STATS_SQL = """
WITH v AS (
  SELECT DISTINCT ON (quote_id) quote_id, symbol, ts, bid, ask FROM quote_ticks
  WHERE bid IS NOT NULL AND ask IS NOT NULL AND bid > 0 AND ask >= bid
),
d AS (
  SELECT *, CAST(timezone('UTC', ts) AS DATE) AS quote_date,
         lead(ts) OVER (PARTITION BY symbol, CAST(timezone('UTC', ts) AS DATE) ORDER BY ts, quote_id) AS next_ts
  FROM v
),
s AS (
  SELECT *, ask - bid AS spread,
         CASE WHEN next_ts IS NOT NULL THEN (epoch_us(next_ts) - epoch_us(ts)) / 1e6
              ELSE greatest((epoch_us(timezone('UTC', CAST(quote_date AS TIMESTAMP) + INTERVAL 21 HOUR))
                             - epoch_us(ts)) / 1e6, 0) END AS secs
  FROM d
)
SELECT symbol, quote_date, CAST(count(*) AS BIGINT) AS quotes, avg(spread) AS mean_spread,
       CASE WHEN sum(secs) <> 0 THEN sum(spread * secs) / sum(secs) END AS tw_spread
FROM s GROUP BY 1, 2
"""

QUOTE_QUALITY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (quote_id) * FROM quote_ticks),
r AS (SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS quote_date, count(*) AS n
      FROM quote_ticks GROUP BY 1, 2)
SELECT d.symbol, CAST(timezone('UTC', d.ts) AS DATE) AS quote_date, CAST(any_value(r.n) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS quotes, CAST(any_value(r.n) - count(*) AS BIGINT) AS repeated,
       CAST(count(*) FILTER (WHERE bid IS NULL OR ask IS NULL) AS BIGINT) AS null_side,
       CAST(count(*) FILTER (WHERE bid > ask) AS BIGINT) AS crossed,
       CAST(count(*) FILTER (WHERE bid = ask) AS BIGINT) AS locked,
       CAST(count(*) FILTER (WHERE bid = 0) AS BIGINT) AS zero_bid
FROM d JOIN r ON d.symbol = r.symbol AND CAST(timezone('UTC', d.ts) AS DATE) = r.quote_date
GROUP BY 1, 2
"""

TRADE_QUALITY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (trade_id) * FROM trade_ticks),
r AS (SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS trade_date, count(*) AS n
      FROM trade_ticks GROUP BY 1, 2)
SELECT d.symbol, CAST(timezone('UTC', d.ts) AS DATE) AS trade_date, CAST(any_value(r.n) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS prints, CAST(any_value(r.n) - count(*) AS BIGINT) AS repeated,
       CAST(count(*) FILTER (WHERE price IS NULL OR isnan(price) OR price <= 0) AS BIGINT) AS bad_price,
       CAST(count(*) FILTER (WHERE size IS NULL OR size <= 0) AS BIGINT) AS bad_size,
       CAST(count(*) FILTER (WHERE received_at > ts + INTERVAL 60 SECOND) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE size BETWEEN 1 AND 99) AS BIGINT) AS odd_lot,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_seconds
FROM d JOIN r ON d.symbol = r.symbol AND CAST(timezone('UTC', d.ts) AS DATE) = r.trade_date
GROUP BY 1, 2
"""

DAILY_TRADE_SUMMARY_SQL = f"""
WITH {CLEAN_PRINTS_CTE}
SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS trade_date,
       arg_min(price, (ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, trade_id)) AS close,
       CAST(sum(size) AS BIGINT) AS volume, CAST(count(*) AS BIGINT) AS trades,
       sum(price * size) / sum(size) AS vwap,
       CAST(sum(CASE WHEN size < 100 THEN size ELSE 0 END) AS BIGINT) AS odd_lot_volume
FROM prints GROUP BY 1, 2
"""

LARGEST_PRINTS_SQL = f"""
WITH {CLEAN_PRINTS_CTE},
r AS (
  SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS trade_date,
         CAST(row_number() OVER (PARTITION BY symbol, CAST(timezone('UTC', ts) AS DATE)
                                 ORDER BY size DESC, trade_id) AS INTEGER) AS rank,
         trade_id, size, price, ts
  FROM prints
)
SELECT * FROM r WHERE rank <= 5
"""

TRADE_FLOW_HOURLY_SQL = f"""
WITH {DIRECTED_CTE},
h AS (
  SELECT symbol, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour_start,
         CAST(count(*) AS BIGINT) AS trades, CAST(sum(size) AS BIGINT) AS volume,
         sum(price * size) / sum(size) AS vwap,
         CAST(sum(CASE WHEN direction = 1 THEN size ELSE 0 END) AS BIGINT) AS buy_volume,
         CAST(sum(CASE WHEN direction = -1 THEN size ELSE 0 END) AS BIGINT) AS sell_volume
  FROM directed GROUP BY 1, 2
)
SELECT *, CASE WHEN buy_volume + sell_volume <> 0
               THEN (buy_volume - sell_volume) / (buy_volume + sell_volume) END AS imbalance
FROM h
"""

VENDOR_TRADE_BAR_RECONCILE_SQL = f"""
WITH v AS (SELECT symbol, ts, close AS vendor_close, volume AS vendor_volume FROM (
  SELECT * FROM vendor_bars
  WHERE symbol IS NOT NULL AND ts IS NOT NULL AND fetch_id IS NOT NULL AND fetched_at IS NOT NULL
    AND date_col IS NOT NULL AND volume IS NOT NULL
    AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
    AND dividends IS NOT NULL AND NOT isnan(dividends)
    AND stock_splits IS NOT NULL AND NOT isnan(stock_splits)
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, fetch_id DESC) = 1)),
t AS (SELECT symbol, ts, close AS trade_close, volume AS trade_volume FROM ({BARS_FROM_TRADES_SQL}))
SELECT coalesce(v.symbol, t.symbol) AS symbol, coalesce(v.ts, t.ts) AS ts,
       vendor_close, trade_close, vendor_close - trade_close AS close_diff,
       vendor_volume, trade_volume, vendor_volume - trade_volume AS volume_diff
FROM v FULL OUTER JOIN t ON v.symbol = t.symbol AND v.ts = t.ts
"""


def quote_imbalance_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether bids or asks were deeper, per symbol and hour."""
    return ms.depth_imbalance(read_table(spark, tables_dir, QUOTE_TICKS))


QUOTE_IMBALANCE_HOURLY_SQL = """
SELECT symbol, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, count(*) AS quotes,
       CAST(sum(bid_size) AS BIGINT) AS bid_depth, CAST(sum(ask_size) AS BIGINT) AS ask_depth,
       (sum(bid_size) - sum(ask_size)) / nullif(CAST(sum(bid_size) + sum(ask_size) AS DOUBLE), 0) AS imbalance
FROM (SELECT DISTINCT ON (quote_id) * FROM quote_ticks)
WHERE bid > 0 AND ask >= bid AND NOT isnan(bid) AND NOT isnan(ask) AND bid_size >= 0 AND ask_size >= 0
GROUP BY 1, 2
"""
