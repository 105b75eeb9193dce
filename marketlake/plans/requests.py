"""What becomes of fetch requests: the first ingest of an empty lake, with each
request's own look-back and interval, and a trace of every request to its bars."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.quality import is_complete
from marketlake.functions.timeutil import MICROS_PER_HOUR, MICROS_PER_MINUTE, MICROS_PER_SECOND, floor_ts, seconds_between, utc_date
from marketlake.operators.cleaning import latest_bar_revision
from marketlake.operators.windows import exact_median
from marketlake.plans.bar_series import LATEST_BARS_CTE
from marketlake.plans.lake_jobs import COMPLETE_BAR_SQL, VALIDATE_REQUESTS_SQL, ingest, validated_requests
from marketlake.session import new_run_dir
from marketlake.sources.tables import FETCH_LOG, FETCH_REQUESTS, TRADE_TICKS, VENDOR_BARS, read_table
from marketlake.sources.vendor import BAR_COLUMNS, LookbackProvider


def first_lake_ingest(
    spark: SparkSession,
    tables_dir: str,
    raw_root: str | None = None,
    symbols: DataFrame | Iterable[str] | None = None,
    periods: Iterable[str] = ("1d", "5d"),
    intervals: Iterable[str] = ("1m", "5m"),
) -> DataFrame:
    """Fill an empty lake with the bars that valid requests ask for.

    The allow-lists are the operator's; without ``symbols``, those that trade
    are allowed. The vendor's minute bars are the final complete ones. Requests
    that overlap land a bar once. Rejected requests are written beside the zone."""
    raw_root = raw_root or new_run_dir(spark, "first_ingest")
    if symbols is None:
        symbols = read_table(spark, tables_dir, TRADE_TICKS).select("symbol").distinct()
    vendor = LookbackProvider(latest_bar_revision(read_table(spark, tables_dir, VENDOR_BARS)))
    landed = ingest(spark, tables_dir, raw_root, provider=vendor, symbols=symbols, periods=periods, intervals=intervals)
    return landed.select("symbol", "bar_interval", *(c for c in BAR_COLUMNS if c != "symbol"))


def fetch_request_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with the vendor calls made for it and the bars that these landed.

    outcome is `landed`, `lost` (answered, but no bar arrived), `failed` (no
    call was answered) or `untried`."""
    requests = read_table(spark, tables_dir, FETCH_REQUESTS).dropDuplicates(["request_id"]).select("request_id", "requested_at", "as_of")
    lines = read_table(spark, tables_dir, FETCH_LOG).where("request_id is not null").dropDuplicates(["line_id"])
    answered = F.when((F.col("status") == "ok") & F.col("fetch_id").isNotNull(), F.struct("started_at", "line_id", "fetch_id"))
    calls = lines.groupBy("request_id").agg(F.count("*").alias("tries"), F.min(answered).alias("answer"))
    traced = requests.join(calls, "request_id", "left").select(
        "request_id", "as_of", F.coalesce("tries", F.lit(0)).cast("long").alias("tries"), "answer.fetch_id",
        seconds_between("answer.started_at", "requested_at").alias("wait_seconds"),
    )
    # bars are counted by fetch and day before they meet the requests, of which many can wait for one fetch
    landed = (
        read_table(spark, tables_dir, VENDOR_BARS).select("fetch_id", "symbol", "ts").distinct()
        .groupBy("fetch_id", utc_date("ts").alias("day")).agg(F.count("*").alias("bars"))
    )
    on_day = F.when(F.col("day") == F.col("as_of"), F.col("bars")).otherwise(0)
    found = traced.where("fetch_id is not null").select("request_id", "fetch_id", "as_of").join(landed, "fetch_id").groupBy("request_id").agg(
        F.sum("bars").alias("landed_bars"), F.sum(on_day).alias("day_bars")
    )
    outcome = (
        F.when(F.col("landed_bars") > 0, "landed").when(F.col("fetch_id").isNotNull(), "lost").when(F.col("tries") > 0, "failed").otherwise("untried")
    )
    return traced.join(found, "request_id", "left").fillna(0, ["landed_bars", "day_bars"]).select(
        "request_id", "tries", "fetch_id", "wait_seconds", "landed_bars", "day_bars", outcome.alias("outcome")
    )


def fetch_landing_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the vendor sent against what landed, for every fetch in the log or the landing.

    verdict is `unlogged`, `lost` (nothing landed), `uncounted` (the log gives
    no number), `short`, `surplus` or `match`."""
    logged = read_table(spark, tables_dir, FETCH_LOG).where("fetch_id is not null").groupBy("fetch_id").agg(
        F.max("rows_received").alias("received"), F.count_distinct("request_id").alias("requests"), F.lit(True).alias("logged")
    )
    landed = (
        read_table(spark, tables_dir, VENDOR_BARS).where("fetch_id is not null").select("fetch_id", "symbol", "ts").distinct()
        .groupBy("fetch_id").agg(F.count("*").alias("landed"))
    )
    both = logged.join(landed, "fetch_id", "full_outer").fillna(0, ["landed", "requests"])
    verdict = (
        F.when(F.col("logged").isNull(), "unlogged").when(F.col("landed") == 0, "lost").when(F.col("received").isNull(), "uncounted")
        .when(F.col("landed") < F.col("received"), "short").when(F.col("landed") > F.col("received"), "surplus").otherwise("match")
    )
    return both.select("fetch_id", "received", "landed", "requests", verdict.alias("verdict"))


def hourly_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures to monitor each hourly run by: requests and how many were rejected,
    vendor tries and how many failed, bars landed, incomplete ones, and the
    seconds from a bar's end to its landing (median and longest)."""

    def hour(column: str) -> Column:
        return floor_ts(column, MICROS_PER_HOUR).alias("hour_start")

    checked = validated_requests(spark, tables_dir)
    requests = checked.groupBy(hour("requested_at")).agg(F.count("*").alias("requests"), F.count("reject_reason").alias("rejected"))
    # requests that wait for the same call have a line each
    calls = read_table(spark, tables_dir, FETCH_LOG).groupBy("symbol", "started_at").agg(F.count("fetch_id").alias("answers"))
    tries = calls.groupBy(hour("started_at")).agg(F.count("*").alias("tries"), F.count_if(F.col("answers") == 0).alias("failed_tries"))
    bars = read_table(spark, tables_dir, VENDOR_BARS)
    delay = (F.unix_micros("fetched_at") - F.unix_micros("ts") - MICROS_PER_MINUTE).alias("delay")
    bars = bars.select("fetch_id", "symbol", "ts", hour("fetched_at"), delay, is_complete(bars).alias("complete")).distinct()
    landed = bars.groupBy("hour_start").agg(
        F.count("*").alias("landed"), F.count_if(~F.col("complete")).alias("incomplete"), (F.max("delay") / MICROS_PER_SECOND).alias("max_delay")
    )
    medians = exact_median(bars, ["hour_start"], "delay", MICROS_PER_SECOND)
    counts = ["requests", "rejected", "tries", "failed_tries", "landed", "incomplete"]
    hours = requests.join(tries, "hour_start", "full_outer").join(landed, "hour_start", "full_outer").join(medians, "hour_start", "left")
    return hours.fillna(0, counts).select("hour_start", *counts, (F.col("median") / MICROS_PER_SECOND).alias("median_delay"), "max_delay")


FETCH_LANDING_RECONCILE_SQL = """
WITH l AS (SELECT fetch_id, max(rows_received) AS received, count(DISTINCT request_id) AS requests FROM fetch_log WHERE fetch_id IS NOT NULL GROUP BY 1),
b AS (SELECT fetch_id, count(*) AS landed FROM (SELECT DISTINCT fetch_id, symbol, ts FROM vendor_bars) GROUP BY 1)
SELECT fetch_id, received, coalesce(landed, 0) AS landed, coalesce(requests, 0) AS requests,
       CASE WHEN requests IS NULL THEN 'unlogged' WHEN landed IS NULL THEN 'lost' WHEN received IS NULL THEN 'uncounted'
            WHEN landed < received THEN 'short' WHEN landed > received THEN 'surplus' ELSE 'match' END AS verdict
FROM l FULL JOIN b USING (fetch_id)
"""

HOURLY_RUN_METRICS_SQL = f"""
WITH r AS (
  SELECT time_bucket(INTERVAL 1 HOUR, requested_at) AS hour_start, count(*) AS requests, count(reject_reason) AS rejected
  FROM ({VALIDATE_REQUESTS_SQL}) JOIN (SELECT DISTINCT request_id, requested_at FROM fetch_requests) USING (request_id) GROUP BY 1
),
t AS (
  SELECT time_bucket(INTERVAL 1 HOUR, started_at) AS hour_start, count(*) AS tries, count(*) FILTER (WHERE answers = 0) AS failed_tries
  FROM (SELECT symbol, started_at, count(fetch_id) AS answers FROM fetch_log GROUP BY 1, 2) GROUP BY 1
),
b AS (
  SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS hour_start, count(*) AS landed, count(*) FILTER (WHERE NOT ({COMPLETE_BAR_SQL})) AS incomplete,
         median((epoch_us(fetched_at) - epoch_us(ts)) / 1e6 - 60) AS median_delay, max((epoch_us(fetched_at) - epoch_us(ts)) / 1e6 - 60) AS max_delay
  FROM (SELECT DISTINCT ON (fetch_id, symbol, ts) * FROM vendor_bars) GROUP BY 1
)
SELECT hour_start, coalesce(requests, 0) AS requests, coalesce(rejected, 0) AS rejected, coalesce(tries, 0) AS tries,
       coalesce(failed_tries, 0) AS failed_tries, coalesce(landed, 0) AS landed, coalesce(incomplete, 0) AS incomplete, median_delay, max_delay
FROM r FULL JOIN t USING (hour_start) FULL JOIN b USING (hour_start)
"""

FIRST_LAKE_INGEST_SQL = f"""
WITH {LATEST_BARS_CTE},
wanted AS (
  SELECT DISTINCT symbol, period, bar_interval, as_of FROM fetch_requests
  WHERE symbol IN (SELECT symbol FROM trade_ticks) AND period IN ('1d', '5d') AND bar_interval IN ('1m', '5m')
),
days AS (SELECT symbol, date_col, row_number() OVER (PARTITION BY symbol ORDER BY date_col) AS nth FROM (SELECT DISTINCT symbol, date_col FROM latest)),
covered AS (
  SELECT DISTINCT d.symbol, w.bar_interval, d.date_col
  FROM days d JOIN wanted w USING (symbol)
  WHERE (period = '1d' AND date_col = as_of)
     OR (period = '5d' AND date_col <= as_of AND nth > (SELECT count(*) FROM days e WHERE e.symbol = d.symbol AND e.date_col <= w.as_of) - 5)
)
SELECT symbol, bar_interval, time_bucket(CASE bar_interval WHEN '1m' THEN INTERVAL 1 MINUTE ELSE INTERVAL 5 MINUTE END, ts) AS ts,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, sum(dividends) AS dividends, max(stock_splits) AS stock_splits, any_value(date_col) AS date_col
FROM latest JOIN covered USING (symbol, date_col)
GROUP BY 1, 2, 3
"""

FETCH_REQUEST_TRACE_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, requested_at, as_of FROM fetch_requests),
l AS (SELECT DISTINCT ON (line_id) * FROM fetch_log),
c AS (
  SELECT request_id, count(*) AS tries,
         arg_min(fetch_id, (started_at, line_id)) FILTER (WHERE status = 'ok' AND fetch_id IS NOT NULL) AS fetch_id,
         min(started_at) FILTER (WHERE status = 'ok' AND fetch_id IS NOT NULL) AS started_at
  FROM l GROUP BY request_id
),
b AS (SELECT DISTINCT fetch_id, symbol, ts FROM vendor_bars),
t AS (
  SELECT r.request_id, coalesce(tries, 0) AS tries, fetch_id, epoch_us(started_at) / 1e6 - epoch_us(requested_at) / 1e6 AS wait_seconds,
         (SELECT count(*) FROM b WHERE b.fetch_id = c.fetch_id) AS landed_bars,
         (SELECT count(*) FROM b WHERE b.fetch_id = c.fetch_id AND CAST(timezone('UTC', b.ts) AS DATE) = r.as_of) AS day_bars
  FROM r LEFT JOIN c USING (request_id)
)
SELECT *, CASE WHEN landed_bars > 0 THEN 'landed' WHEN fetch_id IS NOT NULL THEN 'lost' WHEN tries > 0 THEN 'failed' ELSE 'untried' END AS outcome
FROM t
"""
