"""Structured Streaming jobs over landed files.

Each job reads a folder of Parquet files as a file stream, processes what
has arrived since its last run (``trigger(availableNow=True)``, optionally
capped per micro-batch) and records progress in its checkpoint folder, so a
stopped job resumes where it left off. Results are kept in tables with a
folder for each micro-batch (``store``), which makes a repeated batch
harmless: no input is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.timeutil import MICROS_PER_MINUTE, floor_ts, utc_date
from marketlake.operators import microstructure as ms
from marketlake.operators.bars import bars_from_prints, clean_prints
from marketlake.operators.cleaning import latest_complete_versions
from marketlake.session import work_root
from marketlake.sources import lake, warehouse
from marketlake.sources.vendor import BAR_COLUMNS, validate_requests
from marketlake.streaming import store


def read_stream(spark: SparkSession, landing: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def run_available(stream: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None]) -> None:
    """Process everything landed so far in micro-batches, then stop."""
    work_root(stream.sparkSession)
    query = (
        stream.writeStream.foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------- landing

def land_to_raw(
    spark: SparkSession, landing: str, raw_root: str, checkpoint: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    """Append landed vendor bar files to the raw zone partitioned by
    ``date_col`` (kept as given; NULL is its own partition).

    The file sink commits each micro-batch in its metadata log together with
    the checkpoint, so after a restart every source row is in the zone once.
    """
    stream = read_stream(spark, landing, schema, max_files)
    query = (
        stream.writeStream.format("parquet")
        .option("path", raw_root)
        .option("checkpointLocation", checkpoint)
        .partitionBy("date_col")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(raw_root)


# ---------------------------------------------------------------- trades

def dedupe_trades(
    spark: SparkSession, landing: str, out_root: str, checkpoint: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    """Write each trade_id once, with its row's values, however late the
    re-delivery comes. The output table itself is the dedupe state: a batch
    writes only trade ids that no earlier batch has written on their trade date."""
    stored = T.StructType([*schema.fields, T.StructField("trade_date", T.DateType())])

    def batch(df: DataFrame, batch_id: int) -> None:
        earlier = store.read_batches(spark, out_root, stored, batch_id - 1)
        new = store.unseen(df.withColumn("trade_date", utc_date("ts")), [earlier], "trade_id", "trade_date")
        store.write_batch(new, out_root, batch_id, "trade_date")

    run_available(read_stream(spark, landing, schema, max_files), checkpoint, batch)
    return store.read_batches(spark, out_root, stored).select(*schema.names)


_PRINTS = "trade_id bigint, symbol string, ts timestamp, price double, size bigint, day date"
_QUOTES = "quote_id bigint, symbol string, ts timestamp, bid double, ask double, day date"
_BARS = (
    "symbol string, ts timestamp, open double, high double, low double, close double, volume bigint, trades bigint, day date"
)


def minute_bars(
    spark: SparkSession, landing: str, lake_root: str, checkpoint: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    """Keep one-minute trade bars current as prints arrive, late ones too.

    Each batch stores its clean prints, then builds the bars of the
    (symbol, minute) keys it touches anew from all prints stored so far.
    """
    prints_root, bars_root = f"{lake_root}/prints", f"{lake_root}/bars"
    minute = floor_ts("ts", MICROS_PER_MINUTE).alias("minute")

    def batch(df: DataFrame, batch_id: int) -> None:
        store.write_batch(clean_prints(df).withColumn("day", utc_date("ts")), prints_root, batch_id, "day")
        prints = store.read_batches(spark, prints_root, _PRINTS, batch_id)
        new = prints.where(F.col(store.BATCH) == batch_id)
        touched = new.select("day", "symbol", minute).distinct()
        same_days = store.in_partitions_of(prints, new, "day").select("*", minute)
        bars = bars_from_prints(clean_prints(same_days.join(touched, ["day", "symbol", "minute"], "left_semi")))
        store.write_batch(bars.withColumn("day", utc_date("ts")), bars_root, batch_id, "day")

    run_available(read_stream(spark, landing, schema, max_files), checkpoint, batch)
    return store.current(store.read_batches(spark, bars_root, _BARS), ["day", "symbol", "ts"]).drop("day")


# ---------------------------------------------------------------- quotes

def latest_quotes(
    spark: SparkSession, landing: str, table_root: str, checkpoint: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    """Per symbol, the usable quote with the largest (ts, quote_id) seen so
    far; a late quote with a smaller key never replaces a newer one. A batch
    stores one quote for each of its symbols."""
    cols = ["symbol", "quote_id", "ts", "bid", "ask", "bid_size", "ask_size", "venue"]

    def latest(quotes: DataFrame) -> DataFrame:
        last = quotes.groupBy("symbol").agg(F.max_by(F.struct(*cols[1:]), F.struct("ts", "quote_id")).alias("q"))
        return last.select("symbol", "q.*")

    def batch(df: DataFrame, batch_id: int) -> None:
        store.write_batch(latest(ms.usable_quotes(df, cols)), table_root, batch_id)

    run_available(read_stream(spark, landing, schema, max_files), checkpoint, batch)
    return latest(store.read_batches(spark, table_root, T.StructType([schema[c] for c in cols])))


# ---------------------------------------------------------------- requests

_ROUTED = "request_id bigint, symbol string, as_of date, reject_reason string"


def route_requests(
    spark: SparkSession,
    landing: str,
    lake_root: str,
    checkpoint: str,
    schema: T.StructType,
    symbols: DataFrame,
    max_files: int | None = None,
) -> DataFrame:
    """Validate requests as they arrive: valid ones go to the work queue,
    rejected ones to the quarantine with their reason, each request_id once
    across both tables and across restarts. Both are partitioned by the day
    asked for, so a batch compares itself only with earlier requests for its days."""
    queue_root, quarantine_root = f"{lake_root}/queue", f"{lake_root}/quarantine"
    columns = ["request_id", "symbol", "as_of", "reject_reason"]

    def batch(df: DataFrame, batch_id: int) -> None:
        earlier = [store.read_batches(spark, root, _ROUTED, batch_id - 1) for root in (queue_root, quarantine_root)]
        checked = store.unseen(validate_requests(df, symbols).select(*columns), earlier, "request_id", "as_of").persist()
        store.write_batch(checked.where(F.col("reject_reason").isNull()), queue_root, batch_id, "as_of")
        store.write_batch(checked.where(F.col("reject_reason").isNotNull()), quarantine_root, batch_id, "as_of")
        checked.unpersist()

    run_available(read_stream(spark, landing, schema, max_files), checkpoint, batch)
    queue, quarantine = (store.read_batches(spark, root, _ROUTED) for root in (queue_root, quarantine_root))
    return queue.unionByName(quarantine).select(*columns)


# ---------------------------------------------------------------- bars refresh

def hourly_refresh(
    spark: SparkSession,
    landing: str,
    lake_root: str,
    checkpoint: str,
    schema: T.StructType,
    features_table: str,
    build_features: Callable[[DataFrame], DataFrame],
    feature_schema: T.StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Process landed vendor bars since the last run and rebuild the cleaned
    and feature rows of every event day the new rows touch.

    Each batch is stored under its own batch folder of the raw zone
    (overwritten if the batch is replayed), partitioned by event date. The
    touched days are then rebuilt whole from all raw rows of those days:
    one final complete version per bar, and the daily features.
    """
    raw_root, cleaned_root = f"{lake_root}/raw", f"{lake_root}/cleaned"
    warehouse.ensure_table(spark, features_table, feature_schema, f"{lake_root}/features")

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = df.withColumn("event_date", utc_date("ts"))
        rows.write.mode("overwrite").partitionBy("event_date").parquet(f"{raw_root}/batch={batch_id}")
        days = [r[0] for r in rows.select("event_date").distinct().collect()]
        if not days:
            return
        raw = spark.read.parquet(raw_root).where(F.col("event_date").isin(*days)).drop("event_date", "batch")
        cleaned = latest_complete_versions(raw).withColumn("date_col", utc_date("ts")).select(*BAR_COLUMNS)
        cleaned = cleaned.checkpoint(eager=True)
        if cleaned.isEmpty():
            return
        lake.write_zone(cleaned, cleaned_root)
        day_rows = lake.read_zone(spark, cleaned_root).where(F.col("date_col").isin(*days)).select(*BAR_COLUMNS)
        warehouse.load_days(spark, features_table, build_features(day_rows))

    run_available(read_stream(spark, landing, schema, max_files), checkpoint, batch)
    spark.catalog.recoverPartitions(features_table)
    return spark.table(features_table)


# ---------------------------------------------------------------- trade direction

_LINE = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
])


def _as_line(df: DataFrame, kind: str) -> DataFrame:
    if kind == "T":
        return df.select(
            F.lit("T").alias("kind"), F.col("trade_id").alias("id"), "symbol", "ts", "price", "size",
            F.lit(None).cast("double").alias("bid"), F.lit(None).cast("double").alias("ask"),
        )
    return df.select(
        F.lit("Q").alias("kind"), F.col("quote_id").alias("id"), "symbol", "ts",
        F.lit(None).cast("double").alias("price"), F.lit(None).cast("long").alias("size"), "bid", "ask",
    )


_LABELS = "trade_id bigint, symbol string, ts timestamp, price double, size bigint, direction int, day date"
_IMBALANCE = (
    "symbol string, bucket_start timestamp, buy_volume bigint, sell_volume bigint, net_volume bigint, imbalance double, day date"
)
_LAST_PRINT = "symbol string, day date, last struct<price: double, tick: int>"
_LAST_QUOTE = "symbol string, day date, last struct<quote_id: bigint, bid: double, ask: double>"


def trade_direction(
    spark: SparkSession,
    trade_landing: str,
    quote_landing: str,
    lake_root: str,
    checkpoint: str,
    trade_schema: T.StructType,
    quote_schema: T.StructType,
    max_files: int | None = None,
    lag_micros: int = ms.QUOTE_LAG_MICROS,
) -> tuple[DataFrame, DataFrame]:
    """Lee-Ready labels and five-minute imbalance kept current from the
    trade and quote streams, read as one unioned stream.

    Each batch stores its prints (by trade day) and quotes (by the day their
    lagged time falls on). It can only change labels from the earliest day it
    touches for each symbol, so only those days are labelled again, resuming the
    direction scan from a small state for each symbol and day: the last print's
    price and tick, and the last quote. Returns (labels, imbalance).
    """
    prints_root, quotes_root = f"{lake_root}/prints", f"{lake_root}/quotes"
    labels_root, imbalance_root = f"{lake_root}/labels", f"{lake_root}/imbalance"
    last_print_root, last_quote_root = f"{lake_root}/last_print", f"{lake_root}/last_quote"
    line = _as_line(read_stream(spark, trade_landing, trade_schema, max_files), "T").unionByName(
        _as_line(read_stream(spark, quote_landing, quote_schema, max_files), "Q")
    )
    quote_day = utc_date(F.timestamp_micros(F.unix_micros("ts") + F.lit(lag_micros)))

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        trades = df.where(F.col("kind") == "T").withColumnRenamed("id", "trade_id")
        quotes = df.where(F.col("kind") == "Q").withColumnRenamed("id", "quote_id")
        tasks = store.tasks_for(df)
        trades, quotes = trades.repartition(tasks, "trade_id"), quotes.repartition(tasks, "quote_id")  # copies meet in a task
        store.write_batch(clean_prints(trades).withColumn("day", utc_date("ts")), prints_root, batch_id, "day")
        store.write_batch(ms.usable_quotes(quotes).withColumn("day", quote_day), quotes_root, batch_id, "day")
        df.unpersist()

        prints = store.read_batches(spark, prints_root, _PRINTS, batch_id)
        quotes = store.read_batches(spark, quotes_root, _QUOTES, batch_id)
        touched = prints.select("symbol", "day", store.BATCH).union(quotes.select("symbol", "day", store.BATCH))
        # one row for each symbol of the batch
        starts = touched.where(F.col(store.BATCH) == batch_id).groupBy("symbol").agg(F.min("day").alias("start")).checkpoint()
        first_day = starts.agg(F.min("start")).first()[0]
        if first_day is None:
            return

        def since_start(rows: DataFrame) -> DataFrame:
            return rows.where(F.col("day") >= F.lit(first_day)).join(starts, "symbol").where("day >= start").drop("start", store.BATCH)

        def before_start(root: str, schema: str) -> DataFrame:
            states = store.read_batches(spark, root, schema, batch_id - 1).join(starts, "symbol").where("day < start")
            return states.groupBy("symbol").agg(F.max_by("last", F.struct("day", store.BATCH)).alias("last"))

        last_print = before_start(last_print_root, _LAST_PRINT).select(
            "symbol", F.col("last.price").alias("seed_px"), F.col("last.tick").alias("seed_sign")
        )
        last_quote = before_start(last_quote_root, _LAST_QUOTE).withColumnRenamed("last", "seed_q")
        seed = starts.select("symbol").join(last_print, "symbol", "left").join(last_quote, "symbol", "left")
        prints, quotes = since_start(prints).drop("day"), since_start(quotes)
        tasks = store.tasks_for(prints, quotes)
        labels = ms.lee_ready_with_quote(prints, quotes, lag_micros, seed=seed, tasks=tasks).withColumn("day", utc_date("ts"))
        labels = labels.select("trade_id", "symbol", "ts", "price", "size", "direction", "day", "tick").checkpoint()
        store.write_batch(labels.drop("tick"), labels_root, batch_id, "day")
        store.write_batch(ms.trade_imbalance(labels).withColumn("day", utc_date("bucket_start")), imbalance_root, batch_id, "day")
        last_print = F.max_by(F.struct(F.round("price", ms.PRICE_DECIMALS).alias("price"), "tick"), F.struct("ts", "trade_id"))
        store.write_batch(labels.groupBy("symbol", "day").agg(last_print.alias("last")), last_print_root, batch_id)
        last_quote = F.max_by(F.struct("quote_id", "bid", "ask"), F.struct("ts", "quote_id"))
        # dealt out first, as a task sorts its quotes to find the last ones
        lasts = quotes.repartition(tasks, "quote_id").groupBy("symbol", "day").agg(last_quote.alias("last"))
        store.write_batch(lasts, last_quote_root, batch_id)

    run_available(line, checkpoint, batch)
    # a batch writes whole days of a symbol
    labels, imbalance = (
        store.current(store.read_batches(spark, root, schema), ["symbol", "day"]).drop("day")
        for root, schema in ((labels_root, _LABELS), (imbalance_root, _IMBALANCE))
    )
    return labels, imbalance
