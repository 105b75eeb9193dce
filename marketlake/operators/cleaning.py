"""Cleaning and auditing of landed vendor bars.

The landing is append-only: one (symbol, ts) arrives several times (partial
bars, corrections, retried fetches, backfills) and rows may be incomplete.
All operators here are DataFrame -> DataFrame and use aggregations with
map-side combine, so exact copies collapse before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.quality import is_complete
from marketlake.functions.timeutil import utc_date

BAR_VALUES = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]
PRICES = ["open", "high", "low", "close"]
RAW_BAR_COLUMNS = [
    "symbol", "ts", *BAR_VALUES, "fetch_id", "fetched_at", "date_col",
]


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with NULL or NaN in any column; infinities stay."""
    return df.where(is_complete(df))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Distinct over all columns."""
    return df.dropDuplicates()


def require_partition_date(df: DataFrame, column: str = "date_col") -> DataFrame:
    """Keep rows that carry a partition date."""
    return df.where(F.col(column).isNotNull())


def clean_bars(df: DataFrame) -> DataFrame:
    """The cleaner as deployed: drop incomplete rows, then exact repeats, then
    rows without a partition date. No price or volume checks, so revised
    bars and retried fetches keep one row per distinct version.
    """
    return df.transform(drop_incomplete).transform(drop_duplicates).transform(require_partition_date)


def stamp_partition_date(df: DataFrame, run_date=None, column: str = "date_col") -> DataFrame:
    """Set the partition date: the UTC date of ``ts`` by default, or a fixed
    run date (the landing date) when ``run_date`` is given."""
    value = utc_date("ts") if run_date is None else F.lit(run_date).cast("date")
    return df.withColumn(column, value)


def latest_complete_versions(df: DataFrame) -> DataFrame:
    """One row per (symbol, ts): of the complete rows, the one with the
    latest (fetched_at, fetch_id). Uses max over a struct, which aggregates
    partially on the map side instead of sorting a window.
    """
    rest = [c for c in df.columns if c not in ("symbol", "ts", "fetched_at", "fetch_id")]
    latest = (
        drop_incomplete(df)
        .groupBy("symbol", "ts")
        .agg(F.max(F.struct("fetched_at", "fetch_id", *rest)).alias("_v"))
    )
    return latest.select("symbol", "ts", "_v.*").select(*df.columns)


def latest_bar_revision(df: DataFrame) -> DataFrame:
    """The cleaned bar series: one final complete version of every bar,
    dated by the UTC date of its minute."""
    return stamp_partition_date(latest_complete_versions(df))


def quarantine_reason(df: DataFrame) -> Column:
    """First rule a landed bar breaks, or NULL when it is accepted."""
    o, h, lo, c = (F.col(x) for x in PRICES)
    return (
        F.when(~is_complete(df), F.lit("incomplete"))
        .when((o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0), F.lit("nonpositive_price"))
        .when((h < lo) | (o < lo) | (o > h) | (c < lo) | (c > h), F.lit("inconsistent_range"))
        .when(F.col("volume") < 0, F.lit("negative_volume"))
    )


def with_quarantine_reason(df: DataFrame) -> DataFrame:
    return df.withColumn("reason", quarantine_reason(df))


def bar_quality_report(df: DataFrame) -> DataFrame:
    """Quality counts per symbol and UTC bar date.

    Three aggregation levels: distinct rows (copies collapse map-side),
    then per (symbol, ts), then per (symbol, date).
    """
    complete = is_complete(df)
    values = F.struct(*BAR_VALUES)
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    rows = rows.select(
        "symbol", "ts", "fetched_at", "_copies",
        complete.alias("_complete"),
        values.alias("_values"),
        (F.col("high") < F.col("low")).alias("_hbl"),
        (F.col("low") <= 0).alias("_nonpos_low"),
        (F.col("volume") == 0).alias("_zero_vol"),
    )

    def n_if(cond: str) -> Column:
        return F.sum(F.when(F.col(cond), F.col("_copies")).otherwise(0))

    per_bar = rows.groupBy("symbol", "ts").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        n_if("_complete").alias("complete_rows"),
        F.count_distinct(F.when(F.col("_complete"), F.col("_values"))).alias("versions"),
        n_if("_hbl").alias("high_below_low"),
        n_if("_nonpos_low").alias("nonpositive_low"),
        n_if("_zero_vol").alias("zero_volume"),
        F.min("fetched_at").alias("first_fetched_at"),
    )
    per_bar = per_bar.withColumn("bar_date", utc_date("ts")).withColumn(
        "_late", utc_date("first_fetched_at") > F.col("bar_date")
    )
    return per_bar.groupBy("symbol", "bar_date").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum(F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated"),
        F.count(F.lit(1)).cast("long").alias("bars"),
        F.sum(F.col("rows") - F.col("complete_rows")).cast("long").alias("incomplete"),
        F.count(F.when(F.col("versions") > 1, 1)).cast("long").alias("revised"),
        F.sum("high_below_low").cast("long").alias("high_below_low"),
        F.sum("nonpositive_low").cast("long").alias("nonpositive_low"),
        F.sum("zero_volume").cast("long").alias("zero_volume"),
        F.count(F.when(F.col("_late"), 1)).cast("long").alias("late"),
    )


def revision_audit(df: DataFrame) -> DataFrame:
    """Bars delivered with differing values among their complete rows: the
    number of versions, and close and volume of the first and last delivery.
    """
    order = F.struct("fetched_at", "fetch_id")
    picked = F.struct("fetched_at", "close", "volume")
    audit = (
        drop_incomplete(df)
        .groupBy("symbol", "ts")
        .agg(
            F.count_distinct(F.struct(*BAR_VALUES)).alias("versions"),
            F.min_by(picked, order).alias("_first"),
            F.max_by(picked, order).alias("_last"),
        )
        .where(F.col("versions") >= 2)
    )
    return audit.select(
        "symbol", "ts",
        F.col("versions").cast("long").alias("versions"),
        F.col("_first.fetched_at").alias("first_fetched_at"),
        F.col("_last.fetched_at").alias("last_fetched_at"),
        F.col("_first.close").alias("first_close"),
        F.col("_last.close").alias("last_close"),
        F.col("_first.volume").alias("first_volume"),
        F.col("_last.volume").alias("last_volume"),
    )
