"""Access to the lake's landed tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VENDOR_BARS = "vendor_bars"
TRADE_TICKS = "trade_ticks"
QUOTE_TICKS = "quote_ticks"
FETCH_REQUESTS = "fetch_requests"
FETCH_LOG = "fetch_log"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one landed table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))
