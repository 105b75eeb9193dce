"""The feature warehouse: catalog tables partitioned by date, loaded
idempotently per day and queried with parameterised SQL.

Loads write to the table's location with dynamic partition overwrite, so
reloading a day replaces exactly that day's partition. ``write_jdbc``
loads the same rows into an external database for SQL users outside Spark.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.sources.lake import write_partitions


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    root: str,
    partition_column: str = "date_col",
) -> None:
    """Create a partitioned Parquet table at ``root`` unless it exists. The
    partition column goes last, as Spark stores it."""
    fields = [f for f in schema.fields if f.name != partition_column] + [schema[partition_column]]
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({cols}) USING parquet "
        f"PARTITIONED BY (`{partition_column}`) LOCATION '{root}'"
    )


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    raise ValueError(f"table {name} has no location")


def load_days(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Replace the partitions of ``name`` present in ``df`` with its rows.

    The rows are written to the table's location with dynamic partition
    overwrite (only the partitions in ``df`` are replaced), then the catalog
    picks up new partitions. An empty frame is an error and changes nothing.
    """
    columns = spark.table(name).columns
    write_partitions(df.select(*columns), table_location(spark, name), columns[-1])
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def query(spark: SparkSession, sql: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Run parameterised SQL (named ``:markers``) over the warehouse tables."""
    return spark.sql(sql, args=dict(args or {}))


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Append rows to an external database table over JDBC."""
    df.write.mode("append").jdbc(url, table, properties=dict(properties or {}))


def _equal(old: Column, new: Column, kind: T.DataType, tolerance: float) -> Column:
    """Null, NaN and infinities equal themselves; other floats may differ by the tolerance."""
    same = old.eqNullSafe(new)
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        same = same | F.coalesce(F.abs(old - new) <= tolerance, F.lit(False)) & ~F.isnan(old) & ~F.isnan(new)
    return same


def changed_rows(before: DataFrame, after: DataFrame, keys: Sequence[str], tolerance: float = 1e-6) -> DataFrame:
    """Rows of ``after`` whose key ``before`` lacks (``change`` is `insert`) or
    holds with another value in some column (`update`), keys first. Keys are unique and not null."""
    values = [c for c in after.columns if c not in keys]
    old = before.select(*keys, F.struct(*values).alias("_old"))
    same = reduce(lambda a, b: a & b, (_equal(F.col(f"_old.{c}"), F.col(c), after.schema[c].dataType, tolerance) for c in values))
    change = F.when(F.col("_old").isNull(), "insert").when(~same, "update")
    return after.join(old, list(keys), "left").withColumn("change", change).where("change is not null").select(*keys, "change", *values)


def merge_changes(table: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A table with exported changes put in by key; doing so again changes nothing."""
    kept = table.join(changes.select(*keys), list(keys), "left_anti")
    return kept.unionByName(changes.select(*table.columns))
