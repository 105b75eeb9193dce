"""Date-partitioned Parquet zones: guarded writes, day reads, schema checks.

A zone is a Parquet dataset partitioned by ``date_col`` under one root.
Writes replace only the partitions present in the written frame (dynamic
partition overwrite), so rewriting one day leaves every other day intact.
Reads go through the root with a ``date_col`` predicate, which Spark turns
into partition pruning, instead of reading a leaf folder (which would lose
the partition column).
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.session import work_root

PARTITION_COLUMN = "date_col"


#: Session setting: further folders or schemes, comma-separated, that jobs may write zones to.
ALLOWED_ROOTS = "spark.marketlake.allowedRoots"


def allowed_roots_of(spark: SparkSession) -> list[str]:
    """Where jobs of this session may write: its shared work folder and the folders its setting names."""
    return [work_root(spark), *filter(None, spark.conf.get(ALLOWED_ROOTS, "").split(","))]


def check_target(df: DataFrame | None, root: str, allowed_roots: Sequence[str]) -> None:
    """Refuse a missing frame and a target outside the allowed roots."""
    if df is None:
        raise ValueError("refusing to write: no DataFrame given")
    if not any(_under(root, prefix) for prefix in allowed_roots):
        raise ValueError(f"refusing to write outside the allowed roots {list(allowed_roots)}: {root}")


def _under(path: str, prefix: str) -> bool:
    path, prefix = (re.sub("^file:/*", "/", p.strip()) for p in (path, prefix))
    if ".." in path.split("/"):
        return False
    return path.startswith(prefix) if prefix.endswith("/") else path == prefix or path.startswith(prefix + "/")


def write_partitions(df: DataFrame, root: str, partition_column: str) -> None:
    """Replace the partitions that ``df`` contains; an empty frame raises
    ``ValueError`` and changes nothing. The rows are kept on the executors'
    disks between the test and the write, so the frame is computed once."""
    rows = df.select("*").persist(StorageLevel.DISK_ONLY)
    try:
        if rows.isEmpty():
            raise ValueError(f"nothing to write to {root}: the DataFrame is empty")
        (
            rows.hint("rebalance", partition_column)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "snappy")
            .partitionBy(partition_column)
            .parquet(root)
        )
    finally:
        rows.unpersist()


def write_zone(
    df: DataFrame | None,
    root: str,
    allowed_roots: Sequence[str] | None = None,
    partition_column: str = PARTITION_COLUMN,
) -> None:
    """Write ``df`` as Snappy Parquet partitioned by ``partition_column``,
    replacing only the partitions it contains.

    Rows are gathered by date before writing, so small dates give few files;
    a large date is spread over several tasks. ``allowed_roots`` defaults to
    those of the session.
    """
    if allowed_roots is None and df is not None:
        allowed_roots = allowed_roots_of(df.sparkSession)
    check_target(df, root, allowed_roots or ())
    write_partitions(df, root, partition_column)


def read_zone(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def read_day(spark: SparkSession, root: str, day: dt.date, partition_column: str = PARTITION_COLUMN) -> DataFrame:
    """One day of a zone, read through the root so the partition filter prunes."""
    return read_zone(spark, root).where(F.col(partition_column) == F.lit(day).cast("date"))


# Lossless conversions accepted by ``read_with_schema``: stored type -> declared types.
_WIDENING = {
    T.ByteType: (T.ShortType, T.IntegerType, T.LongType, T.DoubleType),
    T.ShortType: (T.IntegerType, T.LongType, T.DoubleType),
    T.IntegerType: (T.LongType, T.DoubleType),
    T.FloatType: (T.DoubleType,),
    T.DateType: (T.TimestampType,),
    T.TimestampNTZType: (T.TimestampType,),
}


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if type(stored) is type(declared):
        return True
    return type(declared) in _WIDENING.get(type(stored), ())


def check_schema(stored: T.StructType, declared: T.StructType) -> None:
    """Raise ``ValueError`` naming the first declared column that is missing
    from ``stored`` or whose stored type does not convert without loss."""
    fields = {f.name.lower(): f for f in stored.fields}
    for want in declared.fields:
        have = fields.get(want.name.lower())
        if have is None:
            raise ValueError(f"column {want.name!r} is missing from the stored data")
        if not _compatible(have.dataType, want.dataType):
            raise ValueError(
                f"column {want.name!r} is stored as {have.dataType.simpleString()}, "
                f"which does not convert to {want.dataType.simpleString()} without loss"
            )


def stored_files(spark: SparkSession, path: str) -> DataFrame:
    """Path and length of every data file below ``path``; no content is read."""
    return spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")


#: Kinds of storage whose files Arrow can open on the executors.
ARROW_SCHEMES = ("file", "hdfs", "s3", "s3a", "s3n", "gs", "abfs", "abfss")


def _footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        layouts = []
        for path in paths:
            fs, name = pyarrow.fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@="))
            with fs.open_input_file(name) as file:
                layouts.append(str(pq.ParquetFile(file).schema).split("\n", 1)[1])  # its first line is an object's address
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(layouts, pa.string())], ["path", "layout"])


def check_files(spark: SparkSession, path: str, declared: T.StructType) -> list[T.StructType]:
    """Hold the schema of every Parquet file below ``path`` against ``declared``.

    Executors read the footers; on storage that only Spark can open, Spark is
    asked for the schema of one file after another, which takes longer. Files with the same layout count as one, so
    the driver sees one file of each layout, whose schema Spark then reads.
    Returns these schemas; raises ``ValueError`` with the column and a file that fails."""
    files = stored_files(spark, path).select("path")
    first = files.first()
    if first and first["path"].split(":")[0] in ARROW_SCHEMES:
        files = files.mapInArrow(_footers, "path string, layout string")
    else:
        files = files.withColumn("layout", F.col("path"))
    partitioned, schemas = spark.read.parquet(path).schema, []
    for row in files.groupBy("layout").agg(F.min("path").alias("path")).orderBy("path").collect():
        stored = spark.read.parquet(row["path"]).schema
        own = {f.name for f in stored}
        in_path = [f for f in partitioned if f.name not in own and f"/{f.name}=" in row["path"]]
        schemas.append(T.StructType([*stored, *in_path]))
        try:
            check_schema(schemas[-1], declared)
        except ValueError as error:
            raise ValueError(f"{error}: {row['path']}") from None
    return schemas


def read_with_schema(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read Parquet under a declared schema.

    The schemas of all files (from their footers, before any row is read) are
    checked against ``declared`` first; extra stored columns are dropped and
    compatible types are cast to the declared ones, also where files differ.
    """
    stored: dict[str, set] = {}
    for schema in check_files(spark, path, declared):
        for f in schema:
            stored.setdefault(f.name.lower(), set()).add(f.dataType)
    # where files differ, Parquet's reader widens each one's values to the declared type
    read_as = {}
    for f in declared:
        types = stored.get(f.name.lower(), set())
        read_as[f.name] = next(iter(types)) if len(types) == 1 else f.dataType
    rows = spark.read.schema(T.StructType([T.StructField(*f) for f in read_as.items()])).parquet(path)
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared])


def rewrite_day(
    rows: DataFrame,
    root: str,
    day: dt.date,
    allowed_roots: Sequence[str] | None = None,
    partition_column: str = PARTITION_COLUMN,
) -> None:
    """Replace one day of a zone with ``rows`` of that day; every other day
    stays as it is. An empty frame or a target outside the allowed roots is
    refused and changes nothing."""
    day_rows = rows.where(F.col(partition_column) == F.lit(day).cast("date"))
    write_zone(day_rows, root, allowed_roots, partition_column)


TARGET_FILE_BYTES = 128 * 1024 * 1024

#: Folder name and catalog value of the partition without a date.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _partition_spec(column: str, value: dt.date | None) -> str:
    return f"{column} = " + ("NULL" if value is None else f"DATE'{value}'")


def partition_locations(spark: SparkSession, table: str, partition_column: str = PARTITION_COLUMN) -> dict[dt.date | None, str]:
    """The folder of each date partition of a catalog table, as the catalog has it."""
    found = {}
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        name = row[0].split("=", 1)[1]
        value = None if name in (NULL_PARTITION, "null") else dt.date.fromisoformat(name)
        about = spark.sql(f"DESCRIBE TABLE EXTENDED {table} PARTITION ({_partition_spec(partition_column, value)})").collect()
        # the partition's own location comes before that of the table
        found[value] = next(r["data_type"] for r in about if r["col_name"] == "Location")
    return found


def compact_table(
    spark: SparkSession,
    table: str,
    new_root: str,
    target_bytes: int = TARGET_FILE_BYTES,
    partition_column: str = PARTITION_COLUMN,
) -> list:
    """Rewrite the partitions of a catalog table that hold more files than
    ``ceil(bytes / target_bytes)`` into that many files, then point each
    partition at its new folder.

    Files are counted by listing them; only those to be rewritten are opened.
    The rewrite is one job over the partitions that need it; rows are spread
    over each partition's file budget by a hash bucket, so no task writes
    more than one file per partition. Switching a partition's location is a
    catalog update, so readers of the table see either the old files or the
    new ones, never both. Old files are left in place. Returns the
    partition values that were rewritten.
    """
    budget = {}
    for value, location in partition_locations(spark, table, partition_column).items():
        try:
            files = stored_files(spark, location).agg(F.count("*").alias("files"), F.sum("length").alias("bytes")).first()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            continue  # the catalog keeps partitions whose folder is gone
        allowed = max(1, -(-(files["bytes"] or 0) // target_bytes))
        if files["files"] > allowed:
            budget[value] = allowed
    if not budget:
        return []
    # One row per partition to rewrite, built from the collected stats.
    plan = spark.createDataFrame(list(budget.items()), "_part date, _files int")
    day = F.col(partition_column)
    wanted = day.isin([d for d in budget if d is not None])
    table_df = spark.table(table).where(wanted | day.isNull() if None in budget else wanted)
    data_cols = [c for c in table_df.columns if c != partition_column]
    rows = table_df.join(F.broadcast(plan), table_df[partition_column].eqNullSafe(plan["_part"])).drop("_part")
    bucket = F.pmod(F.xxhash64(*data_cols), F.col("_files"))
    (
        rows.repartition(partition_column, bucket).drop("_files")
        .write.mode("overwrite").partitionBy(partition_column).parquet(new_root)
    )
    for value in budget:
        folder = NULL_PARTITION if value is None else str(value)
        spark.sql(
            f"ALTER TABLE {table} PARTITION ({_partition_spec(partition_column, value)}) "
            f"SET LOCATION '{new_root}/{partition_column}={folder}'"
        )
    spark.catalog.refreshTable(table)
    return list(budget)
