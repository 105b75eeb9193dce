"""Tables that micro-batches add to, safe to repeat.

Each batch has its own folder in a table, ``batch=N``. Structured Streaming
repeats a batch whose end it has not recorded; the repetition writes the folder
anew, so nothing is lost or doubled, however far the first attempt came. What a
batch derives from stored rows it takes from batches up to its own, which makes
a repetition derive the same.

Nothing stored is ever changed. A batch that corrects earlier rows writes them
again, and readers take each key's rows from the last batch that wrote it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"
#: Rows that one task sorts or compares at a time, about.
ROWS_PER_TASK = 200_000


def write_batch(rows: DataFrame, root: str, batch_id: int, partition_column: str | None = None) -> None:
    """Make ``rows`` the content of a batch, whatever it held before."""
    writer = rows.write
    if partition_column:
        writer = rows.hint("rebalance", partition_column).write.partitionBy(partition_column)
    writer.mode("overwrite").parquet(f"{root}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType | str, until: int | None = None) -> DataFrame:
    """Rows of all batches, or of those up to ``until``, with their ``batch``; none if nothing is stored."""
    fields = T.StructType.fromDDL(schema).fields if isinstance(schema, str) else schema.fields
    schema = T.StructType([*fields, T.StructField(BATCH, T.LongType())])
    try:
        rows = spark.read.schema(schema).parquet(root)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return rows if until is None else rows.where(F.col(BATCH) <= until)


def in_partitions_of(stored: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """Stored rows on the days (or other partitions) that ``rows`` touch; only these are read."""
    # One value per touched partition: few and small.
    values = [r[0] for r in rows.select(column).distinct().collect()]
    wanted = F.col(column).isin(*[v for v in values if v is not None])
    return stored.where(wanted | F.col(column).isNull() if None in values else wanted)


def tasks_for(*frames: DataFrame) -> int:
    """How many tasks to deal the rows of ``frames`` to, so that a task's share does not grow with them."""
    return 1 + sum(f.count() for f in frames) // ROWS_PER_TASK


def unseen(rows: DataFrame, stored: Sequence[DataFrame], key: str, partition_column: str) -> DataFrame:
    """One row for each key that is in none of the ``stored`` tables. The key determines the partition.

    Rows are dealt out by key before copies are dropped, as dropping them sorts all rows of a task."""
    earlier = [in_partitions_of(table, rows, partition_column).select(key) for table in stored]
    tasks = tasks_for(rows, *earlier)
    rows = rows.repartition(tasks, key).dropDuplicates([key])
    for keys in earlier:
        rows = rows.join(keys.repartition(tasks, key), key, "left_anti")
    return rows


def current(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows that the last batch to write their key has written. ``keys`` may
    be wider than a row's own key if batches rewrite all rows of it, such as a symbol's day."""
    last = rows.groupBy(*keys).agg(F.max(BATCH).alias(BATCH))
    return rows.join(last, [*keys, BATCH], "left_semi").select(*[c for c in rows.columns if c != BATCH])
