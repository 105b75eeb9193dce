"""Window primitives that stay bounded when one key holds a large share of rows.

A plain ``Window.partitionBy(symbol)`` sends a symbol's whole history to one
task. The helpers here split each key into time chunks, run the window per
(key, chunk), and stitch chunks together with small per-chunk summaries:

* ``with_lookback_halo`` copies the last ``k`` rows before every chunk into
  it, so row frames of up to ``k`` preceding rows are exact.
* ``carry_forward`` gives the last non-null value at or before each row over
  the key's whole history (as-of joins, tick tests).
* ``running_total`` sums a value up to each row.
* ``next_in_group`` gives the next row's value inside a group, crossing chunks.
* ``top_k_per_group`` ranks inside a group in two salted phases.

Summaries hold one row per (key, chunk), so they grow with time span, not
with rows per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"
HALO = "_halo"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def with_lookback_halo(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk: Column,
    k: int,
) -> DataFrame:
    """Add ``_chunk`` and ``_halo`` columns plus, for every (keys, chunk), copies
    of the ``k`` rows that precede the chunk's first row in ``order_by`` order.

    ``chunk`` must be non-decreasing in ``order_by`` within a key (a time
    bucket of the ordering column). A window partitioned by (*keys, _chunk)
    and ordered by ``order_by`` then sees, for every original row, the same
    ``k`` preceding rows it would see over the key's whole history. Drop the
    rows with ``_halo`` true afterwards.
    """
    keys = list(keys)
    base = df.withColumn(CHUNK, chunk).withColumn(HALO, F.lit(False))
    # The last k rows of every chunk: no earlier row can be among the k
    # rows preceding a later chunk.
    desc = Window.partitionBy(*keys, CHUNK).orderBy(*[F.col(c).desc() for c in order_by])
    tails = base.withColumn("_rn", F.row_number().over(desc)).where(F.col("_rn") <= k)
    counts = tails.groupBy(*keys, CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    # _before: tail rows of the key in earlier chunks; strictly increasing per key.
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # Position of each tail row among all tail rows of the key (1-based).
    pos = tails.join(counts, [*keys, CHUNK]).withColumn(
        "_pos", F.col("_before") + F.col("_n") - F.col("_rn") + 1
    )
    # A tail row at position p belongs to the halo of the chunk c with
    # _before(c) in [p, p + k - 1].
    pos = pos.withColumn("_target", F.explode(F.sequence(F.col("_pos"), F.col("_pos") + (k - 1))))
    targets = counts.select(*keys, F.col(CHUNK).alias("_target_chunk"), F.col("_before").alias("_target"))
    halo = (
        pos.join(targets, [*keys, "_target"])
        .withColumn(CHUNK, F.col("_target_chunk"))
        .withColumn(HALO, F.lit(True))
        .select(*base.columns)
    )
    return base.unionByName(halo)


def carry_forward(
    df: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order_by: Sequence[str | Column],
    value: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row, ordering
    rows by ``order_by`` within ``keys`` across all chunks.

    ``chunk`` must be non-decreasing in ``order_by``. Each (keys, chunk) is
    windowed on its own; a per-chunk summary carries the last value into
    later chunks.
    """
    keys = list(keys)
    order = _cols(order_by)
    base = df.withColumn(CHUNK, chunk).withColumn("_val", value)
    w = Window.partitionBy(*keys, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = base.withColumn("_local", F.last("_val", ignorenulls=True).over(w))
    has = F.col("_val").isNotNull()
    summary = base.groupBy(*keys, CHUNK).agg(
        F.max_by(F.when(has, F.col("_val")), F.when(has, F.struct(*order))).alias("_chunk_last")
    )
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *keys, CHUNK, F.last("_chunk_last", ignorenulls=True).over(earlier).alias("_carry_in")
    )
    return (
        local.join(summary, [*keys, CHUNK])
        .withColumn(out, F.coalesce(F.col("_local"), F.col("_carry_in")))
        .drop("_val", "_local", "_carry_in", CHUNK)
    )


def running_total(
    df: DataFrame, keys: Sequence[str], chunk: Column, order_by: Sequence[str | Column], value: Column, out: str
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows of the keys up to each
    row in ``order_by`` order, itself included.

    ``chunk`` must be non-decreasing in ``order_by``, which must be a total
    order. Each (keys, chunk) is summed on its own and starts from the sum of
    the chunks before it.
    """
    keys = list(keys)
    base = df.withColumn(CHUNK, chunk).withColumn("_val", value)
    local = Window.partitionBy(*keys, CHUNK).orderBy(*_cols(order_by)).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    sums = base.groupBy(*keys, CHUNK).agg(F.sum("_val").alias("_sum"))
    sums = sums.select(*keys, CHUNK, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    return (
        base.withColumn("_local", F.sum("_val").over(local)).join(sums, [*keys, CHUNK])
        .withColumn(out, F.col("_start") + F.col("_local")).drop("_val", "_local", "_start", CHUNK)
    )


def next_in_group(
    df: DataFrame,
    group: Sequence[str],
    chunk: Column,
    order_by: Sequence[str | Column],
    value: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: ``value`` of the next row in ``order_by`` order within
    ``group`` (NULL on the group's last row), windowing per (group, chunk).
    """
    group = list(group)
    order = _cols(order_by)
    base = df.withColumn(CHUNK, chunk).withColumn("_val", value)
    w = Window.partitionBy(*group, CHUNK).orderBy(*order)
    local = base.withColumn("_local_next", F.lead("_val").over(w)).withColumn(
        "_is_last", F.lead(F.lit(1)).over(w).isNull()
    )
    summary = base.groupBy(*group, CHUNK).agg(F.min_by("_val", F.struct(*order)).alias("_first"))
    later = Window.partitionBy(*group).orderBy(CHUNK)
    summary = summary.select(*group, CHUNK, F.lead("_first").over(later).alias("_next_chunk_first"))
    return (
        local.join(summary, [*group, CHUNK])
        .withColumn(
            out,
            F.when(F.col("_is_last"), F.col("_next_chunk_first")).otherwise(F.col("_local_next")),
        )
        .drop("_val", "_local_next", "_is_last", "_next_chunk_first", CHUNK)
    )


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt: Column,
    salt_buckets: int = 64,
    rank_col: str | None = None,
) -> DataFrame:
    """The first ``k`` rows of every group in ``order`` (a total order).

    Phase one ranks inside (group, salt bucket), so a hot group is spread
    over ``salt_buckets`` tasks; phase two ranks the at most
    ``k * salt_buckets`` survivors of each group.
    """
    group = list(group)
    bucketed = df.withColumn("_salt", F.pmod(salt, F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    partial = bucketed.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    ranked = partial.withColumn("_r2", F.row_number().over(w2)).where(F.col("_r2") <= k)
    if rank_col:
        ranked = ranked.withColumn(rank_col, F.col("_r2").cast("int"))
    return ranked.drop("_salt", "_r1", "_r2")


def exact_median(df: DataFrame, keys: Sequence[str], value: str, width: int) -> DataFrame:
    """Median of an integer column for each key: the mean of the middle two for an even number.

    Counts in steps of ``width`` show which steps hold the middle; only their
    values are put in order, so no task sorts all values of a large key."""
    step = F.floor(F.col(value) / width).alias("_step")
    counts = df.groupBy(*keys, step).agg(F.count("*").alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_step"))
    total = F.sum("_n").over(Window.partitionBy(*keys))
    low, high = F.floor((total + 1) / 2).alias("_low"), (F.floor(total / 2) + 1).alias("_high")
    middle = counts.select(*keys, "_step", (upto - F.col("_n")).alias("_before"), upto.alias("_upto"), low, high)
    middle = middle.where((F.col("_upto") >= F.col("_low")) & (F.col("_before") < F.col("_high"))).drop("_upto")
    values = df.select(*keys, value, step).join(middle, [*keys, "_step"]).groupBy(*keys, "_step", "_before", "_low", "_high", value).agg(F.count("*").alias("_n"))
    until = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_step").orderBy(value))
    values = values.withColumn("_until", until)
    hits = sum(F.when((F.col("_until") >= F.col(r)) & (F.col("_until") - F.col("_n") < F.col(r)), 1).otherwise(0) for r in ("_low", "_high"))
    return values.groupBy(*keys).agg((F.sum(F.col(value) * hits) / 2).alias("median"))
