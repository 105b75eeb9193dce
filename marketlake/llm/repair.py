"""Repair of conversations whose log was damaged.

A whole conversation is an optional system turn, then user and assistant in
turn. Rows that are blank or repeat an earlier one are deleted; others may be
kept, given another role or deleted, and missing turns are inserted with an
empty text. The cheapest edits are found by Hirschberg's divide and conquer:
what stands before the middle of a conversation is summed up forwards and what
stands after it backwards, each as four costs, one for each role that may have
spoken last. Where both meet at the least cost the conversation is cut, and
either half is solved alike. So a task holds one byte for each row of the
conversation at hand, whatever its length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import new_run_dir

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What an undeleted row costs in addition if its text breaks off.
TRUNCATED_COST = 3

_WHITE = " \t\n\x0b\x0c\r"
#: Who spoke last: no one, system, user or assistant, as an index; and who may speak then.
_FOLLOWERS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_MISSING = ("user", "user", "assistant", "user")
_INSERTED = (2, 2, 3, 2)
#: Inserts that complete a conversation.
_ENDINGS = ("", INSERT * 2, INSERT, "")
_COMPLETE = tuple(COSTS[INSERT] * len(e) for e in _ENDINGS)
#: From any state one gets on as well as from any other for less than this.
_HOPELESS = 12
#: State of a row: its initial, and whether it is whole, breaks off or must go.
_INITIALS = "sua-"
_WHOLE, _BREAKS_OFF, _MUST_GO = 0, 4, 8


@lru_cache(maxsize=None)
def _ways(row: int, before: int) -> dict[int, tuple[int, str]]:
    """For each state after a row the cheapest edits, and of these the first by letters."""
    fault, initial = row & 12, _INITIALS[row & 3]
    extra = TRUNCATED_COST if fault == _BREAKS_OFF else 0
    ways: dict[int, tuple[int, str]] = {}
    for inserts in range(3):
        steps = {DELETE: (before, 0)}
        if fault != _MUST_GO:
            steps[REROLE] = (_INSERTED[before], extra)
            if initial in _FOLLOWERS[before]:
                steps[KEEP] = (_FOLLOWERS[before][initial], extra)
        for letter, (after, more) in steps.items():
            way = (inserts * COSTS[INSERT] + COSTS[letter] + more, INSERT * inserts + letter)
            ways[after] = min(way, ways.get(after, way))
        before = _INSERTED[before]
    return ways


@lru_cache(maxsize=None)
def _forward(states: tuple, row: int) -> tuple:
    """One row further: for each state its cost above the least, and the rank of
    its edits by letters. No series of edits begins another, since each ends
    with that of a row, so ranks hold whatever follows."""
    best: dict[int, tuple] = {}
    for before, (cost, rank) in enumerate(states):
        if cost < inf:
            for after, (more, letters) in _ways(row, before).items():
                way = (cost + more, rank, letters)
                best[after] = min(way, best.get(after, way))
    least = min(cost for cost, _, _ in best.values())
    order = sorted(best, key=lambda s: best[s][1:])
    return tuple(
        (best[s][0] - least, order.index(s)) if s in best and best[s][0] - least <= _HOPELESS else (inf, 0) for s in range(4)
    )


@lru_cache(maxsize=None)
def _backward(costs: tuple, row: int) -> tuple:
    """One row back: for each state the cost of all that follows, above the least."""
    new = [min(more + costs[after] for after, (more, _) in _ways(row, before).items()) for before in range(4)]
    least = min(new)
    return tuple(c - least for c in new)


def edits_of(rows: bytes, before: int = 0, ends: tuple = _COMPLETE) -> Iterator[tuple[str, int]]:
    """The edits at each row, and who spoke last before them.

    `before` is the state in front of the rows, `ends` the cost of each state behind them."""
    if len(rows) == 1:
        ways = _ways(rows[0], before)
        yield min((cost + ends[after], letters) for after, (cost, letters) in ways.items())[1], before
        return
    middle = len(rows) // 2
    ahead, behind = tuple((0, 0) if s == before else (inf, 0) for s in range(4)), ends
    for row in rows[:middle]:
        ahead = _forward(ahead, row)
    for row in reversed(rows[middle:]):
        behind = _backward(behind, row)
    meet = min(range(4), key=lambda s: (ahead[s][0] + behind[s], ahead[s][1]))
    yield from edits_of(rows[:middle], before, tuple(0 if s == meet else inf for s in range(4)))
    yield from edits_of(rows[middle:], meet, ends)


def _steps(rows: bytes) -> Iterator[tuple[int, int, str, str | None]]:
    """Row, step, edit and new role of each edit; inserts at the end belong to the last row."""
    for nth, (letters, state) in enumerate(edits_of(rows), 1):
        step = 0
        while letters:
            for letter in letters:
                role = _MISSING[state] if letter in (INSERT, REROLE) else None
                yield nth, step, letter, role
                if role:
                    state = _INSERTED[state]
                elif letter == KEEP:
                    state = _FOLLOWERS[state][_INITIALS[rows[nth - 1] & 3]]
                step += 1
            letters = _ENDINGS[state] if nth == len(rows) and letters[-1] != INSERT else ""


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, bytes]]:
    """Rows in order as one byte string for each conversation."""
    conv, rows = None, bytearray()
    for batch in batches:
        for c, nth, row in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "nth", "row"))):
            if nth == 1 and rows:
                yield conv, bytes(rows)
                rows.clear()
            conv = c
            rows.append(row)
    if rows:
        yield conv, bytes(rows)


def _table(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))


def _edit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first in batches:
        types = {"conv_id": first.schema.field("conv_id").type, "nth": pa.int32(), "step": pa.int32(), "edit": pa.string(), "new_role": pa.string()}
        out = []
        for conv, rows in _conversations(chain([first], batches)):
            for edit in _steps(rows):
                out.append((conv, *edit))
                if len(out) == 10_000:
                    yield _table(out, types)
                    out = []
        yield _table(out, types)


def inspect(rows: DataFrame) -> DataFrame:
    """Number the rows of each conversation and find their faults.

    `rows` has conv_id, turn, role and text. They go by turn, null first, then
    by role and text. Null roles and texts count as a blank. Adds nth (from 1),
    fault (`blank`, `duplicate` of an earlier row, `truncated` where the last
    letter ends no sentence, or null), illegal (may not follow the row before)
    and new_turn (first row of a turn that is not null)."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    pair = F.concat(F.lag(F.substring("role", 1, 1)).over(order), F.substring("role", 1, 1))
    last = F.right(F.rtrim("text", F.lit(_WHITE)), F.lit(1))
    numbered = rows.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))).select(
        "*", F.row_number().over(order).alias("nth"), F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"),
        last.alias("last"), F.sha2("text", 256).alias("text_key"),
    )
    path = f"{new_run_dir(rows.sparkSession, 'repair')}/numbered"
    numbered.write.parquet(path)
    numbered = rows.sparkSession.read.parquet(path)
    # a struct, as a conversation may have no id
    place = F.struct("conv_id", "nth").alias("place")
    first = numbered.groupBy("conv_id", "role", "text_key").agg(F.min("nth").alias("nth")).select(place, F.lit(True).alias("first"))
    fault = (
        F.when(F.col("last") == "", "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    )
    return numbered.withColumn("place", place).join(first, "place", "left").select(
        "conv_id", "nth", "turn", "role", "text", fault.alias("fault"), "illegal", "new_turn"
    )


def _row_state() -> Column:
    fault = F.when(F.col("fault").isin("blank", "duplicate"), _MUST_GO).when(F.col("fault") == "truncated", _BREAKS_OFF).otherwise(_WHOLE)
    initial = F.substring("role", 1, 1)
    return (fault + F.when(initial.isin(*_INITIALS[:3]), F.instr(F.lit(_INITIALS), initial) - 1).otherwise(3)).cast("int")


def repair(inspected: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation of `inspect`, in order of nth and step.

    Of equally cheap series the first by letters is taken. Returns conv_id,
    nth, step, edit (K, R, D or I), cost, and role and text as repaired. The
    repaired conversation is all rows but the deleted ones."""
    slim = inspected.select("conv_id", "nth", _row_state().alias("row")).repartition("conv_id").sortWithinPartitions("conv_id", "nth")
    kind = inspected.schema["conv_id"].dataType.simpleString()
    edits = slim.mapInArrow(_edit_rows, f"conv_id {kind}, nth int, step int, edit string, new_role string")
    place = F.struct("conv_id", "nth").alias("place")
    texts = inspected.select(place, "role", "text", "fault")
    inserted = F.col("edit") == INSERT
    breaks_off = F.col("edit").isin(KEEP, REROLE) & F.col("fault").eqNullSafe("truncated")
    cost = F.element_at(F.create_map(*(F.lit(x) for pair in COSTS.items() for x in pair)), F.col("edit")) + F.when(breaks_off, TRUNCATED_COST).otherwise(0)
    return edits.withColumn("place", place).join(texts, "place").select(
        "conv_id", "nth", "step", "edit", cost.cast("long").alias("cost"),
        F.coalesce("new_role", "role").alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    audit: list[str] = []
    for batch in batches:
        types = {"conv_id": batch.schema.field("conv_id").type, "audit": pa.string(), "repaired_sha256": pa.string()}
        done = []
        for c, nth, step, edit, role, text in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "nth", "step", "edit", "role", "text"))):
            if nth == 1 and step == 0:
                if audit:
                    done.append((conv, "".join(audit), digest.hexdigest()))
                conv, audit, digest, between = c, [], hashlib.sha256(), ""
            audit.append(edit)
            if edit != DELETE:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
        yield _table(done, types)
    if audit:
        yield _table([(conv, "".join(audit), digest.hexdigest())], types)


def audits(repaired: DataFrame) -> DataFrame:
    """For each conversation of `repair` its edits in order, as letters, and a
    checksum of its repaired turns (`role:text`, one to a line).

    Rows stream through in order; a task holds one text at a time."""
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.drop("cost").repartition("conv_id").sortWithinPartitions("conv_id", "nth", "step").mapInArrow(
        _digest, f"conv_id {kind}, audit string, repaired_sha256 string"
    )


def repair_report(rows: DataFrame) -> DataFrame:
    """Faults, edits and checksum of each conversation; one without rows is absent.

    gaps counts the turns missing between the first and the last one."""
    inspected = inspect(rows)
    repaired = repair(inspected)
    faults = inspected.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault").eqNullSafe(f)).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"),
    )
    cost = repaired.groupBy("conv_id").agg(F.sum("cost").alias("cost"))
    for more in cost, audits(repaired):
        more = more.withColumnRenamed("conv_id", "of")
        faults = faults.join(more, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
    return faults
