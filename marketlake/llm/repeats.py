"""Removal of long passages that occur more than once in a corpus.

Every run of `window` words is an edge of a De Bruijn graph. Almost all edges
occur once and are never written out:

1. Successive windows whose smallest word-group hash is the same group form a
   path. Equal windows choose equal groups ("anchors"), so only paths whose
   anchor occurs twice can hold a repeated window.
2. Paths with equal anchor and equal content compact to one. A compacted path
   seen twice is repeated from end to end.
3. Where an anchor has several different paths the graph branches. Only there
   are single windows compared, one copy of each path.
4. The (document, first word) coordinates of the repeated windows go back to
   their documents, where the covered words are cut out.

Counts are combined before each shuffle, and hot anchors or paths meet only
in joins that Spark can split. Rows with equal ids must be copies; a row with
a null id takes part in the comparison but is not cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.words import CASED, Words, blocks, mix, signed, words
from marketlake.session import work_root

_PLACE = (1 << 24) - 1


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each `width` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def _leads(group: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest of each `width` neighbours, the first if several are equal.

    The low bits of a hash make room for its place, counted within stretches short enough for them."""
    step, found = _PLACE + 2 - width, []
    for a in range(0, len(group) - width + 1, step):
        part = group[a : a + step + width - 1]
        placed = (part & ~np.uint64(_PLACE)) | np.arange(len(part), dtype=np.uint64)
        found.append((_sliding_min(placed, width) & np.uint64(_PLACE)).astype(np.int64) + a)
    return np.concatenate(found)


def _group_size(window: int) -> int:
    """Words in an anchor: a third of a window, and so many that a path has at most 62 windows."""
    return max(window // 3, window - 61, 1)


def _paths(w: Words, window: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor and content hash of each path."""
    n, size = len(w.start), _group_size(window)
    if n < window:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    at = np.arange(n - size + 1)
    group = w.spans(at, at + size)
    lead = _leads(group, window - size + 1)
    last = np.repeat(w.first[1:], w.counts)[: len(lead)] - window
    inside = np.flatnonzero(np.arange(len(lead)) <= last)
    lead = lead[inside]
    new = np.ones(len(inside), bool)
    new[1:] = (np.diff(inside) != 1) | (np.diff(lead) != 0)
    new = np.flatnonzero(new)
    first, size = inside[new], np.diff(np.append(new, len(inside)))
    return first, size, group[lead[new]], w.spans(first, first + size - 1 + window, other=True)


def _find_paths(window: int, with_place: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "body"):
                w = words(part.column("body"), CASED)
                first, size, anchor, path = _paths(w, window)
                if not with_place:
                    yield pa.RecordBatch.from_arrays([pa.array(signed(anchor))], ["anchor"])
                    continue
                text = np.searchsorted(w.first, first, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id").take(pa.array(text)),
                        pa.array((first - w.first[text]).astype(np.int32)),
                        pa.array(size.astype(np.int32)),
                        pa.array(signed(anchor)),
                        pa.array(signed(path)),
                    ],
                    ["id", "start", "size", "anchor", "path"],
                )

    return run


def _open_windows(window: int):
    """Hash of every window of the wanted paths, with the path it belongs to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "body"):
                w = words(part.column("body"), CASED)
                wanted = part.column("wanted")
                text = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
                start, size, anchor, path, copies = (x.to_numpy() for x in wanted.flatten().flatten())
                step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                first = np.repeat(w.first[text] + start, size) + step
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id").take(pa.array(np.repeat(text, size))),
                        pa.array(np.repeat(start, size)),
                        pa.array(step.astype(np.int32)),
                        pa.array(np.repeat(anchor, size)),
                        pa.array(np.repeat(path, size)),
                        pa.array(np.repeat(copies, size)),
                        pa.array(signed(mix(w.spans(first, first + window)))),
                    ],
                    ["id", "start", "step", "anchor", "path", "copies", "hash"],
                )

    return run


def _covered(n: int, start: np.ndarray, mask: np.ndarray, window: int) -> np.ndarray:
    """Which of n words lie in a marked window; bit i of a mask marks the window i words after its start."""
    edge = np.zeros(n + 1, np.int32)
    which, step = np.nonzero((mask[:, None] >> np.arange(62)) & 1)
    first = start[which] + step
    np.add.at(edge, first, 1)
    np.add.at(edge, first + window, -1)
    return np.cumsum(edge[:-1]) > 0


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "body"):
                w = words(part.column("body"), CASED)
                removed = np.zeros(len(w.counts), np.int64)
                marks, texts = part.column("marks"), part.column("body")
                touched = np.flatnonzero(marks.is_valid().to_numpy(zero_copy_only=False))
                cut: dict[int, str] = {}
                for i in touched.tolist():
                    start, mask = (x.to_numpy() for x in marks[i].values.flatten())
                    gone = _covered(int(w.counts[i]), start, mask, window)
                    removed[i] = gone.sum()
                    cut[i] = w.without(i, gone)
                if cut:
                    values = texts.to_pylist()
                    for i, kept in cut.items():
                        values[i] = kept
                    texts = pa.array(values, texts.type)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), texts, pa.array(w.counts.astype(np.int64)), pa.array(removed)],
                    ["id", "text", "n_words", "n_removed"],
                )

    return run


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 35) -> DataFrame:
    """Cut every word covered by a `window`-word sequence that also starts anywhere else.

    Words are runs of anything but ASCII white space and are compared
    unchanged, over whole texts and within a document too. Returns one row per
    input row: id, text (null stays null; what is kept keeps its spacing),
    n_words and n_removed. An empty table gives no rows.
    """
    work_root(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()
    base = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("body"))
    anchors = base.select("body").mapInArrow(_find_paths(window, False), "anchor long")
    # written out, like the compacted paths, so that Spark can split a hot anchor in the joins
    shared = anchors.groupBy("anchor").count().where("count > 1").select("anchor").checkpoint()
    paths = (
        base.mapInArrow(_find_paths(window, True), f"id {kind}, start int, size int, anchor long, path long")
        .join(shared, "anchor")
        .checkpoint()
    )
    compact = paths.groupBy("anchor", "path").agg(F.count("*").alias("copies"), F.min("id").alias("id")).checkpoint()
    branching = compact.groupBy("anchor").count().where("count > 1").select("anchor")
    whole = paths.join(compact.where("copies > 1").select("anchor", "path"), ["anchor", "path"]).select(
        "id", "start", F.expr("shiftleft(1L, size) - 1").alias("mask")
    )
    wanted = (
        paths.join(compact.join(branching, "anchor"), ["anchor", "path", "id"])
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "size", "anchor", "path", "copies")).alias("wanted"))
    )
    # the joins with these texts share one shuffle, for which the columns need names of their own
    named = base.where("id is not null")
    windows = named.join(wanted.hint("shuffle_hash"), "id").mapInArrow(
        _open_windows(window), f"id {kind}, start int, step int, anchor long, path long, copies long, hash long"
    )
    again = (
        windows.groupBy("anchor", "hash")
        .agg(F.min("path").alias("low"), F.max("path").alias("high"), F.max("copies").alias("copies"))
        .where("low < high or copies > 1")
        .select("anchor", "hash")
    )
    partly = (
        windows.where("copies = 1")
        .join(again, ["anchor", "hash"])
        .groupBy("id", "start")
        .agg(F.expr("bit_or(shiftleft(1L, step))").alias("mask"))
    )
    marks = (
        whole.unionByName(partly.select("id", "start", "mask"))
        .groupBy("id")
        .agg(F.collect_list(F.struct(F.col("start").cast("long").alias("start"), "mask")).alias("marks"))
    )
    unnamed = base.where("id is null").withColumn("marks", F.lit(None).cast(marks.schema["marks"].dataType))
    return named.join(marks.hint("shuffle_hash"), "id", "left").unionByName(unnamed).mapInArrow(
        _cut(window), f"id {kind}, text string, n_words long, n_removed long"
    ).withColumnRenamed("id", id_column).withColumnRenamed("text", text_column)
