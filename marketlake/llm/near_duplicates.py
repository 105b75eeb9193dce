"""Groups of near-duplicate documents.

Documents are sets of word shingles; two are linked if their sets' Jaccard
similarity reaches a threshold. An LSH forest proposes, exact sets decide:

1. Documents with equal sets become one, so copies cost nothing later.
2. A min-hash signature is sorted in several orders, each of which begins at
   another place of the signature. Similar documents come to lie beside each
   other; a document's partner in an order is the nearest one before it that
   shares a long enough prefix and looks similar over the whole signature.
   How deep a region is told apart follows from how crowded it is: the sort
   goes as deep as it must, and shallow prefixes that nobody shares are
   dropped first.
3. Partners make up candidate groups. Each group's texts meet in one task, or
   in pairs of blocks if the group is large, and are linked by their full
   sets. Once a group hangs together its remaining pairs need no look.
4. Linked documents are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import Groups, connected_components
from marketlake.llm.words import FOLDED, Words, blocks, mix, signed, words
from marketlake.session import work_root

ORDERS = 24
#: Signature values that must agree for two documents to be neighbours in an order.
DEPTH = 4
_FACTORS = np.random.default_rng(5).integers(0, 2**63, ORDERS * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: A rough likeness of signatures, five standard deviations below the threshold.
_MARGIN = 5 * (0.25 / len(_FACTORS)) ** 0.5


def shingle_sets(w: Words, size: int) -> list[np.ndarray]:
    """Distinct shingles of each text; fewer words than `size` are one shingle."""
    n = w.counts
    at = np.arange(len(w.hash))
    end = np.minimum(at + size, np.repeat(w.first[1:], n))
    hashes = w.spans(at, end)
    return [np.unique(hashes[a : a + max(k - size + 1, min(k, 1))]) for a, k in zip(w.first[:-1].tolist(), n.tolist())]


def _fingerprint(size: int):
    """Size, two set hashes and the signature of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                sets = shingle_sets(words(part.column("text"), FOLDED), size)
                n = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(n)
                keys = np.zeros((2, len(n)), np.uint64)
                signature = np.zeros((len(n), len(_FACTORS)), np.uint16)
                if len(full):
                    every = np.concatenate(sets)
                    first = (np.cumsum(n) - n)[full]
                    keys[0, full] = np.add.reduceat(mix(every), first)
                    keys[1, full] = np.add.reduceat(mix(~every), first)
                    for k, factor in enumerate(_FACTORS):
                        signature[full, k] = mix(np.minimum.reduceat(every * factor, first)).astype(np.uint16)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array(n),
                        *(pa.array(signed(k)) for k in keys),
                        pa.array([s.tobytes() for s in signature], pa.binary()),
                    ],
                    ["id", "n_shingles", "key", "key2", "signature"],
                )

    return run


def _partners(threshold: float, back: int = 16):
    """Links each row of a sorted order to the nearest similar row among the `back` before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(_FACTORS)
        tail = (np.zeros(0, np.int32), np.zeros((0, width), np.uint16), pa.array([]))
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("id")
            order = batch.column("nth").to_numpy()
            rows = np.frombuffer(b"".join(batch.column("turned").to_pylist()), np.uint16).reshape(-1, width)
            if len(tail[0]):
                order, rows = np.concatenate([tail[0], order]), np.concatenate([tail[1], rows])
                ids = pa.concat_arrays([tail[2], ids])
            partner = np.full(len(order), -1)
            for step in range(1, min(back, len(order) - 1) + 1):
                open_ = np.flatnonzero(partner[step:] < 0) + step
                near = (order[open_] == order[open_ - step]) & (rows[open_, :DEPTH] == rows[open_ - step, :DEPTH]).all(axis=1)
                open_ = open_[near]
                alike = (rows[open_] == rows[open_ - step]).mean(axis=1) >= threshold - _MARGIN
                partner[open_[alike]] = open_[alike] - step
            found = np.flatnonzero(partner >= 0)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(found)), ids.take(pa.array(partner[found]))], ["a", "b"])
            tail = (order[-back:], rows[-back:].copy(), ids[-back:])

    return run


def link_group(sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Links (Jaccard similarity of at least `threshold`) that connect what all links connect.

    Each set that lies outside the largest component is compared with all;
    pairs within the largest component can connect nothing new."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, item = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.cumsum(size) - size
    wanted = np.zeros(item.max(initial=-1) + 1, bool)
    component = np.arange(len(sets))
    waiting = np.ones(len(sets), bool)
    links = []
    while True:
        names, members = np.unique(component, return_counts=True)
        rest = np.flatnonzero(waiting & (component != names[members.argmax()]))
        if not len(rest):
            return links
        # members of the largest component first see who belongs to it
        i = int(rest[0])
        waiting[i] = False
        own = item[first[i] : first[i] + size[i]]
        wanted[own] = True
        common = np.bincount(owner[wanted[item]], minlength=len(sets))
        wanted[own] = False
        linked = np.flatnonzero(common >= threshold * (size + size[i] - common) - 1e-9)
        for c in np.unique(component[linked]):
            if c != component[i]:
                links.append((i, int(linked[component[linked] == c][0])))
        component[np.isin(component, component[linked])] = component[i]


def _link(size: int, threshold: float):
    def run(group: pa.Table) -> pa.Table:
        texts = group.column("text").combine_chunks()
        sets = shingle_sets(words(texts, FOLDED), size)
        ids = group.column("id").to_pylist()
        links = link_group(sets, threshold)
        kind = group.schema.field("id").type
        return pa.table({"a": pa.array([ids[a] for a, _ in links], kind), "b": pa.array([ids[b] for _, b in links], kind)})

    return run


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    shingle_words: int = 5, threshold: float = 0.8, shingles_per_task: int = 2_000_000,
) -> DataFrame:
    """Group documents by chains of near-duplicate links.

    Words are runs of anything but ASCII white space, with A-Z lower-cased;
    whole texts count. A document with fewer words than a shingle is one
    shingle. Returns one row per input row: id, n_shingles, component_id (the
    smallest id that can be reached) and kept (whether it is that document). A
    text that is null or has no word is linked with nothing. Ids must be
    unique; rows with equal ids are taken for copies."""
    work_root(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()
    base = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    prints = base.mapInArrow(
        _fingerprint(shingle_words), f"id {kind}, n_shingles long, key long, key2 long, signature binary"
    ).checkpoint()
    full = prints.where("n_shingles > 0")
    single = full.groupBy("key", "key2").agg(F.min("id").alias("id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles")).checkpoint()

    step = 2 * DEPTH
    nth = F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("nth")
    places = single.select("id", "signature", nth)
    prefix = F.xxhash64("nth", F.expr(f"substring(signature, nth * {step} + 1, {step})")).alias("prefix")
    shared = places.select(prefix).groupBy("prefix").count().where("count > 1").select("prefix")
    turned = F.expr(f"concat(substring(signature, nth * {step} + 1), substring(signature, 1, nth * {step}))")
    crowded = places.select("id", "nth", prefix).join(shared, "prefix").select("id", "nth").join(single.select("id", "signature"), "id")
    partners = (
        crowded.select("id", "nth", turned.alias("turned")).orderBy("nth", "turned").mapInArrow(_partners(threshold), f"a {kind}, b {kind}")
    )

    candidates = connected_components(partners).join(single.select("id", "n_shingles"), "id").checkpoint()
    parts = candidates.groupBy("component").agg((F.floor(F.sum("n_shingles") / shingles_per_task) + 1).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    meets = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = candidates.join(parts, "component").select("id", "component", own.alias("own"), meets.alias("other")).select(
        "id", "component", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q")
    )
    links = (
        base.join(dealt.hint("shuffle_hash"), "id")
        .groupBy("component", "p", "q")
        .applyInArrow(_link(shingle_words, threshold), f"a {kind}, b {kind}")
    )
    groups = connected_components(links)

    first_of = single.select("key", "key2", F.col("id").alias("first")).join(groups.withColumnRenamed("id", "first"), "first", "left")
    first_of = first_of.select("key", "key2", F.coalesce("component", "first").alias("component"))
    linked = full.select("id", "n_shingles", "key", "key2").join(first_of, ["key", "key2"]).select("id", "n_shingles", "component")
    alone = prints.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component"))
    return linked.union(alone).select(
        F.col("id").alias(id_column), "n_shingles", F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept")
    )
