"""Removal of benchmark passages from training texts.

A suffix automaton of the benchmark items, over normalised words, reads every
training text once and knows at each word how long the benchmark passage is
that ends there. A passage of `window` words, or a whole shorter item, is a
hit. Only stretches of words that all occur in the benchmark reach the
automaton; the rest is passed over in array operations.

The automaton is sent to every task. One holds at most `words_at_once`
benchmark words; a larger benchmark is read in several passes, each with an
automaton of its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.automaton import SuffixAutomaton
from marketlake.llm.words import ALPHANUMERIC, blocks, runs, words


class ItemMatcher:
    """Finds the windows of benchmark items in sequences of word hashes."""

    def __init__(self, items: dict[str, list[int]], window: int):
        self.window = window
        items = {i: w for i, w in items.items() if w}
        self.shortest = min([window, *map(len, items.values())])
        self.vocabulary = np.unique(np.array([h for w in items.values() for h in w], np.uint64))
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.vocabulary & np.uint64(len(self.seen) - 1)] = True
        self.automaton = a = SuffixAutomaton(items.values())
        self.items: dict[int, set[str]] = defaultdict(set)  # at the state of each window
        self.short: dict[int, list[tuple[int, str]]] = defaultdict(list)  # at the state of each short item
        self.top: dict[int, int] = {}
        for item, w in items.items():
            states = a.states_of(w)
            if len(w) < window:
                self.short[states[-1]].append((len(w), item))
            for s in states[window - 1 :]:
                self.items[self._window_state(s)].add(item)

    def _window_state(self, state: int) -> int:
        """The state of the last `window` words of a match in `state`."""
        if state not in self.top:
            at, a = state, self.automaton
            while a.length[a.link[at]] >= self.window:
                at = a.link[at]
            self.top[state] = at
        return self.top[state]

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Which words occur in any item."""
        found = self.seen[hashes & np.uint64(len(self.seen) - 1)]
        maybe = np.flatnonzero(found)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
        found[maybe] = self.vocabulary[at] == hashes[maybe]
        return found

    def read(self, hashes: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """First word, end and items of each window that occurs."""
        a, state, matched = self.automaton, 0, 0
        for i, h in enumerate(hashes, 1):
            while state and h not in a.next[state]:
                state = a.link[state]
                matched = a.length[state]
            if h in a.next[state]:
                state, matched = a.next[state][h], matched + 1
            if matched >= self.window:
                yield i - self.window, i, self.items[self._window_state(state)]
            if self.short:
                at = state
                while at > 0:
                    for n, item in self.short.get(at, ()):
                        if n <= matched:
                            yield i - n, i, {item}
                    at = a.link[at]


def _scan(matcher, last: bool):
    """Add the hits of one automaton to `spans` and `items`; the last pass also cuts the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: ItemMatcher = matcher.value
        for batch in batches:
            for part in blocks(batch, "text"):
                w = words(part.column("text"), ALPHANUMERIC)
                hit = np.zeros(len(w.hash), bool)
                items: dict[int, set[str]] = defaultdict(set)
                for i, (spans, names) in enumerate(zip(part.column("spans").to_pylist(), part.column("items").to_pylist())):
                    items[i].update(names)
                    for s in spans:
                        hit[w.first[i] + s["start"] : w.first[i] + s["end"]] = True
                text = w.text_of_word()
                # one place more after each text, so that no stretch runs on into the next
                place = np.arange(len(text)) + text
                flags = np.zeros(len(text) + len(w.counts), bool)
                if len(text):
                    flags[place] = m.known(w.hash)
                starts, ends = runs(flags)
                long = ends - starts >= m.shortest
                for s, e in zip(np.searchsorted(place, starts[long]), np.searchsorted(place, ends[long])):
                    for a, b, names in m.read(w.hash[s:e].tolist()):
                        hit[s + a : s + b] = True
                        items[int(text[s])] |= names
                spans = [[] for _ in w.counts]
                flags[:] = False
                flags[place] = hit
                for s, e in zip(*runs(flags)):
                    s, e = np.searchsorted(place, (s, e))
                    spans[text[s]].append((int(s), int(e)))
                texts = part.column("text")
                if last and any(spans):
                    values = texts.to_pylist()
                    for i, found in enumerate(spans):
                        if found:
                            values[i] = w.without(i, hit[w.first[i] : w.first[i + 1]])
                    texts = pa.array(values, texts.type)
                relative = [[{"start": s - int(w.first[i]), "end": e - int(w.first[i])} for s, e in x] for i, x in enumerate(spans)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        texts,
                        pa.array(w.counts.astype(np.int64)),
                        pa.array(relative, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                        pa.array([sorted(items[i]) for i in range(len(spans))], pa.list_(pa.string())),
                    ],
                    ["id", "text", "n_words", "spans", "items"],
                )

    return run


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 10,
    words_at_once: int = 1_000_000,
) -> DataFrame:
    """Find and cut every occurrence of `window` consecutive benchmark words.

    Words are lower-cased runs of letters and digits. An item with fewer words
    counts as one window; an item without words, or with a null text, never
    hits. Returns one row per input row: id, text without the hit words (null
    stays null), n_words, n_hit, spans (first word and end of each hit
    stretch) and items (ids of the items that occur, as sorted strings). An
    item without an id is cut like any other, but can't be named.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_column].dataType.simpleString()
    items = items.select(F.col(item_id_column).cast("string").alias("item"), F.col(item_text_column).alias("text"))
    size = items.agg(F.sum(F.length("text") / 2 + 1)).first()[0] or 0  # a word has a separator
    passes = int(size // words_at_once) + 1
    out = docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).cast("string").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    for k in range(passes):
        own = items.where((F.xxhash64("item") % passes + passes) % passes == k) if passes > 1 else items
        rows = own.where("text is not null").collect()
        w = words(pa.array([r["text"] for r in rows], pa.string()), ALPHANUMERIC)
        sequences: dict[str, list[int]] = {}
        for i, r in enumerate(rows):  # an id that comes again with another text has both
            sequences[str(i) if r["item"] is None else f"{i}:{r['item']}"] = w.hash[w.first[i] : w.first[i + 1]].tolist()
        matcher = spark.sparkContext.broadcast(ItemMatcher(sequences, window))
        out = out.mapInArrow(
            _scan(matcher, last=k == passes - 1),
            f"id {kind}, text string, n_words long, spans array<struct<start:int,end:int>>, items array<string>",
        )
    return out.select(
        F.col("id").alias(id_column),
        F.col("text").alias(text_column),
        "n_words",
        F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)").alias("n_hit"),
        "spans",
        F.expr("array_sort(array_distinct(transform(filter(items, x -> contains(x, ':')), x -> substring(x, locate(':', x) + 1))))").alias("items"),
    )
