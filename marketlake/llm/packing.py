"""Packing of tokenised documents into training sequences of fixed length.

Minimum bin slack: the longest piece that is left opens a sequence, and a
subset-sum over the available lengths, kept as the bits of one integer, finds
the combination that fills the rest best; its pieces are then taken away. The
search needs only how many pieces there are of each length, at most one number
per length whatever the size of the corpus, and repeats a combination for as
long as its pieces last. Spark counts the lengths, ranks the pieces of each
length and looks up every piece's place in the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import work_root


class WordTokens(dict):
    """Token ids of single words as little-endian bytes, remembered up to `most` words.

    Holds for tokenizers that ignore case, and drop white space and split off
    punctuation before they look for tokens."""

    def __init__(self, definition: str, most: int = 400_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_str(definition), most
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: str) -> bytes:
        if len(word) > 1 and word[-1] in ".," and self._ends_in_letter(word[:-1]):
            ids = self[word[:-1]] + self[word[-1]]  # punctuation after a letter is split off anyway
        elif word.isascii() and word != word.lower() and not any(t in word.lower() for t in self.added):
            ids = self[word.lower()]
        else:
            ids = np.array(self._ids(word), "<u4").tobytes()
        if len(self) < self.most and len(word) < 100:  # frequent words come early
            self[word] = ids
        return ids

    @staticmethod
    def _ends_in_letter(word: str) -> bool:
        """Whether a letter still ends the word once it is normalised, which can turn one into letter and mark."""
        return word[-1].isalpha() and word[-1].lower()[-1].isalpha() and is_normalized("NFC", word)

    def _ids(self, word: str) -> list[int]:
        if not (word.isalpha() and word == word.lower() and is_normalized("NFC", word)):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        # nothing to normalise, which takes most of the time; ASCII letters stand for their own bytes too
        parts = [word] if word.isascii() else [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word)]
        return [t.id for p in parts for t in self.tokenizer.model.tokenize(p)]

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _pieces(definition, end_id: int, capacity: int, with_ids: bool):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(definition.value)
        for batch in batches:
            rows, which = [], []
            for i, text in enumerate(batch.column("text")):
                ids = tokens.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    which.append(i)
                    rows.append((piece, at // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None))
            piece, start, length, crc, ids = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(which, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(crc, pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                ["id", "piece", "start", "length", "ids_crc32", "ids"],
            )

    return run


def tokenize(
    docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
    end_id: int = 1, capacity: int = 4096, with_ids: bool = False,
) -> DataFrame:
    """Token pieces of every document: id, piece, start, length, ids_crc32 and, if asked for, the ids.

    `tokenizer` is the text of a tokenizer definition. A document is its
    tokens and `end_id`; one longer than `capacity` is cut into pieces. Null
    and empty texts are the end token alone."""
    kind = docs.schema[id_column].dataType.simpleString()
    return (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
        .mapInArrow(
            _pieces(docs.sparkSession.sparkContext.broadcast(tokenizer), end_id, capacity, with_ids),
            f"id {kind}, piece int, start long, length long, ids_crc32 long, ids binary",
        )
        .withColumnRenamed("id", id_column)
    )


def fullest(counts: Counter, room: int) -> Counter:
    """The available lengths whose sum comes closest to `room` without exceeding it."""
    reach, steps, mask = 1, [], (1 << room + 1) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            more = reach | (reach << length) & mask
            if more == reach:
                break
            steps.append((length, reach))
            reach = more
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, Counter()
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += 1
            total -= length
    return chosen


def plan(lengths: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, pieces in a
    sequence, first sequence, offset), for consecutive ranks and sequences."""
    left, used, sequence, places = Counter(lengths), Counter(), 0, []
    while left:
        longest = max(left)
        rest = left - Counter([longest])
        chosen = fullest(rest, capacity - longest) + Counter([longest])
        times, offset = min(left[x] // n for x, n in chosen.items()), 0
        for length, n in chosen.items():
            places.append((length, used[length], n, sequence, offset))
            offset += n * length
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return sorted(places)


def _place(places):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, copies, sequence, offset = places.value
        key = (length << 44) + first
        for batch in batches:
            own, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(key, (own << 44) + rank, side="right") - 1
            nth = rank - first[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[at] + nth // copies[at]), pa.array(offset[at] + nth % copies[at] * own)],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    return run


def pack(pieces: DataFrame, capacity: int = 4096, rows_per_bucket: int = 200_000) -> DataFrame:
    """Add sequence_id and offset to rows with a `length` from 1 to `capacity`.

    The pieces of a sequence lie without gaps from offset 0. Pieces of equal
    length are interchangeable; they are ranked within hash buckets, so that a
    length which most pieces share is spread over many tasks. `pieces` needs
    no other column; rows that are equal get places of their own. Columns of
    the input that are named like the two new ones are replaced."""
    work_root(pieces.sparkSession)
    given = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    names = [c if c == "length" else f"given_{i}" for i, c in enumerate(given)]
    pieces = pieces.select(*(F.col(f"`{c}`") for c in given)).toDF(*names).checkpoint()
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = np.array(plan(lengths, capacity) or [(0, 0, 1, 0, 0)], np.int64).T
    buckets = sum(lengths.values()) // rows_per_bucket + 1
    keys = [c for c in names if pieces.schema[c].dataType.simpleString() in ("bigint", "int", "string")]
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    before = (
        dealt.groupBy("length", "bucket").count()
        .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count"))
        .drop("count")
    )
    nth = F.row_number().over(Window.partitionBy("length", "bucket").orderBy(*keys)) - 1
    ranked = dealt.withColumn("nth", nth).join(before, ["length", "bucket"]).select(*names, (F.col("before") + F.col("nth")).alias("rank"))
    schema = ", ".join(f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in names)
    placed = ranked.mapInArrow(_place(pieces.sparkSession.sparkContext.broadcast(places)), f"{schema}, sequence_id long, offset long")
    return placed.toDF(*given, "sequence_id", "offset")
