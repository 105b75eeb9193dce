"""Likelihood of texts under a subword lattice.

A word can be cut into pieces of an existing subword vocabulary in many ways.
Its probability is the sum over all of them of the product of the pieces'
probabilities, found by a forward recursion over the word's characters in log
space. White space ends a piece, so the lattice of a text falls apart into its
words, each worked out once for the whole corpus.

Learned from the training texts, with Spark: the number of times each word
occurs, and from the segmentation of the distinct words the probability of
each piece. A word that was seen may also pass the lattice in one step, with
its own frequency; the pieces share the probability that the Good-Turing
estimate leaves for words not yet seen (the share of words seen once).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.words import FOLDED, blocks, mix, signed, words
from marketlake.session import work_root

#: Stands for the space before a word in the subword vocabulary.
MARK = "▁"
_LOG10 = math.log(10)
#: Log probabilities of a word: by word frequencies, by the whole model, by pieces alone.
_SCORES = ["base", "score", "pieces"]


def _fold(text: str) -> str:
    return text.translate({c: c + 32 for c in range(65, 91)})


class Lattice:
    """All segmentations of words into pieces with known log probabilities.

    A character that is no piece can be passed alone, at the price of an
    unseen piece and of choosing it among all characters."""

    def __init__(self, log_p: dict[str, float], unseen: float):
        self.unseen = unseen - math.log(0x110000)
        self.longest = max(map(len, log_p), default=1)
        hashes = self._hash(list(log_p))
        order = np.argsort(hashes)
        self.hashes, self.log_p = hashes[order], np.array(list(log_p.values()))[order]

    @staticmethod
    def _hash(pieces: list[str]) -> np.ndarray:
        width = max(map(len, pieces), default=1)
        codes = np.array(pieces, f"<U{width}").view(np.uint32).reshape(len(pieces), width)
        out = np.zeros(len(pieces), np.uint64)
        for k in range(width):
            out = np.where(codes[:, k] > 0, mix(out + codes[:, k].astype(np.uint64)), out)
        return out

    def score(self, names: list[str]) -> np.ndarray:
        """Log probability of each word, summed over its segmentations."""
        out = np.zeros(len(names))
        size = np.array([len(w) + 1 for w in names])
        order = np.argsort(size, kind="stable")
        begin = 0
        while begin < len(order):  # words of like length together, about a million characters at once
            end = begin + 1
            limit = 1_000_000
            end = begin + int(np.searchsorted(size[order[begin:]] * np.arange(1, len(order) - begin + 1), limit, side="right"))
            end = max(end, begin + 1)
            which = order[begin:end]
            out[which] = self._forward([MARK + names[i] for i in which], size[which])
            begin = end
        return out

    def _forward(self, names: list[str], size: np.ndarray) -> np.ndarray:
        width = int(size[-1])
        codes = np.zeros((len(names), width), np.uint64)
        flat = np.frombuffer("".join(names).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes[np.arange(width) < size[:, None]] = flat
        alpha = np.full((len(names), width + 1), -np.inf)
        alpha[:, 0] = 0
        for start in range(width):
            live = np.flatnonzero(size > start)
            hashes = np.zeros(len(live), np.uint64)
            for end in range(start + 1, min(start + self.longest, width) + 1):
                more = size[live] >= end
                live, hashes = live[more], hashes[more]
                hashes = mix(hashes + codes[live, end - 1])
                at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
                known = self.hashes[at] == hashes
                step = np.where(known, self.log_p[at], self.unseen if end == start + 1 else -np.inf)
                alpha[live, end] = np.logaddexp(alpha[live, end], alpha[live, start] + step)
        return alpha[np.arange(len(names)), size]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each block with the number of times they occur in training texts."""
    for batch in batches:
        for part in blocks(batch, "text", 8 << 20):
            w = words(part.column("text"), FOLDED)
            learned = np.repeat(part.column("learn").to_numpy(zero_copy_only=False), w.counts)
            hashes, first, place = np.unique(w.hash, return_index=True, return_inverse=True)
            seen = np.bincount(place, weights=learned, minlength=len(hashes)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(hashes)), w.strings(first).cast(pa.string()), pa.array(seen)], ["hash", "word", "seen"]
            )


def _count_pieces(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        cut = SentencePieceProcessor(model_proto=model.value)
        counts: Counter = Counter()
        for batch in batches:
            for ids in cut.encode([_fold(w) for w in batch.column("word").to_pylist()], num_threads=1):
                counts.update(ids)
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int32()), pa.array(counts.values(), pa.int64())], ["piece", "n"])

    return run


def _score_words(lattice, total: int, distinct: int, new: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = batch.column("seen").to_numpy()
            pieces = lattice.value.score([_fold(w) for w in batch.column("word").to_pylist()])
            score = np.logaddexp(math.log(new) + pieces, _log((1 - new) * seen / max(total, 1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("hash"), batch.column("seen"), *map(pa.array, (_base(seen, total, distinct), score / _LOG10, pieces / _LOG10))],
                ["hash", "seen", *_SCORES],
            )

    return run


def _log(x: np.ndarray) -> np.ndarray:
    return np.log(x, out=np.full(np.shape(x), -np.inf), where=np.asarray(x) > 0)


def _base(seen, total: int, distinct: int) -> np.ndarray:
    return np.log10((seen + 1) / (total + distinct + 1))


def _score_texts(frequent):
    """Sums over the frequent words of each text, and the other words one by one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen, *scores = frequent.value
        bits = max(len(hashes) * 8, 2).bit_length()
        table = np.zeros(1 << bits, bool)
        table[hashes & np.uint64(len(table) - 1)] = True
        for batch in batches:
            for part in blocks(batch, "text"):
                w = words(part.column("text"), FOLDED)
                n, text = len(w.counts), w.text_of_word()
                maybe = np.flatnonzero(table[w.hash & np.uint64(len(table) - 1)])
                at = np.minimum(np.searchsorted(hashes, w.hash[maybe]), len(hashes) - 1)
                hit = hashes[at] == w.hash[maybe] if len(hashes) else np.zeros(0, bool)
                at, where = at[hit], text[maybe[hit]]
                rare = np.ones(len(text), bool)
                rare[maybe[hit]] = False
                rare = np.flatnonzero(rare)
                # without any frequent word, bincount gives integers
                sums = [np.bincount(where, weights=x[at], minlength=n).astype(np.float64) for x in (seen > 0, *scores)]
                ids = part.column("id")
                counts, later = [w.counts.astype(np.int64), sums[0].astype(np.int64)], len(rare)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.concat_arrays([ids, ids.take(pa.array(text[rare]))]),
                        pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(signed(w.hash[rare]))]),
                        *(pa.concat_arrays([pa.array(x), pa.nulls(later, pa.array(x).type)]) for x in (*counts, *sums[1:])),
                    ],
                    ["id", "hash", "n_words", "n_known", *_SCORES],
                )

    return run


def _frequent(scored: DataFrame, most: int) -> DataFrame:
    """The words seen most, as many whole levels of frequency as have at most `most` words."""
    level = F.floor(16 * F.log2(F.col("seen") + 1))
    sizes = scored.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()  # at most 16 for each power of two
    total, least = 0, math.inf
    for row in sizes:
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    return scored.where(level >= least) if sizes and least < math.inf else scored.limit(0)


def score_texts(
    docs: DataFrame, subwords: bytes, learn: Column, id_column: str = "doc_id", text_column: str = "text", most_frequent: int = 250_000,
) -> DataFrame:
    """Score every whole text by a model learned from the rows where `learn` holds.

    `subwords` is the content of a SentencePiece model, whose vocabulary is
    taken as it is. Words are runs of anything but ASCII white space with A-Z
    lower-cased; each text ends with one more token. Returns one row per id:
    n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (log10 probability by add-one word frequencies), score (by the lattice, in
    which a seen word may pass as a whole) and subword_score (by the lattice of
    the vocabulary's pieces alone). A null text counts as empty. Rows with equal
    ids are added up.

    Scores of the most frequent words, up to `most_frequent` of them, are sent
    to every task; the other words are joined with theirs."""
    spark = docs.sparkSession
    work_root(spark)
    kind = docs.schema[id_column].dataType.simpleString()
    base = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    known = (
        base.select("text", "learn").mapInArrow(_count_words, "hash long, word string, seen long")
        .groupBy("hash").agg(F.min("word").alias("word"), F.sum("seen").alias("seen")).checkpoint()
    )
    ends = base.where("learn").count()
    row = known.agg(F.sum("seen"), F.count_if(F.col("seen") > 0), F.count_if(F.col("seen") == 1)).first()
    total, distinct = (row[0] or 0) + ends, (row[1] or 0) + (ends > 0)
    new = min(max((row[2] or 0) / total, 1e-6), 1 - 1e-6) if total else 1.0

    from sentencepiece import SentencePieceProcessor

    cut = SentencePieceProcessor(model_proto=subwords)
    counts = known.where("seen > 0").select("word").mapInArrow(_count_pieces(spark.sparkContext.broadcast(subwords)), "piece int, n long")
    counts = {r["piece"]: r["n"] for r in counts.groupBy("piece").agg(F.sum("n").alias("n")).collect()}
    ids = [i for i in range(cut.vocab_size()) if not (cut.is_control(i) or cut.is_unknown(i) or cut.is_byte(i))]
    all_pieces = sum(counts.values()) + len(ids) + 1
    lattice = Lattice({cut.id_to_piece(i): math.log((counts.get(i, 0) + 1) / all_pieces) for i in ids}, -math.log(all_pieces))

    scored = known.mapInArrow(
        _score_words(spark.sparkContext.broadcast(lattice), total, distinct, new), "hash long, seen long, base double, score double, pieces double"
    ).checkpoint()
    top = _frequent(scored, most_frequent).toArrow()
    frequent = [top.column(c).to_numpy() for c in ("hash", "seen", *_SCORES)]
    order = np.argsort(frequent[0].view(np.uint64))
    frequent = [frequent[0].view(np.uint64)[order], *(x[order] for x in frequent[1:])]

    parts = base.select("id", "text").mapInArrow(
        _score_texts(spark.sparkContext.broadcast(frequent)), f"id {kind}, hash long, n_words long, n_known long, base double, score double, pieces double"
    )
    rare = parts.where("hash is not null").select("id", "hash").join(scored, "hash").select(
        "id", F.lit(1).cast("long").alias("n_words"), (F.col("seen") > 0).cast("long").alias("n_known"), *_SCORES
    )
    end = float(np.log10((1 - new) * ends / total)) if ends else 0.0
    return (
        parts.where("hash is null").drop("hash").union(rare.withColumn("n_words", F.lit(0).cast("long")))
        .groupBy("id").agg(F.sum("n_words").alias("n"), F.sum("n_known").alias("k"), *(F.sum(c).alias(c) for c in _SCORES))
        .select(
            F.col("id").alias(id_column), (F.col("n") + 1).alias("n_tokens"), (F.col("k") + int(ends > 0)).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("base") + float(_base(ends, total, distinct))).alias("base_score"),
            (F.col("score") + end).alias("score"), (F.col("pieces") + end).alias("subword_score"),
        )
    )
