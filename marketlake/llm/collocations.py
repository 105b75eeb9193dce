"""Phrases whose words come together more often than their parts suggest.

The set-oriented way (SETM): the occurrences of all words are a relation,
stored in order of piece and position. Occurrences that follow each other in a
piece are merged into those of longer phrases, equal phrases are counted, and
only occurrences of frequent ones go into the next round. A phrase of n + 1
words is joined from the two phrases of n words that it holds, so it is never
counted unless both are frequent.

The relation is kept in blocks of many texts, one row each. Each block counts
its own phrases, so that a common one is sent once for a block. Pairs of phrases
are dealt by hash to buckets that fit in a task; a bucket adds up the counts of
all blocks and tells each block which of its pairs are frequent. Numbers travel
packed, for the relation is moved as a whole in each round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.words import blocks, deal_rows, flat, mix, runs
from marketlake.operators.windows import top_k_per_group
from marketlake.session import new_run_dir

#: No phrase goes beyond one of these bytes, or beyond its text.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_ENDS, _SEPARATES = np.zeros(256, bool), np.zeros(256, bool)
_ENDS[list(PIECE_ENDS)] = True
_SEPARATES[list(PIECE_ENDS + b" \t")] = True

#: Occurrences in a block, in order, packed as their places and items. Places of
#: neighbours in the same piece differ by 1. An item is an index in `groups`, the
#: distinct words with their counts, or in `known`, the packed ids of frequent phrases.
_WORDS = "block long, occurrences binary, groups array<struct<lang: string, word: string, n: bigint>>"
_RELATION = "block long, occurrences binary, known binary"
#: A block's counts of the pairs (a, b) that belong to a bucket, packed as a, b and n, and
#: the answer: positions of the frequent ones and their ids, packed, or null if there is
#: none. `frequent` lists those of the whole bucket, once.
_DEALT = "bucket int, block long, pairs binary"
_ANSWER = "bucket int, block long, found binary, frequent array<struct<id: bigint, a: bigint, b: bigint, n: bigint>>"

_CODEC = pa.Codec("zstd", 1)
#: Fewer bytes are not worth a call of the codec; the shuffle compresses many such rows together.
_LEAST_PACKED = 4096


def pack_numbers(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers, the first of them rising, in few bytes.

    The first is kept as steps. Bytes of equal weight stand together, so that
    the high ones, which hardly vary, take next to nothing."""
    values = np.array(columns, "<i8")
    values[0] = np.diff(values[0], prepend=0)
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(*values.shape, 8).transpose(0, 2, 1))
    data = planes.tobytes() if planes.nbytes < _LEAST_PACKED else _CODEC.compress(planes, asbytes=True)
    return values.shape[1].to_bytes(8, "little") + data


def unpack_numbers(packed: bytes, columns: int = 1) -> np.ndarray:
    """The columns given to `pack_numbers`, as rows of an array."""
    n = int.from_bytes(packed[:8], "little")
    size = 8 * n * columns
    data = packed[8:] if size < _LEAST_PACKED else _CODEC.decompress(packed[8:], size, asbytes=True)
    values = np.frombuffer(data, np.uint8).reshape(columns, 8, n).transpose(0, 2, 1).copy().view("<i8").reshape(columns, n)
    values[0] = np.cumsum(values[0])
    return values



def _list(values: pa.Array, lengths: np.ndarray | None = None) -> pa.Array:
    """Values as lists of the given lengths, by default as one list."""
    offsets = np.concatenate([[0], np.cumsum([len(values)] if lengths is None else lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _struct(**columns) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def _row(block: int, place: np.ndarray, item: np.ndarray, name: str, items: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([pack_numbers(place, item)]), items], ["block", "occurrences", name])


def _word_occurrences(block_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in blocks(batch, "text", block_bytes):
                data, offsets = flat(part.column("text"))
                data = np.insert(data, offsets[1:], ord("\n"))  # every text ends a piece
                data[(data >= ord("A")) & (data <= ord("Z"))] += ord("a") - ord("A")
                inside = ~_SEPARATES[data]
                start, end = runs(inside)
                if not len(start):
                    continue
                border = np.concatenate([[0], np.cumsum(end - start)])
                words = pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(border), pa.py_buffer(data[inside])])
                words, langs = words.dictionary_encode(), part.column("lang").dictionary_encode()
                text = np.searchsorted(offsets[1:] + np.arange(len(offsets) - 1), start)
                lang = langs.indices.to_numpy()[text]
                key = words.indices.to_numpy().astype(np.int64) * len(langs.dictionary) + lang
                distinct, item, n = np.unique(key, return_inverse=True, return_counts=True)
                word, lang = np.divmod(distinct, len(langs.dictionary))
                place = np.arange(len(start)) + np.searchsorted(np.flatnonzero(_ENDS[data]), start)
                groups = _struct(lang=langs.dictionary.take(lang), word=words.dictionary.take(word).cast(pa.string()), n=n)
                yield _row(number, place, item, "groups", _list(groups))
                number += 1

    return run


def _frequent_only(block: int, place: np.ndarray, phrase: np.ndarray) -> pa.Table:
    """A block of the relation, from its occurrences and their ids (-1 if rare)."""
    known, item = np.unique(phrase[phrase >= 0], return_inverse=True)
    return pa.Table.from_batches([_row(block, place[phrase >= 0], item, "known", pa.array([pack_numbers(known)]))])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Blocks with the places, items and known phrases of their occurrences as arrays."""
    for batch in batches:
        for row in batch.to_pylist():
            place, item = unpack_numbers(row["occurrences"], 2)
            yield {"block": row["block"], "place": place, "item": item} | ({"known": unpack_numbers(row["known"])[0]} if "known" in row else {})


def _frequent_words(block: pa.Table, kept: pa.Table) -> pa.Table:
    [row] = _rows(block.to_batches())
    ids = np.full(row["item"].max(initial=-1) + 1, -1)
    ids[kept.column("item").to_numpy()] = kept.column("id").to_numpy()
    return _frequent_only(row["block"], row["place"], ids[row["item"]])


def _pairs(row: dict, buckets: int) -> tuple[np.ndarray, ...]:
    """Merge a block's occurrences with those one place further: place and pair
    of each, and for each distinct pair its phrases, count and bucket."""
    known, item, place = row["known"], row["item"], row["place"]
    first = np.flatnonzero(np.diff(place) == 1)
    distinct, pair, n = np.unique(item[first] * len(known) + item[first + 1], return_inverse=True, return_counts=True)
    a, b = np.divmod(distinct, max(len(known), 1))
    a, b = known[a], known[b]
    bucket = mix(mix(a.view(np.uint64)) + b.view(np.uint64)) % np.uint64(buckets)
    return place[first], pair, a, b, n, bucket.astype(np.int32)


def _deal(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            *_, a, b, n, bucket = _pairs(row, buckets)
            order, sizes = np.argsort(bucket, kind="stable"), np.bincount(bucket, minlength=buckets)
            filled = np.flatnonzero(sizes)
            parts = np.split(np.array([a, b, n])[:, order], np.cumsum(sizes[filled])[:-1], axis=1) if len(filled) else []
            columns = [pa.array(filled, pa.int32()), pa.array([row["block"]] * len(filled), pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([pack_numbers(*p) for p in parts], pa.binary())], ["bucket", "block", "pairs"])

    return run


def _add_up(least: int):
    def run(dealt: pa.Table) -> pa.Table:
        parts = [unpack_numbers(p.as_py(), 3) for p in dealt.column("pairs")]
        a, b, n = np.concatenate(parts, axis=1)
        (known_a, of_a), (known_b, of_b) = (np.unique(x, return_inverse=True) for x in (a, b))
        distinct, pair = np.unique(of_a * len(known_b) + of_b, return_inverse=True)
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, pair, n)
        often = np.flatnonzero(total >= least)
        ids = np.full(len(distinct), -1)
        ids[often] = (dealt.column("bucket")[0].as_py() << 32) + np.arange(len(often))
        of_a, of_b = np.divmod(distinct[often], len(known_b))
        frequent = _struct(id=ids[often], a=known_a[of_a], b=known_b[of_b], n=total[often])
        found = []
        for own in np.split(ids[pair], np.cumsum([p.shape[1] for p in parts])[:-1]):
            position = np.flatnonzero(own >= 0)
            found.append(pack_numbers(position, own[position]) if len(position) else None)
        once = np.where(np.arange(len(parts)) == 0, len(often), 0)
        return pa.table({
            "bucket": dealt.column("bucket"), "block": dealt.column("block"), "found": pa.array(found, pa.binary()), "frequent": _list(frequent, lengths=once),
        })

    return run


def _frequent_pairs(buckets: int):
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        [row] = _rows(block.to_batches())
        place, pair, a, _, _, bucket = _pairs(row, buckets)
        order, sizes = np.argsort(bucket, kind="stable"), np.bincount(bucket, minlength=buckets)
        start, ids = np.cumsum(sizes) - sizes, np.full(len(a), -1)
        for of, found in zip(answers.column("bucket").to_pylist(), answers.column("found")):
            position, own = unpack_numbers(found.as_py(), 2)
            ids[order[start[of] + position]] = own
        return _frequent_only(row["block"], place, ids[pair])

    return run


#: A row can hold a block of several megabytes. Parquet's writer looks at its
#: buffers every hundred rows unless told otherwise, and readers take a row group at once.
_SMALL_GROUPS = {"parquet.block.size": 16 << 20, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.options(**_SMALL_GROUPS).parquet(path)
    return df.sparkSession.read.parquet(path)


def _each_block(relation: DataFrame, kept: DataFrame, convert) -> DataFrame:
    """Blocks of the next relation, each from a block and the rows that say what is frequent in it."""
    kept = kept.withColumn("of", F.col("block")).drop("block")
    return relation.groupBy("block").cogroup(kept.groupBy("of")).applyInArrow(convert, _RELATION)


def _described(pairs: DataFrame, shorter: DataFrame) -> DataFrame:
    """Text of each phrase, and how often its first and last 1, 2, ... words occur."""
    a = shorter.select(F.col("id").alias("a"), "lang", F.col("phrase").alias("text_a"), F.concat("firsts", F.array("n")).alias("firsts"))
    last = F.substring_index("phrase", " ", -1).alias("last")
    b = shorter.select(F.col("id").alias("b"), last, F.concat("lasts", F.array("n")).alias("lasts"))
    phrase = F.concat_ws(" ", "text_a", "last").alias("phrase")
    return pairs.join(a, "a").join(b, "b").select("id", "lang", phrase, "n", "firsts", "lasts", "a", "b")


#: For each cut of a phrase: score, place, and the counts of both parts. Decimals keep the products exact.
_CUTS = """transform(sequence(1, size(firsts)), k -> struct(
  cast((1000000 * cast(n as decimal(18,0)) * cast(n as decimal(18,0)))
    div (cast(firsts[k - 1] as decimal(18,0)) * cast(lasts[size(lasts) - k] as decimal(18,0))) as bigint) as score,
  k, firsts[k - 1] as l, lasts[size(lasts) - k] as r))"""


def collocations(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    longest: int = 3,
    least: int = 10,
    absorbed_percent: int = 50,
    top: int = 2_000,
    block_bytes: int = 4 << 20,
    pairs_per_bucket: int = 1_000_000,
) -> DataFrame:
    """The strongest phrases of 2 to `longest` words in each language.

    Letters A to Z are folded; words are separated by blanks and tabs, and a
    phrase lies between two punctuation marks or line breaks. Of phrases with
    `least` occurrences (a) or more, every cut in two parts with l and r
    occurrences is scored a * a / (l * r) in millionths, rounded down; the
    weakest cut counts, the first of equals. A phrase goes if a longer one
    around it has `absorbed_percent` of its occurrences.

    Returns lang (`und` for null), rank, phrase, a, l, r, n (all words of the
    language) and score, ordered by score, a, then phrase. Null and empty texts
    have no words; a text that comes again counts again."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "collocations")
    texts = docs.select(F.col(text_column).cast("string").alias("text"), F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"))
    words = _stored(deal_rows(texts).mapInArrow(_word_occurrences(block_bytes), _WORDS), f"{folder}/words")
    groups = words.select("block", F.posexplode("groups").alias("item", "g")).select("block", "item", "g.*")
    totals = {r["lang"]: r["total"] for r in groups.groupBy("lang").agg(F.sum("n").alias("total")).collect()}
    counts = groups.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    frequent = _stored(counts.withColumn("id", F.monotonically_increasing_id()), f"{folder}/frequent_words")
    kept = groups.join(frequent.select("lang", "word", "id"), ["lang", "word"]).select("block", "item", "id")
    relation = _stored(_each_block(words.drop("groups"), kept, _frequent_words), f"{folder}/occurrences_1")
    none = F.array().cast("array<bigint>")
    shorter = frequent.select("id", "lang", F.col("word").alias("phrase"), "n", none.alias("firsts"), none.alias("lasts"))
    buckets = sum(totals.values()) // pairs_per_bucket + 1
    candidates = []
    for size in range(2, longest + 1):
        dealt = relation.mapInArrow(_deal(buckets), _DEALT)
        answers = _stored(dealt.groupBy("bucket").applyInArrow(_add_up(least), _ANSWER), f"{folder}/frequent_{size}")
        phrases = _stored(_described(answers.select(F.inline("frequent")), shorter), f"{folder}/phrases_{size}")
        if candidates:
            inner = phrases.select(F.explode(F.array("a", "b")).alias("id"), "n").groupBy("id").agg(F.max("n").alias("around"))
            free = F.col("around").isNull() | (100 * F.col("around") < absorbed_percent * F.col("n"))
            candidates[-1] = candidates[-1].join(inner, "id", "left").where(free).drop("around")
        candidates.append(phrases)
        shorter = phrases
        if size < longest:
            kept = answers.where("found is not null").select("block", "bucket", "found")
            relation = _stored(_each_block(relation, kept, _frequent_pairs(buckets)), f"{folder}/occurrences_{size}")
    found = candidates[0]
    for more in candidates[1:]:
        found = found.union(more)
    found = found.select("lang", "phrase", F.col("n").alias("a"), F.array_min(F.expr(_CUTS)).alias("cut")).select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = top_k_per_group(found, ["lang"], order, top, F.xxhash64("phrase"), rank_col="rank")
    # one row for each language
    words_of = spark.createDataFrame(list(totals.items()), "lang string, n long")
    return best.join(words_of, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
