"""Words of many texts at once, as arrays.

Spark hands tasks Arrow batches of texts. The operators here look at every
word of every text, which is too slow one Python string at a time, so a block
of texts is viewed as one byte array: word borders, 64-bit word hashes and
hashes of word sequences all come from a few vectorised passes. A word is a
run of bytes outside a separator set, so UTF-8 letters are never split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
_U = np.uint64


def _odd(seed: int, n: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**63, n, dtype=np.uint64) * _U(2) + _U(1)


class _Powers:
    """Powers of an odd multiplier and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, seed: int):
        self.base = int(_odd(seed, 1)[0])
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            steps = np.full(size, self.base, np.uint64)
            steps[0] = 1
            self.up = np.cumprod(steps)
            steps[1:] = pow(self.base, -1, 1 << 64)
            self.down = np.cumprod(steps)
        return self.up[:n], self.down[:n]


_BYTE_POWERS, _WORD_POWERS, _WORD_POWERS_2 = _Powers(11), _Powers(12), _Powers(13)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    x = (x ^ (x >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


@dataclass(frozen=True)
class Splitter:
    """Which bytes separate words, and how bytes are valued in word hashes."""

    separates: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, separators: bytes, fold_case: bool) -> "Splitter":
        sep = np.zeros(256, bool)
        sep[list(separators)] = True
        value = _odd(10, 256)
        if fold_case:
            value[ord("A") : ord("Z") + 1] = value[ord("a") : ord("z") + 1]
        value[sep] = 0
        return cls(sep, value)


WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: ASCII that is neither a letter nor a digit.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

CASED = Splitter.of(WHITE_SPACE, fold_case=False)
FOLDED = Splitter.of(WHITE_SPACE, fold_case=True)
ALPHANUMERIC = Splitter.of(NOT_ALPHANUMERIC, fold_case=True)


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


@dataclass
class Words:
    """The words of a block of texts in reading order."""

    data: np.ndarray  # bytes of all texts
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    hash: np.ndarray  # 64 bits for each word
    first: np.ndarray  # for each text its first word, then the number of words
    offset: np.ndarray  # for each text its first byte, then the number of bytes

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def spans(self, start: np.ndarray, end: np.ndarray, other: bool = False) -> np.ndarray:
        """Hash of the word sequence from `start` up to `end`; `other` gives an independent second one."""
        up, down = (_WORD_POWERS_2 if other else _WORD_POWERS).get(len(self.hash) + 1)
        total = np.zeros(len(self.hash) + 1, np.uint64)
        np.cumsum(self.hash * up[:-1], out=total[1:])
        return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))

    def without(self, text: int, removed: np.ndarray) -> str:
        """A text without the flagged ones of its words; white space around them stays."""
        first = self.first[text]
        starts, ends = runs(removed)
        cuts = np.stack([self.start[first + starts], self.end[first + ends - 1]], axis=1).ravel()
        cuts = [self.offset[text], *cuts.tolist(), self.offset[text + 1]]
        return b"".join(self.data[a:b].tobytes() for a, b in zip(cuts[::2], cuts[1::2])).decode()

    def strings(self, which: np.ndarray) -> pa.Array:
        """The chosen words as an Arrow string array, as they stand in the texts."""
        size = (self.end - self.start)[which]
        offsets = np.zeros(len(which) + 1, np.int64)
        np.cumsum(size, out=offsets[1:])
        at = np.arange(offsets[-1]) + np.repeat(self.start[which] - offsets[:-1], size)
        data = self.data[at]
        return pa.Array.from_buffers(pa.large_string(), len(which), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def flat(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and their offsets; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, splitter: Splitter) -> Words:
    data, offsets = flat(texts)
    n = len(data)
    inside = np.empty(n + 2, bool)
    inside[[0, -1]] = False
    np.logical_not(splitter.separates[data], out=inside[1:-1])
    here, before = inside[1:], inside[:-1]
    opens, closes = here & ~before, before & ~here
    border = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < n)]
    border = border[here[border] & before[border]]  # a text that ends in a word, next to one that begins with one
    opens[border] = closes[border] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    if len(start):
        up, down = _BYTE_POWERS.get(n)
        sums = np.add.reduceat(splitter.value[data] * up, start)
        hashes = mix(sums * down[start])
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(data, start, end, hashes, np.searchsorted(start, offsets), offsets)


def limit_batches(spark: SparkSession, rows: int = 2_000) -> None:
    """Let the session hand Python workers at most `rows` rows at once.

    Spark counts the rows of a batch, not its bytes. Its usual 10,000 whole
    texts fill buffers both in the executor and in the worker. A smaller
    setting of the session stays."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))


def deal_rows(df: DataFrame) -> DataFrame:
    """The same rows, dealt evenly to tasks.

    One task reads a whole row group of a Parquet file, which can hold a million
    texts: without this, a few tasks would do all the work on them."""
    return df.repartition(F.monotonically_increasing_id())


def blocks(batch: pa.RecordBatch, column: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about `most` bytes of text; a longer text stands alone."""
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, begin = np.cumsum(size), 0
    while begin < len(size):
        done = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, done + most, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end
    pa.default_memory_pool().release_unused()  # workers live on, beside those of other stages


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as Spark's bigint."""
    return x.view(np.int64)
