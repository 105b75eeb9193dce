"""Byte-level BPE token ids of texts, and the bytes that ids stand for.

The tiktoken library encodes by a rank file: lines of a base64 token and its
rank. It takes a text as one piece, which fails on very long ones, so these are
cut first where the split pattern always ends a match. Ids decode to raw bytes:
a token may end inside a character, so a part of a sequence need not be text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from marketlake.llm.words import deal_rows

#: Words, numbers, other signs and white space; a blank belongs to what follows it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters given to the library at once, unless a single word is longer.
CHUNK_CHARS = 1 << 18
#: Texts or ids converted at once, unless a single row holds more.
BATCH_BYTES = 1 << 20
#: White space of this length is one match, which the library's pattern search can't hold.
_LONG_SPACE = regex.compile(r"\p{White_Space}{50000,}+")
#: A match always ends before white space that follows something else.
_BOUNDARY = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})")


def _boundaries(text: str, start: int, end: int, chunk_chars: int) -> Iterator[tuple[int, int]]:
    """Consecutive parts of text[start:end] that encode independently."""
    while end - start > chunk_chars:
        cut = _BOUNDARY.search(text, start + chunk_chars, end)
        if not cut:
            break
        yield start, cut.start()
        start = cut.start()
    yield start, end


class ByteBpe:
    """Encoder and decoder for one rank file, given as its content."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN, chunk_chars: int = CHUNK_CHARS):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self.words = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=table, special_tokens={})
        self.chunk_chars = chunk_chars

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, which may hold the strings of special tokens as ordinary text."""
        parts, start = [], 0
        if len(text) > self.chunk_chars:
            for space in _LONG_SPACE.finditer(text):
                # the last blank goes with what follows it
                end = space.end() - (space.end() < len(text))
                parts += [self._ids(self.words, text[a:b]) for a, b in _boundaries(text, start, space.start(), self.chunk_chars)]
                parts.append(self._ids(self.whole, text[space.start() : end]))
                start = end
        parts += [self._ids(self.words, text[a:b]) for a, b in _boundaries(text, start, len(text), self.chunk_chars)]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)

    @staticmethod
    def _ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
        return encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return self.words.decode_bytes(ids)


@lru_cache(maxsize=4)
def _coder(ranks: bytes) -> ByteBpe:
    """A worker reads a rank file once, for all of its tasks."""
    return ByteBpe(ranks)


def _with_column(df: DataFrame, field: StructField, column: str, convert) -> DataFrame:
    """Add a field made from a column, batch by batch; an input column of its name is replaced."""
    names = [c for c in df.columns if c != field.name]
    source = F.col(f"`{column}`")
    # first, under a name of its own, so that it can be the replaced column too
    rows = df.select(source.alias("_source"), *(F.col(f"`{c}`") for c in names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, batch.num_rows * BATCH_BYTES // max(1, batch.column(0).nbytes))
            for part in (batch.slice(i, rows) for i in range(0, batch.num_rows, rows)):
                yield pa.RecordBatch.from_arrays([*part.columns[1:], convert(part.column(0))], [*names, field.name])

    return rows.mapInArrow(run, StructType([*(df.schema[c] for c in names), field]))


def encode(docs: DataFrame, ranks: bytes, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """Add the token ids of every whole text.

    `ranks` is the content of a tiktoken rank file. A null or empty text has no
    ids; bytes that are not UTF-8 count as U+FFFD. Every row and column is
    kept; an input column named like `ids_column` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def ids(texts: pa.Array) -> pa.Array:
        coder = _coder(shared.value)
        found = [coder.encode((t or b"").decode("utf-8", "replace")) for t in texts.cast(pa.binary()).to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*found, np.zeros(0, np.int32)])))

    return _with_column(deal_rows(docs), StructField(ids_column, ArrayType(IntegerType())), text_column, ids)


def decode(encoded: DataFrame, ranks: bytes, ids_column: str = "ids", bytes_column: str = "decoded") -> DataFrame:
    """Add the bytes that a row's ids stand for; none for a null or empty list.

    An id without a rank raises an error."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def content(ids: pa.Array) -> pa.Array:
        coder = _coder(shared.value)
        return pa.array([coder.decode(i.values.to_numpy().tolist()) if i.is_valid else b"" for i in ids], pa.binary())

    return _with_column(encoded, StructField(bytes_column, BinaryType()), ids_column, content)
