"""Token ids against the library itself, and exact round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlake.llm.byte_tokens import ByteBpe, decode, encode

TEXTS = [
    None, "", " ", "Hello world's  end\n\n", "don't  \t stop", "naïve 漢字かな ½ 12345abc", "<|endoftext|>", "\U0001f600\U0001f600 !!", "a b\x85 c\x1c d",
    "x" * 3000, "�", "tail   ",
]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


@pytest.mark.parametrize("chunk_chars", [1, 7, 40])
def test_parts_of_a_text_encode_like_the_whole(ranks, prose, chunk_chars):
    parts = ByteBpe(ranks, chunk_chars=chunk_chars)
    for text in [*filter(None, TEXTS), prose(1, 400), "  \n ".join(filter(None, TEXTS))]:
        assert parts.encode(text).tolist() == parts.words.encode_ordinary(text)


@pytest.mark.parametrize("before, after", [("", ""), ("word", ""), ("", "word"), ("a b", " 's\n"), ("end ", "x")])
def test_long_white_space(ranks, before, after):
    coder = ByteBpe(ranks, chunk_chars=1000)
    for blank in " ", "\n", "　":
        space = blank * 60_000  # still short enough for the library
        assert coder.encode(before + space + after).tolist() == coder.words.encode_ordinary(before + space + after)
    text = before + " " * 1_200_000 + after
    assert coder.decode(coder.encode(text).tolist()).decode() == text


def test_round_trip_keeps_rows_and_columns(spark, ranks):
    rows = [(i if i % 3 else None, t, "kept", "old") for i, t in enumerate(TEXTS + TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string, ids string")
    encoded = encode(docs, ranks)
    assert encoded.columns == ["doc_id", "text", "decoded", "ids"]
    whole = ByteBpe(ranks).words
    got = decode(encoded, ranks, bytes_column="bytes").collect()
    assert sorted((r.doc_id or -1, r.text or "", r.decoded, tuple(r.ids), bytes(r.bytes)) for r in got) == sorted(
        (i or -1, t or "", "kept", tuple(whole.encode_ordinary(t or "")), (t or "").encode()) for i, t, _, _ in rows
    )
    assert encode(docs.limit(0), ranks).count() == 0


def test_bytes_that_are_no_text(spark, ranks):
    broken = spark.sql("select cast(x'61ff62' as string) as text")
    [row] = decode(encode(broken, ranks).drop("text"), ranks).collect()
    assert bytes(row.decoded).decode() == "a�b"
    ids = spark.createDataFrame([([ByteBpe(ranks).encode("漢").tolist()[0]],), ([],), (None,)], "ids array<int>")
    first, *rest = [bytes(r.decoded) for r in decode(ids, ranks).collect()]
    assert first and "漢".encode().startswith(first) and rest == [b"", b""]


def test_texts_of_one_row_group_are_dealt_to_all_tasks(spark, ranks, tmp_path):
    path, setting = str(tmp_path / "docs"), "spark.sql.adaptive.coalescePartitions.enabled"
    spark.range(800).select("id", F.format_string("text %d", "id").alias("text")).coalesce(1).write.parquet(path)
    spark.conf.set(setting, "false")
    try:
        rows = encode(spark.read.parquet(path), ranks).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset(setting)
    assert len(rows) == 8 and max(r["count"] for r in rows) < 200
