"""Phrase scores against a count of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlake.llm.collocations import _stored, collocations, pack_numbers, unpack_numbers


def by_hand(rows, longest, least, top):
    counts = {}
    for text, lang in rows:
        of = counts.setdefault(lang or "und", Counter())
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            of.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, of in counts.items():
        n = sum(c for p, c in of.items() if len(p) == 1)
        found = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in found.items()):
                continue
            score, _, left, right = min((1_000_000 * a * a // (of[p[:k]] * of[p[k:]]), k, of[p[:k]], of[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["New", "york", "É", "é", "of", "the", "ß", "a-b", "city", " x", "\U0001f600"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", "\n", "."]) for _ in range(rng.randrange(60))) for _ in range(150)]
    texts += ["the city of York"] * 40 + [None, "", "...", " \t", "one"] + [" ".join(["city"] * 500)]
    return [(t, rng.choice(["en", "fr", None])) for t in texts]


@pytest.mark.parametrize("longest, top, block_bytes", [(3, 2000, 8 << 20), (2, 5, 300), (4, 25, 300)])
def test_matches_a_plain_count(spark, rows, longest, top, block_bytes):
    docs = spark.createDataFrame([(t, g, 1, "x") for t, g in rows], "text string, lang string, n int, word string").repartition(3)
    got = collocations(docs, longest=longest, top=top, block_bytes=block_bytes, pairs_per_bucket=2000)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == by_hand(rows, longest, 10, top)


def test_more_words_in_a_block_than_32_bits_can_pair(spark):
    words = [f"w{i}" for i in range(50_000)]
    docs = spark.createDataFrame([(" ".join(words), "en")], "text string, lang string")
    got = collocations(docs, longest=2, least=1, top=len(words)).select("phrase", "a", "l", "r", "n", "score").collect()
    assert sorted(map(tuple, got)) == sorted((f"{v} {w}", 1, 1, 1, 50_000, 1_000_000) for v, w in zip(words, words[1:]))


def test_stored_blocks_stand_in_small_row_groups(spark, tmp_path):
    blocks = spark.range(20, numPartitions=1).select("id", F.sequence("id", F.col("id") + 500_000).alias("item"))  # 4 MB each
    assert _stored(blocks, str(tmp_path / "blocks")).count() == 20
    [file] = (tmp_path / "blocks").glob("*.parquet")
    footer = pq.ParquetFile(file).metadata
    assert max(footer.row_group(i).num_rows for i in range(footer.num_row_groups)) <= 8


def test_numbers_travel_packed():
    """Occurrences of words, most of them frequent, take less than half of what their 32-bit numbers would."""
    rng = np.random.default_rng(1)
    place, item = np.cumsum(rng.integers(1, 3, 100_000)), rng.zipf(1.3, 100_000) % 30_000
    packed = pack_numbers(place, item)
    assert (unpack_numbers(packed, 2) == [place, item]).all()
    assert len(packed) < 8 * len(item) / 2
    for few in [], [7], [-5, 2**62]:
        assert unpack_numbers(pack_numbers(np.array(few, np.int64)))[0].tolist() == few


def test_nothing_to_find(spark):
    for rows in [], [(None, None)], [("all words differ here", "en")]:
        assert collocations(spark.createDataFrame(rows, "text string, lang string")).count() == 0
