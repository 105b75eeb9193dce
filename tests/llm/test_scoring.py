"""Text likelihoods against a sum over all segmentations in plain Python."""

from __future__ import annotations

import math
import os
from collections import Counter
from functools import cache

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marketlake.llm.scoring import MARK, _frequent, score_texts


def test_scores_match_all_segmentations(spark, prose):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        subwords = f.read()
    texts = [prose(i, 30, vocabulary=60) for i in range(12)] + ["The other THE 漢字 unheard-of", "", None, " \n", "the"]
    rows = [(i, t, i % 4 != 1) for i, t in enumerate(texts)]
    words = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "").split()
    seen = Counter(w for _, t, learn in rows if learn for w in words(t))
    ends = sum(learn for *_, learn in rows)
    total, distinct = sum(seen.values()) + ends, len(seen) + 1
    new = sum(n == 1 for n in seen.values()) / total

    cut = SentencePieceProcessor(model_proto=subwords)
    pieces = Counter(i for w in seen for i in cut.encode(w))
    ids = [i for i in range(cut.vocab_size()) if not (cut.is_control(i) or cut.is_unknown(i) or cut.is_byte(i))]
    size = sum(pieces.values()) + len(ids) + 1
    p = {cut.id_to_piece(i): (pieces[i] + 1) / size for i in ids}

    @cache
    def lattice(rest: str) -> float:
        if not rest:
            return 1.0
        alone = 0.0 if rest[0] in p else 1 / size / 0x110000
        return alone * lattice(rest[1:]) + sum(p[rest[:k]] * lattice(rest[k:]) for k in range(1, len(rest) + 1) if rest[:k] in p)

    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    for most in (1_000_000, 20, 0):  # all words sent to the tasks, some, none
        got = {r["doc_id"]: r for r in score_texts(docs, subwords, F.col("learn"), most_frequent=most).collect()}
        assert len(got) == len(rows)
        for i, t, _ in rows:
            w, r, end = words(t), got[i], math.log10((1 - new) * ends / total)
            assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(w) + 1, sum(x in seen for x in w) + 1, total)
            base = sum(math.log10((n + 1) / (total + distinct + 1)) for n in [ends, *(seen[x] for x in w)])
            assert r["base_score"] == pytest.approx(base)
            assert r["subword_score"] == pytest.approx(end + sum(math.log10(lattice(MARK + x)) for x in w))
            assert r["score"] == pytest.approx(end + sum(math.log10(new * lattice(MARK + x) + (1 - new) * seen[x] / total) for x in w))


def test_frequent_words_stay_below_the_bound(spark):
    counts = spark.createDataFrame([(i, n) for i, n in enumerate([100, 90, 5, 5, 5, 1, 0, 0])], "hash long, seen long")
    for most, expected in ((0, 0), (1, 1), (2, 2), (4, 2), (5, 5), (8, 8)):
        assert _frequent(counts, most).count() == expected
    assert _frequent(counts.limit(0), 5).count() == 0
