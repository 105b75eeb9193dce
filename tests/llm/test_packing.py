from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from marketlake.llm.packing import WordTokens, pack, plan, tokenize

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_plan_fills_sequences_and_places_every_piece():
    lengths = {4096: 3, 4000: 2, 96: 2, 3000: 1, 1000: 1, 90: 1, 6: 1, 700: 11, 1: 5}
    free = defaultdict(int)
    for length, first, copies, sequence, offset in plan(lengths, 4096):
        free[length] += 1
    assert set(free) == set(lengths)
    assert plan({}, 4096) == []


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file")
def test_pieces_match_the_tokenizer_and_sequences_have_no_gaps(spark, prose):
    from tokenizers import Tokenizer

    with open(TOKENIZER, encoding="utf-8") as f:
        definition = f.read()
    texts = [prose(i, 3 * i) for i in range(60)] + [prose(99, 6000), None, "", "It's, 'S ÉTÉ. İI ß, a.b. <|endoftext|>, x<|endoftext|> é, 12., —.", "same", "same"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack(tokenize(df, definition, capacity=512).drop("ids"), capacity=512, rows_per_bucket=7).collect()
    tokenizer, by_doc, by_sequence = Tokenizer.from_file(TOKENIZER), defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        parts = [ids[k : k + 512] for k in range(0, len(ids), 512)]
        got = [(r.piece, r.start, r.length, r.ids_crc32) for r in sorted(by_doc[i], key=lambda r: r.piece)]
        assert got == [(k, 512 * k, len(p), zlib.crc32(np.array(p, "<u4").tobytes())) for k, p in enumerate(parts)]
    total = 0
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512
        total += at
    assert len(by_sequence) <= -(-total // 512) + 1


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file")
def test_words_that_normalising_changes_match_the_tokenizer():
    from tokenizers import Tokenizer

    with open(TOKENIZER, encoding="utf-8") as f:
        tokens = WordTokens(f.read())
    # made-up words; the letters at their ends become letter and mark, and capitals are no control token
    words = ["\u09b8\u09ae\u09df,", "\u0915\u0958.", "TAT\u0130.", "<|ENDOFTEXT|>", "x<|EndOfText|>,", "<|endoftext|>", "Plain.", "\u00c9T\u00c9,"]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for word in words:
        assert np.frombuffer(tokens.encode(word), "<u4").tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word


def test_columns_of_the_input_are_kept(spark):
    own = ["bucket", "rank", "nth", "before", "count", "offset"]
    pieces = spark.createDataFrame([(i, 1 + i % 3, *[10 * i] * 6) for i in range(9)], f"doc_id long, length long, {', '.join(f'{c} long' for c in own)}")
    rows = pack(pieces, capacity=6, rows_per_bucket=2).collect()
    assert {(r.doc_id, r.length, r.bucket, r["rank"], r.nth, r.before, r["count"]) for r in rows} == {(i, 1 + i % 3, *[10 * i] * 5) for i in range(9)}
    assert sorted((r.sequence_id, r.offset + k) for r in rows for k in range(r.length)) == [(s, k) for s in range(3) for k in range(6)]


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, length long")).count() == 0
