"""The corpus pipeline on small made-up documents."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from marketlake.session import new_run_dir

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file")


def packed_lengths(spark, rows):
    """(id, tokens) of the packed documents, sorted."""
    folder = new_run_dir(spark, "pipeline-test")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("a", "a benchmark item that no document has")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return sorted(((r.doc_id, r.length) for r in corpus_pipeline.run(spark, folder).collect()), key=str)


def n_tokens(text):
    from tokenizers import Tokenizer

    return len(Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids) + 1


def test_repeated_rows_and_null_ids_keep_each_text_once(spark, prose):
    texts = [prose(i, n) for i, n in enumerate([60, 12, 70, 80, 90, 50])]
    ids = [1, 2, None, None, 5, 5]
    rows = [(i, t, "xx", "s", len(t)) for i, t in zip(ids, texts)]
    rows += [rows[0], rows[1], rows[1], rows[2], (9, texts[0], "xx", "s", 0)]
    assert packed_lengths(spark, rows) == sorted(((i, n_tokens(t)) for i, t in zip(ids, texts)), key=str)


def test_documents_without_language_labels_are_kept(spark, prose):
    texts = [prose(1, 60), prose(2, 70), "12 . 7", None, ""]
    rows = [(i, t, None, "s", 0) for i, t in enumerate(texts)]
    assert packed_lengths(spark, rows) == [(i, n_tokens(texts[i])) for i in (0, 1)]


def test_columns_named_like_those_of_the_stages(spark, prose):
    """Every stage but the last keeps all columns, `score` and `bucket` of the input included."""
    names = ["score", "lang_pred", "row_id", "cleaned", "id", "kept", "bucket", "component_id", "n_words"]
    rows = [(i, prose(i, 60), "xx", *([f"own {i}"] * len(names))) for i in range(3)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", *names])
    folder = new_run_dir(spark, "pipeline-test")
    spark.createDataFrame([("a", "a benchmark item that no document has")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        if name != "packing":
            assert sorted(tuple(r) for r in docs.select("doc_id", *names).collect()) == [(r[0], *r[3:]) for r in rows]
    assert sorted(r.doc_id for r in docs.collect()) == [0, 1, 2]
