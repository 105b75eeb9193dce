"""Jobs over the tables of a text corpus.

Each takes the session and the folder of the tables and returns one row per
document or piece. Long results (texts, token ids) appear as checksums."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import byte_tokens, collocations, decontaminate, language, near_duplicates, packing, quality, repeats, scoring, sharding
from marketlake.llm.words import limit_batches

#: White space that separates words, as a pattern.
_SPACE = r"[\x20\x09-\x0D]+"


def _read(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet").select(*columns)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 35-word sequences that occur again."""
    out = repeats.remove_repeats(_read(spark, tables_dir, "documents", "doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), _SPACE, " "))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how many of their words."""
    out = decontaminate.decontaminate(
        _read(spark, tables_dir, "documents", "doc_id", "text"), _read(spark, tables_dir, "benchmark", "item_id", "text")
    )
    return out.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096 tokens."""
    pieces = packing.tokenize(_read(spark, tables_dir, "documents", "doc_id", "text"), tokenizer_definition("word_bpe_49k.json"))
    return packing.pack(pieces.drop("ids"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    out = language.identify_language(docs, labelled=~held_out)
    return out.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose sets of two-word shingles agree to four fifths."""
    return near_duplicates.near_duplicates(_read(spark, tables_dir, "documents", "doc_id", "text"), shingle_words=2)


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        subwords = f.read()
    out = scoring.score_texts(docs, subwords, learn=~held_out)
    return out.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "subword_score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts over every document's text, and whether it passes the quality rules."""
    out = quality.filter_quality(_read(spark, tables_dir, "documents", "doc_id", "text"))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards of one random order."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_into_shards(_read(spark, tables_dir, "documents", "doc_id", "text"), 24).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def byte_tokens_and_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's byte-level token ids, and of the bytes that they decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    encoded = byte_tokens.encode(_read(spark, tables_dir, "documents", "doc_id", "text"), ranks)
    return byte_tokens.decode(encoded.drop("text"), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return collocations.collocations(_read(spark, tables_dir, "documents", "text", "lang"))
