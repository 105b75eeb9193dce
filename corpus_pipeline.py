"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, as a Parquet table in the
shared work folder, and all but the last keep the columns of `documents`. The
first gives every row a key, `corpus_row`, by which the others tell rows apart:
a `doc_id` may be null or occur more than once.

    from corpus_pipeline import run
    sequences = run(spark, "/data/tables")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.decontaminate import decontaminate
from marketlake.llm.language import identify_language
from marketlake.llm.near_duplicates import near_duplicates
from marketlake.llm.packing import pack, tokenize
from marketlake.llm.queries import tokenizer_definition
from marketlake.llm.repeats import remove_repeats
from marketlake.llm.words import limit_batches
from marketlake.session import new_run_dir


#: Column that numbers the rows.
KEY = "corpus_row"


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a letter in them, with `lang` as predicted from the text; it stays as it is if no document has a label to learn from."""
    limit_batches(spark)  # for this stage and the following
    columns = [c for c in docs.columns if c != KEY]
    found = identify_language(docs, keep=columns).where(r"kept.text rlike '\\p{L}'")
    kept = {c: F.col(f"kept.`{c}`") for c in columns}
    kept["lang"] = F.coalesce(F.nullif("lang_pred", F.lit("und")), kept["lang"])
    return found.select(*(value.alias(c) for c, value in kept.items()), F.monotonically_increasing_id().alias(KEY))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = near_duplicates(docs, id_column=KEY).select(KEY, "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", KEY)
    first = docs.select(KEY, "doc_id").join(groups, KEY).groupBy("component_id").agg(F.min(order).alias("first"))
    return docs.join(first.select(f"first.{KEY}"), KEY, "left_semi").select(docs.columns)


def _with_text(docs: DataFrame, cleaned: DataFrame) -> DataFrame:
    """The documents with their cleaned texts, without those that have no word left."""
    texts = cleaned.select(KEY, "text").where(r"text rlike '[^\\x20\\x09-\\x0D]'")
    out = docs.drop("text").join(texts, KEY)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long passages that occur again."""
    return _with_text(docs, remove_repeats(docs, id_column=KEY))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark; one that is mostly benchmark goes."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _with_text(docs, decontaminate(docs, items, id_column=KEY).where("2 * n_hit <= n_words"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of each document's tokens in sequences of 4096."""
    return pack(tokenize(docs, tokenizer_definition("word_bpe_49k.json")).drop("ids"))


STAGES = [
    ("language", with_language),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`; gives the result of the last."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
