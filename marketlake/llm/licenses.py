"""Licences of the files in a source tree.

A file's text is compared with licence notices by the cosine of sparse TF-IDF
vectors of word pairs. Only the pairs of the notice count, and none more often
than there, so it stands out in a text of any length. Of several notices the one
with the most evidence wins: a whole licence before one that it mentions, and
the right version before its neighbours. A file without a notice of its own
inherits the licence file of its nearest ancestor directory.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.notices import NOTICES
from marketlake.session import work_root

LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"


def _pairs(text: str) -> list[str]:
    words = re.findall(r"[a-z0-9]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def match_notices(files: DataFrame, notices: dict[str, list[str]], threshold: float, id_column: str, text_column: str) -> DataFrame:
    """Best notice of every file that reaches the threshold: id, license, similarity."""
    spark = files.sparkSession
    rows = [(f"{name}/{i}", name, pair) for name, texts in notices.items() for i, text in enumerate(texts) for pair in _pairs(text)]
    vocabulary = sorted({pair for _, _, pair in rows})
    templates = spark.createDataFrame(rows, "template string, license string, pair string").groupBy("template", "license", "pair").agg(F.count("*").alias("most"))

    words = F.array_remove(F.split(F.lower(text_column), "[^a-z0-9]+"), "")
    pairs = F.zip_with(F.col("words"), F.slice("words", 2, F.size("words")), lambda a, b: F.concat_ws(" ", a, b))
    counts = (
        files.select(F.col(id_column).alias("id"), words.alias("words"))
        .select("id", F.filter(pairs, lambda p: p.isin(vocabulary)).alias("pairs"))
        .where(F.size("pairs") > 0)
        .select("id", F.explode("pairs").alias("pair")).groupBy("id", "pair").count().checkpoint()
    )
    n = files.count()
    rarity = counts.groupBy("pair").agg((F.log((F.lit(n) + 1) / (F.count("*") + 1)) + 1).alias("rarity"))

    def weight(count: Column) -> Column:
        return (1 + F.log(count)) * F.col("rarity")

    # a pair that no file has is as rare as can be
    templates = templates.join(rarity, "pair", "left").withColumn("rarity", F.coalesce("rarity", F.log(F.lit(n + 1.0)) + 1))
    templates = templates.withColumn("expected", weight(F.col("most"))).checkpoint()
    sizes = templates.groupBy("template").agg(F.sum(F.col("expected") ** 2).alias("size"))
    similarity = F.col("dot") / F.sqrt(F.col("own") * F.col("size"))
    # what a file has of a notice counts for it, what is missing counts more against it
    evidence = F.col("size") * (1 - 4 * (1 - F.col("similarity") ** 2))
    return (
        counts.join(F.broadcast(templates), "pair")
        .withColumn("weight", weight(F.least("count", "most")))
        .groupBy("id", "template", "license").agg(F.sum(F.col("weight") * F.col("expected")).alias("dot"), F.sum(F.col("weight") ** 2).alias("own"))
        .join(F.broadcast(sizes), "template")
        .select("id", "license", similarity.alias("similarity"), "size")
        .where(F.col("similarity") >= threshold)
        .groupBy("id").agg(F.max(F.struct(evidence.alias("evidence"), "similarity", "license")).alias("best"))
        .select("id", "best.license", "best.similarity")
    )


def scan_licenses(
    files: DataFrame, notices: dict[str, list[str]] | None = None, threshold: float = 0.6,
    id_column: str = "doc_id", text_column: str = "text", path_column: str = "path",
) -> DataFrame:
    """The licence of every file.

    Returns one row per input row: id, path, license, similarity (of the file's
    own notice, else null) and inherited_from (the directory whose licence file
    applies, else null). A file's own notice goes before an inherited one; of
    several licence files in a directory the best match counts, then the last
    by name. Files without either, or with a null path and no notice, have a
    null license. Ids must be unique."""
    work_root(files.sparkSession)
    found = match_notices(files, NOTICES if notices is None else notices, threshold, id_column, text_column)
    folder = F.regexp_replace(F.col("path"), r"/?[^/]*$", "")
    own = (
        files.select(F.col(id_column).alias("id"), F.col(path_column).alias("path"))
        .join(found, "id", "left").withColumn("folder", folder).checkpoint()
    )
    granted = (
        own.where(F.col("license").isNotNull() & F.col("path").rlike(LICENSE_FILE))
        .groupBy(F.col("folder").alias("ancestor")).agg(F.max(F.struct("similarity", "license")).alias("best"))
        .select("ancestor", F.col("best.license").alias("granted"))
    )
    # each directory looks up its ancestors once, however many files it holds
    depth = "size(split(folder, '/'))"
    inherited = (
        own.where("license is null and folder is not null").select("folder").distinct()
        .select("folder", F.expr(f"posexplode(transform(sequence(0, {depth}), n -> array_join(slice(split(folder, '/'), 1, n), '/')))").alias("depth", "ancestor"))
        .join(granted, "ancestor")
        .groupBy("folder").agg(F.max(F.struct("depth", "ancestor", "granted")).alias("nearest"))
        .select("folder", "nearest.ancestor", "nearest.granted")
    )
    without = F.col("license").isNull()
    return own.join(inherited, "folder", "left").select(
        F.col("id").alias(id_column), F.col("path").alias(path_column), F.coalesce("license", "granted").alias("license"),
        "similarity", F.when(without, F.col("ancestor")).alias("inherited_from"),
    )
