"""Rule-based quality filter that puts its cheapest, most selective rules first.

Every rule rejects a text on its own, so their order decides only how much is
computed. A sample shows what share each rule rejects and how long it takes;
rules then run by rejections per second, and a text is not looked at again
after its first failure.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
REPEAT_WINDOW = 8


#: Rules by name, as SQL conditions that hold for texts to reject. They see the
#: columns of `text_statistics` and the text as `body`, split into `words`.
RULES: dict[str, str] = {
    "symbols": "n_symbols * 10 > n_words",
    "repeated_lines": r"n_dup_lines * 2 > size(split(body, '\n'))",
    "upper_case": r"length(regexp_replace(body, '[^\\p{Lu}]+', '')) * 10 > word_chars * 3",
    "few_letters": r"length(regexp_replace(body, '[^\\p{L}]+', '')) * 2 < word_chars",
    "stutter": "size(filter(zip_with(words, slice(words, 2, size(words)), (a, b) -> a = b), x -> x)) * 5 > n_words",
}


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add counts over the whole text: n_words, word_chars, n_symbols,
    n_dup_lines (lines equal to an earlier one) and n_repeat_words (words in
    8-word windows that occur again), beside `body` and its `words`."""
    k = REPEAT_WINDOW
    out = docs.withColumn("body", F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    out = out.withColumn("words", F.array_remove(F.split("body", SPACE), "")).withColumn("n_words", F.size("words").cast("long"))
    # hashes of 1, 2, 4 and then 8 words from each place on
    out = out.withColumn("grams", F.expr("transform(words, w -> xxhash64(w))"))
    for step in (1, 2, 4):
        rest = f"greatest(size(grams) - {step}, 0)"
        out = out.withColumn("grams", F.expr(f"zip_with(slice(grams, 1, {rest}), slice(grams, {step} + 1, {rest}), (a, b) -> xxhash64(a, b))"))
    out = out.withColumn(
        "sorted",
        F.expr(
            "CASE WHEN size(array_distinct(grams)) < size(grams) "
            "THEN sort_array(transform(grams, (g, i) -> struct(g as g, i as i))) END"
        ),
    ).withColumn(
        "again",
        F.expr("sort_array(transform(filter(sorted, (x, j) -> coalesce(x.g = get(sorted, j - 1).g, false) "
               "or coalesce(x.g = get(sorted, j + 1).g, false)), x -> x.i))"),
    )
    covered = f"aggregate(zip_with(again, slice(again, 2, size(again)), (a, b) -> least({k}, coalesce(b - a, {k}))), 0L, (n, x) -> n + x)"
    lines = F.filter(F.split("body", "\n"), lambda x: x.rlike(NOT_SPACE))
    return (
        out.withColumn("n_repeat_words", F.coalesce(F.expr(covered), F.lit(0).cast("long")))
        .withColumn("word_chars", F.length(F.regexp_replace("body", SPACE, "")).cast("long"))
        .withColumn("n_symbols", (F.length("body") - F.length(F.translate("body", "#*$%&|<>", ""))).cast("long"))
        .withColumn("lines", lines)
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .drop("grams", "sorted", "again", "lines")
    )


def order_rules(sample: DataFrame, rules: dict[str, str]) -> list[str]:
    """Rule names by the share of the sample they reject per second they take."""
    sample = sample.persist()

    def seconds(rule: str) -> tuple[float, int]:
        sample.agg(F.count_if(F.expr(rule))).first()  # compiled and cached from here on
        begun = time.perf_counter()
        rejected = sample.agg(F.count_if(F.expr(rule))).first()[0]
        return time.perf_counter() - begun, rejected

    idle, _ = seconds("n_words < 0")
    gain = {}
    for name, rule in rules.items():
        took, rejected = seconds(rule)
        gain[name] = rejected / max(took - idle, 1e-3)
    sample.unpersist()
    return sorted(rules, key=lambda name: (-gain[name], name))


def filter_quality(
    docs: DataFrame, text_column: str = "text", rules: dict[str, str] | None = None,
    min_words: int = 20, max_repeat_percent: int = 30, sample_rows: int = 2_000,
) -> DataFrame:
    """Judge every whole text by the base rules and then by the cascade.

    Adds the counts of `text_statistics`, base_failed (fewer than `min_words`
    words, or more than `max_repeat_percent` of them in repeated windows),
    failed_rule (the first rule of the cascade that rejects the text; which of
    several is named follows from the measured order) and kept. Columns of the
    input with these names are replaced. Null and empty texts fail for want of
    words."""
    rules = RULES if rules is None else rules
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = text_statistics(docs.select(text_column).sample(share, seed=1), text_column)
    order = order_rules(sample, rules) if rules else []
    failed = F.when(F.col("base_failed"), F.lit("base"))
    for name in order:
        failed = failed.when(F.expr(rules[name]), F.lit(name))
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    # the input's columns stay apart from those that the rules see
    counts = text_statistics(docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text")))
    added = [c for c in counts.columns if c not in ("row", "text", "body", "words")] + ["base_failed", "failed_rule", "kept"]
    judged = counts.withColumn("base_failed", base).withColumn("failed_rule", failed).withColumn("kept", F.col("failed_rule").isNull())
    return judged.select(*(F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in added), *added)
