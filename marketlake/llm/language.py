"""Language identification by cross-parsing.

For each language a suffix automaton holds words of labelled texts. A word to
be judged is cut greedily into the longest phrases that an automaton contains;
text in the automaton's language needs fewer phrases. More labelled text makes
phrases longer in any language, so a phrase counts as the logarithm of the
text it may come from, as in the estimate of cross entropy by parsing. The
language that needs the fewest phrases, so normalised, wins. Phrases end with
their word, so the number of phrases is fixed for a word, and workers remember it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.llm.automaton import SuffixAutomaton

#: Stretches of letters of any script.
LETTERS = regex.compile(r"\p{L}+")
_BITS = 40
#: Rows that a worker hands back together.
ROWS_AT_ONCE = 500


class PhraseCounter(dict):
    """For each word the phrases that each language needs, as fields of one
    integer, so that counts of many words add up in one sum."""

    def __init__(self, texts: dict[str, list[str]], most: int = 300_000):
        self.languages, self.most = sorted(texts), most
        self.automata, sizes = [], []
        for language in self.languages:
            words = sorted({f" {w} " for t in texts[language] for w in LETTERS.findall(t.lower())})
            self.automata.append(SuffixAutomaton(words).next)
            sizes.append(sum(map(len, words)) + 2)
        #: Worth of a phrase in each language, 1 where there is most text.
        self.weights = np.log2(sizes) / np.log2(max(sizes, default=2))

    def __missing__(self, word: str) -> int:
        total = 0
        for k, following in enumerate(self.automata):
            phrases, state = 1, 0
            for c in f" {word} ":
                to = following[state].get(c)
                if to is None:
                    phrases += 1
                    to = following[0].get(c, 0)
                state = to
            total |= phrases << _BITS * k
        if len(word) < 60:
            if len(self) >= self.most:
                self.clear()
            self[word] = total
        return total

    def phrases(self, text: str) -> np.ndarray:
        """The phrases that each language needs for a text, normalised; none if it has no letter."""
        words = LETTERS.findall(text.lower())
        total = sum(map(self.__getitem__, words))
        counts = [total >> _BITS * k & (1 << _BITS) - 1 for k in range(len(self.automata))] if words else []
        return np.array(counts) * self.weights[: len(counts)]


def sample_texts(labelled: DataFrame, per_language: int, max_chars: int) -> dict[str, list[str]]:
    """Up to `per_language` texts of each language, chosen by hash, cut to `max_chars` characters each."""
    by = F.when(F.col("id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("id"))
    rows = labelled.where("lang is not null and text rlike '\\\\p{L}'").select("lang", "text", by.alias("h"))
    sizes = {r["lang"]: r["count"] for r in labelled.where("lang is not null").groupBy("lang").count().collect()}
    # twice the wanted number at random, so that the exact choice sorts few rows at any scale
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, 2.0 * per_language / n)))
    near = rows.where((F.col("h") / 2.0**64 + 0.5) <= shares[F.col("lang")]) if sizes else rows.limit(0)
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("h", "text"))
    chosen = near.select("lang", F.substring("text", 1, max_chars).alias("text"), nth.alias("nth")).where(F.col("nth") <= per_language)
    texts: dict[str, list[str]] = {}
    for r in chosen.collect():
        texts.setdefault(r["lang"], []).append(r["text"])
    return texts


def _predict(counter, text_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: PhraseCounter = counter.value
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.column("row").slice(i, ROWS_AT_ONCE)
                names, scores = [], []
                for text in rows.field(text_column):
                    phrases = model.phrases(str(text.as_py() or ""))
                    if not len(phrases):
                        names.append("und")
                        scores.append(0.0)
                        continue
                    best = int(phrases.argmin())
                    names.append(model.languages[best])
                    # each further phrase halves a language's chance
                    scores.append(float(1 / np.exp2(phrases[best] - phrases).sum()))
                yield pa.RecordBatch.from_arrays([rows, pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["row", "lang_pred", "score"])
            pa.default_memory_pool().release_unused()  # workers live on, beside those of other stages

    return run


def identify_language(
    docs: DataFrame,
    labelled: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    per_language: int = 100,
    max_chars: int = 2_000,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Predict the language of every whole text.

    The automata are fitted on `per_language` texts of each language, up to
    `max_chars` characters of each, among the rows where `labelled` holds and
    the language is given. Returns one row per input row: id, lang_pred,
    score (0 to 1, the winner's share of the evidence) and, if `keep` names
    columns, a struct `kept` of these. A text that is null or has no letter gets
    `und` and 0, and so does every text if nothing is labelled; the first
    language by name wins a tie."""
    known = docs if labelled is None else docs.where(labelled)
    known = known.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
    counter = docs.sparkSession.sparkContext.broadcast(PhraseCounter(sample_texts(known, per_language, max_chars)))
    # one struct, in which each text travels once, whatever the columns are called
    columns = dict.fromkeys([text_column, id_column, *keep])
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"))
    found = rows.mapInArrow(_predict(counter, text_column), StructType([*rows.schema]).add("lang_pred", "string").add("score", "double"))
    kept = [F.struct(*(F.col(f"row.`{c}`") for c in keep)).alias("kept")] if keep else []
    return found.select(F.col(f"row.`{id_column}`").alias(id_column), "lang_pred", "score", *kept)
