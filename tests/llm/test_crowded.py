"""Near duplicates among thousands of texts that share most of their words."""

from __future__ import annotations

import random

from marketlake.llm.near_duplicates import near_duplicates


def test_pairs_are_found_among_texts_with_common_boilerplate(spark):
    """Any two of these invented notices agree to about half, so hundreds of them
    lie between a pair's texts in the sorted orders. The pairs agree to 0.82."""
    rng = random.Random(4)
    common = [f"common{i}" for i in range(110)]
    texts = [common + [f"w{rng.randrange(10**9)}" for _ in range(50)] for _ in range(3000)]
    texts += [t[:-15] + [f"new{rng.randrange(10**9)}" for _ in range(15)] for t in texts[:300]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    component = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, shingle_words=2).collect()}
    assert component == {i: i - 3000 if i >= 3000 else i for i in range(3300)}
