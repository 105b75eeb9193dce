from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa

from marketlake.llm.repeats import _paths, remove_repeats
from marketlake.llm.words import CASED, words


def split(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def brute(texts, k):
    lists = {i: split(t) for i, t in texts}
    seen = Counter(tuple(w[i : i + k]) for w in lists.values() for i in range(len(w) - k + 1))
    out = {}
    for d, w in lists.items():
        gone = {j for i in range(len(w) - k + 1) if seen[tuple(w[i : i + k])] > 1 for j in range(i, i + k)}
        out[d] = (len(w), len(gone), [x for j, x in enumerate(w) if j not in gone])
    return out


def check(spark, texts, k):
    df = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, start string")
    got = remove_repeats(df, window=k).collect()
    want = brute(texts, k)
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.n_removed, split(r.text)) == want[r.doc_id], r.doc_id


def test_matches_brute_force_on_planted_repeats(spark, prose):
    passage, long = prose(1, 60), prose(2, 300)
    texts = [(i, prose(100 + i, 50 + 13 * i)) for i in range(20)]
    texts += [(30 + i, prose(200 + i, 20 + i) + passage + prose(300 + i, 15)) for i in range(6)]
    texts += [(40, long), (41, long), (42, long[200:900]), (43, passage[7:] + long[300:]), (44, passage + passage)]
    texts += [(50, None), (51, ""), (52, "one"), (53, " \n "), (54, "a " * 500), (55, "a b " * 90), (56, "x a b a b a b a b")]
    check(spark, texts, 35)
    check(spark, texts, 6)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_passage_has_the_same_paths_anywhere_in_a_very_long_text(prose):
    passage = prose(1, 300)
    filler = "x y " * (1 << 23)  # 2**24 words
    w = words(pa.array([f"{passage} {filler} {passage}"]), CASED)
    first, size, anchor, path = _paths(w, 35)
    head, tail = first + size + 34 <= 300, first >= len(w.start) - 300
    # the outermost paths also reach into the filler
    assert len(set(path[head].tolist())) > 10
    assert len(set(zip(anchor[head].tolist(), path[head].tolist())) - set(zip(anchor[tail].tolist(), path[tail].tolist()))) <= 1
