"""Text operators against brute force on small made-up texts."""

from __future__ import annotations

import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from marketlake.llm import chat
from marketlake.llm.decontaminate import decontaminate
from marketlake.llm.language import identify_language
from marketlake.llm.licenses import scan_licenses
from marketlake.llm.near_duplicates import near_duplicates
from marketlake.llm.notices import TEXTS
from marketlake.llm.quality import filter_quality
from marketlake.llm.scoring import MARK, Lattice
from marketlake.llm.sharding import shuffle_into_shards

DOCS = "doc_id long, text string"


def test_near_duplicates_match_all_pairs(spark, prose):
    base = prose(1, 200).split()
    rng = random.Random(3)
    texts = []
    for i in range(60):  # copies of one text with more and more words exchanged
        words = list(base)
        for _ in range(i // 3):
            words[rng.randrange(len(words))] = f"new{rng.randrange(1000)}"
        texts.append(" ".join(words))
    texts += [prose(50 + i, 80) for i in range(20)] + [texts[0].upper(), "one", "ONE", "two", "", None, " \n", "a b", "a b a b"]
    rows = list(enumerate(texts))
    sets = {}
    for i, t in rows:
        w = (t or "").lower().split() if (t or "").isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), t).split()
        sets[i] = {tuple(w[k : k + 2]) for k in range(max(len(w) - 1, min(len(w), 1)))}
    component = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    component[i] = component[j] = min(component[i], component[j])
    for block in (2_000_000, 3_000):  # in one task, and in pairs of blocks
        got = near_duplicates(spark.createDataFrame(rows, DOCS), shingle_words=2, shingles_per_task=block).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), component[i]) for i, s in sets.items()}


def test_decontamination_finds_windows_and_short_items(spark, prose):
    items = [("a", prose(1, 30)), ("b", "Short item, here"), ("c", None), ("d", "..."), ("e", prose(1, 30)), ("f", prose(2, 14) + prose(1, 30)), (None, "an item without any name")]
    texts = [prose(10 + i, 40) for i in range(5)]
    texts += [texts[0] + " " + items[0][1] + " end", "x short ITEM here; short item", items[5][1][30:], None, "", "?!", "here short item " + items[0][1][:90], "it is AN ITEM without any name."]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    for at_once in (1_000_000, 20):  # one automaton, and several passes
        got = decontaminate(docs, spark.createDataFrame(items, "item_id string, text string"), words_at_once=at_once).collect()
        assert len(got) == len(texts)
        for r in got:
            w, hit, found = words(texts[r.doc_id]), set(), set()
            for name, t in items:
                iw = words(t)
                k = min(10, len(iw))
                for a in range(len(iw) - k + 1 if k else 0):
                    for b in range(len(w) - k + 1):
                        if w[b : b + k] == iw[a : a + k]:
                            hit |= set(range(b, b + k))
                            found |= {name} - {None}
            assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(found))
            assert words(r.text) == [x for i, x in enumerate(w) if i not in hit]


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    parts = {"xx": ["tha", "ing", "er", "on"], "yy": ["sch", "ung", "ei", "ver"]}
    rows = []
    for i in range(120):
        lang = rng.choice(sorted(parts))
        rows.append((i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(12)), lang))
    rows += [(200, None, "xx"), (201, "12 .", None), (202, "", "yy")]
    got = {r.doc_id: r for r in identify_language(spark.createDataFrame(rows, DOCS + ", lang string"), labelled=F.col("doc_id") % 3 != 1).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows if i < 200)
    assert [got[i].lang_pred for i in (200, 201, 202)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in got.values())


def test_language_with_few_labelled_texts(spark):
    """Invented languages over the same letters; one has two labelled texts, the others 50."""
    rng = random.Random(2)
    parts = {lang: ["".join(rng.choices("aeinorst", k=3)) for _ in range(40)] for lang in ("xx", "yy", "zz")}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30)), lang) for i, lang in enumerate(["xx", "yy", "zz"] * 60)]
    labelled = (F.col("doc_id") < 150) & ((F.col("lang") != "xx") | (F.col("doc_id") < 6))
    docs = spark.createDataFrame([*rows, (900, "½ ² Ⅷ", None)], DOCS + ", lang string")
    got = identify_language(docs.withColumn("score", F.lit("own")), labelled=labelled, keep=["text", "score"]).collect()
    assert {r.doc_id: r.lang_pred for r in got if r.doc_id >= 150} == {i: lang for i, _, lang in rows[150:]} | {900: "und"}
    assert {(r.doc_id, r.kept.text, r.kept.score) for r in got} == {(r.doc_id, r.text, "own") for r in docs.collect()}


def test_quality_counts_and_verdicts(spark, prose):
    plain = "\n".join(prose(i, 12, 4000).replace("\n", " ") for i in range(9))
    rows = [plain, "w " * 19, None, "", "a b c d e f g h " * 9, re.sub(r"\s+", "$$$ ", plain), plain.upper(), "\n".join(f"line {i // 9}" for i in range(60))]
    docs = spark.createDataFrame(list(enumerate(rows)), DOCS)
    for name in ("lines", "words", "body", "row", "kept"):  # only the last is a result's name
        docs = docs.withColumn(name, F.lit("own"))
    got = {r.doc_id: r for r in filter_quality(docs).collect()}
    for i, t in enumerate(rows):
        assert (got[i].text, got[i].lines, got[i].words, got[i].body, got[i].row) == (t, "own", "own", "own", "own")
        lines = [x for x in (t or "").split("\n") if re.search(r"[^ \t-\r]", x)]
        assert (got[i].n_symbols, got[i].n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)))
        w = [x for x in re.split(r"[ \t-\r]+", t or "") if x]
        grams = [tuple(w[k : k + 8]) for k in range(len(w) - 7)]
        again = {j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(k, k + 8)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(again))
        assert got[i].base_failed == (len(w) < 20 or 100 * len(again) > 30 * len(w))
    assert [i for i in got if got[i].kept] == [0]


def test_shards_are_even_and_gapless(spark):
    df = spark.range(1000).selectExpr("id as doc_id", "if(id % 7 = 0, null, repeat('x', int(id))) as text", "id as slot")
    rows = shuffle_into_shards(df, 7, bucket_bytes=20_000).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert sorted(r.doc_id for r in rows) == list(range(1000))
    assert all(v == list(range(len(v))) and len(v) in (142, 143) for v in slots.values())
    assert [r.doc_id for r in sorted(rows, key=lambda r: (r.slot, r.shard))] != list(range(1000))
    assert shuffle_into_shards(df.limit(0), 7).count() == 0
    turned = shuffle_into_shards(df.orderBy(F.desc("doc_id")), 7, bucket_bytes=20_000).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in turned} == {(r.doc_id, r.shard, r.slot) for r in rows}


def test_licences_are_matched_and_inherited(spark, prose):
    files = [
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.py", prose(1, 50)), (3, "a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
        (4, "a/y.py", prose(2, 300) + "\nThis work is licensed under the GNU General Public License, version 3."), (5, "z.py", prose(3, 40)), (6, None, None), (7, "a/q/w.py", ""), (8, "ab/x.py", ""),
    ]
    got = {r.doc_id: (r.license, r.inherited_from) for r in scan_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert got == {1: ("MIT", None), 2: ("Apache-2.0", "a/b"), 3: ("Apache-2.0", None), 4: ("GPL-3.0", None), 5: (None, None), 6: (None, None), 7: ("MIT", "a"), 8: (None, None)}


def test_licence_files_and_versions_are_told_apart(spark, prose):
    body = prose(1, 200)
    notices = {
        "GPL-2.0": "GNU General Public License, version 2", "GPL-3.0": "GNU General Public License, version 3", "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
        "CC-BY-SA-4.0": "CC BY-SA 4.0", "CC-BY-4.0": "CC BY 4.0", "CC-BY-NC-4.0": "CC BY-NC 4.0", "GPL-1.0-or-later": "GNU General Public License",
    }
    expected = [(name, text) for name, notice in notices.items() for text in (notice, f"{body}\n{notice}\n{body}")]
    # a whole licence mentions others
    expected += [(name, f"{TEXTS[name]}\n{body}\nSee also the GNU Affero General Public License, version 3") for name in TEXTS]
    folder = "/usr/share/common-licenses"  # the real files, where the system has them
    for name, file in {"GPL-2.0": "GPL-2", "GPL-3.0": "GPL-3", "LGPL-2.0": "LGPL-2", "LGPL-2.1": "LGPL-2.1", "LGPL-3.0": "LGPL-3", "MPL-2.0": "MPL-2.0", "BSD-3-Clause": "BSD"}.items():
        if os.path.exists(f"{folder}/{file}"):
            with open(f"{folder}/{file}", encoding="utf-8") as f:
                expected.append((name, f.read()))
    files = spark.createDataFrame([(i, f"{i}/LICENSE", text) for i, (_, text) in enumerate(expected)], "doc_id long, path string, text string")
    got = {r.doc_id: r.license for r in scan_licenses(files).collect()}
    assert [got[i] for i in range(len(expected))] == [name for name, _ in expected]


def test_chats_are_folded_and_read_back(spark):
    # made-up messages with control strings inside
    odd = ["\\### user\n</turn>\n", "####", "\\", "a\nb", "", "</turn>"]
    log = [(1, 0, 1, "append", "user", odd[0])]
    log += [(1, 1, 1, "append", "assistant", "draft"), (1, 1, 2, "restart", None, None), (1, 1, 4, "append", None, odd[2]), (1, 1, 3, "append", None, odd[1])]
    log += [(1, 2, 1, "append", "us\ner", "typo"), (1, 2, 2, "replace", None, odd[3]), (1, 3, 1, "append", None, None), (2, 0, 1, "append", "assistant", odd[5])]
    events = spark.createDataFrame(log, "conv_id long, turn int, seq int, kind string, role string, text string")
    rendered = chat.render_turns(chat.fold_events(events)).orderBy("conv_id", "turn").collect()
    turns = [("user", odd[0]), ("assistant", odd[1] + odd[2]), ("us\ner", odd[3]), ("", ""), ("assistant", odd[5])]
    assert [chat.read_turn(r.formatted) for r in rendered] == turns
    digests = {r.conv_id: r for r in chat.conversation_digests(chat.render_turns(chat.fold_events(events))).collect()}
    assert (digests[1].n_turns, digests[1].loss_chars, digests[2].loss_chars) == (4, 5, 7)


def test_lattice_sums_over_all_segmentations():
    p = {MARK: 0.1, f"{MARK}a": 0.2, "a": 0.1, "b": 0.05, "ab": 0.2, f"{MARK}ab": 0.01}
    lattice = Lattice({k: math.log(v) for k, v in p.items()}, -20.0)

    def total(s):
        return sum(p.get(s[:k], 0) * total(s[k:]) for k in range(1, len(s) + 1)) if s else 1.0

    for word, got in zip(["ab", "a", "aabab", "bbbb"], lattice.score(["ab", "a", "aabab", "bbbb"])):
        assert got == pytest.approx(math.log(total(MARK + word)), rel=1e-6)
