"""Repairs against an exhaustive search over all series of edits.

The conversations are made up, their faults on purpose."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import groupby

import pytest

from marketlake.llm.repair import INSERT, edits_of, inspect, repair, repair_report

ROWS = "conv_id long, turn int, role string, text string"


def search(rows):
    """Cheapest edits by a best-first search; `rows` are (role, text, fault)."""
    queue, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, said, turns = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", said):
            return cost, audit, "\n".join(turns)
        state = (at, said[-1:])  # what was said last decides what may follow
        if state in seen:
            continue
        seen.add(state)
        steps = [("I", r, "", 3, at) for r in ("user", "assistant")]
        if at < len(rows):
            role, text, fault = rows[at]
            steps.append(("D", None, "", 4, at + 1))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                steps += [("K", role, text, extra, at + 1)] + [("R", r, text, 3 + extra, at + 1) for r in ("user", "assistant")]
        for letter, role, text, price, then in steps:
            now = said if role is None else said + role[0]
            if re.fullmatch("s?(ua)*u?", now):
                heapq.heappush(queue, (cost + price, audit + letter, then, now, turns if role is None else (*turns, f"{role}:{text}")))


def report_of(rows):
    """Rows of one conversation as (turn, role, text) to its report."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    known, faults = set(), []
    for _, role, text in rows:
        letters = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not letters else "duplicate" if (role, text) in known else "truncated" if letters[-1] not in ".!?" else None)
        known.add((role, text))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, text = search([(r, x, f) for (_, r, x), f in zip(rows, faults)])
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    texts = ["Yes.", "Why?", "No way", "É!", " ", "", None, "fine. \n", "\U0001f600"]
    out = []
    for conv in [None, *range(250)]:
        for turn in range(rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}" + rng.choice([".", ""])
            out += [(conv, rng.choice([turn, turn, turn, turn + 3, None]), role, text)] * rng.choice([1, 1, 1, 2])
    return out


def test_reports_match_a_search(spark, rows):
    wide = spark.createDataFrame([(*r, 7, "x") for r in rows], ROWS + ", nth int, fault string").repartition(3)
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.repaired_sha256) for r in repair_report(wide).collect()}
    by_conv = groupby(sorted(rows, key=lambda r: -1 if r[0] is None else r[0]), key=lambda r: r[0])
    assert got == {c: report_of([r[1:] for r in of]) for c, of in by_conv}
    assert repair_report(wide.limit(0)).count() == 0


def test_repaired_turns(spark):
    rows = [(1, 0, "user", "Hi!"), (1, 1, "user", "Hello."), (1, 2, "user", "Bye."), (1, 3, "assistant", " ")]
    got = repair(inspect(spark.createDataFrame(rows, ROWS))).orderBy("nth", "step").collect()
    assert [(r.edit, r.role, r.text) for r in got if r.edit != "D"] == [
        ("K", "user", "Hi!"), (INSERT, "assistant", ""), ("K", "user", "Hello."), ("R", "assistant", "Bye."),
    ]


def test_long_conversation_equals_one_pass():
    """A table of all states, too large for long conversations, gives the same edits."""
    from marketlake.llm.repair import _COMPLETE, _ways

    rng = random.Random(2)
    rows = bytes(rng.choice([0, 1, 2, 3, 1, 2, 5, 6, 9, 10]) for _ in range(3000))
    after = {s: (c, "") for s, c in enumerate(_COMPLETE)}
    for row in reversed(rows):
        after = {s: min((c + after[t][0], letters + after[t][1]) for t, (c, letters) in _ways(row, s).items()) for s in range(4)}
    assert "".join(letters for letters, _ in edits_of(rows)) == after[0][1]
