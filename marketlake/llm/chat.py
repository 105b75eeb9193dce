"""Training text from the event logs of chats.

A chat service logs what happens, not what was said in the end: answers come
in pieces, are started afresh, and messages are edited. The events of each
message, in sequence, are folded into its final text and rendered with a turn
template. Control strings that a text happens to contain are escaped, so the
turns can be read back exactly. Messages are folded independently, so a long
conversation is spread over many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A turn is `### role`, a line break, the text, and `</turn>` with a line break.
OPEN, CLOSE = "### ", "</turn>\n"
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
#: The open text of a turn: escaped characters, or others up to the next line break or end mark.
_ROLE = re.compile(r"### ((?:\\.|[^\\\n])*)\n", re.DOTALL)

#: Kinds of events: a message's text grows, starts afresh, or is replaced.
APPEND, RESTART, REPLACE = "append", "restart", "replace"


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of an event log.

    `events` has conv_id, turn, seq, kind, role and text. Within a message, in
    order of seq, `append` adds its text, `restart` drops what there is, and
    `replace` puts its text in place of what there is. Null texts are empty;
    an event of another kind has no effect. Returns conv_id, turn, role (that
    of the first event that has one, else empty) and text."""
    drops = F.col("kind").isin(RESTART, REPLACE)
    adds = F.col("kind").isin(APPEND, REPLACE)
    event = F.struct("seq", "text", drops.alias("drops"), adds.alias("adds"))
    folded = F.expr(
        "array_join(transform(filter(log, x -> x.adds and x.seq >= "
        "coalesce(array_max(transform(filter(log, y -> y.drops), y -> y.seq)), x.seq)), x -> coalesce(x.text, '')), '')"
    )
    return (
        events.groupBy("conv_id", "turn")
        .agg(F.sort_array(F.collect_list(event)).alias("log"), F.min_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"))
        .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), folded.alias("text"))
    )


def render_turns(messages: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """Add `formatted`, a turn of the training text, and the span of it under
    the loss mask (loss_start, loss_end in characters; empty for other roles).
    The training text of a conversation is its turns in order."""
    mark = r"(\\|#(?=##)|<(?=/turn>))"
    head = F.concat(F.lit(OPEN), F.regexp_replace("role", r"(\\|\n|#(?=##)|<(?=/turn>))", r"\\$1"), F.lit("\n"))
    text = F.regexp_replace("text", mark, r"\\$1")
    end = F.length(head) + F.length(text)
    return messages.select(
        "conv_id", "turn", F.concat(head, text, F.lit(CLOSE)).alias("formatted"),
        F.when(F.col("role") == learn_role, F.length(head)).otherwise(end).cast("long").alias("loss_start"),
        end.cast("long").alias("loss_end"),
    )


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a rendered turn."""
    head = _ROLE.match(formatted)
    return _ESCAPED.sub(r"\1", head[1]), _ESCAPED.sub(r"\1", formatted[head.end() : -len(CLOSE)])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row():
        return [conv, turns, every.hexdigest(), loss_chars, loss.hexdigest(), chars]

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    conv, turns = None, 0
    for batch in batches:
        done = []
        for r in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
            if not turns or r[0] != conv:
                if turns:
                    done.append(row())
                conv, turns, loss_chars, chars, every, loss = r[0], 0, 0, 0, hashlib.sha256(), hashlib.sha256()
            role, text = read_turn(r[1])
            learned = _ESCAPED.sub(r"\1", r[1][r[2] : r[3]])
            every.update(f"{role}\n{text}\n".encode())
            loss.update(learned.encode())
            turns, loss_chars, chars = turns + 1, loss_chars + len(learned), chars + len(r[1])
        kind = batch.schema.field("conv_id").type
        yield _rows(done, names, kind)
    if turns:
        yield _rows([row()], names, kind)


def _rows(rows: list[list], names: list[str], kind: pa.DataType) -> pa.RecordBatch:
    types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """Read rendered turns back and describe each conversation by counts and checksums.

    Rows stream through in order; a task holds one turn at a time."""
    kind = rendered.schema["conv_id"].dataType.simpleString()
    return (
        rendered.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
        .mapInArrow(_digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    )
