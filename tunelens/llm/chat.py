"""Chat formatting that survives its own parser.

Each turn becomes one segment, and a conversation's text is its segments one after the other:

    <|im_start|>ROLE
    TEXT<|im_end|>

A segment is parsed again and compared with the turn it came from.  If text or role hold
something that reads as a control string, or as an escape, they are escaped until the
parser gives back exactly the turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_CONTROL = r"<\|im_(?:start|end)\|>"
_TURN = re.compile(rf"<\|im_start\|>((?:(?!{_CONTROL})[^\n])*)\n((?:(?!{_CONTROL}).)*)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash into every ``<|`` (and one more where there are some already)."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(role: str, text: str) -> str:
    return f"{START}{role}\n{text}{END}\n"


def parse(formatted: str) -> list[tuple[str, str]] | None:
    """The (role, text) turns of a formatted text, or None if it is not a sequence of turns."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            return None
        role, text = (unescape(x) for x in found.groups())
        turns.append((role.replace("<|nl|>", "\n"), text))
        at = found.end()
    return turns


def format_turn(role: str, text: str) -> str:
    """The segment of a turn, escaped only as far as its parser needs to give the turn back."""
    escaped_role = escape(role).replace("\n", escape("<|nl|>"))
    for own_role, own_text in ((role, text), (role, escape(text)), (escaped_role, escape(text))):
        segment = render(own_role, own_text)
        if parse(segment) == [(role, text)]:
            return segment
    raise ValueError(f"a turn of role {role!r} can't be formatted")


def format_conversations(turns: DataFrame, conversation: str = "conv_id", order: str = "turn") -> DataFrame:
    """One row per turn: (conversation, order, segment, loss_from, loss_upto).

    Only assistants' texts are trained on: the loss mask of a segment covers its characters ``loss_from`` up to
    ``loss_upto`` (none elsewhere).  Null roles and texts count as empty.  Repeated rows are turns of their own.
    Other columns are ignored.  A conversation is never gathered, so its length is not limited.
    """

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            segments = [format_turn(r, t) for r, t in zip(roles, texts, strict=True)]
            upto = [len(s) - len(END) - 1 for s in segments]
            since = [s.index("\n") + 1 if r == "assistant" else end for r, s, end in zip(roles, segments, upto, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(segments, pa.string()), pa.array(since, pa.int32()), pa.array(upto, pa.int32())],
                                             names=["c", "t", "segment", "loss_from", "loss_upto"])

    kinds = [turns.schema[c].dataType.simpleString() for c in (conversation, order)]
    rows = turns.select(F.col(conversation).alias("c"), F.col(order).alias("t"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    formatted = rows.mapInArrow(format_batches, f"c {kinds[0]}, t {kinds[1]}, segment string, loss_from int, loss_upto int")
    return formatted.withColumnsRenamed({"c": conversation, "t": order})


def read_formatted(segments: DataFrame, conversation: str = "conv_id", order: str = "turn") -> DataFrame:
    """Parse formatted conversations: turns and digests of each, read back from the segments alone.

    Returns (conversation, n_turns, turns_sha256 of role, line feed, text, line feed for each turn, loss_chars,
    loss_sha256 of the unescaped text under the loss mask, formatted_chars).  Turns go by ``order``, nulls first;
    turns with equal order go by their segment.  Segments stream through sorted, so memory does not grow with a conversation.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []

        def batch_of(rows: list[list]) -> pa.RecordBatch:
            columns = [[c, n, t.hexdigest(), loss_n, loss.hexdigest(), size] for c, n, t, loss_n, loss, size in rows]
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*columns, strict=True), types, strict=True)], names=names)

        for batch in batches:
            types[0] = batch.column(0).type
            for key, segment, since, upto in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or current[0] != key:
                    done += [current] if current else []
                    current = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in parse(segment):
                    current[1] += 1
                    current[2].update(f"{role}\n{text}\n".encode())
                masked = unescape(segment[since:upto])
                current[3] += len(masked)
                current[4].update(masked.encode())
                current[5] += len(segment)
            if done:
                yield batch_of(done)
                done = []
        if current:
            yield batch_of([current])

    kind = segments.schema[conversation].dataType.simpleString()
    names = ["c", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    ordered = segments.repartition(conversation).sortWithinPartitions(conversation, order, "segment").select(conversation, "segment", "loss_from", "loss_upto")
    return ordered.mapInArrow(read, f"c {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long").withColumnRenamed("c", conversation)
