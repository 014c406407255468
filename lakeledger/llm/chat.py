r"""Training text from chat event logs.

A log holds the events of a conversation: whole messages, streamed deltas, edits and
regenerations. They are sorted by sequence number and folded into the final messages, which
are rendered as one text with the spans that count for the training loss.

The template is ``### role: text</turn>`` and a line break per message. Control strings inside texts are broken up by
a backslash (``#\#``, ``<\/turn>``; a backslash is doubled), so the rendered text can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

TURN = re.compile(r"### ((?:\\.|[^\\:])*): (.*?)</turn>\n", re.S)
RENDERED = "formatted string, loss array<struct<start: bigint, end: bigint>>"
ROWS = 256  # events turned into Python objects at once
OUTPUT_CHARS = 1 << 22  # rendered text returned at once, give or take a conversation


def fold(events: Iterable[dict]) -> list[tuple[str, str]]:
    """Final (role, text) messages after a conversation's events, given in order.

    ``message`` starts a message; ``delta`` adds to the text of the message it names, ``edit`` replaces it. ``regenerate`` empties
    it and drops the messages behind it, which answered the old text. Events that name no known message start one.
    """
    messages: dict = {}
    for at, e in enumerate(events):
        key = e["message"] if e["message"] is not None else ("event", at)
        text = e["text"] or ""
        if e["kind"] == "message" or key not in messages:
            messages[key] = [e["role"] or "", text]
        elif e["kind"] == "delta":
            messages[key][1] += text
        elif e["kind"] == "edit":
            messages[key][1] = text
        elif e["kind"] == "regenerate":
            order = list(messages)
            for later in order[order.index(key) + 1:]:
                del messages[later]
            messages[key][1] = text
        else:
            raise ValueError(f"unknown event kind: {e['kind']}")
    return [(role, text) for role, text in messages.values()]


def escaped(text: str) -> str:
    return text.replace("\\", "\\\\").replace("##", "#\\#").replace("</turn>", "<\\/turn>")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def render(messages: list[tuple[str, str]], loss_role: str = "assistant") -> tuple[str, list[dict]]:
    """The rendered text and the spans (code points, end exclusive) of the texts to learn from."""
    parts, loss, at = [], [], 0
    for role, text in messages:
        head, body = f"### {escaped(role).replace(':', chr(92) + ':')}: ", escaped(text)
        if role == loss_role:
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, "</turn>\n"]
        at += len(head) + len(body) + len("</turn>\n")
    return "".join(parts), loss


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) messages in a rendered text."""
    return [(unescaped(m[1]), unescaped(m[2])) for m in TURN.finditer(formatted)]


def formatted_conversations(events: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and the ``loss`` spans.

    ``events`` has conv_id, seq, message (id of the message an event belongs to; NULL: its own), kind, role and
    text. Events with equal seq are taken in the order of the other columns, NULLs first; NULL role and text
    count as empty. Rows without conv_id form one conversation. Events are sorted and folded as a stream, so only a
    conversation's final messages must fit into memory, however many events led to them.
    """
    columns = ["conv_id", "seq", "message", "kind", "role", "text"]
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None

        def rows() -> Iterator[dict]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field("conv_id").type
                for at in range(0, batch.num_rows, ROWS):
                    yield from batch.slice(at, ROWS).to_pylist()

        def together(found: list[tuple]) -> pa.RecordBatch:
            ids, texts, loss = zip(*found)
            return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(texts, pa.string()), pa.array(loss, spans)],
                                              ["conv_id", "formatted", "loss"])

        found, size = [], 0
        for conv_id, log in groupby(rows(), key=lambda e: e["conv_id"]):
            found.append((conv_id, *render(fold(log))))
            size += len(found[-1][1])
            if size >= OUTPUT_CHARS:
                yield together(found)
                found, size = [], 0
        if found:
            yield together(found)

    schema = StructType([events.schema["conv_id"], *StructType.fromDDL(RENDERED)])
    return events.select(columns).repartition("conv_id").sortWithinPartitions(*columns).mapInArrow(rendered, schema)
