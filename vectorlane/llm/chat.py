"""Chat formatting with a loss mask, for any template that turns messages into text.

The template is a black box.  The successive prefixes of a conversation are
rendered and each output is compared with the one before: what was added is the
new turn's span.  If an output doesn't start with the one before, the template
rewrites history; such a conversation has no valid spans, so it gets no loss
mask and is marked.  Within a turn the text is located by rendering the turn
with two texts that share no character, which shows the fixed parts around it.

Rendering every prefix costs time in proportion to the square of a
conversation's turns, as a black box allows no less.

Turns are taken in order of their number, then role and text, so ties and
repeated rows have one defined place; rows without a number come first.  NULL
roles and texts count as empty.  Rows without a conversation id form one
conversation.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from vectorlane.llm.common import python_ready

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

OPEN, CLOSE = "### ", "</turn>\n"

#: Characters that could begin a control string in a text, a line break in a role, and what stands for them.
ESCAPES = {"\\": "\\\\", "#": "\\h", "<": "\\l", "\n": "\\n"}
RESTORED = {v: k for k, v in ESCAPES.items()}
IN_TEXT = re.compile(r"\\|#(?=##)|<(?=/turn>)")
IN_ROLE = re.compile(r"[\\#<\n]")


def escape(text: str, where: re.Pattern = IN_TEXT) -> str:
    return where.sub(lambda m: ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\.", lambda m: RESTORED[m[0]], text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn opens with its role's line and is closed by a mark; texts can't forge either."""
    return "".join(f"{OPEN}{escape(role, IN_ROLE)}\n{escape(text)}{CLOSE}" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that :func:`marked_turns` was given."""
    turns = []
    for part in formatted.split(CLOSE)[:-1]:
        role, _, text = part.removeprefix(OPEN).partition("\n")
        turns.append((unescape(role), unescape(text)))
    return turns


def text_span(template: Template, before: list[Turn], role: str, start: int, end: int) -> tuple[int, int]:
    """Where the text of the turn at ``start:end`` stands, from how two other texts are rendered in its place."""
    zero, one = (template([*before, (role, probe)])[start:] for probe in "01")
    head = len(os.path.commonprefix([zero, one]))
    tail = len(os.path.commonprefix([zero[::-1], one[::-1]]))
    return start + head, end - tail


def format_turns(turns: list[Turn], template: Template, learn: str) -> dict:
    """The formatted text, each turn's span, the spans of texts to learn, and whether the template rewrote history."""
    spans, loss, last = [], [], template([])
    for i, (role, _) in enumerate(turns):
        text = template(turns[: i + 1])
        if not text.startswith(last):
            return {"formatted": template(turns), "turn_spans": [], "loss_spans": [], "rewrites_history": True}
        spans.append((len(last), len(text)))
        if role == learn:
            loss.append(text_span(template, turns[:i], role, len(last), len(text)))
        last = text
    return {"formatted": last, "turn_spans": spans, "loss_spans": loss, "rewrites_history": False}


SPANS = "array<struct<begin:int,until:int>>"


def format_chats(turns: DataFrame, template: Template = marked_turns, learn: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Spans count code points of ``formatted``; ``loss_spans`` hold the texts of
    the role to ``learn``.
    """
    python_ready(turns)
    filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", *filled))).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = pa.list_(pa.struct([("begin", pa.int32()), ("until", pa.int32())]))
        as_pairs = lambda rows, name: pa.array([[dict(zip(("begin", "until"), s)) for s in r[name]] for r in rows], pairs)
        for batch in batches:
            rows = [format_turns([(t["role"], t["text"]) for t in c.as_py()], template, learn) for c in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([r["formatted"] for r in rows], pa.string()),
                    as_pairs(rows, "turn_spans"),
                    as_pairs(rows, "loss_spans"),
                    pa.array([r["rewrites_history"] for r in rows], pa.bool_()),
                ],
                ["conv_id", "formatted", "turn_spans", "loss_spans", "rewrites_history"],
            )

    return chats.mapInArrow(run, f"conv_id long, formatted string, turn_spans {SPANS}, loss_spans {SPANS}, rewrites_history boolean")


def digest_chats(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: digests of their turns and of the text under the loss mask."""
    python_ready(formatted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("formatted").to_pylist()
            turns = [read_turns(t) for t in texts]
            loss = [
                "".join(unescape(t[s["begin"] : s["until"]]) for s in spans)
                for t, spans in zip(texts, batch.column("loss_spans").to_pylist())
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("conv_id"),
                    pa.array([len(t) for t in turns], pa.int64()),
                    pa.array(["".join(f"{role}\n{text}\n" for role, text in t) for t in turns], pa.string()),
                    pa.array(loss, pa.string()),
                    pa.array([len(t) for t in texts], pa.int64()),
                ],
                ["conv_id", "n_turns", "turns", "loss", "formatted_chars"],
            )

    read = formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        run, "conv_id long, n_turns long, turns string, loss string, formatted_chars long"
    )
    return read.select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
