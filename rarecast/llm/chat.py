"""Chat logs folded into final messages and rendered with a training template.

A log holds events: a whole message, a streamed piece of one, an edit that
replaces its text so far, or a regeneration that discards it and everything
after it. What regenerations leave of a conversation follows from its events'
numbers alone. The texts are partitioned by message, sorted by sequence and
folded as they stream by, so a task holds one message's text at a time and a
very long conversation is spread over all tasks.

Each turn renders as ``<|im_start|>role``, a line break, the text, ``<|im_end|>``
and a line break. Inside roles and texts a backslash breaks up every control
string, also those of other common templates, so no text can pose as a turn;
removing one backslash from each pair gives the text back.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MESSAGE, DELTA, EDIT, REGENERATE = "message", "delta", "edit", "regenerate"
#: Smaller than any sequence number.
BEFORE_ALL = -(2**63)
#: A task passes turns on once their texts have so many characters.
BATCH_CHARS = 4_000_000
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
CONTROL = re.compile(r"\\|<(?=\||s>|/s>|<SYS>>|</SYS>>)|\[(?=/?INST\])")
TURN = re.compile(r"<\|im_start\|>((?:\\.|[^\\\n])*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
TURN_SCHEMA = "conv_id bigint, position bigint, role string, text string, formatted string, loss_start int, loss_end int"


def escape(text: str) -> str:
    return CONTROL.sub(lambda m: "\\\\" if m[0] == "\\" else m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """The rendered turn and where its text starts and ends in it."""
    head = OPEN + escape(role).replace("\n", "\\\n") + "\n"
    body = escape(text)
    return head + body + CLOSE, len(head), len(head) + len(body)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of rendered turns."""
    return [(unescape(m[1]), unescape(m[2])) for m in TURN.finditer(formatted)]


def fold_message(events: Iterable[tuple[str, str, str]]) -> tuple[str, str]:
    """Final role and text of one message's (kind, role, text) events, in order."""
    role, parts = None, []
    for kind, event_role, text in events:
        if role is None or kind not in (DELTA, EDIT):
            role = event_role
        if kind != DELTA:
            parts.clear()
        parts.append(text)
    return role, "".join(parts)


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rendered turns of rows sorted by message, the row with its position first."""
    rows = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(7)), strict=True))
    names = [field.split()[0] for field in TURN_SCHEMA.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.int32()]
    batch = lambda turns: pa.record_batch([pa.array(c, t) for c, t in zip(zip(*turns, strict=True), types, strict=True)], names)
    out, size = [], 0
    for (conv_id, _), events in itertools.groupby(rows, key=lambda row: row[:2]):
        _, _, position, discarded, *_ = next(events)
        if position is None:
            continue
        role, text = fold_message(event[4:] for event in events if event[3] > discarded)
        formatted, start, end = render_turn(role, text)
        is_target = role == "assistant"
        out.append((conv_id, position, role, text, formatted, start if is_target else None, end if is_target else None))
        size += len(text)
        if len(out) >= 2000 or size >= BATCH_CHARS:
            yield batch(out)
            out, size = [], 0
    if out:
        yield batch(out)


def kept_messages(log: DataFrame) -> DataFrame:
    """Messages that no regeneration discards for good: their position, and the last number that one discards."""
    is_cut = F.col("kind") == REGENERATE
    messages = log.groupBy("conv_id", "message").agg(F.max(F.when(~is_cut, F.col("seq"))).alias("last"), F.max(F.when(is_cut, F.col("seq"))).alias("cut"))
    order = Window.partitionBy("conv_id").orderBy("message")
    cut = F.coalesce(F.max("cut").over(order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(BEFORE_ALL))
    messages = messages.withColumn("discarded", cut).where(F.col("last") > F.col("discarded"))
    return messages.select("conv_id", "message", (F.row_number().over(order) - 1).cast("bigint").alias("position"), F.col("discarded").alias("seq"))


def format_chats(events: DataFrame) -> DataFrame:
    """Rendered turns of every conversation, in order, each with its loss span.

    ``events`` has conv_id, seq, message (which one the event belongs to), kind,
    role and text; other columns are ignored. Returned rows are turns: conv_id,
    position, role, text, formatted (the turns' strings follow one another in a
    conversation's training text) and loss_start and loss_end, the part of
    formatted that a model learns to write, null but for assistants. Rows of a
    conversation are adjacent and sorted by position.

    Messages are numbered in the order of their conversation. A regeneration
    discards all that was sent before it of its message and of those with higher
    numbers; what follows starts them anew.

    A null role or text counts as empty, an unknown kind as a whole message.
    Null sequence numbers come first; events of a message with the same number
    are ordered by kind, role and text, regenerations last. A piece or an edit
    of a message that has not begun begins it. Events with a null message form
    the first message, rows with a null conv_id one conversation.
    """
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("kind", "role", "text")]
    seq = F.coalesce(F.col("seq").cast("bigint"), F.lit(BEFORE_ALL + 1)).alias("seq")
    log = events.select(F.col("conv_id").cast("bigint"), F.col("message").cast("bigint"), seq, *text)
    rows = log.where(F.col("kind") != REGENERATE).unionByName(kept_messages(log), allowMissingColumns=True)
    rows = rows.select("conv_id", "message", "position", "seq", "kind", "role", "text").repartition("conv_id", "message")
    rows = rows.sortWithinPartitions("conv_id", "message", F.asc_nulls_last("position"), "seq", "kind", "role", "text")
    return rows.mapInArrow(_turns, TURN_SCHEMA).repartition("conv_id").sortWithinPartitions("conv_id", "position")
