"""Rebuild conversations from logged events and format them for training.

The log is dealt by conversation and sorted, so that each task folds one message after the other and
never holds a conversation. A formatted message reads ``### role:``, a line break, the text and
``</turn>``. Control strings inside a text carry a backslash that reading back removes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, HEAD_END = "### ", "</turn>\n", ":\n"
# What a backslash follows: a backslash, and what could begin a control string or its escaped form.
CONTROL = re.compile(r"\\|#(?=[#\\])|<(?=[/\\])")
ESCAPED = re.compile(r"([\\#<])\\")
MESSAGES = "conv_id long, turn long, role string, text string, formatted string, in_loss boolean"


def escape(text: str) -> str:
    """Put a backslash into control strings and after backslashes, so that no control string is left."""
    return CONTROL.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def format_message(role: str, text: str) -> str:
    return OPEN + escape(role).replace(":", ":\\") + HEAD_END + escape(text) + CLOSE


def read_message(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted message."""
    role, text = formatted[len(OPEN):-len(CLOSE)].split(HEAD_END, 1)
    return unescape(role.replace(":\\", ":")), unescape(text)


def format_conversations(events: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Fold events into final messages and format them, in order within each partition.

    Events have conv_id, turn, seq, kind, role and text. By kind, an event opens a message
    ("message"), adds to the latest message of its turn ("delta"), replaces its text ("edit") or
    clears it for a new answer ("regenerate"). Events of a turn apply by seq, then role, then text;
    an event without a message opens one, an unknown kind counts as a message, and null roles and
    texts are empty. Repeated "message" events are messages of their own. Returns conv_id, turn,
    role, text, formatted and in_loss (whether the text is trained on). Every conversation lies in
    one partition, its rows one after another by turn, null turns first.
    """
    def fold(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, turn), own in groupby(rows, key=itemgetter(0, 1)):
            role, parts = None, []
            for _, _, kind, new_role, text in own:
                if role is not None and kind in ("delta", "edit", "regenerate"):
                    parts = [*parts, text or ""] if kind == "delta" else [text or ""] if kind == "edit" else []
                    continue
                if role is not None:
                    yield conv_id, turn, role, "".join(parts)
                role, parts = new_role or "", [text or ""]
            yield conv_id, turn, role, "".join(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        done = []
        for conv_id, turn, role, text in fold(rows):
            done.append((conv_id, turn, role, text, format_message(role, text), role == loss_role))
            if len(done) == 2000:
                yield as_batch(done)
                done = []
        if done:
            yield as_batch(done)

    names = ["conv_id", "turn", "role", "text", "formatted", "in_loss"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.bool_()]

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return (events.select("conv_id", "turn", "seq", "kind", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "seq", "role", "text")
            .select("conv_id", "turn", "kind", "role", "text").mapInArrow(run, MESSAGES))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Read formatted conversations back and return a row for each, to compare copies of a data set.

    Takes the rows of ``format_conversations`` as they lie, and only their formatted text and loss
    mask. turns_sha256 covers role, line break, text, line break of each turn; loss_sha256 the texts
    trained on, with nothing between. The digests are fed message by message.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        out = []
        for conv_id, own in groupby(rows, key=itemgetter(0)):
            turns, loss, n, n_loss, n_formatted = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, formatted, in_loss in own:
                role, text = read_message(formatted)
                turns.update(f"{role}\n{text}\n".encode())
                n, n_formatted = n + 1, n_formatted + len(formatted)
                if in_loss:
                    loss.update(text.encode())
                    n_loss += len(text)
            out.append((conv_id, n, turns.hexdigest(), n_loss, loss.hexdigest(), n_formatted))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return messages.select("conv_id", "formatted", "in_loss").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def message_events(conversations: DataFrame) -> DataFrame:
    """A table with one row per finished message (conv_id, turn, role, text) as events."""
    return conversations.select("conv_id", "turn", F.lit(0).cast("long").alias("seq"), F.lit("message").alias("kind"),
                                "role", "text")
