"""Chat turns as training text that can be parsed back exactly.

A turn reads ``### Assistant: text </turn>`` and a line break.  A text that
holds such marks itself would be misread, so the rendered turn is parsed again
by the grammar below and compared with its source; where they differ, the
conflicting marks are escaped with a backslash until both are identical.

    conversation = { turn }
    turn         = "### " name ": " text " </turn>\\n"
    text         = { character | "\\" { "\\" } mark }
    mark         = "### " | "</turn>"

In a text, a backslash run before a mark is one longer than in the source.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NAMES = {"system": "System", "user": "User", "assistant": "Assistant"}
ROLES = {name: role for role, name in NAMES.items()}
END = " </turn>\n"
TRAINED_ROLE = "assistant"

_MARK = re.compile(r"(\\*)(### |</turn>)")
_ESCAPED = re.compile(r"\\(\\*(?:### |</turn>))")
# A role of its own making is written as a JSON string, whose quotes cannot
# start one of the names above.
_HEAD = re.compile(r'### (System|User|Assistant|"(?:[^"\\]|\\.)*"): ')

RENDERED = ("conv_id bigint, place bigint, role string, formatted string, "
            "loss_start bigint, loss_end bigint")


def _text_end(formatted: str, start: int) -> int:
    """Where the text that starts at ``start`` ends: before the first bare end mark."""
    at = formatted.find(END, start)
    if at < 0:
        raise ValueError("a turn without its end mark")
    return at


def render(role: str, text: str) -> str:
    """A turn that parses back to exactly ``role`` and ``text``."""
    name = NAMES.get(role) or json.dumps(role, ensure_ascii=False)
    body = text
    while True:
        turn = f"### {name}: {body}{END}"
        try:
            if parse(turn) == [(role, text)]:
                return turn
        except ValueError:
            pass
        if body != text:
            raise ValueError("a turn that cannot be told from its marks")
        body = _MARK.sub(r"\\\1\2", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """``(role, text)`` of every turn in a formatted conversation."""
    turns, at = [], 0
    while at < len(formatted):
        head = _HEAD.match(formatted, at)
        if not head:
            raise ValueError(f"no turn starts at {at}")
        end = _text_end(formatted, head.end())
        body = formatted[head.end():end]
        if any(not run for run, _ in _MARK.findall(body)):
            raise ValueError(f"a bare mark inside the turn at {at}")
        name = head[1]
        turns.append((ROLES.get(name) or json.loads(name), _ESCAPED.sub(r"\1", body)))
        at = end + len(END)
    return turns


def _render_turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        turns = [render(role, text) for role, text in zip(batch["role"], batch["text"])]
        starts = [_HEAD.match(turn).end() if role == TRAINED_ROLE else None
                  for role, turn in zip(batch["role"], turns)]
        ends = [None if start is None else len(turn) - len(END)
                for start, turn in zip(starts, turns)]
        yield pd.DataFrame({
            "conv_id": batch["conv_id"], "place": batch["place"], "role": batch["role"],
            "formatted": turns, "loss_start": pd.array(starts, "Int64"),
            "loss_end": pd.array(ends, "Int64")})


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One formatted row per turn: ``conv_id, place, role, formatted, loss_start, loss_end``.

    The ``formatted`` texts of a conversation, in order of ``place`` (the turn
    number), are its training text; a long conversation stays many rows.
    ``loss_start`` and ``loss_end`` bound the characters of a row to learn
    from, the assistant's text; they are null for other roles.

    Null texts and roles are empty ones, and null turn numbers come first.
    Rows without a ``conv_id`` belong to no conversation and are left out.
    Turns that repeat a number stand next to each other, in order of role and
    text, as often as they come.  Other columns are ignored.
    """
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.coalesce(F.col("turn").cast("bigint"), F.lit(-(1 << 62))).alias("place"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return turns.mapInPandas(_render_turns, RENDERED)


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Totals of conversations whose rows arrive together and in order."""
    current, state, done = None, None, []

    def finished() -> tuple:
        n, turns, loss_chars, loss, chars = state
        return current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    for batch in batches:
        for row in batch.itertuples(index=False):
            if row.conv_id != current:
                if state:
                    done.append(finished())
                current, state = row.conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in parse(row.formatted):
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
            if not pd.isna(row.loss_start):
                learned = _ESCAPED.sub(
                    r"\1", row.formatted[int(row.loss_start):int(row.loss_end)])
                state[2] += len(learned)
                state[3].update(learned.encode("utf-8", "surrogatepass"))
            state[4] += len(row.formatted)
        yield pd.DataFrame(done, columns=COLUMNS)
        done = []
    if state:
        yield pd.DataFrame([finished()], columns=COLUMNS)


COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations hold when they are parsed back.

    ``turns_sha256`` covers role, line break, text and line break of every
    turn; ``loss_chars`` and ``loss_sha256`` cover the texts to learn from.
    Turns stream past in order, so no conversation is held in memory.
    """
    return (formatted.repartition("conv_id")
            .sortWithinPartitions("conv_id", "place", "role", "formatted")
            .mapInPandas(_digest, "conv_id bigint, n_turns bigint, turns_sha256 string, "
                         "loss_chars bigint, loss_sha256 string, formatted_chars bigint"))
