"""Conversations as training text, in windows of a limited number of tokens.

Running sums of the turns' token counts choose the windows: each takes a stretch
of new turns, never part of one.  Every window repeats the system turn, and as
many of the latest earlier turns as the history allowance permits.  The loss
mask covers assistant texts where they are new, so no target counts twice.

A turn is written as ``<turn role>\\n``, its text, and ``</turn>\\n``.  Inside roles
and texts a backslash precedes every backslash, ``<`` and ``>``, so no text can
pass for a mark, and dropping those backslashes gives the text back.

Turns are sorted within partitions and read as a stream: a task holds one
window at a time, however long a conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.llm.tokenizers import encoding

WINDOW_TOKENS = 1024
HISTORY_TOKENS = 256

CONTROL = re.compile(r"([\\<>])")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
INNER = r"([^\\<>]*(?:\\.[^\\<>]*)*)"
TURN = re.compile(rf"<turn {INNER}>\n{INNER}</turn>\n", re.DOTALL)

WINDOWS = ("conv_id long, window int, text string, new_from int, "
           "loss array<struct<start: int, length: int>>")
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
           "loss_sha256 string, formatted_chars long, n_windows long")


def escape(text: str) -> str:
    return CONTROL.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def rows_of(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """The rows of a partition; the first column is an id that may be null."""
    for frame in frames:
        for conv_id, *rest in frame.astype({frame.columns[0]: object}).itertuples(index=False):
            yield (None if pd.isna(conv_id) else int(conv_id), *rest)


def frames_of(rows: Iterator[tuple], columns: list[str], size: int = 1000) -> Iterator[pd.DataFrame]:
    """``rows`` as data frames of at most ``size`` rows; the first column is a nullable id."""
    part = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pd.DataFrame(part, columns=columns).astype({columns[0]: "Int64"})
            part = []
    if part:
        yield pd.DataFrame(part, columns=columns).astype({columns[0]: "Int64"})


def window_rows(conv_id: int | None, turns: Iterator[tuple[str, str, int]], budget: int,
                history: int) -> Iterator[tuple]:
    """Windows of one conversation from its ``(role, text as written, tokens)`` in order."""
    system, earlier, new = None, [], []
    number, total, limit = 0, 0, 0

    def window() -> tuple:
        repeated = ([system] if system and number else []) + earlier
        text = "".join(turn[1] for turn in repeated)
        new_from, loss = len(text), []
        for role, written, _ in new:
            if role == "assistant":
                head = written.index("\n") + 1
                loss.append((len(text) + head, len(written) - head - len("</turn>\n")))
            text += written
        return conv_id, number, text, new_from, loss

    for turn in turns:
        if not number and not new and turn[0] == "system":
            system = turn
        # ``total`` is the running sum of tokens; a window ends before it would pass ``limit``.
        if new and total + turn[2] > limit:
            yield window()
            number += 1
            earlier, room = [], history
            for old in reversed(new):
                if old is system or old[2] > room:
                    break
                earlier.insert(0, old)
                room -= old[2]
            new = []
        if not new:
            repeated = sum(old[2] for old in earlier) + (system[2] if system and number else 0)
            while earlier and repeated + turn[2] > budget:
                repeated -= earlier.pop(0)[2]
            limit = total + budget - repeated
        new.append(turn)
        total += turn[2]
    if new:
        yield window()


def format_windows(turns: DataFrame, ranks: dict[bytes, int], budget: int = WINDOW_TOKENS,
                   history: int = HISTORY_TOKENS) -> DataFrame:
    """Write the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns a row per window: ``conv_id``, ``window`` (from 0), its ``text``, the
    place ``new_from`` which new turns start at, and the stretches under the
    ``loss`` mask, in code points of ``text``.  A window holds up to ``budget``
    tokens; a turn that goes beyond that with the system turn alone stands whole
    in a window without history.
    Turns with the same number are ordered by role and text, repeated rows stay,
    and a null role or text is an empty one.
    """
    shared = turns.sparkSession.sparkContext.broadcast(ranks)

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoding(shared.value).encode_ordinary

        def written(rows: Iterator[tuple]) -> Iterator[tuple[str, str, int]]:
            for _, role, text in rows:
                turn = f"<turn {escape(role)}>\n{escape(text)}</turn>\n"
                yield role, turn, len(encode(turn))

        windows = (window for conv_id, rows in groupby(rows_of(frames), key=lambda row: row[0])
                   for window in window_rows(conv_id, written(rows), budget, history))
        yield from frames_of(windows, ["conv_id", "window", "text", "new_from", "loss"])

    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.select("conv_id", "role", "text").mapInPandas(write, WINDOWS)


def read_back(windows: DataFrame) -> DataFrame:
    """Digests of the turns and of the targets found in the text of ``format_windows``.

    One row per conversation.  ``turns_sha256`` covers each new turn's role and
    text, a line break after either; ``loss_sha256`` the texts under the mask,
    nothing between them; both without escapes.
    """
    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def conversations() -> Iterator[tuple]:
            for conv_id, rows in groupby(rows_of(frames), key=lambda row: row[0]):
                turns, loss = hashlib.sha256(), hashlib.sha256()
                n_turns = loss_chars = chars = n_windows = 0
                for _, text, new_from, stretches in rows:
                    for role, said in TURN.findall(text, new_from):
                        turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                        n_turns += 1
                    for stretch in stretches:
                        start = stretch["start"]
                        target = unescape(text[start:start + stretch["length"]])
                        loss.update(target.encode())
                        loss_chars += len(target)
                    chars += len(text)
                    n_windows += 1
                yield (conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars,
                       n_windows)

        yield from frames_of(conversations(), [
            "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars",
            "n_windows"])

    rows = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return rows.select("conv_id", "text", "new_from", "loss").mapInPandas(digest, DIGESTS)
