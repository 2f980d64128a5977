"""Training examples from conversations: one for each reply, with all turns before it as context.

Turns are written as ``<s>[INST]role[/INST]text</s>``.  These control strings
get a backslash where a role or text contains them, so what stands between
markers can always be read back.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame

CONTROL = re.compile(r"\\|(?<=<)(?=/?s>)|(?<=\[)(?=/?INST\])")
BATCH_CHARS = 4_000_000
EXAMPLE_COLUMNS = "conv_id long, reply long, text string, loss_start long, loss_end long"


def escape(text: str) -> str:
    r"""Double each backslash and put one inside each control string: ``</s>`` becomes ``<\/s>``."""
    return CONTROL.sub(lambda found: "\\\\" if found[0] else "\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


@dataclass
class Conversation:
    """The formatted turns of one conversation so far."""

    conv_id: int | None
    written: list[str] = field(default_factory=list)
    answered: bool = True

    def add(self, role: str | None, text: str | None) -> tuple[str, int, int] | None:
        """Append a turn; a reply gives an example: its text, and from where to where it is trained on."""
        head, body = f"<s>[INST]{escape(role or '')}[/INST]", escape(text or "")
        self.written.append(f"{head}{body}</s>")
        self.answered = role == "assistant"
        if not self.answered:
            return None
        whole = "".join(self.written)
        end = len(whole) - len("</s>")
        return whole, end - len(body), end

    def rest(self) -> tuple[str, int, int] | None:
        """Turns that no reply follows, as an example with nothing to train on."""
        whole = "".join(self.written)
        return None if self.answered else (whole, len(whole), len(whole))


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted example."""
    turns = (turn.removeprefix("<s>[INST]").split("[/INST]", 1) for turn in text.split("</s>")[:-1])
    return [(unescape(role), unescape(body)) for role, body in turns]


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Examples of turns that come sorted by conversation, in batches of bounded text."""
    names = [c.split()[0] for c in EXAMPLE_COLUMNS.split(", ")]
    rows, chars, now = [], 0, None

    def put(number: int, example: tuple[str, int, int] | None) -> None:
        nonlocal chars
        if example:
            rows.append((now.conv_id, number, *example))
            chars += len(example[0])

    for batch in batches:
        for conv_id, role, text in zip(batch["conv_id"].astype("Int64"), batch["role"], batch["text"]):
            conv_id = None if pd.isna(conv_id) else int(conv_id)
            if now is None or now.conv_id != conv_id:
                if now:
                    put(len(now.written), now.rest())
                now = Conversation(conv_id)
            put(len(now.written), now.add(role, text))
            if chars > BATCH_CHARS:
                yield pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})
                rows, chars = [], 0
    if now:
        put(len(now.written), now.rest())
    yield pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})


def expand_replies(df: DataFrame, then: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]] | None = None,
                   columns: str = EXAMPLE_COLUMNS) -> DataFrame:
    """One formatted example for each assistant turn of ``df`` (``conv_id``, ``turn``, ``role``, ``text``).

    An example's ``text`` holds all turns up to ``reply`` (its place from 0); only
    the code points from ``loss_start`` to ``loss_end``, the reply itself, are to
    be trained on.  Turns after the last reply form one more example with an
    empty span, so every conversation can be read back.  The examples of a long
    conversation are many times its size; ``then`` turns batches of them, in
    order, into rows of ``columns`` where they are made, such as tokens.

    Turns are ordered by ``turn``, ties by role and text, nulls first; repeated
    rows are repeated turns.  Null roles and texts count as empty; turns with a
    null ``conv_id`` form one conversation.  A conversation is one task's work,
    as its last example holds it whole.  Other columns play no part.
    """
    turns = df.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return turns.mapInPandas((lambda batches: then(_examples(batches))) if then else _examples, columns)
