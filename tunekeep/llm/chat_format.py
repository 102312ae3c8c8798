"""Format conversations with a template used as a black box, and learn where each turn ended up.

The template renders the first turn, the first two, and so on.  What an output
adds to the one before is the span of the new turn; two one-letter probes
separate its text from the marks around it.  If an output does not begin with
the one before, the template rewrites history, and no spans can be trusted.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
START, END = "<|im_start|>", "<|im_end|>"
CONTROL, ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
MARKED = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)


def escape(text: str) -> str:
    """Put one backslash more between < and | so that no text contains a control string."""
    return CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def render_turns(turns: list[Turn]) -> str:
    """Mark each turn's role and text with control strings, escaping those inside both."""
    return "".join(f"{START}{escape(role.replace('%', '%25').replace(chr(10), '%0A'))}\n{escape(text)}{END}\n"
                   for role, text in turns)


def read_turns(text: str) -> list[Turn]:
    """The turns that ``render_turns`` has put into ``text``."""
    return [(unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(said))
            for role, said in MARKED.findall(text)]


def turn_spans(turns: list[Turn], render: Callable[[list[Turn]], str]) -> tuple[str, list[tuple[int, int]] | None]:
    """The rendered conversation and each text's place in it, or None if history is rewritten."""
    before, spans, marks = render([]), [], {}
    for count, (role, said) in enumerate(turns, 1):
        output = render(turns[:count])
        if not output.startswith(before):
            return render(turns), None
        added = output[len(before):]
        head, tail = marks.get((role, count > 1), (None, None))
        if head is None or not (added.startswith(head) and added.endswith(tail)):
            one, other = (render([*turns[:count - 1], (role, probe)])[len(before):] for probe in "xy")
            head = commonprefix([one, other])
            tail = one[len(head) + 1:]
            marks[role, count > 1] = head, tail
        spans.append((len(before) + len(head), len(output) - len(tail)))
        before = output
    return before, spans


def format_chats(turns: DataFrame, render: Callable[[list[Turn]], str] = render_turns,
                 trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, its ``formatted`` text, ``spans``, ``rewrites_history``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  ``spans`` gives each turn's role and the code points of its text
    in ``formatted``, and whether it is trained on (``loss``).  Turns are ordered
    by ``turn``, ties by role and text; repeated rows are turns of their own.
    Null roles and texts are empty; rows without ``conv_id`` form one conversation.
    """
    fields = ("conv_id long, formatted string, "
              "spans array<struct<role: string, start: long, end: long, loss: boolean>>, rewrites_history boolean")

    def write(batches):
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                for row in batch.slice(at, 256).to_pylist():
                    said = [(x["role"], x["text"]) for x in row["said"]]
                    text, spans = turn_spans(said, render)
                    rows.append({"conv_id": row["conv_id"], "formatted": text, "rewrites_history": spans is None,
                                 "spans": [{"role": role, "start": low, "end": high, "loss": role == trained_role}
                                           for (role, _), (low, high) in zip(said, spans or [])]})
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    arrow = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()),
                       ("spans", pa.list_(pa.struct([("role", pa.string()), ("start", pa.int64()),
                                                     ("end", pa.int64()), ("loss", pa.bool_())]))),
                       ("rewrites_history", pa.bool_())])
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(row)).alias("said")).mapInArrow(write, fields))


def read_chats(formatted: DataFrame, read: Callable[[str], list[Turn]] = read_turns,
               plain: Callable[[str], str] = unescape) -> DataFrame:
    """Read formatted conversations back: their ``turns`` and the ``trained`` text under the loss mask."""
    def back(batches):
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                for row in batch.slice(at, 256).to_pylist():
                    text = row["formatted"]
                    rows.append({"conv_id": row["conv_id"], "formatted": text,
                                 "turns": [{"role": role, "text": said} for role, said in read(text)],
                                 "trained": "".join(plain(text[x["start"]:x["end"]]) for x in row["spans"] if x["loss"])})
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    arrow = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()),
                       ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                       ("trained", pa.string())])
    return formatted.select("conv_id", "formatted", "spans").mapInArrow(
        back, "conv_id long, formatted string, turns array<struct<role: string, text: string>>, trained string")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold, read back from the formatted text."""
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return read_chats(format_chats(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
