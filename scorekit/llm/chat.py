"""Conversations as training text, with the assistant's words marked.

The turns of a conversation pass through a compiled template as a stream, so a
conversation of any length needs little memory.  Control strings inside texts
are escaped in a way that can be undone.
"""

from __future__ import annotations

import hashlib
import re
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.llm.chat_template import compile_template

TEMPLATE = ("{% for message in messages %}<|im_start|>{{ message.role | line }}\n"
            "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
            "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}")
PART_CHARS = 1 << 20
FORMATTED = "conv_id long, part int, text string, loss_starts array<int>, loss_ends array<int>"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def escape(text: str) -> str:
    """Break up ``<|`` with a backslash; one more where there are some already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_line(text: str) -> str:
    """``escape`` for text that must stay on one line."""
    return escape(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_line(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


FILTERS = {"escape": escape, "line": escape_line, "trim": str.strip}


def _text(value) -> str:
    return value if isinstance(value, str) else ""


def _rows(batches, columns: list[str]):
    for b in batches:
        yield from zip(*(b[c] for c in columns))


def _id(value):
    return None if pd.isna(value) else int(value)


def format_conversations(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """(conv_id, part, text, loss_starts, loss_ends) for every conversation.

    Turns come in the order of ``turn``; repeated turns are kept.  A long
    conversation has several parts, which follow one another in its partition;
    the loss spans are where the template marks generated text.  Null roles
    and texts are empty, rows without an id are one conversation, and other
    columns are ignored.
    """
    def run(batches):
        render = compile_template(template, FILTERS)
        for conv, turns in groupby(_rows(batches, ["conv_id", "role", "text"]), key=lambda r: _id(r[0])):
            part, size, texts, starts, ends = 0, 0, [], [], []
            for text, marked in render(messages=({"role": _text(r), "text": _text(t)} for _, r, t in turns)):
                if size and size + len(text) > PART_CHARS:
                    yield pd.DataFrame({"conv_id": pd.array([conv], "Int64"), "part": part, "text": "".join(texts), "loss_starts": [starts], "loss_ends": [ends]})
                    part, size, texts, starts, ends = part + 1, 0, [], [], []
                if marked:
                    starts.append(size)
                    ends.append(size + len(text))
                texts.append(text)
                size += len(text)
            yield pd.DataFrame({"conv_id": pd.array([conv], "Int64"), "part": part, "text": "".join(texts), "loss_starts": [starts], "loss_ends": [ends]})
    rows = conversations.select(F.col("conv_id").cast("long"), "turn", F.col("role").cast("string"), F.col("text").cast("string"))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInPandas(run, FORMATTED))


_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digest of every conversation as it can be recovered from
    ``format_conversations`` output in the default template."""
    def run(batches):
        for conv, parts in groupby(_rows(batches, ["conv_id", "text", "loss_starts", "loss_ends"]), key=lambda r: _id(r[0])):
            turns, loss, n, loss_chars, chars, rest = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, ""
            for _, text, starts, ends in parts:
                chars += len(text)
                for a, b in zip(starts, ends):
                    learnt = unescape(text[a:b])
                    loss.update(learnt.encode())
                    loss_chars += len(learnt)
                rest, at = rest + text, 0
                while m := _TURN.match(rest, at):
                    turns.update(f"{unescape_line(m[1])}\n{unescape(m[2])}\n".encode())
                    n, at = n + 1, m.end()
                rest = rest[at:]
            if rest:
                raise ValueError(f"conversation {conv} does not end with a whole turn")
            yield pd.DataFrame({"conv_id": pd.array([conv], "Int64"), "n_turns": n, "turns_sha256": turns.hexdigest(),
                                "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(), "formatted_chars": chars})
    return formatted.mapInPandas(run, DIGESTS)
