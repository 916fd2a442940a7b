"""Conversations as training text with marked turns, and back.

Turns are written between control strings.  Inside texts and roles these are
escaped reversibly: a ``<`` that backslashes may separate from a ``|`` gets one more
backslash.  No text can therefore open or close a turn, and reading back gives every
text unchanged.

Turns go by turn number, then role and text; repeated rows are turns of their own.
NULL roles and texts count as empty, NULL conv_ids as one conversation.  Turns stream
through sorted partitions, so a conversation of any length needs the memory of one turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancebook.llm.templates import compile_template

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
CHAT_TEMPLATE = (
    '{% for turn in turns %}<|im_start|>{{ turn.role | escape_role }}\n'
    '{% if turn.role == "assistant" %}{% generation %}{{ turn.text | escape }}{% endgeneration %}'
    '{% else %}{{ turn.text | escape }}{% endif %}<|im_end|>\n{% endfor %}'
)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """Roles also lose their line feeds, which end the role's line."""
    return escape(role).replace("%", "%25").replace("\n", "%0A")


def unescape_role(role: str) -> str:
    return unescape(role.replace("%0A", "\n").replace("%25", "%"))


FILTERS = {"escape": escape, "escape_role": escape_role}
PARTS = "part long, text string, loss boolean"


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Batches of rows, cut by the length of their strings."""
    held, length = [], 0
    for row in rows:
        held.append(row)
        length += 64 + sum(len(x) for x in row if isinstance(x, str))
        if length > size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
            held, length = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """The formatted text of each conversation in parts: ``conv_id``, ``part``, ``text``, ``loss``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  The parts joined in order are the whole text; ``loss``
    marks those that a model should learn to write.  A conversation's parts are adjacent and in order.
    """
    compile_template(template, FILTERS)  # a wrong template fails here, not in a task
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()), ("loss", pa.bool_())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, FILTERS)

        def parts() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
                told = ({"role": role, "text": text} for _, _, role, text in rows)
                for i, (text, loss) in enumerate(render({"turns": told})):
                    yield conv_id, i, text, loss

        yield from _batches(parts(), schema)

    ordered = (turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(write, f"conv_id long, {PARTS}")


def read_back(parts: Iterable[tuple[str, bool]]) -> Iterator[tuple[str, str, str]]:
    """The (role, text, learnt text) of each turn in formatted parts."""
    held, learnt = "", ""
    for text, loss in parts:
        held += text
        if loss:
            learnt += text
        while (end := held.find(CLOSE)) >= 0:
            role, _, body = held[len(OPEN) : end].partition("\n")
            yield unescape_role(role), unescape(body), unescape(learnt)
            held, learnt = held[end + len(CLOSE) :], ""


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Check sums of formatted conversations, read back from their text.

    ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text, line feed per turn), ``loss_chars``, ``loss_sha256``
    (the texts to learn), ``formatted_chars``.  ``formatted`` is the result of ``format_conversations``.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv_id, own in groupby(_rows(batches), key=lambda row: row[0]):
                n, learnt_chars, chars, turns, learnt_hash = 0, 0, [0], sha256(), sha256()

                def counted(own=own, chars=chars) -> Iterator[tuple[str, bool]]:
                    for _, _, text, loss in own:
                        chars[0] += len(text)
                        yield text, loss

                for role, text, learnt in read_back(counted()):
                    n, learnt_chars = n + 1, learnt_chars + len(learnt)
                    turns.update(f"{role}\n{text}\n".encode())
                    learnt_hash.update(learnt.encode())
                yield conv_id, n, turns.hexdigest(), learnt_chars, learnt_hash.hexdigest(), chars[0]

        yield from _batches(rows(), schema)

    return formatted.mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
