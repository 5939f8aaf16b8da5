"""Formats conversations of typed content parts for training.

A turn's content is a list of parts: text, image, audio or document.  A
visitor walks the parts in order and flattens them into one string: text as it
is, with control strings escaped, and a numbered placeholder for each
attachment, whose reference and expanded token count are recorded.  Turns are
marked as ``<|im_start|>role``, a line break, the content and ``<|im_end|>``.

Escaping is reversible: ``<|`` becomes ``<\\|``, and each ``<\\..\\|`` gets one
more backslash, so no text can hold a marker and ``parse`` gets every text back.

Null roles and texts count as empty, null parts are left out, and a part of a
null or unknown type counts as its text.  Turns are ordered by turn (null first)
and then by their formatted text.  A null conv_id is a conversation too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.worker import ship_by_value

ship_by_value(__name__)

#: Tokens that one unit of an attachment expands to: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1024}
PARTS = "array<struct<type:string,text:string,ref:string,units:int>>"
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role).replace("%", "%25").replace("\n", "%0A")


def _unescape_role(role: str) -> str:
    return unescape(role.replace("%0A", "\n").replace("%25", "%"))


class PartVisitor:
    """Flattens the parts of one turn; ``attachments`` holds (kind, ref, tokens) in text order."""

    def __init__(self, tokens_per_unit: Mapping[str, int]):
        self.tokens_per_unit = tokens_per_unit
        self.pieces: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: Mapping | None) -> None:
        if part is None:
            return
        if part["type"] in self.tokens_per_unit:
            self.visit_attachment(part)
        else:
            self.visit_text(part)

    def visit_text(self, part: Mapping) -> None:
        self.pieces.append(escape(part["text"] or ""))

    def visit_attachment(self, part: Mapping) -> None:
        kind, units = part["type"], part["units"]
        self.pieces.append(f"<|{kind}_{len(self.attachments)}|>")
        tokens = self.tokens_per_unit[kind] * (1 if units is None else units)
        self.attachments.append({"kind": kind, "ref": part["ref"], "tokens": tokens})


def format_turn(role: str | None, parts: list[Mapping] | None, tokens_per_unit: Mapping[str, int] = TOKENS_PER_UNIT):
    """The formatted turn, where its content starts and ends in it, and its attachments."""
    visitor = PartVisitor(tokens_per_unit)
    for part in parts or []:
        visitor.visit(part)
    head, content = f"<|im_start|>{_escape_role(role or '')}\n", "".join(visitor.pieces)
    return f"{head}{content}<|im_end|>\n", len(head), len(head) + len(content), visitor.attachments


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted string; placeholders stay in the text."""
    return [(_unescape_role(role), unescape(content)) for role, content in _TURN.findall(formatted)]


def text_parts(turns: DataFrame) -> DataFrame:
    """``turns`` with their text column as the single part of a ``parts`` column."""
    none = F.lit(None)
    part = F.struct(F.lit("text").alias("type"), F.col("text"), none.alias("ref"), none.alias("units"))
    return turns.withColumn("parts", F.array(part).cast(PARTS))


def format_turns(turns: DataFrame, tokens_per_unit: Mapping[str, int] = TOKENS_PER_UNIT) -> DataFrame:
    """One formatted piece per turn; the pieces of a conversation in order are its training text.

    Takes conv_id, turn, role and parts.  Returns conv_id, turn, formatted,
    loss_start and loss_end (code points; equal but for assistant turns),
    attachments, and attachment_tokens.
    """
    kinds = {c: turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}
    attachment = pa.struct([("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, starts, ends, attached = [], [], [], []
            for role, parts in zip(batch["role"].to_pylist(), batch["parts"].to_pylist()):
                text, start, end, found = format_turn(role, parts, tokens_per_unit)
                texts.append(text)
                starts.append(start)
                ends.append(end if role == "assistant" else start)
                attached.append(found)
            columns = [batch["conv_id"], batch["turn"], pa.array(texts, pa.string()), pa.array(starts, pa.int64())]
            columns += [pa.array(ends, pa.int64()), pa.array(attached, pa.list_(attachment))]
            names = ["conv_id", "turn", "formatted", "loss_start", "loss_end", "attachments"]
            yield pa.RecordBatch.from_arrays(columns, names)

    formatted = turns.select("conv_id", "turn", "role", "parts").mapInArrow(
        run,
        f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, formatted string, loss_start long, loss_end long, "
        "attachments array<struct<kind:string,ref:string,tokens:long>>",
    )
    tokens = F.aggregate("attachments", F.lit(0).cast("long"), lambda a, x: a + x["tokens"])
    return formatted.withColumn("attachment_tokens", tokens)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and digest each conversation.

    Returns conv_id, n_turns, turns_sha256 (role and text of every turn, each
    followed by a line break), loss_chars, loss_sha256 (all text under the
    loss mask) and formatted_chars.  The turns of a conversation pass through
    one task as a stream, so a long one takes time but no memory.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_conversation, done, conv_type = None, [], None

        def close() -> None:
            conv, n, turns, loss_chars, loss, chars = open_conversation
            done.append((conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))

        def flush() -> pa.RecordBatch:
            types = [conv_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*done) if done else [[]] * len(types)
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
            done.clear()
            return batch

        for batch in batches:
            conv_type = batch["conv_id"].type
            for row in batch.to_pylist():
                if open_conversation is None or open_conversation[0] != row["conv_id"]:
                    if open_conversation is not None:
                        close()
                    open_conversation = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = row["formatted"]
                for role, content in parse(text):
                    open_conversation[1] += 1
                    open_conversation[2].update(f"{role}\n{content}\n".encode())
                masked = unescape(text[row["loss_start"] : row["loss_end"]])
                open_conversation[3] += len(masked)
                open_conversation[4].update(masked.encode())
                open_conversation[5] += len(text)
            yield flush()
        if open_conversation is not None:
            close()
            yield flush()

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(
        run,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations and digest what the formatted text holds."""
    return conversation_digests(format_turns(text_parts(conversations)))
