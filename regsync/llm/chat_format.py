"""Chat turns to training text, with typed content parts and a loss mask.

A turn's content is a list of typed parts. A visitor walks them in order: texts are
written out with control strings escaped, and every image, audio clip or document
becomes one placeholder, whose reference and expanded token count are recorded
beside the text. Each turn is formatted on its own, so a conversation of any length
is never held in one row; its text is that of its turns in order.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

#: Content parts: ``text`` holds words; the other kinds have a reference and a size.
PARTS = "array<struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"
#: Tokens that a placeholder stands for once the attachment is encoded.
IMAGE_PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 256

_ATTACHMENTS = pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()),
                                   ("at", pa.int64()), ("tokens", pa.int64())]))
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    r"""``text`` without any ``<|``: each gets one backslash more between its two signs."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line, without control strings."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class PartVisitor:
    """Flattens the parts of one turn into text, placeholders and attachment records."""

    def __init__(self) -> None:
        self.written: list[str] = []
        self.length = 0
        self.pending = ""
        self.attachments: list[dict] = []

    def visit(self, part: dict | None) -> None:
        """Hand a part to the method of its type; a part of unknown type is an attachment of one token."""
        part = part or {"type": "text"}
        kind = part.get("type") or "text"
        if kind == "text":
            self.pending += part.get("text") or ""  # neighbouring texts are escaped as one
        else:
            tokens = getattr(self, f"{kind}_tokens", lambda _: 1)(part)
            self._flush()
            self.attachments.append({"kind": kind, "ref": part.get("ref"), "at": self.length, "tokens": tokens})
            self._write(f"<|{kind}|>" if kind in ("image", "audio", "document") else "<|attachment|>")

    @staticmethod
    def image_tokens(part: dict) -> int:
        across, down = (math.ceil(max(part.get(side) or 1, 1) / IMAGE_PATCH_PIXELS) for side in ("width", "height"))
        return across * down

    @staticmethod
    def audio_tokens(part: dict) -> int:
        return max(1, math.ceil((part.get("seconds") or 0) * AUDIO_TOKENS_PER_SECOND))

    @staticmethod
    def document_tokens(part: dict) -> int:
        return max(part.get("pages") or 1, 1) * DOCUMENT_TOKENS_PER_PAGE

    def text(self) -> str:
        self._flush()
        return "".join(self.written)

    def _flush(self) -> None:
        if self.pending:
            self._write(escape(self.pending))
            self.pending = ""

    def _write(self, text: str) -> None:
        self.written.append(text)
        self.length += len(text)


def format_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 content: str = "content") -> DataFrame:
    """Format each turn, whose ``content`` is a list of ``PARTS`` or plain text.

    Returns the conversation, the turn, ``formatted``, ``loss_start`` and ``loss_end``
    (the code points of ``formatted`` under the loss mask: the content of the
    assistant's turns, else an empty span) and ``attachments`` (kind, reference, code
    point in the content, expanded tokens). Null contents and null parts count as
    empty text and a null role as an empty one; repeated rows are formatted each.
    """
    if turns.schema[content].dataType.simpleString() == "string":
        parts = F.array(F.struct(F.lit("text").alias("type"), F.col(content).alias("text")))
    else:
        parts = F.col(content)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formatted, starts, ends, attached = [], [], [], []
            for who, what in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                visitor = PartVisitor()
                for part in what or []:
                    visitor.visit(part)
                opening, text = f"{START}{escape_role(who or '')}\n", visitor.text()
                formatted.append(f"{opening}{text}{END}\n")
                starts.append(len(opening))
                ends.append(len(opening) + (len(text) if who == LEARNED_ROLE else 0))
                attached.append(visitor.attachments)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(formatted, pa.string()), pa.array(starts, pa.int64()),
                 pa.array(ends, pa.int64()), pa.array(attached, _ATTACHMENTS)],
                ["conversation", "turn", "formatted", "loss_start", "loss_end", "attachments"])

    return turns.select(
        F.col(conversation).cast("long").alias("conversation"), F.col(turn).cast("long").alias("turn"),
        F.col(role).alias("role"), parts.alias("parts"),
    ).mapInArrow(apply, "conversation long, turn long, formatted string, loss_start long, loss_end long, "
                 "attachments array<struct<kind:string,ref:string,at:long,tokens:long>>",
                 ).withColumnsRenamed({"conversation": conversation, "turn": turn})


def read_turn(formatted: str) -> tuple[str, str]:
    """The role and the text of one formatted turn."""
    role, text = _TURN.fullmatch(formatted).groups()
    return unescape_role(role), unescape(text)


class _Digest:
    """What is known of one conversation after some of its turns."""

    def __init__(self, conversation: int | None):
        self.row = {"conversation": conversation, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, end: int) -> None:
        role, text = read_turn(formatted)
        learned = unescape(formatted[start:end])
        self.turns.update(f"{role}\n{text}\n".encode())
        self.loss.update(learned.encode())
        self.row["n_turns"] += 1
        self.row["loss_chars"] += len(learned)
        self.row["formatted_chars"] += len(formatted)

    def done(self) -> dict:
        return self.row | {"turns_sha256": self.turns.hexdigest(), "loss_sha256": self.loss.hexdigest()}


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Read formatted turns back and digest every conversation in the order of its turns.

    Turns with equal numbers follow each other by their formatted text. A worker reads
    sorted turns as a stream and keeps only running digests, so a conversation that
    holds a large part of all turns takes no more memory than any other.
    """
    fields = pa.schema([("conversation", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            for conv, text, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current.row["conversation"] != conv:
                    if current:
                        rows.append(current.done())
                    current = _Digest(conv)
                current.add(text, start, end)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=fields)
                rows = []
        if current:
            yield pa.RecordBatch.from_pylist([current.done()], schema=fields)

    return (formatted.repartition(conversation).sortWithinPartitions(conversation, turn, "formatted")
            .select(conversation, "formatted", "loss_start", "loss_end")
            .mapInArrow(fold, "conversation long, n_turns long, turns_sha256 string, loss_chars long, "
                              "loss_sha256 string, formatted_chars long")
            .withColumnRenamed("conversation", conversation))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format all turns of a table (conv_id, turn, role, text) and return what is
    read back from the result: turns, their digest, and the text under the loss mask."""
    return conversation_digests(format_turns(conversations, content="text"))
