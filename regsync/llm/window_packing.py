"""Packing tokenized documents into training windows of one length.

Documents are placed one by one as they are read. A level array counts the
partly filled windows at every fill level; a document goes to the level where
placing it leaves the smallest sum of squared counts, which keeps many different
gaps in stock and so finds later documents a gap that fits. Every partition packs
its own documents, so nothing is shuffled and a lost task is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsync.llm.common import read_table
from regsync.llm.fragment_codec import codec, tokenizer_path

WINDOW = 2048
#: Open windows a partition holds; beyond it they are refilled by cutting their documents.
MAX_OPEN = 1024
END_OF_DOCUMENT = 1
#: Pieces in one output batch.
BATCH_ROWS = 1000

#: A part of a document: (document number, start, ids as bytes, tokens of the document).
Piece = tuple[object, int, bytes, int]


class SumOfSquaresPacker:
    """Packs pieces into windows; gives back each window when it is full."""

    def __init__(self, window: int = WINDOW, max_open: int = MAX_OPEN):
        self.window, self.max_open = window, max_open
        self.levels = np.zeros(window + 1, dtype=np.int64)
        self.open: dict[int, list[list[Piece]]] = {}

    def best_level(self, length: int) -> int:
        """The fill level (0: a new window) that gives the smallest sum of squares."""
        counts, full = self.levels, self.window
        if length == full:
            return 0
        after = counts[length + 1:full + 1]
        change = 2 * (after - counts[1:full - length + 1]) + 2
        change[-1] = 1 - 2 * counts[full - length]
        change[counts[1:full - length + 1] == 0] = np.iinfo(np.int64).max
        level = len(change) - int(np.argmin(change[::-1]))  # of equals the fullest
        return level if change[level - 1] <= 2 * counts[length] + 1 else 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece of at most one window; yields windows that are done."""
        length = len(piece[2]) // 4
        level = self.best_level(length)
        held = self._take(level) if level else []
        held.append(piece)
        if level + length == self.window:
            yield held
        else:
            self._put(level + length, held)
            if self.levels.sum() > self.max_open:
                yield from self.refill()

    def refill(self) -> Iterator[list[Piece]]:
        """Cut the documents of all open windows so that at most one stays open."""
        pieces = [p for level in sorted(self.open) for held in self.open[level] for p in held]
        self.open.clear()
        self.levels[:] = 0
        held, room = [], self.window
        for key, start, ids, total in pieces:
            while ids:
                cut = ids[:4 * room]
                held.append((key, start, cut, total))
                start, ids, room = start + len(cut) // 4, ids[len(cut):], room - len(cut) // 4
                if not room:
                    yield held
                    held, room = [], self.window
        if held:
            self._put(self.window - room, held)

    def last(self) -> Iterator[list[Piece]]:
        """The windows that remain when no more documents come."""
        yield from self.refill()
        yield from (held for stack in self.open.values() for held in stack)

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        stack = self.open[level]
        held = stack.pop()
        if not stack:
            del self.open[level]
        return held

    def _put(self, level: int, held: list[Piece]) -> None:
        self.levels[level] += 1
        self.open.setdefault(level, []).append(held)


def pack_documents(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                   window: int = WINDOW, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenize every text, end it with ``end_id`` and pack all ids into windows.

    One row per piece of a document: the key, ``start`` and ``length`` of the piece
    in the document's ids, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` of the piece in its window, without gaps. A
    document longer than a window fills whole windows first and its rest is packed;
    shorter ones are cut only to fill the windows left open. Null and empty texts
    consist of ``end_id`` alone; repeated rows are packed each; an empty table gives
    no rows.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    schema = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def encoded(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
        for doc, text in zip(*batch.columns):
            yield doc.as_py(), codec(tokenizer_file).encode(text.as_py())

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Piece]]:
        packer = SumOfSquaresPacker(window)
        for batch in batches:
            for doc, ids in encoded(batch):
                ids += end
                total, whole = len(ids) // 4, len(ids) // 4 // window * window
                for start in range(0, whole, window):
                    yield [(doc, start, ids[4 * start:4 * (start + window)], total)]
                if total > whole:
                    yield from packer.add((doc, whole, ids[4 * whole:], total))
        yield from packer.last()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sequence = [], TaskContext.get().partitionId() << 40
        for held in windows(batches):
            offset = 0
            for doc, start, ids, total in held:
                rows.append((doc, start, len(ids) // 4, ids, total, sequence, offset))
                offset += len(ids) // 4
            sequence += 1
            if len(rows) >= BATCH_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text)).mapInArrow(
        pack, "key long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    ).withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into windows of 2048 tokens, with a checksum of each piece's ids."""
    docs = read_table(spark, root, "documents")
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json", tokenizer_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
