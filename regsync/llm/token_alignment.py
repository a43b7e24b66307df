"""Alignment of two tokenizers over the same bytes, for texts of any length.

Both tokenizers end a token wherever white space follows a solid character, so a text
can be cut there into pieces that are encoded and aligned on their own. A range of bytes
that begins and ends anywhere yields a fragment: the bytes before its first cut (open
prefix), the aligned groups of the pieces between its cuts (closed), and the bytes after
its last cut (open suffix). Joining two neighbouring fragments closes what lies between
them, and the order in which neighbours are joined doesn't matter. A very long text is
therefore cut into ranges that any task can take, and a tree of joins puts its fragments
together. Pieces repeat a lot, so each worker keeps the groups of those it has met.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from regsync.llm.common import bind, join_by_share, read_table, settled
from regsync.llm.fragment_codec import FragmentCodec, tokenizer_path

#: Pieces: each begins at a blank or line feed after printable ASCII or an accented Latin letter.
PIECES = re.compile(rb".[^ \n]*+(?:(?<![\x21-\x7e])(?<!\xc3[\x80-\xbf])[ \n][^ \n]*+)*+", re.DOTALL)
#: Bytes of the ranges that a longer text is cut into.
RANGE_BYTES = 1 << 16
#: Neighbouring fragments that one step of the tree joins.
JOINED_FRAGMENTS = 16
#: Pieces whose groups a worker keeps; beyond it only those met again stay, if they are under half.
KEPT_PIECES = 100_000
#: Documents in one output batch.
BATCH_ROWS = 200
#: Id pairs with at least one in so many of all links are sent to every task.
FREQUENT_PAIRS = 200_000

_KEY = "_row"
_LINKS = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])
_FOUND = [("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
          ("groups", pa.string()), ("links", pa.list_(_LINKS))]
ALIGNMENT = ("struct<n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups:string,"
             "links:array<struct<a:int,b:int,n:int>>>")


class Groups(NamedTuple):
    """Closed groups in order: the tokens of the first side, the groups as text, and the
    linked id pairs as packed 64-bit integers."""

    n_a: int = 0
    text: bytes = b""
    links: bytes = b""


#: Stands in for the groups of a piece that the bytes of its tokens don't give back.
BROKEN = Groups(text=b"?")


def joined(parts: Iterable[Groups]) -> Groups:
    """Neighbouring groups as one."""
    n_a, texts, links = zip(Groups(), *parts)
    return Groups(sum(n_a), b";".join(filter(None, texts)), b"".join(links))


class Fragment(NamedTuple):
    """What a range of bytes gives: ``closed`` is None if it has no cut, and all of it is ``prefix``."""

    prefix: bytes
    closed: Groups | None = None
    suffix: bytes = b""


def _given_back(pieces: list[bytes], ids: list[list[int]], entries: list[bytes], lengths: np.ndarray) -> bool:
    """Whether every piece equals the bytes of its own tokens; looks at all pieces at once."""
    flat = np.fromiter(chain.from_iterable(ids), np.int64)
    if b"".join(map(entries.__getitem__, flat.tolist())) != b"".join(pieces):
        return False
    ends = np.cumsum(lengths[flat])[np.cumsum([*map(len, ids)]) - 1]
    return np.array_equal(ends, np.cumsum([*map(len, pieces)]))


class Aligner(dict[bytes, Groups]):
    """Aligns pieces under a byte-level vocabulary (a) and a sentence-piece one (b); maps pieces met to groups."""

    def __init__(self, a_file: str, b_file: str):
        super().__init__()
        self._again: set[bytes] = set()
        self._a = Tokenizer.from_file(a_file)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True  # their strings in a text are ordinary text
        self._b = SentencePieceProcessor(model_file=b_file)
        self._a_bytes = FragmentCodec(a_file).pieces  # the codec itself is not kept
        self._b_bytes = [self._piece_bytes(i) for i in range(self._b.get_piece_size())]
        self._a_lengths, self._b_lengths = (np.array([*map(len, found)]) for found in (self._a_bytes, self._b_bytes))

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._b.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()

    def groups(self, pieces: list[bytes]) -> Groups:
        """The groups of neighbouring pieces."""
        self._learn(set(pieces))
        return joined(map(self.__getitem__, pieces))

    def _learn(self, pieces: set[bytes]) -> None:
        """Keep the groups of all ``pieces``."""
        if len(self) > KEPT_PIECES:
            self._forget()
        new = [piece for piece in pieces if piece not in self]
        self._again.update(pieces.difference(new))
        if not new:
            return
        texts = [piece.decode() for piece in new]
        a = [found.ids for found in self._a.encode_batch_fast(texts, add_special_tokens=False)]
        # A line feed in front keeps the blank that this tokenizer adds apart from the piece.
        b = [ids[2:] for ids in self._b.encode(["\n" + text for text in texts], num_threads=1)]
        if _given_back(new, a, self._a_bytes, self._a_lengths) and _given_back(new, b, self._b_bytes, self._b_lengths):
            self._align(new, a, b)
            return
        whole = [b"".join(map(self._a_bytes.__getitem__, x)) == piece == b"".join(map(self._b_bytes.__getitem__, y))
                 for piece, x, y in zip(new, a, b)]
        self.update(dict.fromkeys(new, BROKEN))
        if any(whole):
            self._align(*(list(compress(column, whole)) for column in (new, a, b)))

    def _forget(self) -> None:
        """Make room: most pieces are met once only."""
        kept = {piece: self[piece] for piece in self._again} if 2 * len(self._again) < KEPT_PIECES else {}
        self.clear()
        self.update(kept)
        self._again.clear()

    def _align(self, pieces: list[bytes], a: list[list[int]], b: list[list[int]]) -> None:
        """Group the tokens of many pieces at once, as if they were one text."""
        a_ids, b_ids = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a, b))
        a_ends, b_ends = np.cumsum(self._a_lengths[a_ids]), np.cumsum(self._b_lengths[b_ids])
        piece_ends = np.cumsum([len(piece) for piece in pieces])
        # Between two neighbouring ends lies one token of each side, and no link has two such places.
        ends = np.union1d(a_ends, b_ends)
        links = (a_ids[np.searchsorted(a_ends, ends)] << 32 | b_ids[np.searchsorted(b_ends, ends)]).tobytes()
        links_to = (8 * np.searchsorted(ends, piece_ends, "right")).tolist()
        # Tokens by group, those of the first side first, each with the sign that follows it.
        group_ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        place = np.concatenate([2 * np.searchsorted(group_ends, a_ends), 2 * np.searchsorted(group_ends, b_ends) + 1])
        order = np.argsort(place, kind="stable")
        place = np.append(place[order], 2 * len(group_ends))
        sign = np.where(place[1:] == place[:-1], 0, np.where(place[:-1] % 2 == 0, 1, 2))
        sign[np.searchsorted(place, 2 * np.searchsorted(group_ends, piece_ends) + 1, "right") - 1] = 3
        ids = np.concatenate([a_ids, b_ids])[order].tolist()
        texts = "".join(chain.from_iterable(zip(map(str, ids), map(",|;\n".__getitem__, sign.tolist())))).encode()
        self.update(zip(pieces, map(Groups, map(len, a), texts.split(b"\n"),
                                    map(links.__getitem__, map(slice, [0, *links_to], links_to)))))

    def fragment(self, data: bytes) -> Fragment:
        """The fragment of any range of bytes."""
        pieces = PIECES.findall(data)
        if len(pieces) < 2:
            return Fragment(data)
        return Fragment(pieces[0], self.groups(pieces[1:-1]), pieces[-1])

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """Two neighbouring fragments as one."""
        pieces = PIECES.findall((left.prefix if left.closed is None else left.suffix) + right.prefix)
        if left.closed is None and right.closed is None and len(pieces) < 2:
            return Fragment(b"".join(pieces))
        prefix = pieces.pop(0) if left.closed is None else left.prefix
        suffix = pieces.pop() if right.closed is None else right.suffix
        return Fragment(prefix, joined([left.closed or Groups(), self.groups(pieces), right.closed or Groups()]), suffix)

    def close(self, whole: Fragment) -> Groups:
        """The groups of a whole text."""
        ends = [self.groups([end]) if end else Groups() for end in (whole.prefix, whole.suffix)]
        return joined([ends[0], whole.closed or Groups(), ends[1]])

    def whole(self, texts: list[str | None]) -> list[Groups]:
        """The groups of each text, for texts that are short enough for one task."""
        pieces = [PIECES.findall(b" " + text.encode()) if text else [] for text in texts]
        self._learn(set(chain.from_iterable(pieces)))
        return [joined(map(self.__getitem__, of_text)) for of_text in pieces]


@lru_cache(maxsize=1)
def aligner(a_file: str, b_file: str) -> Aligner:
    """The worker's aligner for two tokenizer files."""
    return Aligner(a_file, b_file)


def _alignments(found: list[Groups]) -> pa.StructArray:
    """Groups of whole texts as one column; equal links of a text become one with their number."""
    found = [Groups() if BROKEN.text in g.text else g for g in found]
    pairs, times, offsets = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [0]
    for groups in found:
        pair, n = np.unique(np.frombuffer(groups.links, np.int64), return_counts=True)
        pairs.append(pair)
        times.append(n)
        offsets.append(offsets[-1] + len(pair))
    n_a, n_groups, n_links = (np.array(v, np.int64) for v in (
        [g.n_a for g in found], [g.text.count(b"|") for g in found], [len(g.links) // 8 for g in found]))
    pair = np.concatenate(pairs)
    links = pa.StructArray.from_arrays(
        [pa.array(v.astype(np.int32)) for v in (pair >> 32, pair & 0xFFFFFFFF, np.concatenate(times))], fields=list(_LINKS))
    return pa.StructArray.from_arrays([
        *(pa.array(v, pa.int64()) for v in (n_a, n_groups + n_links - n_a, n_groups, n_links)),
        pa.array([g.text.decode() for g in found], pa.string()),
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), links)], names=[name for name, _ in _FOUND])


_FRAGMENT = pa.schema([(_KEY, pa.int64()), ("part", pa.int64()), ("prefix", pa.binary()), ("suffix", pa.binary()),
                       ("n_a", pa.int64()), ("text", pa.binary()), ("links", pa.binary())])
_FRAGMENT_DDL = f"{_KEY} long, part long, prefix binary, suffix binary, n_a long, text binary, links binary"


def _row(key: int, part: int, f: Fragment) -> dict:
    closed = {} if f.closed is None else f.closed._asdict()
    return {_KEY: key, "part": part, "prefix": f.prefix, "suffix": f.suffix, **closed}


def _fragment(row: dict) -> Fragment:
    closed = None if row["n_a"] is None else Groups(*(row[name] for name in Groups._fields))
    return Fragment(row["prefix"], closed, row["suffix"])


def _align_long(docs: DataFrame, text: str, into: str, files: tuple[str, str], range_bytes: int) -> DataFrame:
    """Alignments of texts whose ranges are shared out among tasks."""
    docs = settled(docs.withColumn(_KEY, F.monotonically_increasing_id()))
    most = docs.agg(F.max(F.octet_length(text))).first()[0] or 0
    ranges = bind(F.encode(F.concat(F.lit(" "), text), "UTF-8"), lambda data: F.transform(
        F.sequence(F.lit(0), F.floor((F.octet_length(data) - 1) / range_bytes).cast("int")),
        lambda i: F.substring(data, i * range_bytes + 1, F.lit(range_bytes))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, part, data in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.RecordBatch.from_pylist([_row(key, part, aligner(*files).fragment(data))], schema=_FRAGMENT)

    def join(neighbours: pa.Table) -> pa.Table:
        rows = sorted(neighbours.to_pylist(), key=lambda row: row["part"])
        whole = reduce(aligner(*files).join, map(_fragment, rows))
        return pa.Table.from_pylist([_row(rows[0][_KEY], rows[0]["part"] // JOINED_FRAGMENTS, whole)], schema=_FRAGMENT)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [aligner(*files).close(_fragment(row)) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), _alignments(found)], names=[_KEY, into])

    fragments = (docs.select(_KEY, F.posexplode(ranges).alias("part", "data")).repartition(_KEY, "part")
                 .mapInArrow(read, _FRAGMENT_DDL))
    left = most // range_bytes + 1
    while left > 1:
        fragments = settled(fragments.groupBy(_KEY, F.floor(F.col("part") / JOINED_FRAGMENTS).alias("next"))
                            .applyInArrow(join, _FRAGMENT_DDL))
        left = -(-left // JOINED_FRAGMENTS)
    return docs.join(fragments.mapInArrow(finish, f"{_KEY} long, `{into}` {ALIGNMENT}"), _KEY).drop(_KEY)


def align_tokens(docs: DataFrame, a_file: str, b_file: str, text: str = "text", into: str = "alignment",
                 range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Add ``into``: how the tokens of two vocabularies share the bytes of each whole text.

    ``a_file`` is a byte-level vocabulary, which encodes a blank and the text; ``b_file`` a
    sentence-piece one, which adds that blank itself. Wherever tokens of both end, a group
    ends. ``into`` holds the tokens of either side (``n_a``, ``n_b``), the groups and their
    number (``a1,a2|b1;a3|b2``), and the linked id pairs, those of overlapping tokens, with
    how often each is linked in the text. Texts that are null, empty, or not given back
    by the bytes of their tokens have no tokens. Repeated rows are aligned each; an
    existing column ``into`` is replaced, other columns pass.
    """
    docs = docs.drop(into)
    files, names = (a_file, b_file), docs.columns

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(at, BATCH_ROWS)
                found = aligner(*files).whole(batch.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays([*batch.columns, _alignments(found)], names=[*names, into])

    is_long = F.coalesce(F.octet_length(text) > range_bytes, F.lit(False))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return (docs.where(~is_long).mapInArrow(apply, f"{schema}, `{into}` {ALIGNMENT}")
            .unionByName(_align_long(docs.where(is_long), text, into, files, range_bytes)))


def weigh_links(aligned: DataFrame, links: str = "alignment.links", into: str = "weight") -> DataFrame:
    """Add ``into``: what the whole corpus says about each text's ``links``.

    An id pair's count is how many links of all rows hold it. ``into`` holds ``n_best``, the
    links whose count is the highest of all pairs with their b id (ties included), and
    ``count_sum``, the counts of all links added up; both are 0 without links.
    """
    rows = settled(aligned.drop(into).withColumn(_KEY, F.monotonically_increasing_id()))
    pairs = rows.select(_KEY, F.explode(links).alias("link")).select(_KEY, "link.*")
    counts = settled(pairs.groupBy("a", "b").agg(F.sum("n").alias("count")))
    best = counts.groupBy("b").agg(F.max("count").alias("most"))  # one row per entry of the vocabulary at most
    counts = counts.join(F.broadcast(best), "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
    weights = (join_by_share(pairs, counts, ["a", "b"], "count", FREQUENT_PAIRS).groupBy(_KEY)
               .agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                    F.sum(F.col("n") * F.col("count")).alias("count_sum")))
    weight = F.struct(*(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_best", "count_sum")))
    return rows.join(weights, _KEY, "left").withColumn(into, weight).drop(_KEY, "n_best", "count_sum")


def aligned_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The alignment of every document under the byte-level and the sentence-piece vocabulary."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = align_tokens(docs, tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
                         tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    groups = F.col("alignment")["groups"]
    # Links stand in a column of their own, so that they stay behind when weights are joined.
    kept = found.select(
        "doc_id", *(F.col("alignment")[name].alias(name) for name in ("n_a", "n_b", "n_groups", "n_links", "links")),
        F.when(groups == "", "").otherwise(F.sha2(groups, 256)).alias("groups_sha256"))
    return weigh_links(kept, "links").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "weight.n_best", "weight.count_sum",
                                             "groups_sha256")
