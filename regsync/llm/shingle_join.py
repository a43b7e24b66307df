"""Groups of near copies: an exact Jaccard self-join on word shingles.

Two sets can only reach the threshold if they share one of their rarest shingles, so
each set enters the index lists of a short prefix of its shingles, rarest first. Set
relations then save most of the work:

- An index list is kept in blocks by size and position. A set meets only blocks of sizes
  that can link with its own, and blocks without a shingle early enough in one of their
  sets are skipped, as too little would remain to be shared.
- Blocks with the same members are processed once.
- Long texts often share a rare shingle by chance. Counts of shingles per range of hashes
  bound the overlap of two sets, so most such pairs are skipped before texts are shipped.
- Inside a list, the overlaps of a set with all others are derived from those already
  computed for a highly similar set: only the lists of the few shingles in which the
  two differ are walked.

A block of any length is cut into parts of bounded size, and every pair of parts is a
task of its own. Exact copies enter as one set. Links are reduced to the edges that
connect their members, and connected components give the groups.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from regsync.llm.common import read_table, settled
from regsync.operators.graph import linked_components

#: Unless a caller chooses otherwise, two sets link when their intersection holds this part, in percent, of their union.
LEAST_PERCENT = 90
#: Words of a shingle, unless a caller chooses otherwise.
SHINGLE_WORDS = 3
#: Counters of the frequency sketch that orders shingles, as a power of two, and its pieces.
SKETCH_BITS = 22
SKETCH_PIECES = 16
#: Digests of sets that a worker remembers in order to count copies once.
REMEMBERED_SETS = 200_000
#: Length of a block's number. Blocks that share one are compared in vain, but short numbers shuffle faster.
BLOCK_BITS = 48
#: A set's roles in a block: of the block's own band, and entered early.
OWNED, SOON = 1, 2
#: A part of a block holds about so many sets and shingles at most.
PART_SETS = 2048
PART_SHINGLES = 1_000_000
#: Numbers of sets or blocks that are broadcast at most; more are joined by a shuffle.
BROADCAST_NUMBERS = 2_000_000
#: Tasks of more sets are not searched for sets without a possible partner.
PROFILED_SETS = 64
#: Sets whose computed overlaps are kept to derive those of later sets.
KEPT_ANSWERS = 64


def shingle_set(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct hashes of a text's shingles of ``width`` words, ascending.

    Words are runs of anything but ASCII white space, with A to Z in lower case. Fewer
    words than a shingle has form one; no word gives an empty set.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(width, len(hashes))
    mixed = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k:len(hashes) - width + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def least_overlap(size: int, percent: int = LEAST_PERCENT) -> int:
    """The intersection that a set of ``size`` needs with any partner."""
    return -(-percent * size // 100)


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def shingle_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """How often shingles occur in the distinct sets of ``texts``, in ``2**SKETCH_BITS`` counters.

    Every shingle of every text is counted. The counters are of fixed size, so rare
    shingles share them; they only steer the order of shingles, for which any order is right.
    """
    length = (1 << SKETCH_BITS) // SKETCH_PIECES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = np.zeros(1 << SKETCH_BITS, dtype=np.uint32), set()
        for batch in batches:
            for value in batch.column(0):
                shingles = shingle_set(value.as_py(), width)
                digest = hashlib.blake2b(shingles, digest_size=16).digest()
                if digest not in seen:
                    if len(seen) >= REMEMBERED_SETS:
                        seen.clear()
                    seen.add(digest)
                    np.add.at(counts, _counter(shingles), 1)
        yield _pieces(counts.reshape(SKETCH_PIECES, length), range(SKETCH_PIECES))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[piece] = sums.get(piece, 0) + _unpacked(counts.as_py())
        yield _pieces(sums.values(), sums)

    kind = "piece int, counts binary"
    found = texts.mapInArrow(count, kind).repartition("piece").mapInArrow(add, kind).collect()
    total = np.zeros((SKETCH_PIECES, length), dtype=np.uint32)
    for row in found:
        total[row.piece] = _unpacked(row.counts)
    return total.ravel()


def _pieces(counts, names) -> pa.RecordBatch:
    packed = [zstandard.compress(c.tobytes(), 1) for c in counts]
    return pa.RecordBatch.from_arrays([pa.array(list(names), pa.int32()), pa.array(packed, pa.binary())], ["piece", "counts"])


def _unpacked(counts: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(counts), dtype=np.uint32)


def index_blocks(size: int, shingles: np.ndarray, positions: np.ndarray, percent: int) -> tuple[list[np.ndarray], list[int]]:
    """The blocks of index lists that a set enters, and how many of them in each of three roles.

    Sizes fall into bands, so that partners are in the same band or in neighbouring ones.
    A set enters the blocks of its own band, first for shingles so early that it can be the
    smaller partner and then for the others; and as a smaller partner those of the next band.
    """
    band = int(np.log(size) / np.log(100 / percent)) if size else 0
    early = shingles[positions <= size - -(-2 * percent * size // (100 + percent))]
    late = shingles[len(early):]
    blocks = [(part ^ np.uint64((band + above) * 0xC2B2AE3D27D4EB4F % 2 ** 64)) >> np.uint64(64 - BLOCK_BITS)
              for part, above in ((early, 0), (late, 0), (early, 1))]
    return blocks, [len(early), len(shingles)]


def hash_profile(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of equal ranges of hashes, about one range per six
    shingles; empty if a count exceeds a byte."""
    bits = max(1, len(shingles).bit_length() - 3)
    counts = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else b""


def may_link(a: np.ndarray, b: np.ndarray, percent: int = LEAST_PERCENT) -> bool:
    """Whether sets with these profiles can link: they differ in at least as many shingles as their profiles do."""
    if not len(a) or not len(b):
        return True
    ranges = min(len(a), len(b))
    a, b = (counts.reshape(ranges, -1).sum(axis=1, dtype=np.int64) for counts in (a, b))
    return (100 + percent) * np.abs(a - b).sum() <= (100 - percent) * (a.sum() + b.sum())


def described_sets(docs: DataFrame, frequencies: np.ndarray, width: int, percent: int) -> DataFrame:
    """Each document's set: its ``size``, a digest ``set``, its ``profile`` and the ``blocks`` that it enters.

    ``docs`` has ``doc_id`` and ``text``. Shingles that no other set has are left out. The
    first ``early`` blocks are entered early, and those from ``own`` on are of the next band.
    An empty set gets a digest of its own, since it links with nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequencies)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, profiles, entered, roles = [], [], [], [], []
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(2)):
                shingles = shingle_set(value.as_py(), width)
                size = len(shingles)
                counts = shared.value[_counter(shingles)]
                prefix = np.lexsort((shingles, counts))[:size - least_overlap(size, percent) + 1]
                positions = np.flatnonzero(counts[prefix] > 1)
                blocks, role = index_blocks(size, shingles[prefix[positions]], positions, percent)
                sizes.append(size)
                digests.append(hashlib.blake2b(shingles if size else f"empty {doc}".encode(), digest_size=16).digest())
                profiles.append(hash_profile(shingles))
                entered.append(np.concatenate(blocks).view(np.int64))
                roles.append(role)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(profiles, pa.binary()), pa.array(entered, pa.list_(pa.int64())), *(pa.array(r, pa.int32()) for r in zip(*roles))],
                ["doc_id", "row", "size", "set", "profile", "blocks", "early", "own"])

    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text").mapInArrow(
        describe, "doc_id long, row long, size long, `set` binary, profile binary, blocks array<bigint>, early int, own int")


def _broadcast_if_small(stored: DataFrame) -> DataFrame:
    """``stored``, a few numbers per row, marked for a broadcast if its rows are few enough."""
    return F.broadcast(stored) if stored.count() <= BROADCAST_NUMBERS else stored


def block_members(sets: DataFrame, percent: int) -> DataFrame:
    """(task, row): the sets that must be compared with each other in one task.

    ``sets`` has one row per distinct set, with its number ``row`` and its ``entry`` in the index. Blocks are skipped unless they hold a set of their
    own band and one that entered early, or if they hold two sets of sizes too different. Of
    blocks with the same members one remains. A long block is cut into parts by a hash,
    and each pair of its parts becomes a task.
    """
    entries = (sets.select("row", "entry.size", "entry.early", "entry.own", F.posexplode("entry.blocks").alias("at", "block"))
               .select("row", "size", "block", F.when(F.col("at") < F.col("early"), OWNED | SOON)
                      .when(F.col("at") < F.col("own"), OWNED).otherwise(SOON).alias("role")))
    # Most blocks hold one set only. They are told by a count alone, and drop out before anything else is shuffled.
    repeated = settled(entries.groupBy("block").count().where("count > 1").select("block"))
    entries = settled(entries.join(_broadcast_if_small(repeated), "block"))
    blocks = (entries.groupBy("block").agg(
        F.count("*").alias("n"), F.min("size").alias("least"), F.max("size").alias("most"),
        F.bit_or("role").alias("roles"), F.bit_xor(F.xxhash64("row", F.lit(1))).alias("members"))
        .where(F.col("roles") == OWNED | SOON)
        .where((F.col("n") > 2) | (100 * F.col("least") >= percent * F.col("most")))
        .groupBy("n", "least", "most", "members").agg(F.min("block").alias("block")))
    parts = F.ceil(F.greatest(F.col("n") / PART_SETS, F.col("n") * F.col("most") / PART_SHINGLES)).cast("int")
    part = F.pmod(F.xxhash64("row", F.lit(2)), F.col("parts")).cast("int")
    kept = _broadcast_if_small(settled(blocks.select("block", parts.alias("parts"))))
    return (entries.select("row", "block").join(kept, "block")
            .withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select(F.xxhash64("block", F.least("part", "other"), F.greatest("part", "other")).alias("task"), "row"))


class AnswerSkippingJoin:
    """Finds the links among some sets, each set's overlaps from those of a similar one."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets = sets
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        names, self.ids = np.unique(np.concatenate(sets), return_inverse=True)
        self.bounds = np.concatenate(([0], np.cumsum(self.sizes)))
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        self.postings = owners[np.argsort(self.ids, kind="stable")]
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(self.ids, minlength=len(names)))))
        self.answers: deque[tuple[int, np.ndarray]] = deque(maxlen=KEPT_ANSWERS)

    def _shingles(self, x: int) -> np.ndarray:
        return self.ids[self.bounds[x]:self.bounds[x + 1]]

    def _holders(self, shingles: np.ndarray) -> np.ndarray:
        """For every set, how many of ``shingles`` it holds."""
        lengths = self.starts[shingles + 1] - self.starts[shingles]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[shingles] - ends + lengths, lengths)
        return np.bincount(self.postings[places], minlength=len(self.sets))

    def overlaps(self, x: int) -> np.ndarray:
        """The size of the intersection of set ``x`` with every set."""
        own = self._shingles(x)
        nearest = min(self.answers, key=lambda a: self.sizes[a[0]] - 2 * a[1][x], default=None)
        if nearest and self.sizes[nearest[0]] - 2 * nearest[1][x] < 0:
            known = self._shingles(nearest[0])
            found = (nearest[1] + self._holders(np.setdiff1d(own, known, assume_unique=True))
                     - self._holders(np.setdiff1d(known, own, assume_unique=True)))
        else:
            found = self._holders(own)
        self.answers.append((x, found))
        return found

    def links(self) -> Iterator[tuple[int, int]]:
        """Links that connect all sets that are connected through links."""
        group = np.arange(len(self.sets))
        for x in range(len(self.sets) - 1):
            common = self.overlaps(x)
            linked = 100 * common >= self.percent * (self.sizes + self.sizes[x] - common)
            linked[:x + 1] = False
            for y in np.flatnonzero(linked & (group != group[x])):
                if group[y] != group[x]:
                    yield x, int(y)
                    group[group == group[y]] = group[x]


def _pair_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    a, b = sets
    common = len(np.intersect1d(a, b, assume_unique=True))
    if 100 * common >= percent * (len(a) + len(b) - common):
        yield 0, 1


def _tasks(batches: Iterator[pa.RecordBatch], read: Callable) -> Iterator[dict[int, np.ndarray]]:
    """The members of each task, from rows (task, row, content) of which a task's follow each other."""
    current, members = None, {}
    for batch in batches:
        for task, row, content in zip(*batch.columns):
            if task != current:
                if members:
                    yield members
                current, members = task, {}
            members[row.as_py()] = read(content.as_py())
    if members:
        yield members


def _with_possible_partner(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The members of each task that can link with another one, judged by their profiles.

    Tasks are numbered anew by their members, so that equal ones can be told.
    """
    for members in _tasks(batches, lambda profile: np.frombuffer(profile, dtype=np.uint8)):
        kept = set(members) if len(members) > PROFILED_SETS else set()
        for x, y in combinations(members, 2) if not kept else ():
            if not (x in kept and y in kept) and may_link(members[x], members[y], percent):
                kept |= {x, y}
        if kept:
            rows = np.sort(np.fromiter(kept, dtype=np.int64))
            task = np.full(len(rows), xxh3_64_intdigest(rows.tobytes()), dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(task), pa.array(rows)], ["task", "row"])


def _links_of_tasks(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links of each task, whose rows (task, row, text) follow each other."""
    found: list[tuple[int, int]] = []
    for members in _tasks(batches, lambda text: shingle_set(text, width)):
        if len(members) > 1:
            rows, sets = list(members), list(members.values())
            links = _pair_links(sets, percent) if len(sets) == 2 else AnswerSkippingJoin(sets, percent).links()
            found += ((rows[x], rows[y]) for x, y in links)
        if len(found) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])


def group_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      width: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """(key, n_shingles, component_id) of every row of ``docs``.

    Shingles have ``width`` words. Two texts link when they share at least ``percent``
    (1 to 99) of all shingles that either has.
    ``component_id`` is the smallest key that can be reached through links, its own
    included. Null texts and texts without words link with nothing. Repeated rows and
    keys keep a row each; a null key is never the smallest of a group that has others.
    An empty table gives no rows.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = settled(described_sets(texts, shingle_frequencies(texts.select("text"), width), width, percent))
    distinct = settled(described.groupBy("set").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "row"))["row"].alias("row"),
        F.any_value(F.struct("size", "early", "own", "profile", "blocks")).alias("entry")))
    members = settled(block_members(distinct, percent).join(distinct.select("row", "entry.profile"), "row")
                      .select("task", "row", "profile").repartition("task").sortWithinPartitions("task")
                      .mapInArrow(lambda batches: _with_possible_partner(batches, percent), "task long, row long").distinct())
    # One document of each set that is to be compared gives its text.
    wanted = _broadcast_if_small(members.select("row").distinct())
    compared = (texts.withColumn("row", F.xxhash64("doc_id", "text")).join(wanted, "row").dropDuplicates(["row"])
                .select("row", "text"))
    links = (members.join(compared, "row").select("task", "row", "text").repartition("task").sortWithinPartitions("task")
             .mapInArrow(lambda batches: _links_of_tasks(batches, width, percent), "a long, b long"))
    groups = linked_components(links, "a", "b").withColumnsRenamed({"node": "row", "component": "root"})
    rooted = (distinct.select("set", "row", "first_id").join(groups, "row", "left")
              .withColumn("root", F.coalesce("root", "row")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (described.select("doc_id", "size", "set").join(rooted.join(smallest, "root").select("set", "component_id"), "set")
            .select(F.col("doc_id").alias(key), F.col("size").alias("n_shingles"), "component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of every document."""
    return group_near_copies(read_table(spark, root, "documents"))
