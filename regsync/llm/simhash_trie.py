"""Near copies by SimHash: a self-join of a binary trie of fingerprints.

Pairs of trie nodes are walked together from the top, adding up the bits in which their
paths differ; a pair is dropped once it has more than the budget allows. The budget is
not given out at once: for two fingerprints that differ in three bits at most, one of
four starting points exists from which the first 16 bits are equal, the first 32 differ
in one bit at most and the first 48 in two. Four tries, one per starting point, therefore
find all links while almost every pair of nodes is dropped early.

The upper levels are walked by Spark: fingerprints are dealt by the pair of nodes they
lie under, and pairs that hold too many are split at the next levels. The lower levels
are walked inside tasks, many pairs at once. Only links that connect documents not yet
connected are kept, and connected components give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from regsync.llm.common import join_by_share, read_table, settled
from regsync.operators.graph import linked_components

BITS = 64
#: Bits in which linked fingerprints may differ, and the equal blocks that each trie can start with.
MOST_DIFFERENT = 3
BLOCK = BITS // (MOST_DIFFERENT + 1)
SHINGLE_WORDS = 3
HASH_SEED = 42
#: Shingles that are hashed before their bits are counted.
HASHED_AT_ONCE = 1 << 16
#: Levels by which a pair of nodes is split, and the fingerprints from which on it is.
STEP = 8
MOST_IN_TASK = 1 << 18
#: Pairs of nodes that a task walks at once.
MOST_PAIRS = 1 << 20
PAIR = ["trie", "low", "high", "depth", "differ"]
#: Fingerprints with at least one in so many of all documents are sent to every task.
FREQUENT_FINGERPRINTS = 10_000


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: each bit is 1 if it is set in over half of the shingles' hashes."""
    words = (text or "").encode().lower().split()
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else iter([b" ".join(words)])
    set_bits, total = np.zeros(BITS, np.int64), 0
    while words and (hashes := np.fromiter(map(xxh64_intdigest, islice(shingles, HASHED_AT_ONCE), repeat(HASH_SEED)),
                                           "<u8")).size:
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        total += len(hashes)
    return int(np.packbits(2 * set_bits > total, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", into: str = "fingerprint", width: int = SHINGLE_WORDS) -> DataFrame:
    """Add the SimHash of each whole text as the signed 64-bit integer ``into``.

    Capitals A to Z count as small letters, and words end at ASCII white space. Repeated
    shingles count each time; a text of fewer words is one shingle; texts that are null or
    without words get 0. An existing column ``into`` is replaced, other columns pass.
    """
    docs = docs.drop(into)
    names = [*docs.columns, into]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(v.as_py(), width) for v in batch.column(text)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(apply, f"{schema}, `{into}` long")


def budget(depth):
    """The bits in which the paths of two nodes at ``depth`` may differ."""
    return (depth - 1) // BLOCK


def _turned(trie: int) -> Column:
    """The fingerprint that begins with block number ``trie``."""
    return F.shiftleft("bits", trie * BLOCK).bitwiseOR(F.shiftrightunsigned("bits", BITS - trie * BLOCK)) if trie else F.col("bits")


def _split(rows: DataFrame) -> DataFrame:
    """Deal the fingerprints under pairs of nodes by the pairs of their children ``STEP`` levels below."""
    flips = F.array(*(F.struct(F.lit(m).cast("long").alias("mask"), F.lit(m.bit_count()).alias("more"))
                      for m in range(1 << STEP) if m.bit_count() <= MOST_DIFFERENT))
    own = F.call_function("shiftrightunsigned", F.col("bits"), BITS - F.col("depth"))
    parent = F.when(F.col("side") == 0, F.col("high")).otherwise(F.col("low"))
    other = F.shiftleft(parent, STEP).bitwiseOR(own.bitwiseAND((1 << STEP) - 1).bitwiseXOR(F.col("flip.mask")))
    return (rows.withColumn("flip", F.explode(flips)).withColumn("depth", F.col("depth") + STEP)
            .withColumn("differ", F.col("differ") + F.col("flip.more"))
            .where(F.col("differ") <= F.floor((F.col("depth") - 1) / BLOCK))
            .withColumns({"own": own, "other": other})
            .withColumn("side", F.when(F.col("low") == F.col("high"), (F.col("own") > F.col("other")).cast("int"))
                        .otherwise(F.col("side")))
            .withColumns({"low": F.when(F.col("side") == 0, F.col("own")).otherwise(F.col("other")),
                          "high": F.when(F.col("side") == 0, F.col("other")).otherwise(F.col("own"))})
            .drop("flip", "own", "other"))


def node_pairs(prints: DataFrame, most_in_task: int = MOST_IN_TASK) -> DataFrame:
    """Deal distinct fingerprints (``node``, ``bits``) by the pairs of trie nodes that tasks walk on from.

    ``PAIR`` names a pair: the trie, the paths of its two nodes (equal for a node with
    itself), their depth, and the bits in which they differ. ``side`` is 0 for fingerprints
    under the first node and 1 under the second. A pair with more than ``most_in_task``
    fingerprints is split into those of the next levels.
    """
    top = F.shiftrightunsigned("bits", BITS - BLOCK)
    rows = (prints.select("node", F.posexplode(F.array(*map(_turned, range(BITS // BLOCK)))).alias("trie", "bits"))
            .select("node", "bits", "trie", top.alias("low"), top.alias("high"), F.lit(BLOCK).alias("depth"),
                    F.lit(0).alias("differ"), F.lit(0).alias("side")))
    dealt = []
    while True:
        crowded = settled(rows.groupBy(*PAIR).count().where((F.col("count") > most_in_task) & (F.col("depth") < BITS))
                          .drop("count"))
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, dealt, rows)
        dealt.append(rows.join(crowded, PAIR, "left_anti"))
        rows = settled(_split(rows.join(crowded, PAIR)))


def _linked(bits: np.ndarray, depth: int, pairs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Walk down from ``pairs`` of nodes at ``depth``; yield the places of linked fingerprints.

    A node is a range of the sorted ``bits``. The rows of ``pairs`` are the first and last
    place (exclusive) of either node, and the bits in which their paths differ.
    """
    ones: dict[int, np.ndarray] = {}
    waiting = [(depth, pairs)]
    while waiting:
        depth, pairs = waiting.pop()
        a, a_end, b, b_end, differ = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        i, j = a[single], b[single]
        near = np.bitwise_count(bits[i] ^ bits[j]) <= MOST_DIFFERENT
        yield i[near], j[near]
        a, a_end, b, b_end, differ = pairs[:, ~single]
        if not a.size:
            continue
        if depth not in ones:
            ones[depth] = np.append(0, np.cumsum(bits >> np.uint64(BITS - 1 - depth) & np.uint64(1), dtype=np.int64))
        a_half, b_half = (end - ones[depth][end] + ones[depth][start] for start, end in ((a, a_end), (b, b_end)))
        children = np.concatenate([
            (a, a_half, b, b_half, differ), (a_half, a_end, b_half, b_end, differ), (a, a_half, b_half, b_end, differ + 1),
            np.compress(a != b, (a_half, a_end, b, b_half, differ + 1), axis=1)], axis=1)
        a, a_end, b, b_end, differ = children
        alone = (a == b) & (a_end - a == 1)
        children = children[:, (a < a_end) & (b < b_end) & (differ <= budget(depth + 1)) & ~alone]
        waiting += [(depth + 1, part) for part in np.array_split(children, children.shape[1] // MOST_PAIRS + 1, axis=1)]


def _connect(first: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Note in ``first``, which leads each place to the first one connected with it, that ``i`` and ``j`` are linked."""
    while i.size:
        a, b = first[i], first[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(first, np.maximum(a, b), np.minimum(a, b))
        while (nearer := first[first]).tobytes() != first.tobytes():
            first[:] = nearer


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the fingerprints under each pair of nodes; rows come sorted by pair, side and bits."""
    held: list[pa.RecordBatch] = []

    def connected(table: pa.Table) -> pa.RecordBatch:
        columns = {name: table[name].to_numpy() for name in table.column_names}
        bits, nodes = columns["bits"].view(np.uint64), columns["node"]
        starts = np.append(_starts(columns), len(bits))
        start, end = starts[:-1], starts[1:]
        itself = columns["low"][start] == columns["high"][start]
        seconds = np.append(0, np.cumsum(columns["side"]))
        half = end - seconds[end] + seconds[start]
        pairs = np.array([start, np.where(itself, end, half), np.where(itself, start, half), end, columns["differ"][start]])
        pairs = pairs[:, (end - start > 1) & (itself | (half > start) & (half < end))]
        depths, first = columns["depth"][pairs[0]], np.arange(len(bits))
        for depth in np.unique(depths).tolist():
            for i, j in _linked(bits, depth, pairs[:, depths == depth]):
                _connect(first, i, j)
        moved = first != np.arange(len(bits))
        return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[first[moved]])], names=["a", "b"])

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= MOST_IN_TASK:
            table = pa.Table.from_batches(held)
            last = int(_starts({name: table[name].to_numpy() for name in PAIR})[-1])
            if last:
                yield connected(table.slice(0, last))
                held = table.slice(last).combine_chunks().to_batches()
    if held and sum(map(len, held)):
        yield connected(pa.Table.from_batches(held))


def _starts(columns: dict[str, np.ndarray]) -> np.ndarray:
    """The places where a new pair of nodes begins."""
    changes = reduce(np.logical_or, (columns[name][1:] != columns[name][:-1] for name in PAIR))
    return np.append(0, np.flatnonzero(changes) + 1)


def linked_prints(prints: DataFrame, most_in_task: int = MOST_IN_TASK) -> DataFrame:
    """Links (``a``, ``b``) that connect all nodes whose ``bits`` differ in three places at most.

    ``prints`` holds distinct 64-bit fingerprints ``bits``, each with a number ``node``. Two
    nodes are connected by the links if a chain of near fingerprints leads from one to the other.
    """
    return (node_pairs(prints, most_in_task).repartition(*PAIR).sortWithinPartitions(*PAIR, "side", "bits")
            .mapInArrow(_walk, "a long, b long"))


def group_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Documents whose fingerprints differ in three bits at most are linked, and
    ``component_id`` is the least ``key``, a whole number, that links lead to. Texts that are
    null or without words have fingerprint 0 and link like any other. Repeated rows are
    returned each. A row without a key belongs to the group of its fingerprint, and to
    none (null) if all rows with that fingerprint lack one.
    """
    found = settled(add_fingerprints(docs.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text")), "text", "bits")
                    .drop("text"))
    prints = settled(found.groupBy("bits").agg(F.min("node").alias("first"), F.count("*").alias("count")))
    links = linked_prints(prints.where(F.col("first").isNotNull()).select(F.col("first").alias("node"), "bits"))
    groups = (prints.join(linked_components(links, "a", "b"), F.col("first") == F.col("node"), "left")
              .select("bits", "count", F.coalesce("component", "first").alias("component_id")))
    return join_by_share(found, groups, ["bits"], "count", FREQUENT_FINGERPRINTS).select(
        F.col("node").alias(key), F.col("bits").alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint, in hexadecimal digits, and the group of near copies of every document."""
    groups = group_near_copies(read_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")))
