"""What conversations share from their beginning: a trie of turns, summed up by an Euler tour.

Conversations that begin with the same turns share a path from the root, and what they
share has to be encoded or cached once only. Sums over the subtree of each node are read
off the Euler tour, which enters and leaves every node once: the tour is a linked list of
arcs, ranking the list gives each arc its place, and a subtree's sum is the difference of
two running sums, where its node is left and where it is entered. No step depends on how
deep the trie is, and no node, turn or conversation is one task's burden.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regsync.llm.common import join_by_share, settled
from regsync.llm.list_ranking import rank_list
from regsync.operators.numbering import dense_index
from regsync.operators.ordered import sequence_in_groups

WORD = r"[^\x20\x09-\x0D]+"
#: Turns of a conversation, and arcs of the tour, that are put in order together.
ORDERED_TURNS = 1024
ORDERED_ARCS = 1 << 16
#: Nodes with at least one in so many of all children are sent to every task.
FREQUENT_PARENTS = 10_000
#: Members whose numbers are written out before they are put behind those of other tasks.
LISTED_MEMBERS = 1 << 16

#: A node's name: its depth, and two hashes of the turns that lead to it.
NODE = ["depth", "path_a", "path_b"]


def turn_paths(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The node that each turn leads to, with its parent's hashes and the words of the turn.

    A path's hash joins the hashes of its numbered turns by exclusive or, so that runs of
    turns can be hashed apart and a conversation of any length is shared out.
    """
    said = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in (role, text)]
    rows = turns.select(
        F.col(conversation).cast("long").alias("conv"), F.col(turn).cast("long").alias("turn"),
        F.xxhash64(*said).alias("said_a"), F.xxhash64(F.lit("second"), *said).alias("said_b"),
        F.regexp_count(said[1], F.lit(WORD)).cast("long").alias("words"))
    run = F.coalesce(F.floor(F.col("turn") / ORDERED_TURNS), F.lit(-1 << 60))
    rows = sequence_in_groups(rows, "conv", ["turn", "said_a", "said_b"], run, "depth")
    rows = rows.select("conv", "depth", "words", F.floor(F.col("depth") / ORDERED_TURNS).alias("run"),
                       *(F.xxhash64("depth", f"said_{x}", F.lit(x)).alias(f"own_{x}") for x in "ab"))
    so_far = Window.partitionBy("conv", "run").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = (rows.groupBy("conv", "run").agg(*(F.bit_xor(f"own_{x}").alias(x) for x in "ab"))
            .select("conv", "run", *(F.bit_xor(x).over(earlier).alias(f"before_{x}") for x in "ab")).where(F.col("run") > 0))
    path = {f"path_{x}": F.bit_xor(f"own_{x}").over(so_far) for x in "ab"}
    joined = rows.withColumns(path).join(runs, ["conv", "run"], "left").withColumns(
        {f"path_{x}": F.col(f"path_{x}").bitwiseXOR(F.coalesce(f"before_{x}", F.lit(0))) for x in "ab"})
    return joined.select("conv", *NODE, "words", *(F.col(f"path_{x}").bitwiseXOR(F.col(f"own_{x}")).alias(f"parent_{x}")
                                                   for x in "ab"))


def ended_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the sorted, comma-joined numbers ``conv`` of each node's members that end there.

    Sorted ranges are written out by many tasks; one task per node then only hashes their texts.
    """
    named = [(name, pa.int64()) for name in NODE]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, members = list(zip(*(batch.column(i).to_pylist() for i in range(3)))), batch.column(3).to_pylist()
            starts = [i for i in range(len(keys)) if i % LISTED_MEMBERS == 0 or keys[i] != keys[i - 1]]
            rows = [(*keys[a], members[a], ",".join(map(str, members[a:b]))) for a, b in zip(starts, [*starts[1:], len(keys)])]
            if rows:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))], names=[*NODE, "first", "members"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None
        schema = pa.schema([*named, ("ends_sha256", pa.string())])
        done = lambda: [dict(zip(NODE, key), ends_sha256=running.hexdigest())] if key else []
        for batch in batches:
            rows = []
            for *found, members in zip(*(column.to_pylist() for column in batch.columns)):
                if found == key:
                    running.update(f",{members}".encode())
                else:
                    rows += done()
                    key, running = found, hashlib.sha256(members.encode())
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
        yield pa.RecordBatch.from_pylist(done(), schema=schema)

    names = ", ".join(f"{name} long" for name in NODE)
    return (ends.select(*(F.col(name).cast("long") for name in NODE), "conv").repartitionByRange(*NODE, "conv")
            .sortWithinPartitions(*NODE, "conv").mapInArrow(write, f"{names}, first long, members string")
            .repartition(*NODE).sortWithinPartitions(*NODE, "first").drop("first")
            .mapInArrow(digest, f"{names}, ends_sha256 string"))


def euler_tour(nodes: DataFrame, families: DataFrame) -> DataFrame:
    """The arcs of the tour as a linked list: 2n enters node n and 2n + 1 leaves it.

    Children of one parent have neighbouring numbers ``node``; ``families`` holds each
    ``parent`` with its ``first`` and its ``last`` child.
    """
    arc = lambda element, following: F.struct(element.cast("long").alias("element"), following.cast("long").alias("following"))
    node, first, last = (F.col(name) for name in ("node", "first", "last"))
    childless = nodes.join(families.select(F.col("parent").alias("node")), "node", "left_anti")
    siblings = nodes.where(node > 0).join(families.select(last.alias("node")), "node", "left_anti")
    root = nodes.where(node == 0)
    return (families.select(F.explode(F.array(arc(F.col("parent") * 2, first * 2), arc(last * 2 + 1, F.col("parent") * 2 + 1))).alias("arc"))
            .unionByName(childless.select(arc(node * 2, node * 2 + 1).alias("arc")))
            .unionByName(siblings.select(arc(node * 2 + 1, node * 2 + 2).alias("arc")))
            .unionByName(root.select(arc(node * 2 + 1, F.lit(None)).alias("arc"))).select("arc.*"))


def subtree_sums(nodes: DataFrame, places: DataFrame, values: dict[str, Column]) -> DataFrame:
    """``node`` and, for each name in ``values``, the sum of that column over the node's subtree."""
    element, place = F.col("element"), F.col("place")
    arcs = (places.select(F.floor(element / 2).alias("node"), (element % 2 == 0).alias("enters"), "place")
            .join(nodes.select("node", *(value.alias(name) for name, value in values.items())), "node")
            .withColumn("run", F.floor(place / ORDERED_ARCS))
            .withColumns({name: F.when(F.col("enters"), F.col(name)).otherwise(0) for name in values}))
    so_far = Window.partitionBy("run").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = (arcs.groupBy("run").agg(*(F.sum(name).alias(name) for name in values))
            .select("run", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"before_{name}") for name in values)))
    # Where a node is entered, its own value is part of its subtree and not of what came before.
    running = arcs.select("node", "run", "enters", *(
        (F.sum(name).over(so_far) - F.col(name)).alias(name) for name in values)).join(runs, "run")
    return running.groupBy("node").agg(*(
        F.sum((F.col(name) + F.col(f"before_{name}")) * F.when(F.col("enters"), -1).otherwise(1)).alias(name) for name in values))


def shared_openings(turns: DataFrame, members: DataFrame | None = None, conversation: str = "conv_id",
                    turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per node of the trie of ``turns``: each distinct way in which conversations begin.

    Turns are taken in the order of ``turn`` (null first), equal ones in any fixed order;
    null roles and texts count as empty, and repeated rows are turns of their own.
    ``members`` may name conversations without turns, which all others join at the root.
    Returns ``conv_id`` (least member), ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes of the subtree), ``saved_tokens``
    (words of last turns, times the members that needn't repeat them, over the subtree) and
    ``ends_sha256`` (of the members that end there). Without conversations there are no rows.
    """
    paths = settled(turn_paths(turns, conversation, turn, role, text))
    convs = (turns if members is None else members).select(F.col(conversation).cast("long").alias("conv")).distinct()
    root = convs.agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).alias("depth"), *(F.lit(0).cast("long").alias(name) for name in NODE[1:]),
        *(F.lit(None).cast("long").alias(f"parent_{x}") for x in "ab"), "conv_id", "n_convs", F.lit(0).cast("long").alias("words"))
    found = paths.groupBy(*NODE).agg(*(F.min(f"parent_{x}").alias(f"parent_{x}") for x in "ab"), F.min("conv").alias("conv_id"),
                                     F.count("*").alias("n_convs"), F.min("words").alias("words"))
    # Sorted by parent, children of one node get neighbouring numbers; the root gets 0.
    nodes = settled(dense_index(found.unionByName(root), ["depth", "parent_a", "parent_b", "path_a", "path_b"], "node", 0))
    above = [(F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("path_a"), F.col("parent_b").alias("path_b")]
    children = nodes.where("depth > 0").select(*above, "node")
    families = settled(
        children.groupBy(*NODE).agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("n_children"))
        .join(nodes.select(*NODE, F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), NODE))
    sums = subtree_sums(nodes.join(families.select(F.col("parent").alias("node"), "n_children"), "node", "left"),
                        rank_list(euler_tour(nodes, families)),
                        {"n_leaves": F.col("n_children").isNull().cast("long"),
                         "saved_tokens": (F.col("n_convs") - 1) * F.col("words")})
    last = paths.groupBy("conv").agg(F.max(F.struct(*NODE)).alias("end"))
    ends = convs.join(last, "conv", "left").select("conv", *(F.coalesce(F.col("end")[name], F.lit(0)).alias(name) for name in NODE))
    parents = join_by_share(children, families.select(*NODE, "parent_conv_id", "n_children"), NODE, "n_children",
                            FREQUENT_PARENTS).select("node", "parent_conv_id")
    return (nodes.join(parents, "node", "left").join(sums, "node")
            .join(families.select(F.col("parent").alias("node"), "n_children"), "node", "left")
            .join(ended_digests(ends), NODE, "left")
            .select("conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
