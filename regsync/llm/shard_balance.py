"""Spreading documents over shards of near-equal bytes, equal texts together.

Longest processing time first: groups are taken by size, largest first, and each
goes to the shard with the least load, found through a heap. Only a bounded number
of items reach that heap, whatever the number of groups: a group that holds at
least a ``BUNDLES``-th of all bytes is an item of its own (there are at most
``BUNDLES`` of them), and the small groups are hashed into ``BUNDLES`` bundles.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regsync.llm.common import read_table, settled

SHARDS = 24
BUNDLES = 4096
#: Bytes that a document takes besides its text.
ROW_BYTES = 8


def longest_first(sizes: dict[tuple[str, int], int], shards: int) -> dict[tuple[str, int], int]:
    """The shard of every item, largest item first to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for item in sorted(sizes, key=lambda i: (-sizes[i], i)):
        load, shard = heapq.heappop(loads)
        placed[item] = shard
        heapq.heappush(loads, (load + sizes[item], shard))
    return placed


def balance_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every row a shard and a place in it.

    Returns the key, ``size`` (UTF-8 bytes of the text plus ``ROW_BYTES``),
    ``text_crc32``, ``shard`` and ``slot`` (from 0 without gaps in each shard).
    Rows with equal texts share a shard. A null text counts as an empty one; repeated
    rows get a slot each; an empty table gives no rows.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = settled(docs.select(
        F.col(key).alias("key"),
        (F.octet_length(content) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.xxhash64(content).alias("group"),
        F.spark_partition_id().alias("part"),
    ).withColumn("bundle", F.pmod("group", F.lit(BUNDLES)).cast("int")))

    bundles = {r.bundle: r.size for r in rows.groupBy("bundle").agg(F.sum("size").alias("size")).collect()}
    least = max(1, sum(bundles.values()) // BUNDLES)
    large = [b for b, size in bundles.items() if size >= least]
    groups = (rows.where(F.col("bundle").isin(large)).groupBy("bundle", "group").agg(F.sum("size").alias("size"))
              .where(F.col("size") >= least).collect()) if large else []
    for g in groups:
        bundles[g.bundle] -= g.size
    placed = longest_first({("bundle", b): size for b, size in bundles.items()}
                           | {("group", g.group): g.size for g in groups}, shards)

    def places(kind: str, column: str, shard: str, dtype: str) -> DataFrame:
        found = [(i, s) for (k, i), s in placed.items() if k == kind]
        return F.broadcast(docs.sparkSession.createDataFrame(found, f"`{column}` {dtype}, `{shard}` int"))

    sharded = (rows.join(places("group", "group", "own_shard", "long"), "group", "left")
               .join(places("bundle", "bundle", "bundle_shard", "int"), "bundle", "left")
               .withColumn("shard", F.coalesce("own_shard", "bundle_shard")))
    counts = sharded.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key"))
    return (sharded.withColumn("inside", inside).join(first, ["shard", "part"])
            .select(F.col("key").alias(key), "size", "text_crc32", "shard",
                    (F.col("first") + F.col("inside") - 1).cast("long").alias("slot")))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    return balance_shards(read_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
