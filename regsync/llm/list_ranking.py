"""Places in a linked list that is spread over many tasks.

Following a list element by element can't be shared out, so the list is shortened first.
Every element throws a coin, and where tails follow heads, the element with tails is taken
out: the one before it leaps over it. A join of those concerned thus removes a quarter of
all elements per round, until one task can walk what is left. Then the elements taken out
come back, last round first, each at its distance from the one that leapt over it. All
rounds together move a few times the rows of the list.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsync.llm.common import settled

#: Elements that one task walks.
WALKED = 1 << 16


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The place of every element of a short list."""
    links = {}
    for batch in batches:
        element, following, step = (column.to_pylist() for column in batch.columns)
        links.update(zip(element, zip(following, step)))
    places = {}
    for element in links.keys() - {following for following, _ in links.values()}:
        place = 0
        while element is not None:
            places[element] = place
            element, step = links[element]
            place += step
    yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()) for found in (places, places.values())],
                                     names=["element", "place"])


def rank_list(links: DataFrame, walked: int = WALKED) -> DataFrame:
    """Return ``element`` and ``place``, counted from 0, for a list given by its ``links``.

    ``links`` holds each ``element`` once with the one ``following`` it, which is null for the
    last; both are whole numbers. An empty list has no places.
    """
    left = settled(links.select("element", "following", F.lit(1).cast("long").alias("step")))
    rounds = []
    while left.count() > walked:
        heads = lambda name: F.xxhash64(F.lit(len(rounds)), name) % 2 == 0
        leaps = heads("element") & ~heads("following") & F.col("following").isNotNull()
        over = left.where(~heads("element")).select(
            F.col("element").alias("following"), F.col("following").alias("beyond"), F.col("step").alias("more"))
        met = left.where(leaps).join(over, "following", "right")
        leapt = F.col("element").isNotNull()
        # Two rows come of each leap: the element that goes on, and the one taken out.
        rows = met.select(F.explode(F.when(leapt, F.array(
            F.struct("element", F.col("beyond").alias("following"), (F.col("step") + F.col("more")).alias("step"),
                     F.lit(None).cast("long").alias("before")),
            F.struct(F.col("following").alias("element"), F.lit(None).cast("long").alias("following"), "step",
                     F.col("element").alias("before")),
        )).otherwise(F.array(F.struct(F.col("following").alias("element"), F.col("beyond").alias("following"),
                                      F.col("more").alias("step"), F.lit(None).cast("long").alias("before"))))).alias("row")
                          ).select("row.*")
        rounds.append(settled(rows.unionByName(left.where(heads("element") & ~leaps).withColumn(
            "before", F.lit(None).cast("long")))))
        left = rounds[-1].where(F.col("before").isNull()).drop("before")
    places = settled(left.repartition(1).mapInArrow(_walk, "element long, place long"))
    for taken in reversed(rounds):
        back = (taken.where(F.col("before").isNotNull()).select("element", "before", "step")
                .join(places.withColumnRenamed("element", "before"), "before")
                .select("element", (F.col("place") + F.col("step")).alias("place")))
        places = settled(places.unionByName(back))
    return places
