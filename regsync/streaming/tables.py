"""Tables that streaming jobs update once per micro-batch, safely under replays.

Spark replays a micro-batch after a restart when the batch was not yet
recorded as done, with the same batch id and the same input. Each table here
commits at most one manifest per batch id: a replayed batch whose manifest
exists is skipped, and a batch interrupted before its manifest leaves only an
unreferenced data folder behind. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from regsync.operators.storage import list_names, read_text, write_text

#: Parts of a current table that are read together before they are merged into one.
MERGE_AFTER = 32


class _Manifests:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, seq: int) -> str:
        return f"{self.root}/_manifest/{seq:010d}.json"

    def committed(self) -> list[int]:
        return sorted(int(n.split(".")[0]) for n in list_names(self.spark, f"{self.root}/_manifest")
                      if n.endswith(".json"))

    def has(self, seq: int) -> bool:
        return read_text(self.spark, self._path(seq)) is not None

    def get(self, seq: int) -> dict:
        return json.loads(read_text(self.spark, self._path(seq)))

    def write_data(self, df: DataFrame) -> str:
        path = f"{self.root}/data/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return path

    def commit(self, seq: int, meta: dict) -> None:
        write_text(self.spark, self._path(seq), json.dumps(meta))


class CurrentTable(_Manifests):
    """The current row of every key. A batch adds a part with its own rows only.

    ``latest`` reduces rows to one per key, in any grouping with the same result.
    Reading applies it to all parts. Every ``MERGE_AFTER`` batches the parts are merged
    into one, so that a batch's share of the rewriting stays small.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, latest):
        super().__init__(spark, root)
        self.schema, self.latest = schema, latest

    def _parts(self, before: int | None = None) -> list[str]:
        """Data folders committed below ``before``, back to the last merged one."""
        parts = []
        for seq in reversed([s for s in self.committed() if before is None or s < before]):
            meta = self.get(seq)
            parts.append(meta["data"])
            if meta["merged"]:
                break
        return parts

    def _rows(self, parts: list[str]) -> DataFrame:
        return (self.spark.read.schema(self.schema).parquet(*parts) if parts
                else self.spark.createDataFrame([], self.schema))

    def read(self) -> DataFrame:
        """The current row of every key; empty before the first batch."""
        return self.latest(self._rows(self._parts()))

    def apply_batch(self, batch_id: int, rows: DataFrame) -> None:
        """Add the rows of ``batch_id`` unless that is already done."""
        if self.has(batch_id):
            return
        rows, parts = rows.select(*self.schema.names), self._parts(before=batch_id)
        merged = len(parts) >= MERGE_AFTER
        if merged:
            rows = self._rows(parts).unionByName(rows)
        self.commit(batch_id, {"data": self.write_data(self.latest(rows)), "merged": merged})


class BatchLog(_Manifests):
    """An append-only table. A batch adds a part with its own rows.

    When ``MERGE_AFTER`` parts hold equally many batches, they are merged into one. So
    few parts are read after any number of batches, and a row is seldom written again.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        super().__init__(spark, root)
        self.schema = schema

    def _parts(self, before: int | None = None) -> list[tuple[str, int]]:
        """Data folders committed below ``before``, newest first, with the number of batches in each."""
        batches, parts = [s for s in self.committed() if before is None or s < before], []
        while batches:
            meta = self.get(batches[-1])
            held = meta.get("batches", 1)
            parts.append((meta["data"], held))
            del batches[-held:]
        return parts

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Add the rows of ``batch_id`` unless that is already done."""
        if self.has(batch_id):
            return
        parts, merged, held = self._parts(before=batch_id), [], 1
        others = MERGE_AFTER - 1
        while [n for _, n in parts[:others]] == [held] * others:
            merged += [data for data, _ in parts[:others]]
            parts, held = parts[others:], held * MERGE_AFTER
        rows = rows.select(*self.schema.names)
        if merged:
            rows = self.spark.read.schema(self.schema).parquet(*merged).unionByName(rows)
        self.commit(batch_id, {"data": self.write_data(rows), "batches": held})

    def read(self) -> DataFrame:
        """The rows of all batches; empty before the first."""
        parts = [data for data, _ in self._parts()]
        return (self.spark.read.schema(self.schema).parquet(*parts) if parts
                else self.spark.createDataFrame([], self.schema))
