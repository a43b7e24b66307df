"""Small file operations and a versioned keyed-table store.

Plain parquet has no ``MERGE``, so each new state of a keyed target is written
to a fresh data folder and committed by writing a small manifest file. A
reader takes the highest committed manifest; a version being read is never
overwritten, and a failed write leaves only an uncommitted folder behind.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from regsync.session import file_system

STATE_SCHEMA = StructType([StructField("source_id", StringType()),
                           StructField("external_identifier", StringType()),
                           StructField("body", StringType())])


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a manifest or a progress marker) once.

    The file gets its name only when it is complete. If the name is taken, the
    writer that comes second fails with ``FileExistsError``.
    """
    fs, target = file_system(spark, path)
    _, unfinished = file_system(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(unfinished, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(target) or not fs.rename(unfinished, target):
        fs.delete(unfinished, False)
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None when it does not exist."""
    fs, source = file_system(spark, path)
    if not fs.exists(source):
        return None
    stream = fs.open(source)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, folder = file_system(spark, path)
    if not fs.exists(folder):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(folder))


def write_rows(df: DataFrame, path: str) -> None:
    """Write rows with JSON bodies as parquet. Bodies repeat their member names, which zstd packs well."""
    df.write.option("compression", "zstd").parquet(path)


class TargetStore:
    """Versioned keyed targets (one per collection) under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _manifests(self, collection: str) -> str:
        return f"{self.root}/{collection}/_manifest"

    def latest(self, collection: str) -> tuple[int, dict | None]:
        """Sequence number and manifest of the current version (0, None when empty)."""
        names = [n for n in list_names(self.spark, self._manifests(collection)) if n.endswith(".json")]
        if not names:
            return 0, None
        last = max(names)
        return int(last.split(".")[0]), json.loads(read_text(self.spark, f"{self._manifests(collection)}/{last}"))

    def manifest(self, collection: str, seq: int) -> dict | None:
        text = read_text(self.spark, f"{self._manifests(collection)}/{seq:08d}.json")
        return json.loads(text) if text else None

    def read(self, collection: str, seq: int | None = None) -> DataFrame:
        """The state of ``collection`` at version ``seq`` (default: current); empty if none."""
        if seq is None:
            seq, meta = self.latest(collection)
        else:
            meta = self.manifest(collection, seq) if seq else None
        if not meta:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.schema(STATE_SCHEMA).parquet(meta["data"])

    def commit(self, collection: str, state: DataFrame, base_seq: int, info: dict | None = None) -> int:
        """Write ``state`` as the version after ``base_seq`` and commit it; returns its number.

        Fails with ``FileExistsError`` if another writer has committed that version,
        so that no update is lost.
        """
        data = f"{self.root}/{collection}/data/{uuid.uuid4().hex}"
        write_rows(state.select("source_id", "external_identifier", "body"), data)
        seq = base_seq + 1
        meta = {"data": data, "seq": seq, **(info or {})}
        write_text(self.spark, f"{self._manifests(collection)}/{seq:08d}.json", json.dumps(meta))
        return seq
