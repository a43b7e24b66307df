"""Crawled documents to packed training windows, stage by stage.

Every stage takes the documents that the one before it kept and returns them with the
same columns; the last returns token windows. Stages are stored in between, so that a
lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsync.llm import compressed_language, line_quality, secret_ownership, shingle_join, window_packing
from regsync.llm.common import read_table
from regsync.llm.fragment_codec import tokenizer_path
from regsync.session import checkpoint_dir

#: Name of the column that a stage works with and drops again.
WORK = "_stage"
#: Documents are near copies when they share this part, in percent, of their runs of so many words.
COPY_PERCENT = 80
COPY_WORDS = 5


def _rewritten(docs: DataFrame, text, columns: list[str]) -> DataFrame:
    """``docs`` with a new text and its length, in the order of ``columns``."""
    changed = docs.withColumn("text", text)
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*columns)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is clear, and note it where none was given."""
    known = compressed_language.sample_dictionaries(docs)
    found = compressed_language.identify_languages(docs, known, into=WORK).where(F.col(WORK)["accepted"])
    return found.withColumn("lang", F.coalesce("lang", F.col(WORK)["name"])).select(*docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are no text, and documents that lose too much by it."""
    assessed = line_quality.assess(docs, into=WORK).where(F.col(WORK)["kept"])
    return _rewritten(assessed, F.col(WORK)["cleaned"], docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest number."""
    rows = docs.withColumn(WORK, F.xxhash64(*docs.columns))
    groups = (shingle_join.group_near_copies(rows, key=WORK, width=COPY_WORDS, percent=COPY_PERCENT)
              .select(WORK, "component_id").distinct())
    first = (groups.join(rows.select(WORK, "doc_id"), WORK).groupBy("component_id")
             .agg(F.min(F.struct("doc_id", WORK))[WORK].alias(WORK)).select(WORK))
    return rows.join(first, WORK, "left_semi").dropDuplicates([WORK]).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials that are no widely copied examples. Sources own their documents."""
    scanned = secret_ownership.scan_secrets(docs, "source", "doc_id", into=WORK)
    return _rewritten(scanned, secret_ownership.redact(F.col("text"), F.col(WORK)), docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training windows."""
    return window_packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language identification", identify_language),
    ("quality rules", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``; each result is stored in a new shared folder."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
