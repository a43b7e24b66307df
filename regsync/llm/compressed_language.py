"""Language identification by compression.

A text compresses best with a dictionary in its own language. For every language a
zstandard dictionary of raw text is filled from a bounded sample of labelled
documents. Each text is compressed with every dictionary, in blocks short enough that
the dictionary and not the text's own repetition decides, and the language of the
smallest result is chosen. Where the runner-up is almost as small, it is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regsync.llm.common import read_table

#: Labelled documents whose text fills one language's dictionary, and its bytes.
SAMPLE_DOCUMENTS = 400
DICTIONARY_BYTES = 1 << 17
#: Code points that a sampled document gives to a dictionary at most, its first ones, so that no long text fills one alone.
SAMPLE_CHARS = DICTIONARY_BYTES // 16
#: Parts in which a language is sampled first.
SAMPLE_PARTS = 64
#: Code points compressed at once.
BLOCK_CHARS = 4096
LEVEL = 6
#: Least advantage over the runner-up, as a part of its size, for a text to be accepted.
LEAST_MARGIN = 0.005
UNDETERMINED = "und"

_PUNCTUATION = re.compile(r"[^\w\s]+")


def plain(text: str) -> str:
    """``text`` in lower case without punctuation, so that neither shouting nor symbols count."""
    return _PUNCTUATION.sub("", text.lower())


def sample_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """Raw dictionary content per language, from at most ``SAMPLE_DOCUMENTS`` documents each.

    The documents are those with the smallest text hashes, each text once, so the sample
    does not depend on the order of rows. Of each text only the first ``SAMPLE_CHARS`` code
    points are used, and of all of them together the first ``DICTIONARY_BYTES`` bytes. Null
    texts and null languages take no part.
    """
    rows = (labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
            .where("lang IS NOT NULL AND text IS NOT NULL").withColumn("h", F.xxhash64("text")))
    # Hashes alone are ranked, so texts travel only for the chosen documents.
    # Ranks within parts of a language come first, so that no task sorts a whole language.
    part = F.pmod("h", F.lit(SAMPLE_PARTS))
    chosen = rows.select("lang", "h").distinct()
    for group in (["lang", part], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("h"))
        chosen = chosen.withColumn("rank", rank).where(F.col("rank") <= SAMPLE_DOCUMENTS).select("lang", "h")
    found = (rows.join(F.broadcast(chosen), ["lang", "h"]).groupBy("lang", "h").agg(F.min("text").alias("text"))
             .select("lang", "h", F.substring("text", 1, SAMPLE_CHARS).alias("text")).collect())
    content: dict[str, bytes] = {}
    for row in sorted(found, key=lambda r: (r.lang, r.h)):
        if len(content.setdefault(row.lang, b"")) < DICTIONARY_BYTES:
            content[row.lang] += plain(row.text).encode() + b"\n"
    return {name: text[:DICTIONARY_BYTES] for name, text in content.items()}


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    made = []
    for name, content in dictionaries:
        raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(level=LEVEL)
        made.append((name, zstandard.ZstdCompressor(dict_data=raw, write_content_size=False, write_dict_id=False)))
    return made


def classify(text: str | None, dictionaries: tuple[tuple[str, bytes], ...]) -> tuple[str, float, float]:
    """(language, score, margin) of one text.

    The score is the best language's share among the sizes saved and lies between 0 and 1;
    the margin is the advantage over the runner-up as a part of its size.
    """
    if not dictionaries or not text or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, 0.0
    words = plain(text)
    blocks = [words[at:at + BLOCK_CHARS].encode() for at in range(0, len(words), BLOCK_CHARS)]
    sizes = sorted((sum(len(c.compress(block)) for block in blocks), name) for name, c in _compressors(dictionaries))
    best, second = sizes[0][0], sizes[1][0] if len(sizes) > 1 else sum(map(len, blocks)) + 9 * len(blocks)
    margin = max(0.0, 1 - best / second)
    return sizes[0][1], min(1.0, 0.5 + 2 * margin), margin


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text",
                       into: str = "language") -> DataFrame:
    """Add the struct ``into`` (``name``, ``score``, ``accepted``) to every row; other columns pass.

    A null text or one without any letter is ``und`` and not accepted. Without any
    dictionary all texts are ``und``, and none is rejected. An existing column ``into``
    is replaced. Ties go to the language first in the alphabet.
    """
    known = tuple(sorted(dictionaries.items()))
    fields = [f for f in docs.schema if f.name != into]
    names = [f.name for f in fields]
    kind = pa.struct([("name", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])

    def judged(value: str | None) -> dict:
        name, score, margin = classify(value, known)
        return {"name": name, "score": score, "accepted": not known or name != UNDETERMINED and margin >= LEAST_MARGIN}

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([judged(value.as_py()) for value in batch.column(text)], kind)
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), found], [*names, into])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in fields]
    return docs.select(*(F.col(f"`{n}`") for n in names)).mapInArrow(
        apply, ", ".join([*schema, f"`{into}` struct<name:string,score:double,accepted:boolean>"]))


def held_out(key: str = "doc_id"):
    """Whether a document is kept from learning: a third of all, by the checksum of its number."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the documents not held out."""
    docs = read_table(spark, root, "documents")
    known = sample_dictionaries(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return identify_languages(rows, known).select(
        "doc_id", "held_out", F.col("language.name").alias("lang_pred"), "language.score", "language.accepted")
