"""Byte-pair encoding and decoding of whole texts, fragment by fragment.

A merge can only join two bytes that stand side by side inside some vocabulary
token. Where two neighbouring bytes never do, the text can be cut for certain:
encoding the fragments on their own and joining the ids gives the ids of the
whole text. Cuts are made in front of white space and punctuation only, because there
the tokenizer's own word splitting is the same with and without the cut. Fragments
repeat a lot, so each worker keeps the ids of those it has met. Where the tokenizer drops
white space, texts are cut there first, and only words not met before are cut further.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regsync.llm.common import read_table

#: ASCII white space and punctuation but for the apostrophe, which can begin an ending such as 's.
CUT_BEFORE = b"\t\n\x0b\x0c\r !\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Fragments whose ids a worker keeps; beyond it the store starts anew.
KEPT_FRAGMENTS = 1_000_000
#: Documents in one output batch.
BATCH_ROWS = 500


def _byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable
    Latin-1 characters stand for themselves, other bytes for U+0100 onwards."""
    shown = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class FragmentCodec(dict[bytes, bytes]):
    """Encodes and decodes texts with one tokenizer file; maps the fragments met to their ids."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = {i: t.content.encode() for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        normalizer = json.loads(self.tokenizer.to_str())["normalizer"] or {}
        self._any_case = "Lowercase" in {n["type"] for n in normalizer.get("normalizers", [normalizer]) if n}
        self._added = [content.lower() for content in added.values()]
        alphabet = _byte_alphabet()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.pieces = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.pieces[i] = added[i] if i in added else bytes(map(alphabet.__getitem__, token))
        self._fragments = re.compile(self._fragment_pattern(), re.DOTALL).findall
        dropped = not self.tokenizer.encode("\t\n\x0b\x0c\r ", add_special_tokens=False).ids
        self._words = bytes.split if dropped else self._fragments

    def _fragment_pattern(self) -> bytes:
        """One byte and all that follows it up to the next certain cut."""
        joined = np.zeros((256, 256), dtype=bool)
        for piece in self.pieces:
            inner = np.frombuffer(piece, dtype=np.uint8)
            joined[inner[:-1], inner[1:]] = True
        # In front of punctuation a cut is certain only after an ASCII letter or digit.
        other = [b for b in range(256) if not bytes([b]).isalnum()]
        joined[np.ix_(other, [b for b in CUT_BEFORE if not bytes([b]).isspace()])] = True
        plain, follows = b"[^" + re.escape(CUT_BEFORE) + b"]*+", []
        for sign in CUT_BEFORE:
            if before := bytes(np.flatnonzero(joined[:, sign]).tolist()):
                follows.append(b"\\x%02x(?<=[" % sign + b"".join(b"\\x%02x" % b for b in before) + b"]\\x%02x)" % sign)
        return b"." + plain + b"(?:(?:" + b"|".join(follows) + b")" + plain + b")*+"

    def _cut(self, text: str | None) -> list[bytes]:
        content = (text or "").encode()
        if self._any_case and not any(token in (small := content.lower()) for token in self._added):
            content = small  # only added tokens depend on the case
        return self._words(content)

    def __missing__(self, fragment: bytes) -> bytes:
        """The ids of a fragment not met before, from its parts if it can be cut further."""
        parts = self._fragments(fragment)
        if len(parts) > 1:
            ids = b"".join(map(self.__getitem__, parts))
        else:
            found = self.tokenizer.encode_batch_fast([fragment.decode()], add_special_tokens=False)
            ids = array("I", found[0].ids).tobytes()
        self[fragment] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers; none for null."""
        if len(self) > KEPT_FRAGMENTS:
            self.clear()
        return b"".join(map(self.__getitem__, self._cut(text)))

    def decode(self, ids: bytes) -> str:
        """The text behind ``ids``, special tokens included."""
        pieces = map(self.pieces.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())
        return b"".join(pieces).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(tokenizer_file: str) -> FragmentCodec:
    """The worker's codec for ``tokenizer_file``."""
    return FragmentCodec(tokenizer_file)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _added_column(df: DataFrame, source: str, target: str, kind: str, arrow: pa.DataType, make) -> DataFrame:
    """``df`` with column ``target`` made from ``source`` by ``make(values)`` on the executors."""
    names = [c for c in df.columns if c != target]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(at, BATCH_ROWS)
                made = pa.array(make(batch.column(source)), type=arrow)
                yield pa.RecordBatch.from_arrays([*map(batch.column, names), made], [*names, target])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name in names)
    return df.mapInArrow(apply, f"{schema}, `{target}` {kind}" if names else f"`{target}` {kind}")


def encode_texts(df: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each whole text as binary column ``ids``.

    Ids are little-endian unsigned 32-bit integers, as the tokenizer gives them
    without added special tokens. A null or empty text has no ids (empty
    binary). An existing column named ``ids`` is replaced; other columns pass.
    """
    return _added_column(df, text, ids, "binary", pa.binary(),
                         lambda values: (codec(tokenizer_file).encode(v.as_py()) for v in values))


def decode_ids(df: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text behind each row's ``ids`` (empty for null) as column ``text``."""
    return _added_column(df, ids, text, "string", pa.string(),
                         lambda values: (codec(tokenizer_file).decode(v.as_py() or b"") for v in values))


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Round trip of every document through the byte-level vocabulary: the
    number and digest of its ids and the digest of the text decoded from them."""
    path = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    encoded = encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), path).drop("text")
    return decode_ids(encoded, path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
