"""Byte-pair encoding of whole texts, with long texts encoded in halves that are joined exactly.

Tokens near a cut depend on what follows it. So the halves of a long text are encoded on their own,
in parallel, and around each join a growing window is encoded again until its tokens agree with
both sides. Two neighbouring tokens of an encoding stay neighbours in any text that holds them, so
tokens beyond the agreement can't change.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level vocabularies split text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 1 << 14
BATCH_ROWS = 500


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1
    characters are themselves, the other bytes follow from U+0100 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encoder and decoder of a byte-level vocabulary file in JSON."""

    def __init__(self, vocabulary: str):
        content, values = json.loads(vocabulary), byte_values()
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        ranks = {bytes(values[c] for c in token): rank for token, rank in content["model"]["vocab"].items()
                 if token not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.lengths = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, rank in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.lengths[rank] = len(token)

    def decode(self, ids: list[int]) -> str:
        return self.encoding.decode(ids)

    def encode(self, text: str, piece: int = PIECE_CHARS) -> list[int]:
        if len(text) <= 2 * piece:
            return self.encoding.encode(text, allowed_special="all")
        cuts = [*range(0, len(text) - piece, piece), len(text)]
        texts = [text[a:b] for a, b in zip(cuts, cuts[1:])]
        parts = list(zip((t.encode() for t in texts), self.encoding.encode_batch(texts, num_threads=2, allowed_special="all")))
        while len(parts) > 1:  # one level of the tree
            parts = [self.joined(*parts[i], *parts[i + 1]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0][1]

    def joined(self, left: bytes, left_ids: list[int], right: bytes, right_ids: list[int]) -> tuple[bytes, list[int]]:
        """The encoding of two neighbouring texts put together."""
        text, size = left + right, 16
        while True:
            i, a = self._aligned(text, left_ids, len(left_ids) - size, len(left), -1)
            j, b = self._aligned(text, right_ids, size, len(left), 1)
            ids = self.encoding.encode(text[a:b].decode(), allowed_special="all")
            agreed = size // 2
            if (i == 0 or ids[:agreed] == left_ids[i:i + agreed]) and (
                    j == len(right_ids) or ids[-agreed:] == right_ids[j - agreed:j]):
                return text, left_ids[:i] + ids + right_ids[j:]
            size *= 2

    def _aligned(self, text: bytes, ids: list[int], at: int, join: int, step: int) -> tuple[int, int]:
        """The token boundary ``at``, or the next one outwards that doesn't cut a character, and its byte."""
        while True:
            if at <= 0 and step < 0:
                return 0, 0
            if at >= len(ids) and step > 0:
                return len(ids), len(text)
            near = self.lengths[ids[at:] if step < 0 else ids[:at]].sum()
            byte = int(join + step * near)
            if text[byte] & 0xC0 != 0x80:
                return at, byte
            at += step


def encode_documents(documents: DataFrame, vocabulary_file: str, decode: bool = False) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every text; with ``decode`` also ``decoded``, the text
    that the ids stand for.

    Special tokens written in a text become their own ids and none is added. A null or empty text
    has no ids. Repeated rows are each encoded; other columns are ignored. The file is read once, on
    the driver, and sent to the tasks."""
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary.value)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                ids = [codec.encode(text or "") for text in part["text"].to_pylist()]
                columns = {"doc_id": part["doc_id"], "ids": pa.array(ids, pa.list_(pa.int32()))}
                if decode:
                    columns["decoded"] = pa.array([codec.decode(x) for x in ids], pa.string())
                yield pa.record_batch(columns)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(encode, "doc_id long, ids array<int>" + ", decoded string" * decode)


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document. The vocabulary is by
    default ``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary_file, decode=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
