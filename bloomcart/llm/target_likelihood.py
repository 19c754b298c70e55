"""Quality rule: how much likelier a text is under trusted writing than under the raw corpus.

Two multinomials over hashed character n-grams are counted: one over every document, one over
trusted documents. A document's score is the mean log-likelihood ratio of its n-grams, so that
long and short texts compare, and every document whose score is at least ``threshold`` passes.
There is no random draw: equal texts always get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomcart.llm.spans import characters, gram_buckets, row_sums, text_slices
from bloomcart.llm.text_stats import text_stats

BITS = 16
GRAM = 4


def gram_counts(documents: DataFrame, trusted_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count of every n-gram bucket over all documents and over the trusted ones. Each task adds
    up its own rows first; what reaches the driver is one row per bucket."""
    trusted_ids = np.sort(trusted_ids)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(1 << BITS, np.int64), np.zeros(1 << BITS, np.int64)
        for batch in batches:
            trusted = np.isin(batch["doc_id"].fill_null(-1).to_numpy(), trusted_ids) & batch["doc_id"].is_valid().to_numpy(False)
            for row, end, data, offsets in text_slices(batch["text"]):
                buckets, at = gram_buckets(*characters(data, offsets), GRAM, BITS)
                raw += np.bincount(buckets, minlength=1 << BITS)
                target += np.bincount(buckets[np.repeat(trusted[row:end], np.diff(at))], minlength=1 << BITS)
        seen = np.flatnonzero(raw)
        yield pa.record_batch({"bucket": seen, "raw": raw[seen], "target": target[seen]})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(count, "bucket long, raw long, target long") \
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    raw, target = np.zeros(1 << BITS), np.zeros(1 << BITS)
    raw[rows.bucket], target[rows.bucket] = rows.raw, rows.target
    return raw, target


def rate_documents(documents: DataFrame, trusted: DataFrame, threshold: float = -0.4,
                   max_trusted: int = 20_000, min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """One row per document: its counts, whether it fails the base rules, its ``score`` and whether
    it is kept.

    ``trusted`` holds the ``doc_id`` of documents known to be good; ``max_trusted`` of them, in the
    order of a hash, make up the trusted multinomial. The raw one covers every document. A null
    text counts as empty; a text shorter than an n-gram scores 0; with no trusted document every
    score is 0. Other columns are ignored, repeated rows are each rated."""
    ids = trusted.select(F.col("doc_id").cast("long").alias("doc_id")).dropna().distinct() \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted).toPandas().doc_id.to_numpy(np.int64)
    raw, target = gram_counts(documents, ids)
    ratios = np.zeros(1 << BITS)
    if target.sum():
        ratios = np.log((target + 1) / (target.sum() + len(target))) - np.log((raw + 1) / (raw.sum() + len(raw)))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch["text"]):
                buckets, at = gram_buckets(*characters(data, offsets), GRAM, BITS)
                score = row_sums(ratios[buckets], at) / np.maximum(np.diff(at), 1)
                stats = text_stats(data, offsets)
                failed = (stats["n_words"] < min_words) \
                    | (100 * stats["n_repeat_words"] > max_repeat_percent * stats["n_words"])
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(row, end - row), **stats, "score": score,
                                       "base_failed": failed, "kept": ~failed & (score >= threshold)})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(rate, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                          "n_repeat_words long, score double, base_failed boolean, kept boolean")


def target_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rated against the documents that reviewers labelled good."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return rate_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), labels.where("quality = 1"))
