"""Quality classifier without hand labels.

Simple heuristics each vote good, bad or nothing on a document. Expectation-maximisation over the
counts of all vote patterns estimates how often each heuristic is right, which gives every pattern
a probability of being good. These probabilities are the labels on which a linear scorer over
hashed character n-grams is trained, and the scorer rates every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomcart.llm.samples import gram_vectors, with_ids
from bloomcart.llm.spans import IS_SPACE, characters, gram_buckets, row_sums, span_hashes, text_slices, words
from bloomcart.llm.text_stats import text_stats

BITS, GRAM = 15, 4
GOOD, BAD, NONE = 1, 0, 2
THRESHOLD = 0.3

#: For each heuristic, the values up to which it votes good and from which it votes bad; between them it
#: doesn't vote. Those that look for one kind of fault never vote good.
HEURISTICS = {
    "other_than_letters_or_digits": (0.07, 0.1),
    "symbols_per_character": (-1.0, 0.04),
    "capitals_per_letter": (-1.0, 0.4),
    "exclamations_per_word": (-1.0, 0.2),
    "repeated_words": (-1.0, 0.6),
    "same_as_word_before": (-1.0, 0.1),
    "characters_per_word": (-1.0, 25.0),
}


def _kind(low: int, high: int) -> np.ndarray:
    table = np.zeros(256, bool)
    table[low:high + 1] = True
    return table


CAPITAL, SMALL = _kind(65, 90), _kind(97, 122)
OTHER = _kind(48, 57) | _kind(0xC0, 0xFF)  # digits, and first bytes of characters outside ASCII


def votes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The votes on every row as one number in base 3; -1 for a text without a word."""
    stats = text_stats(data, offsets)
    starts, ends, rows = words(data, offsets)
    hashes = span_hashes(data, starts, ends)
    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])) + 1
    n_words, n_rows = np.maximum(stats["n_words"], 1), len(offsets) - 1
    capitals, small = row_sums(CAPITAL[data], offsets), row_sums(SMALL[data], offsets)
    letters = capitals + small + row_sums(OTHER[data], offsets)
    values = {
        "other_than_letters_or_digits": (stats["word_chars"] - letters) / (stats["word_chars"] + 20),
        "symbols_per_character": stats["n_symbols"] / np.maximum(stats["word_chars"], 1),
        "capitals_per_letter": capitals / np.maximum(capitals + small, 1),
        "exclamations_per_word": row_sums(data == 33, offsets) / n_words,
        "repeated_words": stats["n_repeat_words"] / n_words,
        "same_as_word_before": np.bincount(rows[same], minlength=n_rows) / n_words,
        "characters_per_word": stats["word_chars"] / n_words,
    }
    pattern = np.zeros(n_rows, np.int64)
    for name, (good, bad) in HEURISTICS.items():
        pattern = 3 * pattern + np.where(values[name] <= good, GOOD, np.where(values[name] >= bad, BAD, NONE))
    return np.where(stats["n_words"] > 0, pattern, -1)


def vote_counts(documents: DataFrame) -> DataFrame:
    """How many documents have each pattern of votes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(3 ** len(HEURISTICS) + 1, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch["text"]):
                counts += np.bincount(votes(data, offsets) + 1, minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"pattern": seen - 1, "documents": counts[seen]})

    return documents.select("text").mapInArrow(count, "pattern long, documents long") \
        .groupBy("pattern").agg(F.sum("documents").alias("documents"))


def good_probability(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """Probability of being good for each pattern, by expectation-maximisation.

    Each heuristic is right with a probability of its own whenever it votes, independently of the
    others given the document's class; good and bad are equally likely before any vote. The majority
    of the votes is the start. A heuristic is never
    taken to be worse than 0.7 or better than 0.99, which keeps the two classes from swapping."""
    cast = patterns[:, None] // 3 ** np.arange(len(HEURISTICS))[::-1] % 3
    says = np.where(cast == GOOD, 1, np.where(cast == BAD, -1, 0))
    good = (1 + np.sign(says.sum(1))) / 2
    for _ in range(steps):
        right = counts[:, None] * np.where(says > 0, good[:, None], np.where(says < 0, 1 - good[:, None], 0))
        accuracy = np.clip((right.sum(0) + 1) / ((counts[:, None] * np.abs(says)).sum(0) + 2), 0.7, 0.99)
        good = 1 / (1 + np.exp(-says @ np.log(accuracy / (1 - accuracy))))
    return good


def fit_scorer(buckets: list[np.ndarray], shares: list[np.ndarray], good: np.ndarray, epochs: int = 6) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic scorer, trained on probabilities as labels."""
    weights, seen, bias = np.zeros(1 << BITS), np.full(1 << BITS, 1e-6), 0.0
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(good)):
            at, x = buckets[i], shares[i]
            error = 1 / (1 + np.exp(-np.clip(weights[at] @ x + bias, -30, 30))) - good[i]
            seen[at] += (error * x) ** 2
            weights[at] -= 0.1 * error * x / np.sqrt(seen[at])
            bias -= 0.01 * error
    return weights, bias


def quality_scorer(documents: DataFrame, max_sample: int = 6_000) -> Callable[[Column], Column]:
    """A function from a text column to its probability of being good, learnt from ``documents``.

    The accuracies of the heuristics come from all documents. The scorer is fitted on ``max_sample``
    documents, the first in the order of a hash of their id. A null text or one without a word scores 0."""
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counted = vote_counts(documents).where("pattern >= 0").orderBy("pattern").toPandas()
    patterns = counted.pattern.to_numpy(np.int64)
    probabilities = good_probability(patterns, counted.documents.to_numpy(np.float64))

    def good(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        found = votes(data, offsets)
        return pa.array(probabilities[np.minimum(np.searchsorted(patterns, found), len(patterns) - 1)], mask=found < 0)

    weights, bias = np.zeros(1 << BITS), 0.0
    if len(patterns):
        ids = documents.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_sample)
        sample = gram_vectors(with_ids(documents, ids), "good", "double", GRAM, BITS, good).dropna().toArrow().to_pandas()
        weights, bias = fit_scorer(list(sample.buckets), list(sample.shares), sample.good.to_numpy())

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for row, end, data, offsets in text_slices(texts):
            buckets, at = gram_buckets(*characters(data, offsets), GRAM, BITS)
            margin = 100 * row_sums(weights[buckets], at) / np.maximum(np.diff(at), 1) + bias
            has_word = row_sums(~IS_SPACE[data], offsets) > 0
            scores[row:end] = np.where(has_word, 1 / (1 + np.exp(-np.clip(margin, -30, 30))), 0.0)
        return pa.array(scores)

    return lambda text: score(text.cast("string"))


def classify_quality(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, the ``score`` (probability of being good) and whether the document is ``kept``, its
    score being at least ``threshold``. Repeated rows are each rated; other columns are ignored."""
    score = quality_scorer(documents)(F.col("text"))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), score.alias("score")) \
        .withColumn("kept", F.col("score") >= threshold)


def weak_label_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learnt from the documents alone."""
    return classify_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))
