"""Language identification: sparse multinomial logistic regression on character n-grams.

A text is the TF-IDF vector of its hashed, lower-case character n-grams. The weights are trained
by follow-the-regularised-leader with an elastic-net penalty, which leaves most of them at zero,
and a temperature fitted on texts set aside turns margins into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bloomcart.llm.samples import gram_vectors, with_ids
from bloomcart.llm.spans import characters, gram_buckets, row_sums, text_slices

BITS, GRAM = 15, 3
UNDETERMINED = "und"
#: How far a score must lie from chance (0) to certainty (1) for a text to count as one in a learnt language. With
#: four languages that is a score of 0.55: clean texts held out score 0.66 or more, random letters 0.46 at most.
LEAST_CERTAINTY = 0.4


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Smoothed inverse document frequency of every n-gram bucket over all rows of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for row, end, data, offsets in text_slices(batch["text"]):
                buckets, at = gram_buckets(*characters(data, offsets), GRAM, BITS)
                keys = np.unique((np.repeat(np.arange(end - row), np.diff(at)) << BITS) + buckets)
                found += np.bincount(keys & ((1 << BITS) - 1), minlength=1 << BITS)
        seen = np.flatnonzero(found)
        yield pa.record_batch({"bucket": np.append(seen, -1), "documents": np.append(found[seen], n)})

    rows = texts.select("text").mapInArrow(count, "bucket long, documents long") \
        .groupBy("bucket").agg(F.sum("documents").alias("documents")).toPandas()
    found = np.zeros((1 << BITS) + 1)
    found[rows.bucket] = rows.documents
    return np.log((1 + found[-1]) / (1 + found[:-1])) + 1


def train(buckets: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, n_labels: int, epochs: int = 3,
          rate: float = 0.5, l1: float = 0.02, l2: float = 0.02) -> np.ndarray:
    """Weights by label and bucket; follow-the-regularised-leader over examples in a fixed random order."""
    z, n = np.zeros((1 << BITS, n_labels)), np.zeros((1 << BITS, n_labels))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0, -(z[at] - np.sign(z[at]) * l1) / ((1 + np.sqrt(n[at])) / rate + l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(labels)):
            at, x, w = buckets[i], values[i], weights(buckets[i])
            error = softmax((x @ w)[None])[0]
            error[labels[i]] -= 1
            gradient = x[:, None] * error
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
            n[at] = grown
    return weights(slice(None))


def softmax(margins: np.ndarray) -> np.ndarray:
    odds = np.exp(margins - margins.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def temperature(margins: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the margins under which the true labels are likeliest."""
    tried = np.geomspace(0.5, 20, 75)
    return float(min(tried, key=lambda t: -np.log(softmax(margins / t)[np.arange(len(labels)), labels] + 1e-12).sum()))


def first_of_each(learn: DataFrame, per_language: int, max_sample: int, max_languages: int) -> DataFrame:
    """``doc_id`` and ``lang`` of the first ``per_language`` documents of each of the ``max_languages`` most frequent
    languages in the order of a hash; fewer of each if they would exceed ``max_sample`` together.

    The counts tell how small the hashes of the first ones must be, so only about as many rows are put in order,
    however many a language has. The margin of eight deviations leaves too few with a chance below 1e-14."""
    counts = learn.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    each = min(per_language, max_sample // max(1, len(counts)))
    limits = learn.sparkSession.createDataFrame(pa.table({  # an Arrow table needs no Python process on the executors
        "lang": pa.array([r["lang"] for r in counts], pa.string()),
        "below": pa.array([(each + 8 * each**0.5) / r["count"] for r in counts], pa.float64())}))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    return learn.select("doc_id", "lang").join(F.broadcast(limits), "lang") \
        .where(F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5 < F.col("below")).select("doc_id", "lang").distinct() \
        .withColumn("turn", turn).where(F.col("turn") <= each).drop("turn")


def language_model(learn: DataFrame, per_language: int = 1_500, max_sample: int = 30_000,
                   max_languages: int = 200) -> tuple[Callable[[Column], Column], list[str]]:
    """A function from a text column to its language ``lang_pred`` and the probability ``score`` of it, and
    the languages learnt.

    ``learn`` holds the ``doc_id``, ``text`` and ``lang`` to learn from: inverse document frequencies
    come from all its rows, weights from a sample of ``first_of_each`` language, a fifth of which is set
    aside for the temperature. What the driver holds is bounded by ``max_sample``, and languages beyond the
    ``max_languages`` most frequent aren't learnt. Rows without language, text or id
    teach nothing. A text that is null or has no letter is ``und`` with score 0, as is every text if
    there is nothing to learn from."""
    learn = learn.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower(F.col("text").cast("string")).alias("text"), "lang").dropna()
    idf = inverse_frequencies(learn)
    learn = learn.withColumn("lang", F.col("lang").cast("string"))
    ids = first_of_each(learn, per_language, max_sample, max_languages)
    sample = gram_vectors(with_ids(learn, ids), "lang", "string", GRAM, BITS).toArrow().to_pandas()
    sample = sample[sample.buckets.map(len) > 0].reset_index(drop=True)
    languages = sorted(sample.lang.unique())
    labels = np.searchsorted(languages, sample.lang.to_numpy(str)) if languages else np.zeros(0, int)
    values = [x * idf[at] / 10 for at, x in zip(sample.buckets, sample.shares)]
    apart = np.random.default_rng(1).random(len(labels)) < 0.2
    kept = np.flatnonzero(~apart)
    weights = np.zeros((1 << BITS, max(1, len(languages))))
    if len(kept):
        weights = train([sample.buckets[i] for i in kept], [values[i] for i in kept], labels[kept], len(languages))
    if apart.any():
        margins = np.stack([values[i] @ weights[sample.buckets[i]] for i in np.flatnonzero(apart)])
        weights /= temperature(margins, labels[apart])
    weights *= 10 * idf[:, None]  # shares are in percent, values in tenths of that
    names = np.array([*languages, UNDETERMINED], object)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        known = has_letter.to_numpy(False).astype(bool) & bool(languages)
        best, scores = np.full(len(texts), len(languages)), np.zeros(len(texts))
        for row, end, data, offsets in text_slices(texts):
            buckets, at = gram_buckets(*characters(data, offsets), GRAM, BITS)
            chances = softmax(row_sums(weights[buckets], at) / np.maximum(np.diff(at), 1)[:, None])
            best[row:end] = np.where(known[row:end], chances.argmax(1), len(languages))
            scores[row:end] = np.where(known[row:end], chances.max(1), 0.0)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return lambda text: predict(F.lower(text.cast("string")), F.coalesce(text.cast("string").rlike(r"\p{L}"), F.lit(False))), languages


def in_learnt_language(documents: DataFrame, learn: DataFrame) -> DataFrame:
    """The documents whose text is in one of the languages of ``learn`` by ``LEAST_CERTAINTY``; all of them
    if there was nothing to learn from."""
    model, languages = language_model(learn)
    if not languages:
        return documents
    chance = 1 / len(languages)
    return documents.where(model(F.col("text"))["score"] >= chance + LEAST_CERTAINTY * (1 - chance))


def identify_language(documents: DataFrame, learn: DataFrame) -> DataFrame:
    """``doc_id``, the predicted ``lang_pred`` and its ``score`` for every document. Repeated rows are
    each predicted; other columns are ignored."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), language_model(learn)[0](F.col("text")).alias("found")) \
        .select("doc_id", "found.*")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is in the quarter that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of those with a stated language."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return identify_language(documents, documents.where(~held_out())) \
        .select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
