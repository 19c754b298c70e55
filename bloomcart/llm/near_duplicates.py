"""Near-duplicate documents by ProbMinHash.

A text is a set of five-word shingles, weighted a little by how often they occur. Every shingle sends out
arrivals of a Poisson process at the rate of its weight, each to a random place of the signature,
and a place keeps the shingle that arrived first; a shingle stops once it is later than all places.
Two signatures agree in a place with the probability Jaccard similarity of their texts. Texts that
agree in all places of a band share a bucket, and within buckets shingle sets are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomcart.llm.components import components
from bloomcart.llm.spans import mixed, span_hashes, text_slices, windows, words
from bloomcart.session import scratch_path

SHINGLE = 5
#: Weights lie between 1 and this, so the probability Jaccard similarity of two texts is at least their plain one
#: divided by it, however their repeats differ.
HEAVIEST = 1.02
BANDS, BAND_PLACES = 27, 5  # texts of plain similarity 0.8 share a bucket with a probability of 0.9999 at least
TILE = 4096


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of the distinct shingles of every row, by row. A text of fewer words than a
    shingle has one, of all its words."""
    starts, ends, rows = words(data, offsets)
    hashes = span_hashes(data, starts, ends)
    at, values = windows(hashes, rows, SHINGLE)
    n_words = np.bincount(rows, minlength=len(offsets) - 1)
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE))
    first = np.searchsorted(rows, short)
    whole = np.array([mixed(np.cumsum(mixed(hashes[i:i + n] + np.arange(n, dtype=np.uint64))))[-1]
                      for i, n in zip(first, n_words[short])], np.uint64)
    rows, values = np.concatenate((rows[at], short)), np.concatenate((values, whole))
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    first = np.flatnonzero(new)
    return rows[first], values[first], np.diff(np.append(first, len(rows)))


def signatures(rows: np.ndarray, values: np.ndarray, weights: np.ndarray, n_rows: int, places: int) -> np.ndarray:
    """The shingle that arrives first at each place of each row's signature."""
    times, winners = np.full(n_rows * places, np.inf), np.zeros(n_rows * places, np.uint64)
    clock, step, size = np.zeros(len(rows)), 0, 1
    while len(rows):
        turns = np.arange(step, step + size, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        drawn = mixed(values[:, None] + turns)
        waits = -np.log(((drawn >> np.uint64(32)).astype(np.float64) + 0.5) / 2**32) / weights[:, None]
        arrivals = clock[:, None] + np.cumsum(waits, axis=1)
        at = rows[:, None] * places + ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(places) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(times, at.ravel(), arrivals.ravel())
        won = arrivals == times[at]
        winners[at[won]] = np.broadcast_to(values[:, None], at.shape)[won]
        clock = arrivals[:, -1]
        stays = clock < times.reshape(n_rows, places).max(1)[rows]
        rows, values, weights, clock = rows[stays], values[stays], weights[stays], clock[stays]
        step, size = step + size, min(2 * size, 64) if step else 1
    return winners.reshape(n_rows, places)


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket keys, one for each band, and shingle set of every text with a word."""
    for batch in batches:
        for row, end, data, offsets in text_slices(batch["text"]):
            rows, values, counts = shingles(data, offsets)
            signed = signatures(rows, values, HEAVIEST - (HEAVIEST - 1) / counts, end - row, BANDS * BAND_PLACES).reshape(-1, BANDS, BAND_PLACES)
            keys = np.zeros(signed.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(BAND_PLACES):
                keys = mixed(keys * np.uint64(31) + signed[:, :, k])
            cuts = np.searchsorted(rows, np.arange(end - row + 1))
            full = np.flatnonzero(np.diff(cuts))
            small = (values >> np.uint64(32)).astype(np.uint32)
            yield pa.record_batch({
                "text_id": batch["text_id"].slice(row, end - row).take(pa.array(full)),
                "keys": pa.ListArray.from_arrays(np.arange(len(full) + 1, dtype=np.int32) * BANDS, pa.array(keys[full].view(np.int64).ravel())),
                "shingles": pa.array([small[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary())})


def spanning_links(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links between sets whose Jaccard similarity reaches ``similarity``, less those between sets that
    are already linked through others."""
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, values = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(values, kind="stable")
    postings, starts = owners[order], np.concatenate(([0], np.cumsum(np.bincount(values))))
    found, left, at = [], len(sets) - 1, np.concatenate(([0], np.cumsum(sizes)))
    for i in range(len(sets) - 1):
        if not left:
            break
        own = values[at[i]:at[i + 1]]
        lengths = starts[own + 1] - starts[own]
        places = np.arange(lengths.sum()) + np.repeat(starts[own] - np.cumsum(lengths) + lengths, lengths)
        shared = np.bincount(postings[places], minlength=len(sets))[i + 1:]
        for j in np.flatnonzero(shared >= similarity * (sizes[i] + sizes[i + 1:] - shared) - 1e-9) + i + 1:
            a, b = find(i), find(int(j))
            if a != b:
                root[max(a, b)] = min(a, b)
                found.append((i, int(j)))
                left -= 1
    return found


def near_duplicates(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id`` and ``class_id`` for every document: near duplicates share the smallest ``doc_id`` of
    their class.

    Equal texts are always near duplicates, as are texts whose sets of five-word shingles have a
    Jaccard similarity of ``similarity`` or more, and classes are closed under both. A null text is
    alone; so is one without a word, but for its copies. Repeated rows each get a row; other columns
    are ignored. A large bucket is compared in pairs of tiles of about ``TILE`` texts, so that no task
    holds it whole, and gives at most a link for each of its texts."""
    spark = documents.sparkSession
    text = F.col("text").cast("string")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                                 F.when(text.isNotNull(), F.xxhash64(text)).alias("text_id"))
    path = scratch_path(spark, "sketches")
    documents.where("text is not null").select("text_id", "text") \
        .mapInArrow(sketch, "text_id long, keys array<long>, shingles binary") \
        .dropDuplicates(["text_id"]).write.parquet(path)
    sketches = spark.read.parquet(path)

    places = sketches.select("text_id", F.explode("keys").alias("key"))
    buckets = places.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum(F.shiftright("text_id", 20)).alias("members"),
                                        F.min("text_id").alias("first")).where("n > 1")
    distinct = buckets.groupBy("n", "members", "first").agg(F.min("key").alias("key"))  # bands often have equal buckets
    tiles = F.ceil(F.col("n") / TILE).cast("long")
    tile = F.pmod(F.xxhash64("text_id", F.lit(1)), tiles)
    members = places.join(distinct.select("key", "n"), "key") \
        .select("key", "text_id", tile.alias("tile"), F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)).alias("other")) \
        .select("text_id", F.xxhash64("key", F.least("tile", "other"), F.greatest("tile", "other")).alias("group"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(ids: list[int], sets: list[bytes]) -> pa.RecordBatch:
            found = spanning_links([np.frombuffer(s, np.uint32) for s in sets], similarity)
            return pa.record_batch({"a": pa.array([ids[i] for i, _ in found], pa.int64()), "b": pa.array([ids[j] for _, j in found], pa.int64())})

        group, ids, sets = None, [], []
        for batch in batches:
            for key, text_id, values in zip(*(batch[c].to_pylist() for c in ("group", "text_id", "shingles"))):
                if key != group:
                    if len(ids) > 1:
                        yield links(ids, sets)
                    group, ids, sets = key, [], []
                ids.append(text_id)
                sets.append(values)
        if len(ids) > 1:
            yield links(ids, sets)

    links = members.join(sketches.select("text_id", "shingles"), "text_id").repartition("group") \
        .sortWithinPartitions("group").mapInArrow(compare, "a long, b long")
    roots = components(links)

    firsts = documents.where("text_id is not null").groupBy("text_id").agg(F.min("doc_id").alias("first"))
    rooted = firsts.join(roots, F.col("text_id") == F.col("node"), "left") \
        .select("text_id", "first", F.coalesce("root", "text_id").alias("root"))
    classes = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("class_id")), "root").select("text_id", "class_id")
    return documents.select("doc_id", "text_id").join(classes, "text_id", "left") \
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
