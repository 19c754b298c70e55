"""Nearest neighbours by an adaptive scan of the dimensions.

Vectors are dealt to lists around centroids. A query scans the lists nearest to it. There, vectors
are rotated at random and kept in blocks of dimensions, so that the distance over the first blocks
estimates the whole one; a hypothesis test abandons a candidate as soon as its partial distance is
too large for one of the nearest. What is left is compared exactly, on the original vectors.
Equal vectors are searched once and take up one place in the lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bloomcart.session import checkpoint_root

DIMENSION_BLOCK = 16
LIST_BLOCK = 4096
EPSILON = 2.1  # of the test: a true neighbour is abandoned with a chance of about exp(-EPSILON^2)


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of an Arrow column of lists of one length, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def centroids(sample: np.ndarray, n: int, steps: int = 12) -> np.ndarray:
    """Centres of ``n`` groups of the sample."""
    centres = sample[np.random.default_rng(0).permutation(len(sample))[:n]]
    for _ in range(steps):
        nearest = np.concatenate([squared_distances(part, centres).argmin(1) for part in np.array_split(sample, len(sample) // 2048 + 1)])
        order = np.argsort(nearest, kind="stable")
        found, starts = np.unique(nearest[order], return_index=True)
        centres[found] = np.add.reduceat(sample[order], starts) / np.diff(np.append(starts, len(sample)))[:, None]
    return centres


def lists_needed(sample: np.ndarray, centres: np.ndarray, k: int, recall: float, queries: int = 200) -> int:
    """How many of the nearest lists hold a share ``recall`` of the ``k`` nearest neighbours, measured on
    vectors of the sample."""
    asked = sample[np.random.default_rng(1).permutation(len(sample))[:queries]]
    near = np.concatenate([squared_distances(one[None], sample).argpartition(min(k, len(sample) - 1), axis=1)[:, :k + 1] for one in asked])
    own = np.array([squared_distances(part, centres).argmin(1) for part in sample[near]])
    places = squared_distances(asked, centres).argsort(1).argsort(1)
    return int(np.quantile(np.take_along_axis(places, own, 1), recall, method="higher")) + 1


def scan(query: np.ndarray, turned_query: np.ndarray, vectors: np.ndarray, blocks: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices and distances of the ``k`` nearest vectors, ties included. ``blocks`` has the rotated
    vectors, some dimensions each."""
    first = min(len(vectors), 4 * k)
    exact = ((vectors[:first] - query) ** 2).sum(1)
    limit = np.partition(exact, k - 1)[k - 1] if first >= k else np.inf
    alive, partial, seen = np.arange(first, len(vectors)), np.zeros(len(vectors) - first), 0
    for block in blocks:
        part = turned_query[seen:seen + block.shape[1]]
        partial = partial + ((block[alive] - part) ** 2).sum(1)
        seen += block.shape[1]
        share = seen / len(query)
        allowed = limit * (share * (1 + EPSILON / np.sqrt(seen)) ** 2 if share < 1 else 1 + 1e-9)
        stays = partial <= allowed
        alive, partial = alive[stays], partial[stays]
    alive = np.concatenate((np.arange(first), alive))
    exact = np.sqrt(((vectors[alive] - query) ** 2).sum(1))
    if len(alive) > k:
        near = exact <= np.partition(exact, k - 1)[k - 1]
        alive, exact = alive[near], exact[near]
    return alive, exact


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.97,
                       max_sample: int = 20_000, max_lists: int = 512) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (Euclidean distance) of the ``k`` nearest
    found for every row of ``vectors`` (``vec_id``, ``embedding``) that ``is_query`` holds for.

    A row is never its own neighbour; ties go to the smaller id. Vectors that are null, zero or hold
    a null or non-finite component take no part, nor do rows without id or whose number of
    dimensions isn't the most common one. Repeated rows count once. Centroids are fitted on
    ``max_sample`` distinct vectors, on which also the number of lists to scan for ``recall`` is measured;
    all vectors are indexed. An empty table gives an empty result."""
    spark = vectors.sparkSession
    checkpoint_root(spark)
    schema = "query_id long, rank int, vec_id long, score double"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                          is_query.alias("is_query")).where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").head(1)
    if not sizes:
        return spark.createDataFrame([], schema)
    dimensions = sizes[0]["size"]
    rows = rows.where(F.size("embedding") == dimensions).withColumn("key", F.xxhash64("embedding"))

    # Of equal vectors only the k + 1 smallest ids can be among the k nearest of any query.
    place = F.dense_rank().over(Window.partitionBy("key").orderBy("vec_id"))
    classes = rows.select("key", "vec_id", "embedding").withColumn("place", place).where(F.col("place") <= k + 1) \
        .groupBy("key").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"), F.first("embedding").alias("embedding"))
    sample = matrix(pa.array(classes.select("embedding").orderBy(F.xxhash64("embedding")).limit(max_sample).toPandas().embedding.tolist(),
                             pa.list_(pa.float64())))
    n_lists = int(np.clip(np.sqrt(len(sample)), 1, max_lists))
    centres = centroids(sample, n_lists)
    probes = lists_needed(sample, centres, k, recall)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = squared_distances(matrix(batch["embedding"]), centres).argmin(1)
            yield pa.RecordBatch.from_arrays([pa.array(nearest, pa.int64()), *batch.columns], ["list", *batch.schema.names])

    listed = classes.mapInArrow(assign, "list long, key long, ids array<long>, embedding array<double>").checkpoint()
    held = np.zeros(len(centres), np.int64)
    for row in listed.groupBy("list").count().collect():
        held[row["list"]] = row["count"]
    blocks = int(held.max() // LIST_BLOCK + 1)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = squared_distances(matrix(batch["embedding"]), centres).argsort(1, kind="stable")
            before = np.cumsum(held[order], axis=1) - held[order]
            chosen = (np.arange(len(centres)) < probes) | (before < 4 * (k + 1))  # enough lists to find k in
            at, _ = np.nonzero(chosen)
            yield pa.record_batch({"list": order[chosen], "key": batch["key"].take(pa.array(at)),
                                   "embedding": batch["embedding"].take(pa.array(at))})

    queries = rows.where("is_query").select("vec_id", "key", "embedding")
    asked = queries.groupBy("key").agg(F.first("embedding").alias("embedding")) \
        .mapInArrow(probe, "list long, key long, embedding array<double>") \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(dimensions, dimensions)))[0]

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        keys, scores, classes = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0, np.int64)]
        if len(asked) and len(held):
            points, wanted = matrix(held["embedding"].combine_chunks()), matrix(asked["embedding"].combine_chunks())
            turned = points @ turn
            parts = [np.ascontiguousarray(turned[:, i:i + DIMENSION_BLOCK]) for i in range(0, dimensions, DIMENSION_BLOCK)]
            for key, query, turned_query in zip(asked["key"].to_numpy(), wanted, wanted @ turn):
                at, near = scan(query, turned_query, points, parts, k + 1)
                keys.append(np.full(len(at), key))
                scores.append(near)
                classes.append(at)
        return pa.table({"key": np.concatenate(keys), "score": np.concatenate(scores),
                         "ids": held["ids"].take(pa.array(np.concatenate(classes)))})

    near = asked.groupBy("list", "block").cogroup(
        listed.withColumn("block", F.pmod("key", F.lit(blocks)).cast("int")).groupBy("list", "block")) \
        .applyInArrow(search, "key long, score double, ids array<long>")
    by_class = Window.partitionBy("key").orderBy("score", F.col("ids")[0])
    by_id = Window.partitionBy("key").orderBy("score", "vec_id")
    answers = near.withColumn("place", F.row_number().over(by_class)).where(F.col("place") <= k + 1) \
        .select("key", "score", F.explode("ids").alias("vec_id")) \
        .withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1) \
        .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    own = queries.select("key", F.col("vec_id").alias("query_id")).distinct()
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return own.join(answers, "key").select("query_id", F.posexplode(others).alias("place", "near")) \
        .select("query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", "near.score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
