"""Mixing sources to target weights, in whole documents.

Each source's documents fall into blocks by a hash. A source's target is met by whole passes over
its blocks and a part of one more, which fixes how many blocks it gives. A binary tree over the
output shards splits these quotas: at every node the blocks that go left are a multivariate
hypergeometric draw, so shards get random yet exact shares. Each shard then takes its blocks from
the source's permuted list, and its documents are put in random order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCKS = 1024


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: np.ndarray, weights: np.ndarray, share: float, most: float) -> np.ndarray:
    """Words to take from each source: ``share`` of all words by weight, none above ``most`` times
    its own size; what a source can't take is shared among the others."""
    targets, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        rest = share * sizes.sum() - targets[~open_].sum()
        targets[open_] = rest * weights[open_] / weights[open_].sum()
        full = open_ & (targets > most * sizes)
        if not full.any():
            break
        targets[full], open_[full] = most * sizes[full], False
    return targets


def chosen_blocks(blocks: np.ndarray, sizes: np.ndarray, target: float, random: np.random.Generator) -> np.ndarray:
    """Blocks in permuted order, whole passes first, whose sizes add up to about ``target``."""
    taken, rest = [], target
    while sizes.sum() and rest >= sizes.sum():
        taken.append(random.permutation(blocks))
        rest -= sizes.sum()
    order = random.permutation(np.flatnonzero(sizes))
    last = np.zeros(len(blocks), bool)
    for i in order:
        if sizes[i] <= rest:
            last[i] = True
            rest -= sizes[i]
    left = np.flatnonzero(~last & (sizes > 0))
    if rest > 0 and len(left):  # exchange one block (or none) for the one that comes nearest to the target
        inside = np.append(np.flatnonzero(last), -1)
        ordered = left[np.argsort(sizes[left])]
        given = np.where(inside < 0, 0, sizes[inside])
        at = np.searchsorted(sizes[ordered], given + rest)
        tried = np.stack((ordered[np.maximum(at - 1, 0)], ordered[np.minimum(at, len(ordered) - 1)]))
        off = np.abs(sizes[tried] - given - rest)
        if off.min() < rest:
            k, j = np.unravel_index(off.argmin(), off.shape)
            last[tried[k, j]] = True
            if inside[j] >= 0:
                last[inside[j]] = False
    return np.concatenate([*taken, random.permutation(blocks[last])]).astype(np.int64)


def split_quotas(quotas: np.ndarray, n_shards: int, random: np.random.Generator) -> np.ndarray:
    """Quotas of every shard and source; each source's add up to its quota, shards are equally large."""
    if n_shards == 1:
        return quotas[None]
    left = n_shards // 2
    drawn = random.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // n_shards, method="marginals")
    return np.concatenate((split_quotas(drawn, left, random), split_quotas(quotas - drawn, n_shards - left, random)))


def plan_mix(documents: DataFrame, weights: list[float], share: float, most: int, n_shards: int, seed: int) -> pd.DataFrame:
    """For every source and block: the source's size and target, and the shards that take the block.
    What reaches the driver is one size for each source and block."""
    sizes = documents.groupBy("source", "block").agg(F.sum("size").alias("size")).toPandas()
    sizes["source"] = sizes.source.astype(object).where(sizes.source.notna(), None)
    sources = sorted({s for s in sizes.source if s is not None}) + [None] * bool(sizes.source.isna().any())
    groups = [sizes[sizes.source.isna() if s is None else sizes.source == s].sort_values("block") for s in sources]
    totals = np.array([g["size"].sum() for g in groups], np.float64)
    targets = source_targets(totals, np.resize(np.array(weights, np.float64), len(sources)), share, most)
    random = np.random.default_rng(seed)
    chosen = [chosen_blocks(g.block.to_numpy(), g["size"].to_numpy(), t, random) for g, t in zip(groups, targets)]
    quotas = split_quotas(np.array([len(c) for c in chosen], np.int64), n_shards, random)
    plans = []
    for k, (source, group) in enumerate(zip(sources, groups)):
        shards = pd.Series(np.repeat(np.arange(n_shards), quotas[:, k])).groupby(chosen[k]).agg(list)
        plans.append(pd.DataFrame({"source": source, "block": group.block, "source_size": int(totals[k]), "target": targets[k],
                                   "shards": [shards.get(b, []) for b in group.block]}))
    return pd.concat(plans) if plans else pd.DataFrame()


PLAN = pa.schema({"_mix_from": pa.string(), "_mix_at": pa.int64(), "_mix_source_size": pa.int64(), "_mix_target": pa.float64(),
                  "_mix_shards": pa.list_(pa.int32())})


def with_plan(documents: DataFrame, weights: list[float], share: float, most: int, n_shards: int, seed: int) -> DataFrame:
    """Documents with all their own columns and the plan's, whose names start with ``_mix_``."""
    spark = documents.sparkSession
    documents = documents.withColumns({
        "_mix_source": F.col("source").cast("string"), "_mix_size": word_count(F.col("text")),
        "_mix_block": F.pmod(F.xxhash64(F.col("doc_id").cast("long"), F.lit(seed)), F.lit(BLOCKS))})
    sizes = documents.select(*(F.col(f"_mix_{name}").alias(name) for name in ("source", "block", "size")))
    plan = plan_mix(sizes, weights, share, most, n_shards, seed)
    rows = [{"_mix_from": r.source, "_mix_at": int(r.block), "_mix_source_size": r.source_size, "_mix_target": float(r.target),
             "_mix_shards": [int(s) for s in r.shards]} for r in plan.itertuples()]
    plan_rows = spark.createDataFrame(pa.Table.from_pylist(rows, PLAN))  # an Arrow table needs no Python process on the executors
    return documents.join(F.broadcast(plan_rows), F.col("_mix_source").eqNullSafe(F.col("_mix_from")) & (F.col("_mix_block") == F.col("_mix_at"))) \
        .drop("_mix_source", "_mix_from", "_mix_block", "_mix_at")


def planned(documents: DataFrame, weights: list[float], share: float = 1.5, most: int = 2, n_shards: int = 16, seed: int = 0) -> DataFrame:
    """Documents with ``size`` (words), ``source_size``, ``target`` and ``shards``, which has the shard
    of every copy that the mix takes. They replace columns of the same names.

    Sources are in code point order, null last, and get ``weights`` in turn. A null text has no
    words and is never taken; repeated rows fall into one block, so they are taken alike. The plan
    has at most ``BLOCKS`` rows for each source, so it is broadcast."""
    names = ["size", "source_size", "target", "shards"]
    return with_plan(documents, weights, share, most, n_shards, seed).drop(*names) \
        .withColumnsRenamed({f"_mix_{name}": name for name in names})


def mix_documents(documents: DataFrame, weights: list[float], share: float = 1.5, most: int = 2, n_shards: int = 16, seed: int = 0) -> DataFrame:
    """The mix itself: a row for every copy taken, with the document's own columns and its ``shard``, in
    random order within shards. If the documents have a column ``shard``, the mix's is ``mix_shard``."""
    copies = with_plan(documents, weights, share, most, n_shards, seed) \
        .select(*documents.columns, F.posexplode("_mix_shards").alias("_mix_copy", "_mix_shard"))
    turn = F.xxhash64("doc_id", "_mix_copy", F.lit(seed))
    name = "mix_shard" if "shard" in {c.lower() for c in documents.columns} else "shard"
    return copies.withColumn("_mix_turn", turn).repartitionByRange("_mix_shard", "_mix_turn").sortWithinPartitions("_mix_shard", "_mix_turn") \
        .drop("_mix_turn", "_mix_copy").withColumnRenamed("_mix_shard", name)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of 150% of all words, with sources weighing 5, 2 and 1 in turn, takes of every document."""
    return planned(spark.read.parquet(f"{tables_dir}/documents.parquet"), [5, 2, 1]) \
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")
