"""Sharding by rendezvous hashing: a record goes to the shard that scores highest for its key.

A shard's score depends on the key and on that shard alone, so adding a shard moves only the
records that the new shard wins, and shards get records in proportion to their weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOT_BUCKETS = 1024


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """Index of the shard of ``key``; a null key counts as a key of its own."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    key = F.coalesce(key.cast("string"), F.lit("\0null"))

    def score(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return F.struct((F.lit(weight) / -F.log(uniform)).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(shard, weight) for shard, weight in enumerate(weights)]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def numbered(rows: DataFrame, group: str, order: list[str], slot: str) -> DataFrame:
    """Number the rows of every group from 0 without gaps. Rows are dealt to hash buckets, numbered
    within them, and shifted by the sizes of the group's earlier buckets, so no task holds a group."""
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(SLOT_BUCKETS)))
    sizes = rows.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select(group, "_bucket", (F.sum("_n").over(Window.partitionBy(group).orderBy("_bucket")) - F.col("_n")).alias("_before"))
    within = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)) - 1
    # One row for each group and bucket: at most SLOT_BUCKETS times the number of groups.
    return rows.withColumn("_within", within).join(F.broadcast(before), [group, "_bucket"]) \
        .withColumn(slot, (F.col("_before") + F.col("_within")).cast("long")).drop("_bucket", "_before", "_within")


def shard_documents(documents: DataFrame, weights: list[float], added_weight: float = 1.0) -> DataFrame:
    """Every document with its ``shard``, its ``slot`` in it and ``grown_shard``, its shard if one
    more of ``added_weight`` joined.

    ``size`` is the text's UTF-8 bytes plus 1 and ``text_crc32`` its checksum; a null text has no
    bytes. Only ``doc_id`` decides the shard, so equal ids meet in one. Other columns are ignored."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32")) \
        .select("*", F.lit("key").alias("law"), rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
                rendezvous_shard(F.col("doc_id"), [*weights, added_weight]).alias("grown_shard"))
    return numbered(rows, "shard", ["doc_id", "text_crc32", "size"], "slot") \
        .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight equal shards."""
    return shard_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), [1.0] * 8)
