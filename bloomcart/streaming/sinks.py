"""Idempotent micro-batch sinks and helpers to run a stream to completion."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bloomcart.sources.tables import is_folder, matching_files, write_batch_once


def write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    """Write one micro-batch of ``table`` to ``root/table/stream=<query id>/batch_id=<id>`` once: a replayed
    batch that already finished writes nothing, so stock returns and messages are never doubled.

    The query id lives in the stream's checkpoint. A stream that starts with a new checkpoint would number
    and send everything again, so it gets an error if ``root`` holds batches of another one."""
    stream = f"stream={df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}"
    if any(path.rsplit("/", 1)[-1] != stream for path in matching_files(df.sparkSession, f"{root}/{table}/stream=*")):
        raise ValueError(f"{root} holds the output of another checkpoint; continue from that one or choose a new folder")
    write_batch_once(df, os.path.join(root, table, stream, f"batch_id={batch_id}"))


def read_sink(spark: SparkSession, root: str, table: str, schema) -> DataFrame:
    """All batches written so far of one sink table (empty with ``schema`` before the first)."""
    path = os.path.join(root, table)
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # no batch written yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def not_yet_written(batch: DataFrame, root: str, table: str, key: str, batch_id: int) -> DataFrame:
    """One row of ``batch`` for each ``key`` that no earlier batch wrote to ``root/table``.

    The written rows themselves remember the keys, so a stream needs no state that grows with them. Keys are given out
    in order, so files whose key range lies outside the batch's are skipped by their statistics. Later batches and this
    one are left out, so a retried batch finds the same rows again."""
    spark = batch.sparkSession
    batch = batch.dropDuplicates([key])
    if not matching_files(spark, f"{root}/{table}/stream=*/batch_id=*"):
        return batch
    low, high = batch.agg(F.min(key), F.max(key)).first()
    kind = batch.schema[key].dataType.simpleString()
    written = read_sink(spark, root, table, f"{key} {kind}, batch_id bigint").where(F.col("batch_id") < batch_id)
    written = written.where(F.col(key).between(low, high) | F.col(key).isNull()).select(F.col(key).alias("_written"))
    return batch.join(written, F.col(key).eqNullSafe(F.col("_written")), "left_anti")


def run_available(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has processed everything, re-raising failures."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def stream_files(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``source``: a folder of Parquet files, or a single file, in which case
    its folder is watched for that file name."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source.endswith(".parquet") and not is_folder(spark, source):
        return reader.option("pathGlobFilter", os.path.basename(source)).parquet(os.path.dirname(source))
    return reader.parquet(source)


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that start in this context keep their state on executors' disks instead of their heaps; state in
    several columns needs that. A stream copies the setting when it starts, so the session gets its own one back."""
    before = spark.conf.get(STATE_PROVIDER, None)
    spark.conf.set(STATE_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_PROVIDER)
        else:
            spark.conf.set(STATE_PROVIDER, before)
