"""Checkout intake as a stream: validate each request once, send valid requests to the intake table and
invalid ones to quarantine; spam is recorded only as a decision, never stored. The written decisions tell
which requests were seen before, across micro-batches and restarts, so the stream keeps no state."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomcart.operators import ingest
from bloomcart.streaming.sinks import not_yet_written, read_sink, run_available, stream_files, write_batch

DECISIONS_SCHEMA = "request_id bigint, status string, errors array<string>, batch_id bigint"


def start_intake(spark: SparkSession, source_dir: str, schema, out_dir: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True):
    stream = stream_files(spark, source_dir, schema, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = not_yet_written(batch, out_dir, "decisions", "request_id", batch_id)
        batch = ingest.check_order_requests(new).persist()
        write_batch(batch.filter(F.col("status") == "valid").drop("errors", "status"), out_dir, "intake", batch_id)
        write_batch(batch.filter(F.col("status") == "invalid").select("request_id", "ts", "errors"),
                    out_dir, "quarantine", batch_id)
        write_batch(batch.select("request_id", "status", "errors"), out_dir, "decisions", batch_id)
        batch.unpersist()

    w = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def intake_decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final decisions: one row per request id over all batches written."""
    return read_sink(spark, out_dir, "decisions", DECISIONS_SCHEMA).select("request_id", "status", "errors")


def stream_order_intake(spark: SparkSession, tables_dir: str, work_dir: str) -> DataFrame:
    """Run the intake over the checkout request table as a stream and return its decisions."""
    src = os.path.join(tables_dir, "order_requests.parquet")
    schema = spark.read.parquet(src).schema
    out = os.path.join(work_dir, "out")
    q = start_intake(spark, src, schema, out, os.path.join(work_dir, "checkpoint"))
    run_available(q)
    return intake_decisions(spark, out)
