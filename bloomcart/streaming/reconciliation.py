"""Payment notifications as a stream: parse each event once, reconcile paid amounts against the stored
orders, quarantine rejected notifications. The written results tell which events were seen before, so the
stream keeps no state."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomcart.operators import payments
from bloomcart.streaming.sinks import not_yet_written, read_sink, run_available, stream_files, write_batch

RESULT_SCHEMA = ("event_id bigint, order_number string, outcome string, amount_cents bigint, "
                 "accepted boolean, result string")


def reconciled(events: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Each notification with the result of its comparison with the stored total; null if it isn't an accepted payment."""
    parsed = payments.parse_notifications(events)
    totals = shop_orders.select("order_number", "total_cents")
    joined = parsed.join(totals, "order_number", "left")
    is_paid = F.col("accepted") & (F.col("outcome") == "paid")
    result = (F.when(~is_paid, F.lit(None).cast("string"))
              .when(F.col("total_cents").isNull(), F.lit("unknown_order"))
              .when(~F.col("amount_given"), F.lit("no_amount"))
              .when(F.coalesce(F.col("amount_cents") == F.col("total_cents"), F.lit(False)), F.lit("matched"))
              .otherwise(F.lit("mismatch")))
    return joined.select("event_id", "order_number", "outcome", "amount_cents", "accepted", result.alias("result"))


def start_reconciliation(spark: SparkSession, source: str, schema, shop_orders: DataFrame, out_dir: str,
                         checkpoint: str, max_files_per_trigger: int | None = None):
    events = stream_files(spark, source, schema, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = reconciled(not_yet_written(batch, out_dir, "results", "event_id", batch_id), shop_orders).persist()
        write_batch(batch, out_dir, "results", batch_id)
        write_batch(batch.filter(~F.col("accepted")), out_dir, "quarantine", batch_id)
        batch.unpersist()

    return (events.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stream_payment_reconciliation(spark: SparkSession, tables_dir: str, shop_orders: DataFrame,
                                  work_dir: str) -> DataFrame:
    src = os.path.join(tables_dir, "payment_log.parquet")
    schema = spark.read.parquet(src).schema
    out = os.path.join(work_dir, "out")
    run_available(start_reconciliation(spark, src, schema, shop_orders, out, os.path.join(work_dir, "checkpoint")))
    results = read_sink(spark, out, "results", RESULT_SCHEMA + ", batch_id bigint")
    return results.select("event_id", "order_number", "outcome", "amount_cents", "accepted", "result")
