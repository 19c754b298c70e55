"""Order status kept current from live payment notifications and back-office edits.

Both feeds are read as streams and mapped to one event shape; a stream-static join with the
stored orders supplies each order's starting state. Orders are dealt to buckets, and
``transformWithState`` keeps the events of every order of a bucket in the checkpointed state store, so a
task is called once for many orders. An event that arrives late takes its place among its order's events
(see ``order_history``), so the result depends neither on the order of arrival nor on the split into batches, and
repeats change nothing. State never times out: a back-office edit can reopen any order.

Each micro-batch writes the changed order states, the status changes and the stock returns of its
restocks into folders keyed by batch id, so a retried batch cannot restock twice. Changes and returns that a
late event undoes are written again with the opposite sign.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from bloomcart.functions.text import js_trim
from bloomcart.operators import ingest, payments
from bloomcart.streaming.order_history import Event, State, add_events
from bloomcart.streaming.sinks import read_sink, run_available, state_on_disk, stream_files, write_batch

BUCKETS = 1024  # of orders; fixed for the life of a checkpoint
OUT_SCHEMA = ("row_kind string, order_id string, event_id bigint, source string, from_status string, "
              "to_status string, restock boolean, sign int, status string, paid_at bigint, payment_ref string, "
              "awb string, restock_count int")
STATES_SCHEMA = ("order_id string, status string, paid_at timestamp, payment_ref string, awb string, "
                 "restock_count int, batch_id bigint")
OUT_ROW = Row("row_kind", "order_id", "event_id", "source", "from_status", "to_status", "restock", "sign", "status", "paid_at",
              "payment_ref", "awb", "restock_count")


class OrderHistories(StatefulProcessor):
    """The events of every order of a bucket, in parts; see ``order_history``."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._parts = handle.getMapState("parts", "order_id string, part int", "content string")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        orders: dict[str, list[Row]] = {}
        for row in rows:
            orders.setdefault(row.order_id, []).append(row)
        for order_id, own in orders.items():
            def load(part: int) -> dict | None:
                content = self._parts.getValue((order_id, part))
                return None if content is None else json.loads(content[0])

            def save(part: int, content: dict) -> None:
                self._parts.updateValue((order_id, part), (json.dumps(content),))

            stored = State(own[0].init_status, own[0].init_paid_at, own[0].init_ref, own[0].init_awb)
            result = add_events(load, save, [Event(*(row[name] for name in Event._fields)) for row in own], stored,
                                own[0].payment_method)
            if result:
                state, restocks, changes = result
                for change in changes:
                    yield OUT_ROW("change", order_id, *change, None, None, None, None, None)
                yield OUT_ROW("state", order_id, None, None, None, None, None, None, *state, restocks)

    def close(self) -> None:
        pass


def order_event_stream(payment_stream: DataFrame, admin_stream: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Both feeds as one stream of order events, with each order's stored starting state. Times are microseconds."""
    stored = shop_orders.select(F.col("id").alias("order_id"), "order_number", "total_cents", "payment_method",
                                F.col("status").alias("init_status"), F.unix_micros("paid_at").alias("init_paid_at"),
                                F.col("payment_ref").alias("init_ref"), F.col("awb").alias("init_awb"))
    # 'pending' notifications never change an order, so they never reach the state store.
    pay = payments.parse_notifications(payment_stream).filter(F.col("accepted") & (F.col("outcome") != "pending"))
    pay = pay.join(stored, "order_number")
    mismatch = (F.col("outcome") == "paid") & F.col("amount_given") & \
        ~F.coalesce(F.col("amount_cents") == F.col("total_cents"), F.lit(False))
    pay = pay.filter(~mismatch).select(
        "order_id", "event_id", F.unix_micros("ts").alias("ts"), F.lit("payment").alias("source"), F.col("outcome").alias("kind"),
        "payment_ref", F.lit(None).cast("string").alias("status"), F.lit(None).cast("string").alias("awb"),
        "init_status", "init_paid_at", "init_ref", "init_awb", "payment_method")
    awb = js_trim("awb")
    adm = admin_stream.filter(ingest.admin_change_valid()).join(stored, "order_id").select(
        "order_id", "event_id", F.unix_micros("ts").alias("ts"), F.lit("admin").alias("source"), F.lit("admin").alias("kind"),
        F.lit(None).cast("string").alias("payment_ref"), "status", awb.alias("awb"),
        "init_status", "init_paid_at", "init_ref", "init_awb", "payment_method")
    return pay.unionByName(adm)


def start_order_status(spark: SparkSession, payment_source: str, admin_source: str, payment_schema,
                       admin_schema, shop_orders: DataFrame, order_lines: DataFrame, products: DataFrame,
                       out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream. Its sink tables are ``states``, ``transitions`` (status changes, each with a ``sign``: -1 takes an
    earlier one back) and ``stock_returns`` (units by product, negative when taken back)."""
    def read(path, schema):
        return stream_files(spark, path, schema, max_files_per_trigger)

    events = order_event_stream(read(payment_source, payment_schema), read(admin_source, admin_schema), shop_orders)
    folded = events.withColumn("bucket", F.pmod(F.xxhash64("order_id"), F.lit(BUCKETS))).groupBy("bucket") \
        .transformWithState(OrderHistories(), OUT_SCHEMA, "append", "none")
    lines = order_lines.select("order_id", "product_id", "quantity").join(
        products.filter(~F.col("is_addon")).select(F.col("id").alias("product_id")), "product_id", "left_semi")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.filter(F.col("row_kind") == "state").select(
            "order_id", "status", F.timestamp_micros("paid_at").alias("paid_at"), "payment_ref", "awb", "restock_count"),
            out_dir, "states", batch_id)
        changes = batch.filter(F.col("row_kind") == "change").select(
            "order_id", "event_id", "source", "from_status", "to_status", "restock", "sign")
        write_batch(changes, out_dir, "transitions", batch_id)
        returns = changes.filter("restock").groupBy("order_id").agg(F.sum("sign").alias("times")).filter("times <> 0") \
            .join(lines, "order_id").groupBy("product_id").agg(F.sum(F.col("quantity") * F.col("times")).cast("bigint").alias("units"))
        write_batch(returns, out_dir, "stock_returns", batch_id)
        batch.unpersist()

    with state_on_disk(spark):
        return (folded.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())


def current_orders(spark: SparkSession, shop_orders: DataFrame, out_dir: str) -> DataFrame:
    """Every stored order with its latest streamed state (stored state when no event applied)."""
    states = read_sink(spark, out_dir, "states", STATES_SCHEMA)
    latest = states.groupBy("order_id").agg(F.max_by(F.struct("status", "paid_at", "payment_ref", "awb",
                                                              "restock_count"), "batch_id").alias("s"))
    o = shop_orders.select(F.col("id").alias("order_id"), "status", "paid_at", "payment_ref", "awb").join(
        latest, "order_id", "left")
    has = F.col("s").isNotNull()
    return o.select("order_id",
                    *[F.when(has, F.col(f"s.{c}")).otherwise(F.col(c)).alias(c) for c in ("status", "paid_at",
                                                                                          "payment_ref", "awb")],
                    F.when(has, F.col("s.restock_count")).otherwise(F.lit(0)).alias("restock_count"))


def stream_order_status(spark: SparkSession, tables_dir: str, shop_orders: DataFrame, order_lines: DataFrame,
                        products: DataFrame, work_dir: str) -> DataFrame:
    pay = os.path.join(tables_dir, "payment_log.parquet")
    adm = os.path.join(tables_dir, "admin_events.parquet")
    out = os.path.join(work_dir, "out")
    q = start_order_status(spark, pay, adm, spark.read.parquet(pay).schema, spark.read.parquet(adm).schema,
                           shop_orders, order_lines, products, out, os.path.join(work_dir, "checkpoint"))
    run_available(q)
    return current_orders(spark, shop_orders, out)
