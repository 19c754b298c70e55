"""Streaming jobs over a tables folder, each run to completion (``availableNow``) with its
checkpoint and sinks in a fresh folder under the session's checkpoint root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bloomcart.session import scratch_path
from bloomcart.sources import TableSet
from bloomcart.streaming import intake, order_status, rate_limits, reconciliation


def stream_order_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkout requests validated as a stream; final decision per request."""
    return intake.stream_order_intake(spark, tables_dir, scratch_path(spark, "order-intake"))


def stream_payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment notifications parsed and reconciled as a stream; final row per event."""
    t = TableSet(spark, tables_dir)
    return reconciliation.stream_payment_reconciliation(spark, tables_dir, t.shop_orders,
                                                        scratch_path(spark, "payment-reconciliation"))


def stream_order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order status kept from the payment and back-office streams; final state per order."""
    t = TableSet(spark, tables_dir)
    return order_status.stream_order_status(spark, tables_dir, t.shop_orders, t.order_lines, t.products,
                                            scratch_path(spark, "order-status"))


def flag_rate_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over-quota windows of the access log, read as a stream and closed at its end."""
    return rate_limits.stream_rate_limits(spark, tables_dir, scratch_path(spark, "rate-limits"))
