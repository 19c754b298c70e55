"""Visits to the site, told from the access log by the pauses between a client's hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bloomcart.session import checkpoint_root

PAUSE_MICROS = 30 * 60 * 1_000_000  # a longer pause starts a new visit
PRODUCT_PATH = r"^/api/products/(?!(?:addons|facets)\z)([^/]+)\z"
ORDER_PATH = "/api/orders"


def dealt_hits(access_log: DataFrame) -> DataFrame:
    """Every hit with its slot, the product viewed and whether it is an attempt to order.

    Hits are dealt out evenly to tasks of the size that the session asks for. A compressed log file holds so many that
    adding up those of one file split could fill a task's memory."""
    at = F.unix_micros("ts")
    path = F.regexp_replace(F.lower(F.substring_index("path", "?", 1)), r"/\z", "")
    method = F.upper("method")
    return access_log.select(
        "client", "ts", (at - F.pmod(at, F.lit(PAUSE_MICROS))).alias("slot"),
        F.when(method == "GET", F.nullif(F.regexp_extract(path, PRODUCT_PATH, 1), F.lit(""))).alias("product"),
        ((method == "POST") & (path == ORDER_PATH)).cast("int").alias("order_attempt")) \
        .hint("rebalance", F.col("client"), F.col("ts"))


def site_visits(access_log: DataFrame) -> DataFrame:
    """One row per visit with its first and last hit, hits, distinct products viewed and attempts to order.

    Hits within one slot as long as the pause always belong to one visit, so they are added up first, by partial
    aggregation. What a window then puts in order is at most 48 slots a day for each client, even for
    a crawler with most of the log."""
    checkpoint_root(access_log.sparkSession)
    # The log is read once: both the slots and the products viewed come from this much smaller table.
    seen = dealt_hits(access_log).groupBy("client", "slot", "product").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("hits"),
        F.sum("order_attempt").alias("order_attempts")).checkpoint()

    by_time = Window.partitionBy("client").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    slots = seen.groupBy("client", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("hits").alias("hits"),
        F.sum("order_attempts").alias("order_attempts")) \
        .withColumn("_new", F.when(pause <= PAUSE_MICROS, 0).otherwise(1)).withColumn("visit", F.sum("_new").over(by_time))
    products = seen.where("product is not null").select("client", "slot", "product") \
        .join(slots.select("client", "slot", "visit"), ["client", "slot"]) \
        .select("client", "visit", "product").distinct().groupBy("client", "visit").agg(F.count(F.lit(1)).alias("products"))
    return slots.groupBy("client", "visit").agg(
        F.min("first").alias("visit_start"), F.max("last").alias("visit_end"), F.sum("hits").alias("hits"),
        F.sum("order_attempts").alias("order_attempts")).join(products, ["client", "visit"], "left").select(
        "client", "visit_start", "visit_end", "hits", F.coalesce("products", F.lit(0)).cast("bigint").alias("products"), "order_attempts")
