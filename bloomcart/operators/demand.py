"""What is bought together, what must be prepared, and what will be needed next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomcart.operators.catalog import visible
from bloomcart.operators.ordering import top_per_group
from bloomcart.session import checkpoint_root

OPEN_STATUSES = ("paid", "processing")
FORECAST_DAYS = 28
HISTORY_DAYS = 91
PRIOR_UNITS = 100  # units that a weekday must have sold before its own pattern weighs as much as none


def bought_together(order_lines: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """For each visible product the ``k`` others that share the most orders with it, lower ids first among equals.

    Each pair is counted once, and counts are added up before they are shuffled, so a product in a large share of all
    orders is no burden to one task."""
    baskets = order_lines.join(visible(products).select(F.col("id").alias("product_id")), "product_id", "left_semi") \
        .select("order_id", "product_id").distinct()
    pairs = baskets.join(baskets.toDF("order_id", "other_id"), "order_id") \
        .where("product_id < other_id").groupBy("product_id", "other_id").agg(F.count(F.lit(1)).alias("orders"))
    both = pairs.unionByName(pairs.select(F.col("other_id").alias("product_id"), F.col("product_id").alias("other_id"), "orders"))
    best = top_per_group(both, ["product_id"], [F.desc("orders"), F.col("other_id")], k)
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_all"))
    return best.join(sold, "product_id").select("product_id", F.col("rank").cast("int").alias("rank"), "other_id", "orders",
                                                (F.col("orders") / F.col("_all")).alias("share"))


def delivery_schedule(settled: DataFrame, shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders and units of every product to prepare for each delivery date and slot, of orders that are paid, in
    preparation, or pending and paid on delivery. Orders without date or slot are listed under null."""
    stored = shop_orders.select(F.col("id").alias("order_id"), "delivery_date", "delivery_slot", "payment_method")
    due = F.col("status").isin(*OPEN_STATUSES) | ((F.col("status") == "pending") & (F.col("payment_method") == "cod"))
    open_orders = settled.select("order_id", "status").join(stored, "order_id").where(due)
    # An order's lines of one product are added up first, so that counting orders needs no distinct.
    return order_lines.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("units")) \
        .join(open_orders, "order_id").groupBy("delivery_date", "delivery_slot", "product_id") \
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"))


def utc_day(at: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86_400).cast("int"))


def forecast_demand(order_lines: DataFrame, shop_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold and expected for each category on each of the last FORECAST_DAYS days, forecast from the days before.

    The forecast is the category's mean over the four weeks before, times how the weekday compares with others over
    HISTORY_DAYS. A weekday with few sales counts as an average one. Without any order there are no rows."""
    checkpoint_root(shop_orders.sparkSession)
    newest = F.lit(shop_orders.agg(F.max(utc_day("created_at"))).first()[0]).cast("date")
    start = F.date_sub(newest, FORECAST_DAYS - 1)
    age = F.date_diff(start, "day")  # 1 on the last day that may be learnt from
    since = F.timestamp_seconds(F.unix_date(F.date_sub(start, HISTORY_DAYS)) * 86_400)
    days = shop_orders.where(F.col("created_at") >= since).select(F.col("id").alias("order_id"), utc_day("created_at").alias("day"))
    daily = order_lines.select("order_id", "product_id", "quantity").join(days, "order_id") \
        .join(products.select(F.col("id").alias("product_id"), "category_id"), "product_id") \
        .groupBy("category_id", "day").agg(F.sum("quantity").alias("units")).checkpoint()

    past = daily.where(age >= 1).withColumn("weekday", F.weekday("day"))
    level = past.groupBy("category_id").agg(
        (F.sum(F.when(age <= FORECAST_DAYS, F.col("units")).otherwise(0)) / FORECAST_DAYS).alias("level"), (F.sum("units") / 7).alias("usual"))
    weekdays = past.groupBy("category_id", "weekday").agg(F.sum("units").alias("sold"))
    factor = (F.coalesce("sold", F.lit(0)) + PRIOR_UNITS) / (F.col("usual") + PRIOR_UNITS)
    return products.select("category_id").distinct() \
        .select("category_id", F.explode(F.sequence(start, newest)).alias("day")).withColumn("weekday", F.weekday("day")) \
        .join(daily, ["category_id", "day"], "left").join(level, "category_id", "left").join(weekdays, ["category_id", "weekday"], "left") \
        .select("category_id", "day", F.coalesce("units", F.lit(0)).cast("bigint").alias("actual_units"),
                F.coalesce(F.col("level") * factor, F.lit(0.0)).alias("forecast_units"))
