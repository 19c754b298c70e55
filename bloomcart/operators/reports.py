"""What customers and the back office read about stored orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Status as customers read it; a pending card order awaits its payment instead.
STATUS_LABELS = {
    "pending": "Înregistrată",
    "paid": "Plătită ✓",
    "processing": "În pregătire",
    "shipped": "Expediată",
    "delivered": "Livrată",
    "cancelled": "Anulată",
    "refunded": "Rambursată",
}
AWAITING_PAYMENT = "În așteptarea confirmării plății"
SOLD_STATUSES = ("paid", "processing", "shipped", "delivered")
CONFIRMED_LINES = "array<struct<name:string,quantity:int,unit_cents:bigint,line_cents:bigint>>"


def order_confirmations(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """The confirmation of every stored order, with its lines as they were ordered. Whoever has the
    number can read it, so it holds no contact, address, billing or payment reference."""
    lines = order_lines.groupBy("order_id").agg(F.array_sort(F.collect_list(F.struct(
        "id", F.col("product_name").alias("name"), "quantity", "unit_cents", "line_cents"))).alias("_lines"))
    label = F.col("status")
    for status, text in STATUS_LABELS.items():
        label = F.when(F.col("status") == status, F.lit(text)).otherwise(label)
    label = F.when((F.col("status") == "pending") & (F.col("payment_method") == "card"), F.lit(AWAITING_PAYMENT)).otherwise(label)
    shown = F.transform("_lines", lambda x: F.struct(x["name"].alias("name"), x["quantity"].alias("quantity"),
                                                     x["unit_cents"].alias("unit_cents"), x["line_cents"].alias("line_cents")))
    return shop_orders.withColumnRenamed("id", "order_id").join(lines, "order_id", "left").select(
        "order_id", "order_number", label.alias("status_label"), F.col("status").isin("cancelled", "refunded").alias("failed"),
        "payment_method", "created_at", "subtotal_cents", "shipping_cents", "total_cents", "delivery_date", "delivery_slot",
        "gift_message", F.coalesce(shown, F.array()).cast(CONFIRMED_LINES).alias("lines"))


def monthly_sales(settled: DataFrame, shop_orders: DataFrame, order_lines: DataFrame, products: DataFrame,
                  categories: DataFrame) -> DataFrame:
    """Orders, units and revenue of every product and month, over orders whose settled status counts as
    sold, with the product's rank by revenue in its category that month."""
    created = F.to_timestamp_ntz(F.date_format(F.to_utc_timestamp("created_at", F.current_timezone()), "yyyy-MM-dd HH:mm:ss"))
    sold = settled.where(F.col("status").isin(*SOLD_STATUSES)).select("order_id") \
        .join(shop_orders.select(F.col("id").alias("order_id"), F.trunc(created.cast("date"), "month").alias("month")), "order_id")
    # An order's lines of one product are added up first, so that counting orders needs no distinct.
    per_order = order_lines.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("units"), F.sum("line_cents").alias("cents"))
    sales = per_order.join(sold, "order_id").groupBy("month", "product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("cents").alias("revenue_cents"))
    placed = products.select(F.col("id").alias("product_id"), F.col("category_id").alias("_category")) \
        .join(categories.select(F.col("id").alias("_category"), F.col("slug").alias("category")), "_category", "left")
    rank = F.rank().over(Window.partitionBy("month", "category").orderBy(F.desc("revenue_cents")))
    return sales.join(placed, "product_id", "left").select(
        "month", "product_id", "category", "orders", "units", "revenue_cents", rank.alias("category_rank"))
