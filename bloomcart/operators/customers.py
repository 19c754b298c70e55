"""Which orders and quote requests belong to the same customer.

Records are linked by equal emails and equal phones, through any chain of others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomcart.functions.text import blank_to_null
from bloomcart.operators.links import linked_groups
from bloomcart.operators.reports import SOLD_STATUSES

PHONE_DIGITS = 9  # a number without its prefix for the country or for long distance


def contact_records(shop_orders: DataFrame, settled: DataFrame, leads: DataFrame) -> DataFrame:
    """One row per order and quote request with its comparable ``email`` and ``phone`` (null if they match nothing)
    and the cents that a sold order brought."""

    def contact(record: Column, order_id: Column, request_id: Column, email: str, phone: str, spent: Column) -> list[Column]:
        digits = F.regexp_replace(phone, "[^0-9]", "")
        return [record.alias("record"), order_id.alias("order_id"), request_id.alias("request_id"),
                F.lower(blank_to_null(email)).alias("email"),
                F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS))).alias("phone"),
                spent.cast("bigint").alias("spent_cents"), F.col("created_at")]

    sold = F.when(F.col("_status").isin(*SOLD_STATUSES), F.col("total_cents")).otherwise(0)
    orders = shop_orders.join(settled.select(F.col("order_id").alias("id"), F.col("status").alias("_status")), "id", "left").select(
        *contact(F.concat(F.lit("order:"), "id"), F.col("id"), F.lit(None).cast("bigint"), "customer_email", "customer_phone", sold))
    requests = leads.select(*contact(F.concat(F.lit("lead:"), F.col("request_id").cast("string")), F.lit(None).cast("string"),
                                     F.col("request_id"), "email", "phone", F.lit(0)))
    return orders.unionByName(requests)


def grouped_records(records: DataFrame) -> DataFrame:
    """``records`` with ``group``, which all records of a customer share. A record without a usable contact is alone."""
    email, phone = F.concat(F.lit("email:"), "email"), F.concat(F.lit("phone:"), "phone")
    keyed = records.withColumn("_contact", F.coalesce(email, phone))
    roots = linked_groups(records.where("email is not null and phone is not null").select(email.alias("a"), phone.alias("b")))
    return keyed.join(roots.toDF("_contact", "_root"), "_contact", "left") \
        .withColumn("group", F.coalesce("_root", "_contact", "record")).drop("_contact", "_root")


def customer_profiles(grouped: DataFrame) -> DataFrame:
    """One row per ``group`` with the customer's contacts, number of records, spending and first and last record."""
    return grouped.groupBy("group").agg(
        F.min("record").alias("customer_id"), F.sort_array(F.collect_set("email")).alias("emails"),
        F.sort_array(F.collect_set("phone")).alias("phones"), F.count("order_id").alias("orders"),
        F.count("request_id").alias("leads"), F.sum("spent_cents").alias("spent_cents"),
        F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"))
