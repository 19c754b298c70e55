"""Reports that help the shop to sell, prepare and buy, over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bloomcart.operators import customers, demand, ingest, payments, visits
from bloomcart.plans.settlement import replay
from bloomcart.session import scratch_path
from bloomcart.sources import TableSet
from bloomcart.sources.tables import write_snapshots


def _settled(t: TableSet) -> DataFrame:
    return payments.settled_orders(replay(t.shop_orders, t.payment_log, t.admin_events))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three products most often bought with each visible product."""
    t = TableSet(spark, tables_dir)
    return demand.bought_together(t.order_lines, t.products)


def delivery_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products to prepare for each delivery date and slot, after payments and cancellations."""
    t = TableSet(spark, tables_dir)
    return demand.delivery_schedule(_settled(t), t.shop_orders, t.order_lines)


def forecast_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold and forecast for each category on the last 28 days."""
    t = TableSet(spark, tables_dir)
    return demand.forecast_demand(t.order_lines, t.shop_orders, t.products)


def site_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of every client, told from the access log."""
    return visits.site_visits(TableSet(spark, tables_dir).access_log)


def customer_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per customer with contacts, number of orders and quote requests, and spending.

    Writes it as ``customers``, and the customer of every order and quote request as ``customer_records``."""
    t = TableSet(spark, tables_dir)
    out_dir = out_dir or scratch_path(spark, "customers")
    grouped = write_snapshots(spark, out_dir, {"grouped": customers.grouped_records(customers.contact_records(
        t.shop_orders, _settled(t), ingest.ingest_leads(t.lead_requests)))})["grouped"]
    profiles = write_snapshots(spark, out_dir, {"customers": customers.customer_profiles(grouped)})["customers"]
    write_snapshots(spark, out_dir, {"customer_records": grouped.select("group", "order_id", "request_id").join(
        profiles.select("group", "customer_id"), "group").select("customer_id", "order_id", "request_id")})
    return profiles.drop("group")
