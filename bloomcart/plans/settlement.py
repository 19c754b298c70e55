"""Settlement: payment notifications and back-office edits applied to stored orders.

parse -> reconcile -> fold per order -> final orders, transitions, restocks and messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomcart.operators import ingest, leads, orders, payments, reports
from bloomcart.plans.checkout import checkout
from bloomcart.session import checkpoint_root, scratch_path
from bloomcart.sources import TableSet
from bloomcart.sources.tables import write_snapshot, write_snapshots


def replay(shop_orders: DataFrame, payment_log: DataFrame, admin_events: DataFrame) -> DataFrame:
    """Every stored order folded over its events (state plus the applied-event log)."""
    valid_admin = ingest.validate_admin_changes(admin_events)
    events = payments.order_events(payment_log, admin_events, shop_orders, valid_admin)
    return payments.replay_orders(shop_orders, events)


def paid_messages(replayed: DataFrame, shop_orders: DataFrame, order_lines: DataFrame,
                  admin_email: str) -> DataFrame:
    """Messages for orders that a payment notification marked paid."""
    paid = payments.status_transitions(replayed).filter(
        (F.col("source") == "payment") & (F.col("to_status") == "paid")).select("order_id").distinct()
    o = shop_orders.join(paid.withColumnRenamed("order_id", "id"), "id", "left_semi").select(
        F.col("id").alias("order_id"), "order_number", "customer_email", "total_cents")
    lines = order_lines.select("order_id", F.col("id").alias("line_order"), "product_name", "quantity", "line_cents")
    return payments.order_messages(o, lines, "plată confirmată", admin_email)


# ---------------------------------------------------------------- jobs over a tables folder

def _replayed(t: TableSet) -> DataFrame:
    return replay(t.shop_orders, t.payment_log, t.admin_events)


def parse_payment_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed payment notifications."""
    return payments.parse_payment_events(TableSet(spark, tables_dir).payment_log)


def reconcile_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid notifications compared with stored order totals."""
    t = TableSet(spark, tables_dir)
    return payments.reconcile_payments(t.payment_log, t.shop_orders)


def validate_admin_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checked back-office order edits."""
    return ingest.validate_admin_changes(TableSet(spark, tables_dir).admin_events)


def settle_payments(spark: SparkSession, tables_dir: str, admin_email: str = "admin@shop.example",
                    out_dir: str | None = None) -> DataFrame:
    """Final status, payment fields, AWB and restock count of every stored order.

    Writes the replayed orders once and derives from them the next ``shop_orders`` and ``products``,
    the ``status_changes`` and the messages of newly paid orders (``outbox``)."""
    t = TableSet(spark, tables_dir)
    out_dir = out_dir or scratch_path(spark, "settlement")
    replayed = write_snapshots(spark, out_dir, {"replayed": _replayed(t)})["replayed"]
    settled, changes = payments.settled_orders(replayed), payments.status_transitions(replayed)
    final = settled.drop("restock_count").withColumnRenamed("order_id", "id")
    write_snapshots(spark, out_dir, {
        "shop_orders": t.shop_orders.drop("status", "paid_at", "payment_ref", "awb").join(final, "id").select(
            *t.shop_orders.columns),
        "products": orders.with_stock(t.products, payments.restock(changes, t.order_lines, t.products)),
        "status_changes": changes,
        "outbox": paid_messages(replayed, t.shop_orders, t.order_lines, admin_email)})
    return settled


def replay_order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every applied status or AWB change, with restock marks."""
    return payments.status_transitions(_replayed(TableSet(spark, tables_dir)))


def restock(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Units returned to stock by cancellations and refunds, per product. Writes ``restocked`` and the next
    ``products``."""
    t = TableSet(spark, tables_dir)
    out_dir = out_dir or scratch_path(spark, "restock")
    back = write_snapshots(spark, out_dir, {"restocked": payments.restock(
        payments.status_transitions(_replayed(t)), t.order_lines, t.products)})["restocked"]
    write_snapshots(spark, out_dir, {"products": orders.with_stock(t.products, back)})
    return back


def stock_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock per product after a checkout batch and the restocks of settled orders."""
    t = TableSet(spark, tables_dir)
    checkpoint_root(spark)
    valid = ingest.validate_orders(t.order_requests).checkpoint(eager=True).where("status = 'valid'")
    _, stock = orders.allocate_stock(orders.price_order_lines(valid, t.products), valid, t.products)
    back = payments.restock(payments.status_transitions(_replayed(t)), t.order_lines, t.products)
    j = stock.join(back.select("product_id", "restocked_units"), "product_id")
    return j.select("product_id", "allocated", F.col("restocked_units").alias("restocked"),
                    (F.col("stock") - F.col("allocated") + F.col("restocked_units")).cast("bigint").alias("stock"))


def payment_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charge requests for pending card orders."""
    t = TableSet(spark, tables_dir)
    return payments.payment_requests(t.shop_orders, t.order_lines)


def notification_outbox(spark: SparkSession, tables_dir: str, admin_email: str = "admin@shop.example") -> DataFrame:
    """Messages due: accepted cash orders, orders a payment marked paid, and stored leads."""
    t = TableSet(spark, tables_dir)
    placed = checkout(t.order_requests, t.products, salt="test", admin_email=admin_email).messages
    paid = paid_messages(_replayed(t), t.shop_orders, t.order_lines, admin_email)
    leads = payments.lead_messages(ingest.ingest_leads(t.lead_requests), admin_email)
    return placed.unionByName(paid).unionByName(leads)


def order_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored order with its lines."""
    t = TableSet(spark, tables_dir)
    return orders.order_details(t.shop_orders, t.order_lines)


def list_orders(spark: SparkSession, tables_dir: str, status: str | None = "pending", q: str | None = "ana",
                page: int = 1, page_size: int = 50) -> DataFrame:
    """Back-office order list (default: pending orders matching 'ana', first page)."""
    t = TableSet(spark, tables_dir)
    return orders.list_orders(t.shop_orders, t.order_lines, status=status, q=q, page=page, page_size=page_size)


def ingest_leads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored leads from the quote requests. Writes ``leads`` and ``quarantine``, the invalid requests."""
    requests = TableSet(spark, tables_dir).lead_requests
    invalid = ingest.check_leads(requests).where("status = 'invalid'").select("request_id", "errors")
    return write_snapshots(spark, out_dir or scratch_path(spark, "leads"), {
        "leads": ingest.ingest_leads(requests), "quarantine": invalid})["leads"]


def list_leads(spark: SparkSession, tables_dir: str, status: str | None = "new", page: int = 1,
               page_size: int = 50) -> DataFrame:
    """Back-office lead list (default: new leads, first page)."""
    leads = ingest.ingest_leads(TableSet(spark, tables_dir).lead_requests)
    return orders.list_leads(leads, status=status, page=page, page_size=page_size)


def replay_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final browser cart lines."""
    return orders.replay_carts(TableSet(spark, tables_dir).visitor_events)


def replay_favorites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current favourites of every visitor."""
    return orders.replay_favorites(TableSet(spark, tables_dir).visitor_events)


def update_lead_status(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the back office's status changes to the stored leads and report each lead's outcome.

    Writes the next leads snapshot to ``<out_dir>/leads`` and the edits with an unknown status to
    ``<out_dir>/quarantine``; ``out_dir`` is by default a new folder beside the checkpoints."""
    t = TableSet(spark, tables_dir)
    out_dir = out_dir or scratch_path(spark, "lead-status")
    stored, edits = ingest.ingest_leads(t.lead_requests), leads.checked_lead_edits(t.lead_edits)
    outcome = leads.apply_lead_edits(stored, edits)
    statuses = outcome.where("found").select("request_id", "status")
    write_snapshot(stored.drop("status").join(statuses, "request_id").select(*stored.columns), f"{out_dir}/leads")
    write_snapshot(edits.where("not valid").drop("valid"), f"{out_dir}/quarantine")
    return outcome


def order_confirmation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The confirmation that customers see, for every stored order."""
    t = TableSet(spark, tables_dir)
    return reports.order_confirmations(t.shop_orders, t.order_lines)


def sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales of every product after payments, cancellations and refunds."""
    t = TableSet(spark, tables_dir)
    return reports.monthly_sales(payments.settled_orders(_replayed(t)), t.shop_orders, t.order_lines, t.products, t.categories)
