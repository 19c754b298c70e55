"""Checkout: from raw checkout requests to accepted orders, order items, stock and messages.

validate -> reprice -> allocate stock -> number and build orders. The same batch always yields
the same orders (numbers and ids derive from the request id, arrival order and a salt), so a
rerun after a failure rewrites identical rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomcart.operators import ingest, orders, payments
from bloomcart.session import checkpoint_root, scratch_path
from bloomcart.sources import TableSet
from bloomcart.sources.tables import write_snapshots


@dataclass
class CheckoutResult:
    outcomes: DataFrame      # one row per distinct request: outcome, reason, number, totals
    orders: DataFrame        # stored order rows of accepted requests
    items: DataFrame         # stored order item rows
    products: DataFrame      # the next products, with the stock that is left
    quarantine: DataFrame    # invalid requests with their field errors
    messages: DataFrame      # notifications of accepted cash orders


def checkout(order_requests: DataFrame, products: DataFrame, sequence_start: int = 1,
             salt: str = "", admin_email: str = "admin@shop.example") -> CheckoutResult:
    checkpoint_root(order_requests.sparkSession)
    # Checked requests feed pricing, allocation, numbering and outcomes: pin them once, which
    # also keeps the large rule expression out of every downstream plan.
    checked = ingest.validate_orders(order_requests).checkpoint(eager=True)
    valid = checked.filter(F.col("status") == "valid")
    # The repriced lines feed allocation, totals, items and outcomes: pin them once.
    priced = orders.price_order_lines(valid, products).checkpoint(eager=True)
    decisions, stock = orders.allocate_stock(priced, valid, products)
    totals = orders.order_totals(priced)
    accepted = valid.join(decisions.filter("accepted"), "request_id", "left_semi")
    # The orders feed items, outcomes and messages: pin them once.
    built = orders.build_orders(accepted, totals, sequence_start=sequence_start, salt=salt).checkpoint(eager=True)
    items = orders.order_items(built, priced)

    failure = priced.select("request_id", "order_failure").dropDuplicates(["request_id"])
    o = (checked.select("request_id", "status", "errors")
         .join(failure, "request_id", "left")
         .join(decisions, "request_id", "left")
         .join(built.select("request_id", "order_number", "subtotal_cents", "shipping_cents", "total_cents"),
               "request_id", "left"))
    outcome = (F.when(F.col("status") == "invalid", F.lit("invalid"))
               .when(F.col("status") == "spam", F.lit("spam"))
               .when(F.col("order_number").isNotNull(), F.lit("accepted"))
               .otherwise(F.lit("rejected")))
    reason = (F.when(F.col("status") == "invalid", F.array_join("errors", ","))
              .when(F.col("status") == "spam", F.lit("honeypot"))
              .when(F.col("order_failure").isNotNull(), F.col("order_failure"))
              .when(~F.coalesce(F.col("accepted"), F.lit(True)), F.lit("out_of_stock")))
    outcomes = o.select("request_id", outcome.alias("outcome"), reason.alias("reason"), "order_number",
                        "subtotal_cents", "shipping_cents", "total_cents")
    quarantine = checked.filter(F.col("status") == "invalid").select("request_id", "ts", "errors")
    cod = built.filter(F.col("payment_method") == "cod").select(
        F.col("id").alias("order_id"), "order_number", "customer_email", "total_cents")
    msg_lines = items.select("order_id", F.col("id").alias("line_order"), "product_name", "quantity", "line_cents")
    messages = payments.order_messages(cod, msg_lines, "confirmare", admin_email)
    left = stock.select("product_id", F.col("remaining").alias("stock"))
    return CheckoutResult(outcomes, built, items, orders.with_stock(products, left), quarantine, messages)


def write_checkout(result: CheckoutResult, out_dir: str) -> dict[str, DataFrame]:
    """Write every table of one checkout batch to ``<out_dir>/<table>``, each once, and return them as written.
    ``out_dir`` stands for the batch: rerunning a finished batch writes nothing, and the batch's orders are deterministic."""
    return write_snapshots(result.orders.sparkSession, out_dir, {
        "orders": result.orders, "order_items": result.items, "products": result.products, "quarantine": result.quarantine,
        "outbox": result.messages, "outcomes": result.outcomes})


# ---------------------------------------------------------------- jobs over a tables folder

def _checked_out(spark: SparkSession, tables_dir: str, out_dir: str | None, salt: str = "test") -> dict[str, DataFrame]:
    t = TableSet(spark, tables_dir)
    return write_checkout(checkout(t.order_requests, t.products, sequence_start=1, salt=salt), out_dir or scratch_path(spark, "checkout"))


def validate_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status and errors of every distinct checkout request. Writes ``checked`` and ``quarantine``, the invalid requests."""
    out_dir = out_dir or scratch_path(spark, "checked-orders")
    checked = write_snapshots(spark, out_dir, {"checked": ingest.validate_orders(TableSet(spark, tables_dir).order_requests).select(
        "request_id", "ts", "status", "errors")})["checked"]
    write_snapshots(spark, out_dir, {"quarantine": checked.where("status = 'invalid'").select("request_id", "ts", "errors")})
    return checked.drop("ts")


def price_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repriced lines of every valid checkout request."""
    t = TableSet(spark, tables_dir)
    valid = ingest.validate_orders(t.order_requests).filter(F.col("status") == "valid")
    return orders.price_order_lines(valid, t.products).drop("is_addon")


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of every priceable checkout request."""
    t = TableSet(spark, tables_dir)
    valid = ingest.validate_orders(t.order_requests).filter(F.col("status") == "valid")
    return orders.order_totals(orders.price_order_lines(valid, t.products))


def allocate_stock(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accept or reject every priceable request against opening stock. Writes ``decisions`` and ``stock``, what remains of
    each product."""
    t = TableSet(spark, tables_dir)
    # Checked requests are read for prices, arrival times and demand: pin them once, before the filter, which
    # would otherwise repeat the large rule expression.
    checkpoint_root(spark)
    valid = ingest.validate_orders(t.order_requests).checkpoint(eager=True).filter(F.col("status") == "valid")
    decisions, stock = orders.allocate_stock(orders.price_order_lines(valid, t.products), valid, t.products)
    return write_snapshots(spark, out_dir or scratch_path(spark, "allocated"), {"decisions": decisions, "stock": stock})["decisions"]


def build_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order rows of the accepted checkout requests. Writes the tables of the checkout, ``orders`` and ``order_items`` among them."""
    return _checked_out(spark, tables_dir, out_dir)["orders"].drop(
        "id", "company_reg_com", "company_address", "created_at", "updated_at")


def place_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outcome of every distinct checkout request. Writes ``orders``, ``order_items``, the next ``products``, ``quarantine``,
    the messages of cash orders (``outbox``) and ``outcomes``."""
    return _checked_out(spark, tables_dir, out_dir)["outcomes"]
