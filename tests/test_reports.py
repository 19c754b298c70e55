"""Lead status changes, order confirmations and the sales report, on whole tables and by hand."""

import datetime as dt

from pyspark.sql import functions as F

from bloomcart.operators import leads, reports
from bloomcart.plans import settlement
from bloomcart.sources import TableSet


def test_last_valid_edit_decides_a_leads_status(spark):
    stored = spark.createDataFrame([(1, "new"), (2, "new"), (3, "new")], "request_id long, status string")
    edits = leads.checked_lead_edits(spark.createDataFrame(
        [(5, 1, "won"), (4, 1, "lost"), (4, 1, "lost"), (6, 1, "Won"), (7, 2, None), (8, 9, "quoted")], "seq long, lead_id long, status string"))
    assert {tuple(r) for r in leads.apply_lead_edits(stored, edits).collect()} == {
        (1, True, "won", 2), (2, True, "new", 0), (3, True, "new", 0), (9, False, None, 1)}


def test_lead_snapshot_is_written(spark, data_dir, tmp_path):
    outcome = settlement.update_lead_status(spark, f"{data_dir}/odd", f"{tmp_path}/out")
    written = spark.read.parquet(f"{tmp_path}/out/leads").select("request_id", "status").collect()
    assert sorted(map(tuple, written)) == sorted((r.request_id, r.status) for r in outcome.collect() if r.found)
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() > 0


def test_confirmations_cover_every_order(spark, data_dir):
    t = TableSet(spark, f"{data_dir}/sf0.001")
    rows = settlement.order_confirmation(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == t.shop_orders.count()
    known = t.order_lines.join(t.shop_orders.select(F.col("id").alias("order_id")), "order_id", "left_semi").count()
    assert sum(len(r.lines) for r in rows) == known
    assert all(r.failed == (r.status_label in ("Anulată", "Rambursată")) for r in rows)


def test_monthly_sales_by_hand(spark):
    at = dt.datetime(2026, 3, 5)
    settled = spark.createDataFrame([("a", "paid"), ("b", "cancelled"), ("c", "shipped")], "order_id string, status string")
    orders = spark.createDataFrame([(x, at) for x in "abc"], "id string, created_at timestamp")
    lines = spark.createDataFrame([("a", 1, 2, 20), ("a", 1, 1, 9), ("c", 2, 1, 29), ("b", 1, 9, 900), ("c", 3, 1, 5), ("c", 7, 1, 1), ("z", 1, 1, 1)],
                                  "order_id string, product_id long, quantity int, line_cents long")
    products = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "id long, category_id long")
    categories = spark.createDataFrame([(1, "baloane")], "id long, slug string")
    month = dt.date(2026, 3, 1)
    assert {tuple(r) for r in reports.monthly_sales(settled, orders, lines, products, categories).collect()} == {
        (month, 1, "baloane", 1, 3, 29, 1), (month, 2, "baloane", 1, 1, 29, 1), (month, 3, "baloane", 1, 1, 5, 3), (month, 7, None, 1, 1, 1, 1)}
