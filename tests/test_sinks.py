"""Written outputs: checkout batches rewrite identically, sitemap and JSON-LD files, and the
lead intake on a stream."""

import glob
import json
import os
import re
import tempfile

from pyspark.sql import functions as F

from bloomcart.operators import ingest
from bloomcart.plans.catalog_maintenance import normalize_product_feed
from bloomcart.plans.checkout import allocate_stock, place_orders, validate_orders
from bloomcart.sources import TableSet
from shop_rows import T0


def test_checkout_rerun_writes_the_same_orders(spark, data_dir, tmp_path):
    folder, out = os.path.join(data_dir, "sf0.001"), str(tmp_path / "out")
    outcomes = place_orders(spark, folder, out)
    first = sorted(map(tuple, spark.read.parquet(f"{out}/orders").collect()))
    assert place_orders(spark, folder, out).count() == outcomes.count()
    place_orders(spark, folder, f"{tmp_path}/again")
    again = spark.read.parquet(f"{tmp_path}/again/orders")
    assert sorted(map(tuple, again.collect())) == first and len(first) == outcomes.where("outcome = 'accepted'").count() > 0
    assert again.select("order_number").distinct().count() == len(first)

    items, stored = spark.read.parquet(f"{out}/order_items"), TableSet(spark, folder).products
    assert items.select("order_id").distinct().count() == len(first)
    sold = items.join(stored.where("not is_addon").select(F.col("id").alias("product_id")), "product_id").agg(F.sum("quantity")).first()[0]
    left = spark.read.parquet(f"{out}/products")
    assert left.columns == stored.columns and left.where("stock < 0").count() == 0
    assert stored.agg(F.sum("stock")).first()[0] - left.agg(F.sum("stock")).first()[0] == sold
    assert spark.read.parquet(f"{out}/quarantine").count() == outcomes.where("outcome = 'invalid'").count()
    cash = spark.read.parquet(f"{out}/orders").where("payment_method = 'cod'").count()
    assert spark.read.parquet(f"{out}/outbox").count() == 3 * cash > 0


def test_steps_of_the_checkout_write_their_tables(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    checked = validate_orders(spark, folder, f"{tmp_path}/a")
    aside = spark.read.parquet(f"{tmp_path}/a/quarantine")
    assert aside.count() == checked.where("status = 'invalid'").count() > 0 and aside.where("size(errors) = 0").count() == 0
    decisions = allocate_stock(spark, folder, f"{tmp_path}/b")
    stock = spark.read.parquet(f"{tmp_path}/b/stock")
    assert decisions.count() > 0 and stock.where("remaining != stock - allocated or remaining < 0").count() == 0
    assert stock.count() == TableSet(spark, folder).products.count()
    rows = normalize_product_feed(spark, folder, f"{tmp_path}/c")
    assert spark.read.parquet(f"{tmp_path}/c/quarantine").count() == rows.where("not valid").count() > 0


def test_leads_accept_a_stream(spark):
    schema = ("request_id bigint, ts timestamp, name string, email string, phone string, eventDate string, "
              "eventType string, message string, website string")
    # Made-up quote requests for the test.
    rows = [(1, T0, "Ion", "ion@example.test", None, None, None, "salut", None),
            (1, T0, "Ion", "ion@example.test", None, None, None, "salut", None),
            (2, T0, "Ana", "ana@example.test", None, None, None, None, "bot")]
    src = tempfile.mkdtemp(prefix="leads-")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(src, "p0"))
    stream = spark.readStream.schema(schema).parquet(src + "/*")
    q = (ingest.ingest_leads(stream).writeStream.format("memory").queryName("leads_stream")
         .option("checkpointLocation", tempfile.mkdtemp(prefix="leads-ckpt-")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = [(r.request_id, r.status) for r in spark.sql("select * from leads_stream").collect()]
    assert got == [(1, "new")]
