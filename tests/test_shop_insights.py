"""Customers, visits, deliveries and forecasts, by hand and against plain Python. All rows are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from bloomcart.operators import customers, demand, links as L, visits
from bloomcart.plans import shop_insights
from bloomcart.sources import TableSet

T0 = dt.datetime(2026, 3, 1, 10, 0)


def test_linked_groups_follow_chains_and_hubs(spark):
    links = [(f"c{i}", f"c{i + 1}") for i in range(300)] + [("hub", f"h{i}") for i in range(300)] + [("x", "x"), ("y", "z"), ("z", "y")]
    draw = random.Random(1)
    links += [(f"r{draw.randrange(200)}", f"r{draw.randrange(200)}") for _ in range(120)]
    group = {node: {node} for link in links for node in link}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for node in group[b]:
                group[node] = group[a]
    found = {}
    rows = L.linked_groups(spark.createDataFrame(links, "a string, b string")).collect()
    for node, root in rows:
        found.setdefault(root, set()).add(node)
    assert len(rows) == len(group)
    assert {frozenset(g) for g in found.values()} == {frozenset(g) for g in group.values()}


def test_no_links_give_no_groups(spark):
    assert L.linked_groups(spark.createDataFrame([], "a string, b string")).count() == 0


def test_customers_share_an_email_or_a_phone(spark):
    orders = spark.createDataFrame([
        ("a", " Ana@Shop.test ", "0722 111 222", 100, T0), ("b", "other@shop.test", "+40722111222", 50, T0 + dt.timedelta(1)),
        ("c", "", "123", 7, T0), ("d", " ", "123", 7, T0)], "id string, customer_email string, customer_phone string, total_cents long, created_at timestamp")
    settled = spark.createDataFrame([("a", "paid"), ("b", "refunded"), ("c", "shipped"), ("d", "pending")], "order_id string, status string")
    leads = spark.createDataFrame([(5, "ana@shop.test", None, T0 - dt.timedelta(1)), (6, "OTHER@shop.test", "", T0)],
                                  "request_id long, email string, phone string, created_at timestamp")
    grouped = customers.grouped_records(customers.contact_records(orders, settled, leads))
    rows = {r.customer_id: tuple(r)[2:] for r in customers.customer_profiles(grouped).collect()}
    assert rows == {
        "lead:5": (["ana@shop.test", "other@shop.test"], ["722111222"], 2, 2, 100, T0 - dt.timedelta(1), T0 + dt.timedelta(1)),
        "order:c": ([], [], 1, 0, 7, T0, T0), "order:d": ([], [], 1, 0, 0, T0, T0)}


def test_every_record_has_one_customer(spark, data_dir, tmp_path):
    rows = shop_insights.customer_profiles(spark, f"{data_dir}/odd", f"{tmp_path}/out").collect()
    records = spark.read.parquet(f"{tmp_path}/out/customer_records")
    assert records.count() == sum(r.orders + r.leads for r in rows)
    assert records.where("order_id is not null").count() == TableSet(spark, f"{data_dir}/odd").shop_orders.count()
    assert {r.customer_id for r in records.collect()} == {r.customer_id for r in rows}


def test_visits_end_after_a_longer_pause(spark):
    half = dt.timedelta(minutes=30)
    log = [("a", T0 + half, "get", "/API/products/Rose/?x=1"), ("a", T0, "GET", "/api/products/rose"), ("a", T0, "GET", "/api/products/rose"),
           ("a", T0 + 2 * half, "POST", "/api/orders/"), ("a", T0 + 2 * half, "POST", "/api/orders/quote"), ("a", T0 + 2 * half, "GET", "/api/products/facets"),
           ("a", T0 + 3 * half + dt.timedelta(microseconds=1), "GET", "/api/products/facets2"), ("A", T0, "GET", "/api/products//"),
           ("A", T0, "GET", "/api/products/x/y"), ("A", T0, "POST", "/api/products/x")]
    found = visits.site_visits(spark.createDataFrame(log, "client string, ts timestamp, method string, path string"))
    after = T0 + 3 * half + dt.timedelta(microseconds=1)
    assert sorted(map(tuple, found.collect())) == [("A", T0, T0, 3, 0, 0), ("a", T0, T0 + 2 * half, 6, 1, 1), ("a", after, after, 1, 1, 0)]


def test_a_log_read_in_one_piece_is_dealt_to_many_tasks(spark):
    log = spark.range(0, 20_000, 1, 1).select(
        F.concat(F.lit("c"), "id").alias("client"), F.timestamp_seconds("id").alias("ts"), F.lit("GET").alias("method"), F.lit("/").alias("path"))
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    for name, size in sizes.items():
        spark.conf.set(name, size)
    try:
        rows = [len(part) for part in visits.dealt_hits(log).rdd.glom().collect()]
    finally:
        for name in sizes:
            spark.conf.unset(name)
    assert sum(rows) == 20_000 and max(rows) < 5_000


def test_open_orders_are_scheduled(spark):
    day = dt.date(2026, 5, 1)
    orders = spark.createDataFrame([("a", day, "10-12", "card"), ("b", day, "10-12", "cod"), ("c", day, "10-12", "card"), ("d", None, None, "cod"), ("e", None, None, "card")],
                                   "id string, delivery_date date, delivery_slot string, payment_method string")
    settled = spark.createDataFrame([("a", "paid"), ("b", "pending"), ("c", "pending"), ("d", "processing"), ("e", "paid")], "order_id string, status string")
    lines = spark.createDataFrame([("a", 1, 2), ("a", 1, 1), ("b", 1, 4), ("c", 1, 8), ("d", 9, 1), ("e", 9, 1), ("gone", 9, 5)],
                                  "order_id string, product_id long, quantity int")
    assert {tuple(r) for r in demand.delivery_schedule(settled, orders, lines).collect()} == {(day, "10-12", 1, 2, 7), (None, None, 9, 2, 2)}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_is_about_as_good_as_the_last_mean_or_better(spark, data_dir, folder):
    t = TableSet(spark, f"{data_dir}/{folder}")
    rows = shop_insights.forecast_demand(spark, f"{data_dir}/{folder}").toPandas()
    first = rows.day.min()
    before = t.order_lines.join(t.shop_orders.select(F.col("id").alias("order_id"), demand.utc_day("created_at").alias("day")), "order_id") \
        .join(t.products.select(F.col("id").alias("product_id"), "category_id"), "product_id") \
        .where((F.col("day") < first) & (F.col("day") >= first - dt.timedelta(28))).groupBy("category_id").agg((F.sum("quantity") / 28).alias("mean")).toPandas()
    mean = rows.category_id.map(before.set_index("category_id")["mean"]).fillna(0)
    assert (rows.groupby("category_id").size() == 28).all()
    assert (rows.forecast_units - rows.actual_units).abs().sum() <= 1.1 * (mean - rows.actual_units).abs().sum()


def test_later_sales_change_no_forecast(spark, data_dir):
    t = TableSet(spark, f"{data_dir}/sf0.001")
    plain = demand.forecast_demand(t.order_lines, t.shop_orders, t.products)
    first = plain.agg(F.min("day")).first()[0]
    late = t.shop_orders.where(demand.utc_day("created_at") >= F.lit(first)).select(F.col("id").alias("order_id"), F.lit(True).alias("late"))
    changed = t.order_lines.join(late, "order_id", "left").withColumn("quantity", F.when(F.col("late"), 50).otherwise(F.col("quantity")))
    forecasts = [{(r.category_id, r.day): r.forecast_units for r in rows.collect()}
                 for rows in (plain, demand.forecast_demand(changed, t.shop_orders, t.products))]
    assert forecasts[0] == forecasts[1]


def test_no_orders_give_no_forecast(spark, data_dir):
    t = TableSet(spark, f"{data_dir}/sf0.001")
    assert demand.forecast_demand(t.order_lines, t.shop_orders.limit(0), t.products).count() == 0
