"""Odd values that once broke or bent a whole job. All texts here are made up for the tests."""

import json
import random

from pyspark.sql import functions as F

from bloomcart.operators import catalog, ingest, maintenance, payments, slugs
from bloomcart.streaming import intake
from shop_rows import T0, categories_df, product, products_df


def notification(status, amount="12"):
    return json.dumps({"order": {"orderID": "CMD-1"}, "payment": {"ntpID": "n", "status": status, "amount": amount}})


def test_payment_bodies_are_read_strictly(spark):
    bodies = [notification("3"), notification(3000000000), notification("5d"), notification("3", "NaN"), notification("3", "12d"),
              notification("3").replace('"', "'"), notification("3") + " trailing", "", "{"]
    log = spark.createDataFrame([(i, T0, body) for i, body in enumerate(bodies)], "event_id long, ts timestamp, body string")
    rows = {r.event_id: r for r in payments.parse_payment_events(log).collect()}
    assert [rows[i].code for i in range(9)] == [3, None, None, 3, 3, None, None, None, None]
    assert [rows[i].amount_cents for i in (0, 3, 4)] == [1200, None, None]
    assert [rows[i].accepted for i in range(9)] == [True] * 5 + [False] * 4


def test_every_failing_item_is_reported(spark):
    row = spark.createDataFrame([([(1, 1)] * 50 + [(1, 0)],)], "items array<struct<productId:bigint,quantity:int>>")
    assert row.select(ingest._item_errors()).first()[0] == ["items", "items.50.quantity"]


def test_a_row_may_keep_its_own_slug(spark):
    existing = spark.createDataFrame([("x", 1), ("x-2", 2), ("x-3", 3)], "slug string, owner long")
    incoming = spark.createDataFrame([(1, "x", None), (2, "x", 2)], "seq long, text string, owner long")
    assert {r.seq: r.slug for r in slugs.assign_slugs(incoming, existing).collect()} == {1: "x-4", 2: "x-2"}


def test_block_order_of_a_large_table(spark):
    names = list(range(60_000))
    random.Random(1).shuffle(names)
    one = products_df(spark, [product(0, product_type="buchet")])
    rows = spark.createDataFrame([(i, f"{n:06d}") for i, n in enumerate(names)], "id long, name string")
    products = rows.join(one.drop("id", "name")).select(*one.columns)
    ordered = maintenance.block_sort_order(products, categories_df(spark), "florarie", {"buchet": 100}, 0).collect()
    assert len(ordered) == 60_000 and all(r.sort_order == 101 + names[r.id] for r in ordered)


def test_a_type_of_spaces_is_kept(spark):
    shown = catalog.product_view(products_df(spark, [product(1, product_type="  "), product(2, product_type="")]), categories_df(spark))
    assert {r.id: r.product_type for r in shown.collect()} == {1: "  ", 2: None}


def test_intake_takes_batches_in_any_order_and_from_a_uri(spark, data_dir, tmp_path):
    requests = spark.read.parquet(f"{data_dir}/sf0.001/order_requests.parquet")
    requests.repartition(4, F.xxhash64("request_id")).write.parquet(f"{tmp_path}/requests.parquet")
    for _ in range(2):  # the second run goes on from the first one's checkpoint and finds nothing new
        intake.start_intake(spark, f"file://{tmp_path}/requests.parquet", requests.schema, f"{tmp_path}/out",
                            f"{tmp_path}/checkpoint", max_files_per_trigger=1).awaitTermination()
    decided = intake.intake_decisions(spark, f"{tmp_path}/out")
    assert decided.count() == requests.select("request_id").distinct().count()
