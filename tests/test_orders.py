import datetime as dt
import random

from pyspark.sql import functions as F

from bloomcart.operators import orders as O
from shop_rows import T0, product, products_df

LINE_SCHEMA = "request_id bigint, line_no int, product_id bigint, quantity int, order_failure string, is_addon boolean"


def sequential(requests, stock):
    """Plain model: check requests one at a time in arrival order."""
    left = dict(stock)
    out = {}
    for rid, demand in requests:
        ok = all(q <= left[p] for p, q in demand.items())
        if ok:
            for p, q in demand.items():
                left[p] -= q
        out[rid] = ok
    return out, left


def allocate(spark, requests, stock, addon_only=()):
    lines, reqs = [], []
    for i, (rid, demand) in enumerate(requests):
        reqs.append((rid, T0 + dt.timedelta(seconds=i)))
        for n, (p, q) in enumerate(demand.items()):
            lines.append((rid, n, p, q, None, False))
    for rid in addon_only:
        reqs.append((rid, T0))
        lines.append((rid, 0, 999, 1, None, True))
    priced = spark.createDataFrame(lines, LINE_SCHEMA)
    req = spark.createDataFrame(reqs, "request_id bigint, ts timestamp")
    prods = products_df(spark, [product(p, stock=s) for p, s in stock.items()])
    decisions, remaining = O.allocate_stock(priced, req, prods)
    return ({r.request_id: r.accepted for r in decisions.collect()},
            {r.product_id: r.remaining for r in remaining.collect()})


def test_allocation_examples(spark):
    got, left = allocate(spark, [(1, {1: 5}), (2, {1: 7}), (3, {1: 3})], {1: 8})
    assert got == {1: True, 2: False, 3: True} and left == {1: 0}
    got, left = allocate(spark, [(1, {1: 6})], {1: 5}, addon_only=[9])
    assert got == {1: False, 9: True} and left == {1: 5}


def test_allocation_equals_sequential_rule(spark):
    rnd = random.Random(7)
    stock = {p: rnd.randint(0, 12) for p in range(1, 6)}
    requests = [(rid, {p: rnd.randint(1, 6) for p in rnd.sample(range(1, 6), rnd.randint(1, 3))})
                for rid in range(1, 80)]
    expect, left = sequential(requests, stock)
    got, remaining = allocate(spark, requests, stock)
    assert got == expect
    assert remaining == left and min(remaining.values()) >= 0


def test_allocation_of_a_long_contested_queue(spark):
    rnd = random.Random(5)
    requests = [(rid, {1: rnd.randint(1, 9)} | ({2: rnd.randint(1, 3)} if rnd.random() < 0.3 else {}))
                for rid in range(1, 5_001)]
    stock = {1: 15_000, 2: 1_000}
    assert allocate(spark, requests, stock) == sequential(requests, stock)


def test_shipping_and_totals(spark):
    lines = spark.createDataFrame([(1, 49999, None), (2, 50000, None), (3, 0, None), (4, 10, "unavailable")],
                                  "request_id bigint, line_cents bigint, order_failure string")
    got = {r.request_id: (r.shipping_cents, r.total_cents) for r in O.order_totals(lines).collect()}
    assert got == {1: (2500, 52499), 2: (0, 50000), 3: (2500, 2500)}


def test_order_number_is_never_cut(spark):
    df = spark.createDataFrame([(7, dt.datetime(2026, 3, 9, 23, 59))], "request_id bigint, ts timestamp")
    n = df.select(O.order_number(F.col("ts"), F.lit(12345), F.col("request_id"), "test").alias("n")).first().n
    assert n.startswith("CMD-20260309-12345-") and len(n.split("-")[-1]) == 4
    n = df.select(O.order_number(F.col("ts"), F.lit(7), F.col("request_id"), "test").alias("n")).first().n
    assert n.split("-")[2] == "0007"
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Bucharest")
    try:  # 23:59 UTC is already the next day there
        late = spark.sql("SELECT timestamp'2026-03-09 23:59:00 UTC' AS ts")
        assert late.select(O.order_number(F.col("ts"), F.lit(1), F.lit(1), "").alias("n")).first().n.startswith("CMD-20260309-")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


EV_SCHEMA = ("visitor_id string, seq bigint, ts timestamp, action string, product_id bigint, qty int, "
             "price_cents bigint, stock int, is_addon boolean")


def test_cart_replay(spark):
    ev = [("v1", 1, T0, "add", 1, 4, 1000, 5, False), ("v1", 2, T0, "add", 1, 4, 1000, 5, False),
          ("v1", 3, T0, "change", 1, -1, None, None, None), ("v1", 3, T0, "change", 1, -1, None, None, None),
          ("v1", 4, T0, "add", 2, 1, 0, 3, False), ("v1", 5, T0, "add", 3, 150, 200, None, True),
          ("v1", 6, T0, "set", 9, 2, None, None, None), ("v1", 7, T0, "fav", 1, None, None, None, None),
          ("v2", 1, T0, "add", 1, 2, 1000, 5, None), ("v2", 2, T0, "clear", None, None, None, None, None),
          ("v2", 3, T0, "add", 4, 1, 500, 0, False), ("v2", 4, T0, "set", 4, 3, None, None, None)]
    got = {(r.visitor_id, r.product_id): (r.qty, r.line_cents, r.items, r.subtotal_cents)
           for r in O.replay_carts(spark.createDataFrame(ev, EV_SCHEMA)).collect()}
    assert got == {("v1", 1): (4, 4000, 103, 23800), ("v1", 3): (99, 19800, 103, 23800),
                   ("v2", 4): (1, 500, 1, 500)}


def test_favourites_toggle(spark):
    ev = [("v", 1, T0, "fav", 1, None, None, None, None), ("v", 2, T0, "fav", 1, None, None, None, None),
          ("v", 3, T0, "fav", 2, None, None, None, None), ("v", 3, T0, "fav", 2, None, None, None, None),
          ("v", 4, T0, "fav", None, None, None, None, None)]
    got = [(r.visitor_id, r.product_id) for r in O.replay_favorites(spark.createDataFrame(ev, EV_SCHEMA)).collect()]
    assert got == [("v", 2)]


def test_addon_lines(spark):
    purchases = spark.createDataFrame([("v", 1, 50, 3), ("v", 2, 50, 0)], "visitor_id string, seq bigint, product_id bigint, qty int")
    offered = spark.createDataFrame([(50, 1, 1), (50, 50, 2), (50, 4, 3)], "product_id bigint, addon_id bigint, rank int")
    p = products_df(spark, [product(1, slug="addon-heliu-standard", is_addon=True),
                            product(4, slug="addon-felicitare", is_addon=True), product(50)])
    got = sorted((r.line_no, r.product_id, r.quantity) for r in O.expand_addon_lines(purchases, offered, p).collect())
    assert got == [(0, 50, 3), (1, 1, 3), (2, 4, 1)]


def test_snippet(spark):
    df = spark.createDataFrame([("",), ("scurt",), ("x" * 51,), ("😀" * 30,)], "message string")
    got = [r.s for r in df.select(O.message_snippet().alias("s")).collect()]
    assert got == ["—", "scurt", "x" * 50 + "…", "😀" * 25 + "…"]


def test_running_sums_split_a_hot_key(spark):
    rnd = random.Random(3)
    rows = [(1 if rnd.random() < 0.7 else rnd.randint(2, 4), T0 + dt.timedelta(seconds=rnd.randint(0, 500)), rid,
             rnd.randint(1, 9)) for rid in range(1, 400)]
    df = spark.createDataFrame(rows, "product_id bigint, ts timestamp, request_id bigint, qty bigint")
    sliced = df.repartitionByRange(16, "product_id", "ts", "request_id").withColumn("_slice", F.spark_partition_id())
    assert sliced.filter("product_id = 1").select("_slice").distinct().count() > 4  # the hot key spans many slices
    got = {r.request_id: r.before for r in O.running_before(sliced, "product_id", ["ts", "request_id"],
                                                            {"before": F.col("qty")}).collect()}
    expect, seen = {}, {}
    for p, ts, rid, q in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        expect[rid] = seen.get(p, 0)
        seen[p] = seen.get(p, 0) + q
    assert got == expect
