import datetime as dt
import json
import random

from pyspark.sql import functions as F

from bloomcart.operators import ingest, payments as P
from bloomcart.plans import settlement
from bloomcart.sources.schemas import ORDER_LINES, SHOP_ORDERS
from shop_rows import T0


def body(order_id, status=None, amount=None, ref="ntp-1", drop_amount=False):
    pay = {"ntpID": ref, "status": status}
    if not drop_amount:
        pay["amount"] = amount
    return json.dumps({"order": {"orderID": order_id}, "payment": pay})


def log_df(spark, rows):
    return spark.createDataFrame(rows, "event_id bigint, ts timestamp, body string")


def test_parse_codes_and_amounts(spark):
    rows = [(2, T0, body("CMD-1_2", 5, 34.01)), (4, T0, body("CMD-1", "13", "12.5")), (6, T0, body("CMD-1", 9, None)),
            (8, T0, body("CMD-1", drop_amount=True)), (10, T0, "not json"), (12, T0, body("x" * 65, 3, 1)),
            (12, T0, body("x" * 65, 3, 1)), (14, T0, body("", 3, 1.005))]
    got = {r.event_id: r for r in P.parse_payment_events(log_df(spark, rows)).collect()}
    assert (got[2].order_number, got[2].outcome, got[2].amount_cents, got[2].code) == ("CMD-1", "paid", 3401, 5)
    assert (got[4].outcome, got[4].amount_cents) == ("pending", 1250)
    assert (got[6].outcome, got[6].amount_given) == ("failed", False)
    assert (got[8].outcome, got[8].code, got[8].amount_given) == ("failed", None, False)
    assert got[10].order_number is None and not got[10].accepted and got[10].outcome == "failed"
    assert not got[12].accepted and not got[14].accepted and got[14].amount_cents == 100
    assert len(got) == 7


def orders_df(spark, rows):
    """rows: (id, order_number, payment_method, status)"""
    full = []
    for oid, num, method, status in rows:
        r = dict(id=oid, order_number=num, customer_name="Ana Pop", customer_email="ana@example.test",
                 customer_phone="0722", ship_county="Cluj", ship_city="Cluj", ship_address="Str 1",
                 ship_postcode=None, notes=None, gift_message=None, delivery_date=None, delivery_slot=None,
                 payment_method=method, status=status, subtotal_cents=1000, shipping_cents=2500, total_cents=3500,
                 payment_ref=None, paid_at=None, awb=None, billing_type="person", company_name=None,
                 company_cui=None, company_reg_com=None, company_address=None, created_at=T0, updated_at=T0)
        full.append(tuple(r[c] for c in SHOP_ORDERS.names))
    return spark.createDataFrame(full, SHOP_ORDERS.struct)


def admin_df(spark, rows):
    return spark.createDataFrame(rows, "event_id bigint, ts timestamp, order_id string, status string, awb string")


def t(i):
    return T0 + dt.timedelta(minutes=i)


def replay(spark, orders, pay_rows, admin_rows):
    rep = settlement.replay(orders, log_df(spark, pay_rows), admin_df(spark, admin_rows))
    final = {r.order_id: r for r in P.settled_orders(rep).collect()}
    trans = sorted((r.order_id, r.event_id, r.source, r.from_status, r.to_status, r.restock)
                   for r in P.status_transitions(rep).collect())
    return final, trans


def test_status_replay_guards(spark):
    o = orders_df(spark, [("a", "CMD-A", "card", "pending"), ("b", "CMD-B", "card", "pending"),
                          ("c", "CMD-C", "cod", "pending"), ("d", "CMD-D", "cod", "pending"),
                          ("e", "CMD-E", "card", "pending")])
    pay = [(2, t(1), body("CMD-A", 3, 35)), (4, t(2), body("CMD-A_2", 5, 35)),            # paid twice
           (6, t(1), body("CMD-B", 12, 35)), (8, t(2), body("CMD-B", 3, 35)),             # failed, then paid
           (10, t(1), body("CMD-C", 12, 35)),                                            # cash: failed ignored
           (12, t(5), body("CMD-D", 8, None)),                                            # refund after cancel
           (14, t(1), body("CMD-E", 3, 99)), (16, t(1), body("CMD-Z", 3, 35))]            # mismatch; unknown
    adm = [(1, t(3), "d", "cancelled", None), (3, t(4), "a", None, " "), (5, t(6), "d", "pending", None),
           (7, t(7), "a", "PAID", None), (9, t(8), "a", None, "AWB9")]
    final, trans = replay(spark, o, pay, adm)
    assert (final["a"].status, final["a"].paid_at, final["a"].awb) == ("paid", t(1), "AWB9")
    assert (final["b"].status, final["b"].restock_count) == ("cancelled", 1)
    assert (final["c"].status, final["d"].status, final["d"].restock_count) == ("pending", "pending", 2)
    assert final["e"].status == "pending"
    assert trans == [("a", 2, "payment", "pending", "paid", False), ("a", 9, "admin", "paid", "paid", False),
                     ("b", 6, "payment", "pending", "cancelled", True),
                     ("d", 1, "admin", "pending", "cancelled", True), ("d", 5, "admin", "refunded", "pending", False),
                     ("d", 12, "payment", "cancelled", "refunded", True)]


def test_admin_refund_after_cancel_restocks_once(spark):
    o = orders_df(spark, [("d", "CMD-D", "cod", "pending")])
    final, trans = replay(spark, o, [], [(1, t(1), "d", "cancelled", None), (3, t(2), "d", "refunded", None)])
    assert final["d"].restock_count == 1 and [x[-1] for x in trans] == [True, False]


def test_busy_orders_are_replayed_in_slices(spark, monkeypatch):
    """Made-up orders with many events, cut into short slices, against one fold of all events."""
    rng = random.Random(8)
    o = orders_df(spark, [(f"o{i}", f"CMD-{i}", rng.choice(["card", "cod"]), rng.choice(["pending", "shipped"])) for i in range(12)])
    pay, adm = [], []
    for i in range(600):
        order = min(rng.randrange(16), rng.randrange(16))
        if rng.random() < 0.5:
            pay.append((2 * i, t(rng.randrange(300)), body(f"CMD-{order}", rng.choice([3, 8, 12]), 35, rng.choice([None, f"n{i}"]))))
        else:
            adm.append((2 * i + 1, t(rng.randrange(300)), f"o{order}", rng.choice([None, "pending", "paid", "cancelled", "refunded"]),
                        rng.choice([" ", f"awb{i}"])))
    whole = replay(spark, o, pay, adm)
    for size in (7, 50):
        monkeypatch.setattr(P, "SLICE_EVENTS", size)
        assert replay(spark, o, pay, adm) == whole


def test_restock_units(spark):
    trans = spark.createDataFrame([("o1", True), ("o1", True), ("o2", False)], "order_id string, restock boolean")
    lines = spark.createDataFrame([(1, "o1", 10, "x", 1, 2, 2), (2, "o1", 11, "y", 1, 5, 5), (3, "o2", 10, "x", 1, 7, 7),
                                   (4, "o1", 99, "gone", 1, 1, 1)], ORDER_LINES.struct)
    from shop_rows import product, products_df
    p = products_df(spark, [product(10, stock=1), product(11, stock=0, is_addon=True), product(12, stock=3)])
    got = {r.product_id: (r.restocked_units, r.stock) for r in P.restock(trans, lines, p).collect()}
    assert got == {10: (4, 5), 11: (0, 0), 12: (0, 3)}


def test_charge_requests(spark):
    o = orders_df(spark, [("a", "CMD-A", "card", "pending"), ("b", "CMD-B", "cod", "pending")])
    o = o.withColumn("customer_name", F.lit("  Ana   Maria  Pop ")).withColumn("ship_postcode", F.lit(""))
    lines = spark.createDataFrame([(2, "a", 10, "Buchet", 1250, 1, 1250), (1, "a", 11, "Card", 0, 2, 0)], ORDER_LINES.struct)
    (r,) = P.payment_requests(o, lines).collect()
    assert (r.first_name, r.last_name, str(r.amount), r.postcode) == ("Ana", "Maria Pop", "35.00", "000000")
    assert [(x.name, x.code, str(x.price)) for x in r.lines] == [("Card", "11", "0.00"), ("Buchet", "10", "12.50")]
