import datetime as dt

from pyspark.sql import functions as F

from bloomcart.operators import ingest
from shop_rows import T0

REQ_SCHEMA = ("request_id bigint, ts timestamp, customer struct<name:string,email:string,phone:string>, "
              "shipping struct<county:string,city:string,address:string,postcode:string>, billingType string, "
              "company struct<name:string,cui:string,regCom:string,address:string>, paymentMethod string, "
              "notes string, giftMessage string, deliveryDate string, deliverySlot string, website string, "
              "items array<struct<productId:bigint,quantity:int>>, acceptTerms boolean")


def request(rid, **kw):
    # Made-up customer for the test.
    r = dict(request_id=rid, ts=T0, customer=("  Ana Pop ", "ana@example.test", "0722 123 456"),
             shipping=("Cluj", "Cluj-Napoca", "Str. Lunga 1", None), billingType=None, company=None,
             paymentMethod="cod", notes=None, giftMessage="La mulți ani 🎈", deliveryDate=None, deliverySlot=None,
             website=None, items=[(5, 1)], acceptTerms=True)
    r.update(kw)
    return r


def requests_df(spark, rows):
    cols = ["request_id", "ts", "customer", "shipping", "billingType", "company", "paymentMethod", "notes",
            "giftMessage", "deliveryDate", "deliverySlot", "website", "items", "acceptTerms"]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], REQ_SCHEMA)


def test_order_request_rules(spark):
    rows = [request(1), request(2, deliveryDate="2026-02-30"), request(3, billingType="company", company=("Firma SRL", "ro 123", None, None)),
            request(4, billingType="company", company=("Firma SRL", "1", None, None)),
            request(5, customer=("A", "not-an-email", "12"), items=[], acceptTerms=None, paymentMethod="cash"),
            request(6, website="http://spam.test"), request(6, website="http://spam.test"),
            request(7, items=[(0, 1), (3, 100)]), request(8, billingType=" Company "), request(9, website=" ")]
    got = {r.request_id: (r.status, r.errors) for r in ingest.validate_orders(requests_df(spark, rows)).collect()}
    assert got[1] == ("valid", [])
    assert got[2] == ("invalid", ["deliveryDate"])
    assert got[3] == ("valid", [])
    assert got[4] == ("invalid", ["company.cui"])
    assert got[5] == ("invalid", ["customer.name", "customer.email", "customer.phone", "paymentMethod", "items", "acceptTerms"])
    assert got[6] == ("spam", [])
    assert got[7] == ("invalid", ["items.0.productId", "items.1.quantity"])
    assert got[8][0] == "invalid" and "billingType" in got[8][1]
    assert got[9] == ("spam", [])
    assert len(got) == 9


def test_leads_blank_to_null_and_spam(spark):
    schema = "request_id bigint, ts timestamp, name string, email string, phone string, eventDate string, eventType string, message string, website string"
    rows = [(1, T0, " Ion ", "ion@example.test", "  ", "2026-05-01", "", None, None),
            (2, T0, "Ion", "ion@example.test", None, None, None, "x", "bot"),
            (3, T0, "I", "ion@example.test", None, None, None, None, None),
            (4, T0, "Maria", "maria@example.test", "abc", None, None, None, None)]
    leads = ingest.ingest_leads(spark.createDataFrame(rows, schema)).collect()
    assert [(r.request_id, r.name, r.phone, r.event_date, r.event_type, r.message, r.status) for r in leads] == [
        (1, "Ion", None, dt.date(2026, 5, 1), None, "", "new")]


FEED_SCHEMA = ("seq bigint, product_id bigint, name string, slug string, description string, categoryId string, "
               "productType string, price string, oldPrice string, stock string, badge string, occasions string, "
               "colors string, images array<string>, isActive string, isAddon string, addonScope string, "
               "addonSlugs string, addonExcludeSlugs string")


def feed_row(seq, **kw):
    r = dict(seq=seq, product_id=None, name="Buchet test", slug=None, description=None, categoryId="1",
             productType=None, price="45", oldPrice=None, stock=None, badge=None, occasions=None, colors=None,
             images=None, isActive=None, isAddon=None, addonScope=None, addonSlugs=None, addonExcludeSlugs=None)
    r.update(kw)
    return tuple(r[c.split()[0]] for c in FEED_SCHEMA.split(", "))


def test_product_feed_normalisation(spark):
    rows = [feed_row(1, occasions="a, b,a", price="1.005", oldPrice="0", isActive="on", isAddon="da"),
            feed_row(2, colors="a,,b"), feed_row(3, price="45,5"), feed_row(4, oldPrice="45"),
            feed_row(5, price="10", oldPrice="12.5", stock=" 7 ", badge="Popular"), feed_row(5),
            feed_row(6, name="  ", categoryId="0")]
    got = {r.seq: r for r in ingest.normalize_product_feed(spark.createDataFrame(rows, FEED_SCHEMA)).collect()}
    one = got[1]
    assert one.valid and one.occasions == ["a", "b"] and one.price_cents == 100 and one.old_price_cents is None
    assert one.is_active is True and one.is_addon is False and one.colors == [] and one.description == ""
    assert got[2].errors == ["colors"] and got[2].name is None
    assert got[3].errors == ["price"]
    assert got[4].errors == ["oldPrice"]
    assert got[5].errors == ["badge"]
    assert got[6].errors == ["name", "categoryId"]
    assert len(got) == 6


def test_admin_change_rules(spark):
    rows = [(1, T0, "o1", "paid", None), (2, T0, "o1", "PAID", None), (3, T0, "o1", None, "  AWB1 "),
            (4, T0, "o1", None, None), (5, T0, "o1", None, " "), (6, T0, "o1", " delivered ", None),
            (7, T0, "o1", "shipped", "x" * 61)]
    df = spark.createDataFrame(rows, "event_id bigint, ts timestamp, order_id string, status string, awb string")
    got = {r.event_id: (r.valid, r.status, r.awb) for r in ingest.validate_admin_changes(df).collect()}
    assert got == {1: (True, "paid", None), 2: (False, None, None), 3: (True, None, "AWB1"),
                   4: (False, None, None), 5: (True, None, ""), 6: (False, None, None), 7: (False, None, None)}
