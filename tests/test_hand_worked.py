"""Jobs on a few rows whose results are worked out by hand, and laws that hold on stored tables."""

import os

import pytest
from pyspark.sql import functions as F

from bloomcart.operators import catalog as C, ingest, maintenance as M, orders as O, shop_rules as R
from bloomcart.plans import checkout, settlement
from bloomcart.plans.catalog_maintenance import apply_product_feed
from bloomcart.sources import TableSet
from shop_rows import T0, categories_df, product, products_df, types_df

FEED = ("seq bigint, product_id bigint, name string, slug string, description string, categoryId string, productType string, price string, "
        "oldPrice string, stock string, badge string, occasions string, colors string, images array<string>, isActive string, isAddon string, "
        "addonScope string, addonSlugs string, addonExcludeSlugs string")


@pytest.fixture()
def small_shop(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_lines_are_repriced_and_carry_the_first_failure(spark):
    catalog = products_df(spark, [product(1, price_cents=250, stock=5), product(2, price_cents=0), product(3, is_active=False),
                                  product(4, is_addon=True, price_cents=0, stock=0)])
    requests = spark.createDataFrame([(1, [(1, 5), (4, 2)]), (2, [(1, 6), (2, 1)]), (3, [(1, 1), (3, 1), (9, 1)])],
                                     "request_id long, items array<struct<productId:long,quantity:int>>")
    lines = O.price_order_lines(requests, catalog)
    assert {(r.request_id, r.line_no): (r.line_cents, r.failure, r.order_failure) for r in lines.collect()} == {
        (1, 0): (1250, None, None), (1, 1): (0, None, None),
        (2, 0): (1500, "out_of_stock", "out_of_stock"), (2, 1): (0, "on_request", "out_of_stock"),
        (3, 0): (250, None, "unavailable"), (3, 1): (1000, "unavailable", "unavailable"), (3, 2): (None, "unavailable", "unavailable")}
    assert [r.request_id for r in O.order_totals(lines).collect()] == [1]


def test_upserts_and_patches_take_the_last_change(spark):
    stored = products_df(spark, [product(1, slug="a"), product(5, slug="b", badge="nou")])
    changes = spark.createDataFrame([(1, "b", "Old", 1), (2, "b", "New", 2), (3, "c", "Third", 3)], "seq long, slug string, name string, stock int")
    after = M.upsert_rows(stored, changes, "slug", ["name"], stamp=F.lit(T0))
    assert {r.slug: (r.id, r.name, r.stock) for r in after.collect()} == {"a": (1, "Produs 1", 10), "b": (5, "New", 10), "c": (6, "Third", 3)}
    assert {r.slug: r.name for r in M.upsert_rows(stored, changes, "slug", None, stamp=F.lit(T0)).collect()} == {
        "a": "Produs 1", "b": "Produs 5", "c": "Third"}
    patches = spark.createDataFrame([(1, 5, "x"), (2, 5, None), (3, 8, "y")], "seq long, product_id long, badge string")
    after, missing = M.patch_rows(stored, patches, ["badge"], F.lit(T0))
    assert {r.id: (r.badge, r.updated_at == T0) for r in after.collect()} == {1: (None, False), 5: (None, True)}
    assert [r.product_id for r in missing.collect()] == [8]


def test_feed_import(spark):
    def row(seq, product_id, name, slug=None, category="1", price="45.5"):
        return seq, product_id, name, slug, "", category, None, price, None, "3", None, "", "", ["/i"], "true", None, None, None, None

    stored = products_df(spark, [product(1, slug="roz"), product(2, slug="alb")])
    feed = spark.createDataFrame([row(1, None, "Roz"), row(2, None, "Roz"), row(3, 1, "Nume unu"), row(4, 1, "Nume doi"), row(5, 99, "Lipsa"),
                                  row(6, None, "Alt nume", category="77"), row(7, None, "Pret", price="abc"), row(8, 2, "Alb", slug="roz")], FEED)
    done = apply_product_feed(stored, categories_df(spark), feed, F.lit(T0))
    assert {r.id: (r.slug, r.name, r.price_cents) for r in done.snapshot.collect()} == {
        1: ("roz", "Nume doi", 4550), 2: ("roz-4", "Alb", 4550), 3: ("roz-2", "Roz", 4550), 4: ("roz-3", "Roz", 4550)}
    assert {r.seq: r.reason for r in done.quarantine.collect()} == {5: "unknown_product", 6: "unknown_category", 7: "price"}


def test_addon_and_description_rules(spark):
    catalog = products_df(spark, [
        product(1, category_id=2, product_type="folie-cifra"), product(2, category_id=2, product_type="baloane-latex", occasions=["baby-shower"]),
        product(3, category_id=2, product_type="pachet-1-an", addon_slugs=["x"]), product(4, category_id=4, slug="addon-vaza"),
        product(5, product_type="baloane-latex", description="Umflate CU HELIU.")])
    ruled = M.run_rules(M.with_category_slug(catalog, categories_df(spark)), R.addon_rules())
    assert {r.id: (r.addon_slugs, r.addon_exclude_slugs, r.addon_scope) for r in ruled.collect()} == {
        1: (["addon-heliu-cifra-mare"], ["addon-heliu-standard"], None), 2: (["addon-heliu-standard", "addon-bomboane"], None, None),
        3: (None, None, None), 4: (None, None, []), 5: (["addon-heliu-latex"], None, None)}
    texts = M.rewrite_descriptions(catalog.withColumn("description", F.concat(F.lit("Culorile pot varia ușor față de imagine, da. "), "description")),
                                   R.STRIP_COLOUR_NOTE, "baloane-latex", R.HELIUM_MARKER, R.HELIUM_NOTE)
    assert {r.id: r.description for r in texts.collect()} == {1: "", 2: "\n\n" + R.HELIUM_NOTE, 3: "", 4: "", 5: "Umflate CU HELIU."}


def test_back_office_summary_and_leads(spark):
    leads = spark.createDataFrame([(1, "Ana", "x" * 51, "new", T0), (2, "Ion", None, "new", T0), (3, "Dan", "y", "won", T0)],
                                  "request_id long, name string, message string, status string, created_at timestamp")
    catalog = products_df(spark, [product(1, stock=0), product(2, is_active=False), product(3, is_addon=True)])
    assert tuple(C.dashboard_stats(catalog, categories_df(spark), spark.range(4), leads).first()) == (3, 2, 1, 5, 4, 2)
    assert [tuple(r) for r in O.list_leads(leads).orderBy("position").collect()] == [(1, 2, "Ion", "—", 2), (2, 1, "Ana", "x" * 50 + "…", 2)]


def test_product_pages_gather_what_the_single_jobs_return(spark):
    catalog = products_df(spark, [product(1), product(2), product(3, category_id=2, price_cents=0), product(4, is_active=False),
                                  product(9, category_id=4, is_addon=True, slug="addon-x", addon_scope=["florarie"])])
    pages = {r.id: r for r in C.product_pages(catalog, categories_df(spark), types_df(spark, [(1, 1, "a", "A", None, True, True, 1)])).collect()}
    assert {i: (p.on_request, p.addon_ids, p.related_ids) for i, p in pages.items()} == {1: (False, [9], [2]), 2: (False, [9], [1]), 3: (True, [], [])}


def test_stock_positions_add_up(spark, small_shop):
    stored = TableSet(spark, small_shop).products.select(F.col("id").alias("product_id"), F.col("stock").alias("before"))
    rows = settlement.stock_positions(spark, small_shop).join(stored, "product_id", "full").collect()
    assert all(r.stock == r.before - r.allocated + r.restocked >= 0 for r in rows)
    assert sum(r.allocated for r in rows) > 0 and len({r.product_id for r in rows}) == len(rows)


def test_every_trigger_sends_three_messages(spark, small_shop):
    sent = settlement.notification_outbox(spark, small_shop).cache()
    channels = sent.groupBy("kind", "source_key").agg(F.sort_array(F.collect_list("channel")).alias("channels")).collect()
    assert {tuple(r.channels) for r in channels} == {("chat", "email", "email")}
    leads = {str(r.request_id) for r in ingest.ingest_leads(TableSet(spark, small_shop).lead_requests).collect()}
    assert {r.source_key for r in channels if r.kind == "lead"} == leads
    cash = checkout.build_orders(spark, small_shop).where("payment_method = 'cod'").count()
    paid = settlement.replay_order_status(spark, small_shop).where("source = 'payment' and to_status = 'paid'").count()
    assert sum(r.kind == "order" for r in channels) == cash + paid
