"""Jobs that write the next tables: what they write, and that a rerun changes nothing."""

import pytest
from pyspark.sql import functions as F
from bloomcart.operators import maintenance as M
from bloomcart.plans import catalog_maintenance, settlement
from bloomcart.sources import load_table
from bloomcart.sources.schemas import ORDER_LINES, PRODUCTS
from shop_rows import categories_df, product, products_df, types_df


@pytest.fixture()
def shop(spark, tmp_path):
    tables = {
        "products": products_df(spark, [product(1, product_type="a"), product(2, product_type="a", category_id=2),
                                        product(3, product_type="b")]),
        "product_types": types_df(spark, [(1, 1, "a", "A", "G", True, False, 10), (2, 1, "b", "B", None, False, True, 20)]),
        "categories": categories_df(spark),
        "order_lines": spark.createDataFrame([(1, "o", 1, "x", 1, 1, 1)], ORDER_LINES.struct)}
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/shop/{name}.parquet")
    return f"{tmp_path}/shop"


def test_retired_products(spark, shop, tmp_path):
    ids = spark.createDataFrame([(1,), (2,), (9,)], "id bigint")
    for _ in range(2):
        actions = catalog_maintenance.retire_products(spark, shop, ids, f"{tmp_path}/out")
        assert {r.id: r.action for r in actions.collect()} == {1: "deactivated", 2: "deleted", 9: "not_found"}
        left = load_table(spark, f"{tmp_path}/out/products", PRODUCTS)
        assert {r.id: r.is_active for r in left.collect()} == {1: False, 3: True}


def test_renamed_types_follow_each_edit(spark, shop, tmp_path):
    # Type 1 moves to category 2 first, so its new slug re-points only products of category 2.
    edits = spark.createDataFrame([(1, 1, None, None, 2), (2, 1, None, "Nou", None), (3, 2, None, "a", None), (4, 2, None, "c", None)],
                                  "ord int, id bigint, name string, slug string, category_id bigint")
    report = catalog_maintenance.rename_types(spark, shop, edits, f"{tmp_path}/out")
    assert {r.id: (r.category_id, r.slug, r.products_moved) for r in report.collect()} == {1: (2, "nou", 1), 2: (1, "c", 2)}
    products = load_table(spark, f"{tmp_path}/out/products", PRODUCTS)
    assert {r.id: r.product_type for r in products.collect()} == {1: "c", 2: "nou", 3: "c"}
    types = {r.id: (r.group_label, r.is_quick, r.sort_order) for r in load_table(spark, f"{tmp_path}/out/product_types", "product_types").collect()}
    assert types == {1: ("G", True, 10), 2: (None, False, 20)}


def test_sync_leaves_other_categories_alone(spark):
    p = products_df(spark, [product(1, slug="x", category_id=2), product(2, slug="y"), product(3, slug="z")])
    feed = p.where("id < 3").drop("category_id").withColumns({
        "valid": F.lit(True), "category_id": F.lit(1).cast("bigint"), "seq": F.col("id"), "stock": F.lit(77)}).drop("id")
    actions, after, aside = M.sync_catalog(p, feed, spark.createDataFrame([], ORDER_LINES.struct), 1, F.current_timestamp())
    assert {r.slug: r.action for r in actions.collect()} == {"y": "updated", "z": "deleted"}
    assert {r.slug: (r.category_id, r.stock) for r in after.collect()} == {"x": (2, 10), "y": (1, 77)}
    assert [r.slug for r in aside.collect()] == ["x"]


def test_old_and_new_files_share_a_folder(spark, tmp_path):
    whole = products_df(spark, [product(1, description="d", stock=3, images=["/a"])])
    whole.write.parquet(f"{tmp_path}/t")
    products_df(spark, [product(2)]).drop("description", "stock", "images", "badge").write.mode("append").parquet(f"{tmp_path}/t")
    got = {r.id: (r.description, r.stock, r.images, r.badge) for r in load_table(spark, f"{tmp_path}/t", PRODUCTS).collect()}
    assert got == {1: ("d", 3, ["/a"], None), 2: ("", 0, [], None)}


def test_settlement_tables(spark, data_dir, tmp_path):
    out = f"{tmp_path}/out"
    settled = settlement.settle_payments(spark, f"{data_dir}/sf0.001", out_dir=out)
    orders = load_table(spark, f"{out}/shop_orders", "shop_orders")
    assert orders.count() == settled.count() > 0
    assert orders.join(settled, (orders.id == settled.order_id) & (orders.status == settled.status)).count() == orders.count()
    before = load_table(spark, f"{data_dir}/sf0.001/products.parquet", PRODUCTS).select("id", F.col("stock").alias("old"))
    after = load_table(spark, f"{out}/products", PRODUCTS)
    assert after.join(before, "id").where("stock >= old").count() == before.count()
