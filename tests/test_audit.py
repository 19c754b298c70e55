from pyspark.sql import functions as F

from bloomcart.operators.audit import audit_constraints
from bloomcart.sources.schemas import ORDER_LINES, SHOP_ORDERS
from bloomcart.sources.tables import conform
from shop_rows import CATEGORY_ROWS, categories_df, product, products_df, types_df


def test_every_kind_of_violation_is_reported_once(spark):
    categories = categories_df(spark, [*CATEGORY_ROWS, (6, "fun", None, None, 1)])
    types = types_df(spark, [(1, 1, "a", "A", None, True, True, 1), (2, 1, "a", "B", None, True, True, 1),
                             (3, 2, "a", "C", None, True, True, 1), (4, 99, "a", "D", None, True, True, 1)])
    products = products_df(spark, [product(1), product(2, slug="p-1", stock=-1), product(3, category_id=77, price_cents=-5), product(4, name=None)])
    text = "concat('x', id)"
    orders = spark.range(1, 6).select(
        F.expr(text).alias("id"), F.expr("if(id = 5, 'N4', concat('N', id))").alias("order_number"),
        *[F.lit("x").alias(c) for c in ("customer_name", "customer_email", "customer_phone", "ship_county", "ship_city", "ship_address")],
        F.expr("if(id = 1, 'lost', 'paid')").alias("status"), F.lit("card").alias("payment_method"),
        F.expr("if(id = 2, 'company', 'person')").alias("billing_type"), F.expr("if(id = 3, -1, 1)").alias("total_cents"),
        F.lit(1).alias("subtotal_cents"), F.lit(0).alias("shipping_cents"), *[F.current_timestamp().alias(c) for c in ("created_at", "updated_at")])
    lines = spark.createDataFrame([(1, "x1", 1, "n", 1, 0, 1), (2, "x9", 50, "n", 1, 1, -1), (3, None, 2, "n", 1, 1, 1)],
                                  "id long, order_id string, product_id long, product_name string, unit_cents long, quantity int, line_cents long")
    found = audit_constraints(categories, types, products, conform(orders, SHOP_ORDERS), conform(lines, ORDER_LINES)).collect()
    assert sorted(map(tuple, found)) == sorted([
        ("categories", "3", "unique", "slug"), ("categories", "6", "unique", "slug"), ("categories", "6", "not_null", "name"),
        ("product_types", "1", "unique", "category_id,slug"), ("product_types", "2", "unique", "category_id,slug"),
        ("product_types", "4", "foreign_key", "category_id"),
        ("products", "1", "unique", "slug"), ("products", "2", "unique", "slug"), ("products", "2", "check", "stock"),
        ("products", "3", "foreign_key", "category_id"), ("products", "3", "check", "price_cents"), ("products", "4", "not_null", "name"),
        ("shop_orders", "x1", "enum", "status"), ("shop_orders", "x2", "check", "company_name,company_cui"),
        ("shop_orders", "x3", "check", "total_cents"), ("shop_orders", "x4", "unique", "order_number"), ("shop_orders", "x5", "unique", "order_number"),
        ("order_lines", "1", "check", "quantity"), ("order_lines", "2", "foreign_key", "order_id"), ("order_lines", "2", "foreign_key", "product_id"),
        ("order_lines", "2", "check", "line_cents"), ("order_lines", "3", "not_null", "order_id")])
