"""Constraint audit of the stored tables: one row per (table, row key, rule, column) violation
of a declared NOT NULL, CHECK, enum, unique or foreign-key constraint.

What rows break by themselves takes one pass over a table and no shuffle. Repeated and orphaned values are
looked for among the key columns alone: repeats by an aggregate, orphans by an anti-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomcart.sources.schemas import (BILLING_TYPES, CATEGORIES, ORDER_LINES, ORDER_STATUSES,
                                       PAYMENT_METHODS, PRODUCT_TYPES, PRODUCTS, SHOP_ORDERS, TableSchema)

REFERENCES = list[tuple[str, DataFrame]]  # column and the table whose ids it names


def _broken(rule: str, columns: str, condition: Column) -> Column:
    return F.when(F.coalesce(condition, F.lit(False)), F.struct(F.lit(rule).alias("rule"), F.lit(columns).alias("column")))


def _violations(df: DataFrame, schema: TableSchema, checks: list[tuple[str, str, Column]] = (),
                unique: list[str] = (), references: REFERENCES = ()) -> DataFrame:
    """Violations of one table. ``unique`` lists the columns that are unique together."""
    checks = [("not_null", c.name, F.col(c.name).isNull()) for c in schema.columns if not c.nullable] + list(checks)
    row_key = F.col(schema.key[0]).cast("string").alias("row_key")

    def rows(found: DataFrame, rule: str, columns: list[str]) -> DataFrame:
        return found.select(row_key, F.lit(rule).alias("rule"), F.lit(",".join(columns)).alias("column"))

    found = df.select(row_key, F.explode(F.array_compact(F.array(*[_broken(*check) for check in checks]))).alias("v")) \
        .select("row_key", "v.rule", "v.column")
    if unique:
        repeated = df.dropna(subset=unique).groupBy(*unique).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        found = found.unionByName(rows(df.join(repeated, unique, "left_semi"), "unique", unique))
    for column, parents in references:
        orphans = df.where(F.col(column).isNotNull()).join(parents.select(F.col("id").alias(column)), column, "left_anti")
        found = found.unionByName(rows(orphans, "foreign_key", [column]))
    return found.select(F.lit(schema.name).alias("table"), "row_key", "rule", "column")


def _one_of(column: str, values: list[str]) -> tuple[str, str, Column]:
    return "enum", column, ~F.col(column).isin(*values)


def _not_negative(*columns: str) -> list[tuple[str, str, Column]]:
    return [("check", column, F.col(column) < 0) for column in columns]


def audit_constraints(categories: DataFrame, product_types: DataFrame, products: DataFrame,
                      shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Every violation in the five tables."""
    company = (F.col("billing_type") == "company") & (F.col("company_name").isNull() | F.col("company_cui").isNull())
    return _violations(categories, CATEGORIES, unique=["slug"]) \
        .unionByName(_violations(product_types, PRODUCT_TYPES, unique=["category_id", "slug"], references=[("category_id", categories)])) \
        .unionByName(_violations(products, PRODUCTS, _not_negative("price_cents", "old_price_cents", "stock"), ["slug"],
                                 [("category_id", categories)])) \
        .unionByName(_violations(order_lines, ORDER_LINES, [*_not_negative("unit_cents", "line_cents"), ("check", "quantity", F.col("quantity") <= 0)],
                                 references=[("order_id", shop_orders), ("product_id", products)])) \
        .unionByName(_violations(shop_orders, SHOP_ORDERS, [
            *_not_negative("subtotal_cents", "shipping_cents", "total_cents"), ("check", "company_name,company_cui", company),
            _one_of("status", ORDER_STATUSES), _one_of("payment_method", PAYMENT_METHODS), _one_of("billing_type", BILLING_TYPES)], ["order_number"]))
