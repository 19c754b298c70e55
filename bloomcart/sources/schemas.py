"""Declared schemas of the shop's stored tables and raw feeds.

Each stored table lists its columns in declared order with a Spark type and, where the
schema declares one, a default used when older files lack the column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S, L, I, B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS, D = T.TimestampType(), T.DateType()
STRS = T.ArrayType(T.StringType())


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool = True
    default: object = None  # Python value of the declared default; None means NULL


@dataclass(frozen=True)
class TableSchema:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...] = field(default=())

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _c(name, dtype, nullable=True, default=None):
    return Column(name, dtype, nullable, default)


CATEGORIES = TableSchema("categories", (
    _c("id", L, False), _c("slug", S, False), _c("name", S, False), _c("description", S),
    _c("sort_order", I, False, 0), _c("created_at", TS, False), _c("updated_at", TS, False),
), key=("id",))

PRODUCT_TYPES = TableSchema("product_types", (
    _c("id", L, False), _c("category_id", L, False), _c("slug", S, False), _c("name", S, False),
    _c("group_label", S), _c("is_quick", B, False, False), _c("in_sidebar", B, False, True),
    _c("sort_order", I, False, 0), _c("created_at", TS, False), _c("updated_at", TS, False),
), key=("id",))

PRODUCTS = TableSchema("products", (
    _c("id", L, False), _c("slug", S, False), _c("name", S, False), _c("description", S, False, ""),
    _c("category_id", L, False), _c("price_cents", L, False), _c("old_price_cents", L),
    _c("stock", I, False, 0), _c("badge", S), _c("occasions", STRS, False, []),
    _c("colors", STRS, False, []), _c("images", STRS, False, []), _c("is_active", B, False, True),
    _c("is_addon", B, False, False), _c("product_type", S), _c("addon_scope", STRS),
    _c("addon_slugs", STRS), _c("addon_exclude_slugs", STRS), _c("sort_order", I, False, 0),
    _c("returnable", B), _c("created_at", TS, False), _c("updated_at", TS, False),
), key=("id",))

SHOP_ORDERS = TableSchema("shop_orders", (
    _c("id", S, False), _c("order_number", S, False), _c("customer_name", S, False),
    _c("customer_email", S, False), _c("customer_phone", S, False), _c("ship_county", S, False),
    _c("ship_city", S, False), _c("ship_address", S, False), _c("ship_postcode", S), _c("notes", S),
    _c("gift_message", S), _c("delivery_date", D), _c("delivery_slot", S),
    _c("payment_method", S, False), _c("status", S, False, "pending"),
    _c("subtotal_cents", L, False), _c("shipping_cents", L, False, 0), _c("total_cents", L, False),
    _c("payment_ref", S), _c("paid_at", TS), _c("awb", S), _c("billing_type", S, False, "person"),
    _c("company_name", S), _c("company_cui", S), _c("company_reg_com", S), _c("company_address", S),
    _c("created_at", TS, False), _c("updated_at", TS, False),
), key=("id",))

ORDER_LINES = TableSchema("order_lines", (
    _c("id", L, False), _c("order_id", S, False), _c("product_id", L, False),
    _c("product_name", S, False), _c("unit_cents", L, False), _c("quantity", I, False),
    _c("line_cents", L, False),
), key=("id",))

LEADS = TableSchema("leads", (
    _c("request_id", L, False), _c("name", S, False), _c("email", S, False), _c("phone", S),
    _c("event_date", D), _c("event_type", S), _c("message", S, False, ""),
    _c("status", S, False, "new"), _c("created_at", TS, False),
), key=("request_id",))

DECLARED: dict[str, TableSchema] = {t.name: t for t in (
    CATEGORIES, PRODUCT_TYPES, PRODUCTS, SHOP_ORDERS, ORDER_LINES, LEADS)}

# Domains of the stored enums.
ORDER_STATUSES = ("pending", "paid", "processing", "shipped", "delivered", "cancelled", "refunded")
PAYMENT_METHODS = ("card", "cod")
BILLING_TYPES = ("person", "company")
LEAD_STATUSES = ("new", "contacted", "quoted", "won", "lost")
