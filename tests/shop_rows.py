"""Small hand-built shop tables."""

from __future__ import annotations

import datetime as dt

from bloomcart.sources.schemas import CATEGORIES, PRODUCT_TYPES, PRODUCTS

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def product(id, **kw):
    row = dict(id=id, slug=f"p-{id}", name=f"Produs {id}", description="", category_id=1, price_cents=1000,
               old_price_cents=None, stock=10, badge=None, occasions=[], colors=[], images=["/i.jpg"],
               is_active=True, is_addon=False, product_type=None, addon_scope=None, addon_slugs=None,
               addon_exclude_slugs=None, sort_order=0, returnable=None,
               created_at=T0 + dt.timedelta(minutes=id), updated_at=T0 + dt.timedelta(minutes=id))
    row.update(kw)
    return row


def products_df(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in PRODUCTS.names) for r in rows], PRODUCTS.struct)


CATEGORY_ROWS = [(1, "florarie", "Florărie", None, 10), (2, "baloane", "Baloane", "b", 20),
                 (3, "fun", "Fun", None, 20), (4, "extra", "Extra", None, 40), (5, "evenimente", "Evenimente", None, 50)]


def categories_df(spark, rows=CATEGORY_ROWS):
    return spark.createDataFrame([(*r, T0, T0) for r in rows], CATEGORIES.struct)


def types_df(spark, rows):
    """rows: (id, category_id, slug, name, group_label, is_quick, in_sidebar, sort_order)"""
    return spark.createDataFrame([(*r, T0, T0) for r in rows], PRODUCT_TYPES.struct)
