"""Catalog read jobs over a folder of shop tables (``<tables_dir>/<table>.parquet``).

Each job loads what it reads with the declared schemas and returns a lazy DataFrame; nothing
is collected. Parameters default to the storefront's standard request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bloomcart.operators import catalog as C
from bloomcart.operators import ingest
from bloomcart.sources import TableSet


def product_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product with category, prices in lei, stock flags and price label."""
    t = TableSet(spark, tables_dir)
    return C.product_view(t.products, t.categories)


def return_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return policy of every product."""
    t = TableSet(spark, tables_dir)
    return C.return_policy(t.products, t.categories)


def rank_catalog(spark: SparkSession, tables_dir: str, sort: str = "recomandat") -> DataFrame:
    """Position of every visible product in a storefront sort."""
    t = TableSet(spark, tables_dir)
    return C.rank_catalog(t.products, t.product_types, sort)


def visible_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories shown in the storefront menu."""
    t = TableSet(spark, tables_dir)
    return C.visible_categories(t.categories, t.products)


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products per category for the back office."""
    t = TableSet(spark, tables_dir)
    return C.category_counts(t.categories, t.products)


def type_usage(spark: SparkSession, tables_dir: str, category: str | None = None) -> DataFrame:
    """Product types with their usage counts."""
    t = TableSet(spark, tables_dir)
    return C.type_usage(t.product_types, t.categories, t.products, category)


def type_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sidebar filter tree of every category."""
    t = TableSet(spark, tables_dir)
    return C.type_tree(t.product_types, t.categories)


def quick_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quick filter chips of every category."""
    t = TableSet(spark, tables_dir)
    return C.quick_filters(t.product_types, t.categories)


def resolve_addons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extras offered with every visible product."""
    t = TableSet(spark, tables_dir)
    return C.resolve_addons(t.products, t.categories)


def facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabularies for the catalog editor."""
    t = TableSet(spark, tables_dir)
    return C.facets(t.products)


def related_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three related products for every visible product."""
    t = TableSet(spark, tables_dir)
    return C.related_products(t.products, t.product_types, t.categories)


def newest_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six newest visible products per category."""
    t = TableSet(spark, tables_dir)
    return C.newest_per_category(t.products, t.categories)


def dashboard_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back-office summary counts; new leads are the leads the lead intake stores."""
    t = TableSet(spark, tables_dir)
    leads = ingest.ingest_leads(t.lead_requests)
    return C.dashboard_stats(t.products, t.categories, t.shop_orders, leads)


def catalog_search_page(spark: SparkSession, tables_dir: str, category: str | None = None,
                        q: str | None = None, min_price: int | None = None, max_price: int | None = None,
                        in_stock: bool = False, page: int = 1, page_size: int = 12) -> DataFrame:
    """One storefront listing page: filters, search, recommended order and totals."""
    t = TableSet(spark, tables_dir)
    return C.catalog_search_page(t.products, t.categories, t.product_types, category=category, q=q,
                                 min_price=min_price, max_price=max_price, in_stock=in_stock,
                                 page=page, page_size=page_size)


def product_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data of every visible product page."""
    t = TableSet(spark, tables_dir)
    return C.product_pages(t.products, t.categories, t.product_types)


def filter_catalog(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Visible product ids matching storefront filters (see ``catalog.filter_catalog``)."""
    t = TableSet(spark, tables_dir)
    return C.filter_catalog(t.products, t.categories, **filters).select("id")


def search_catalog(spark: SparkSession, tables_dir: str, q: str) -> DataFrame:
    """Visible product ids matching a search text."""
    return C.search_catalog(TableSet(spark, tables_dir).products, q).select("id")


def paginate(spark: SparkSession, tables_dir: str, page: int = 1, page_size: int = 12,
             sort: str = "recomandat") -> DataFrame:
    """One page of the sorted storefront listing."""
    t = TableSet(spark, tables_dir)
    return C.paginate(t.products, t.product_types, page=page, page_size=page_size, sort=sort)


def admin_products(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """One page of the back-office product list."""
    t = TableSet(spark, tables_dir)
    return C.admin_products(t.products, t.categories, **filters)
