"""Catalog maintenance jobs: feed normalisation and import, slugs, syncing a category with a
feed, ordering and classification rules, add-on rules, descriptions and diacritics.

Jobs that need a time take it as ``as_of``; none reads the clock.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomcart.operators import audit, catalog_edits as E, content, ingest, maintenance as M, shop_rules as R
from bloomcart.operators.edit_replay import apply_edits
from bloomcart.operators.ordering import with_position
from bloomcart.operators.slugs import assign_slugs as assign_unique_slugs
from bloomcart.session import checkpoint_root, scratch_path
from bloomcart.sources import TableSet, load_table as _load_table
from bloomcart.sources.schemas import PRODUCTS
from bloomcart.sources.tables import conform, write_snapshots


def _ts(as_of: str) -> Column:
    return F.to_timestamp(F.lit(as_of))


# ---------------------------------------------------------------- feed import

def creates_for_slugs(normalized: DataFrame) -> DataFrame:
    """Slug requests of valid create rows: (seq, text = supplied slug, else the name)."""
    return normalized.filter(F.col("valid") & F.col("product_id").isNull()).select(
        "seq", F.coalesce("slug", "name").alias("text"))


@dataclass
class ImportResult:
    snapshot: DataFrame
    quarantine: DataFrame


def apply_product_feed(products: DataFrame, categories: DataFrame, product_feed: DataFrame,
                       as_of: Column) -> ImportResult:
    """Apply a raw product feed to the catalog.

    Invalid rows, rows of unknown categories and updates of unknown products are quarantined
    with a reason. Creates get fresh ids and unique slugs; an existing product takes every
    normalized column from its last valid row, and its slug changes only when one is supplied
    (made unique while ignoring its own slug)."""
    checkpoint_root(products.sparkSession)
    n = ingest.normalize_product_feed(product_feed)
    cats = categories.select(F.col("id").alias("category_id"), F.lit(True).alias("_cat_ok"))
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_prod_ok"))
    tagged = n.join(F.broadcast(cats), "category_id", "left").join(known, "product_id", "left")
    reason = (F.when(~F.col("valid"), F.array_join("errors", ","))
              .when(F.col("_cat_ok").isNull(), F.lit("unknown_category"))
              .when(F.col("product_id").isNotNull() & F.col("_prod_ok").isNull(), F.lit("unknown_product")))
    tagged = tagged.withColumn("_reason", reason)
    quarantine = tagged.filter(F.col("_reason").isNotNull()).select("seq", "product_id", F.col("_reason").alias("reason"))
    good = tagged.filter(F.col("_reason").isNull()).drop("_reason", "_cat_ok", "_prod_ok")

    creates = good.filter(F.col("product_id").isNull())
    updates = M.last_per_key(good.filter(F.col("product_id").isNotNull()), "product_id")
    slug_requests = creates.select("seq", F.coalesce("slug", "name").alias("text"),
                                   F.lit(None).cast("bigint").alias("owner")).unionByName(
        updates.filter(F.col("slug").isNotNull()).select("seq", F.col("slug").alias("text"),
                                                         F.col("product_id").alias("owner")))
    # Slugs feed both the updates and the creates: pin them once.
    slugs = assign_unique_slugs(slug_requests, products.select("slug", F.col("id").alias("owner"))).checkpoint(eager=True)

    feed_cols = list(M.FEED_COLUMNS)
    upd = updates.join(slugs.withColumnRenamed("slug", "_new_slug"), "seq", "left").select(
        F.col("product_id").alias("id"), "_new_slug", *[F.col(c).alias(f"_u_{c}") for c in feed_cols],
        F.lit(True).alias("_hit"))
    j = products.join(upd, "id", "left")
    hit = F.col("_hit").isNotNull()
    kept = j.select(*[
        (F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) if c in feed_cols else
         F.coalesce(F.col("_new_slug"), F.col("slug")).alias("slug") if c == "slug" else
         F.when(hit, as_of).otherwise(F.col("updated_at")).alias("updated_at") if c == "updated_at" else F.col(c))
        for c in products.columns])

    max_id = products.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = with_position(creates.drop("slug").join(slugs, "seq"), [F.col("seq").asc()], "_n")
    new_rows = numbered.select((F.col("_n") + max_id).cast("bigint").alias("id"), "slug", *feed_cols,
                               F.lit(0).alias("sort_order"), F.lit(None).cast("boolean").alias("returnable"),
                               as_of.alias("created_at"), as_of.alias("updated_at"))
    snapshot = conform(kept, PRODUCTS).unionByName(conform(new_rows, PRODUCTS))
    return ImportResult(snapshot, quarantine)


# ---------------------------------------------------------------- jobs over a tables folder

def load_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The products table read with its declared schema and defaults."""
    return _load_table(spark, TableSet(spark, tables_dir).path("products"), PRODUCTS)


def audit_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every constraint violation in the stored tables."""
    t = TableSet(spark, tables_dir)
    return audit.audit_constraints(t.categories, t.product_types, t.products, t.shop_orders, t.order_lines)


def normalize_product_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checked and typed product feed rows. Writes ``normalized`` and ``quarantine``, the invalid rows."""
    out_dir = out_dir or scratch_path(spark, "normalized-feed")
    rows = write_snapshots(spark, out_dir, {"normalized": ingest.normalize_product_feed(TableSet(spark, tables_dir).product_feed)})["normalized"]
    write_snapshots(spark, out_dir, {"quarantine": rows.where("not valid").select("seq", "product_id", "errors")})
    return rows


def assign_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique slugs for the feed's valid new products."""
    t = TableSet(spark, tables_dir)
    incoming = creates_for_slugs(ingest.normalize_product_feed(t.product_feed))
    return assign_unique_slugs(incoming, t.products.select("slug"))


def import_product_feed(spark: SparkSession, tables_dir: str, as_of: str, out_dir: str | None = None) -> DataFrame:
    """Next products after importing the product feed. Writes ``products`` and ``quarantine``."""
    t = TableSet(spark, tables_dir)
    result = apply_product_feed(t.products, t.categories, t.product_feed, _ts(as_of))
    return write_snapshots(spark, out_dir or scratch_path(spark, "feed-import"), {
        "products": result.snapshot, "quarantine": result.quarantine})["products"]


def sync_catalog(spark: SparkSession, tables_dir: str, category_id: int = 1,
                 as_of: str = "1970-01-01T00:00:00Z", out_dir: str | None = None) -> DataFrame:
    """Actions that make one category match the product feed. Writes ``actions``, ``products`` and
    ``quarantine``, the feed rows whose slug belongs to another category."""
    t = TableSet(spark, tables_dir)
    actions, products, set_aside = M.sync_catalog(
        t.products, ingest.normalize_product_feed(t.product_feed), t.order_lines, category_id, _ts(as_of))
    return write_snapshots(spark, out_dir or scratch_path(spark, "catalog-sync"), {
        "actions": actions, "products": products, "quarantine": set_aside})["actions"]


def retire_products(spark: SparkSession, tables_dir: str, ids: DataFrame, out_dir: str | None = None) -> DataFrame:
    """What happened to each product of ``ids`` (id). Writes ``actions`` and ``products``."""
    t = TableSet(spark, tables_dir)
    actions, products = M.retire_products(t.products, t.order_lines, ids)
    return write_snapshots(spark, out_dir or scratch_path(spark, "retired-products"), {
        "actions": actions, "products": products})["actions"]


def patch_products(spark: SparkSession, tables_dir: str, patches: DataFrame, columns: list[str], as_of: str,
                   out_dir: str | None = None) -> DataFrame:
    """Next products after the last patch of each. Writes ``products`` and ``not_found``, the patches of
    unknown products."""
    products, missing = M.patch_rows(TableSet(spark, tables_dir).products, patches, columns, _ts(as_of))
    return write_snapshots(spark, out_dir or scratch_path(spark, "patched-products"), {
        "products": products, "not_found": missing})["products"]


def delete_dimensions(spark: SparkSession, tables_dir: str, requests: DataFrame, out_dir: str | None = None) -> DataFrame:
    """What happened to each category and type of ``requests`` (kind, id). Writes ``actions``,
    ``categories`` and ``product_types``."""
    t = TableSet(spark, tables_dir)
    actions, categories, types = M.delete_dimensions(t.categories, t.product_types, t.products, requests)
    return write_snapshots(spark, out_dir or scratch_path(spark, "deleted-dimensions"), {
        "actions": actions, "categories": categories, "product_types": types})["actions"]


def rename_types(spark: SparkSession, tables_dir: str, edits: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Every type after the ``edits`` with the number of products re-pointed. Writes ``report``,
    ``product_types`` and ``products``."""
    t = TableSet(spark, tables_dir)
    report, types, products = M.rename_types(t.product_types, t.products, edits)
    return write_snapshots(spark, out_dir or scratch_path(spark, "renamed-types"), {
        "report": report, "product_types": types, "products": products})["report"]


def validate_catalog_edits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every back-office edit with its failing fields. Writes ``checked`` and ``quarantine``."""
    t = TableSet(spark, tables_dir)
    checked = E.check_edits(t.catalog_edits, t.lead_edits)
    return write_snapshots(spark, out_dir or scratch_path(spark, "checked-edits"), {
        "checked": checked, "quarantine": checked.where("not valid")})["checked"]


def apply_catalog_edits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What came of each back-office edit of categories and product types. Writes ``report``,
    ``quarantine``, ``categories``, ``product_types`` and ``products``."""
    t = TableSet(spark, tables_dir)
    done = apply_edits(t.catalog_edits, t.categories, t.product_types, t.products)
    return write_snapshots(spark, out_dir or scratch_path(spark, "catalog-edits"), vars(done))["report"]


def import_product_types(spark: SparkSession, tables_dir: str, as_of: str = "1970-01-01T00:00:00Z",
                         out_dir: str | None = None) -> DataFrame:
    """Next product types after importing the types that valid edits list. Writes ``product_types``."""
    t = TableSet(spark, tables_dir)
    listed = E.type_list(t.catalog_edits, t.lead_edits, t.categories)
    return write_snapshots(spark, out_dir or scratch_path(spark, "type-import"), {
        "product_types": E.import_types(t.product_types, listed, _ts(as_of))})["product_types"]


def natural_sort_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sort order of digit and letter balloons."""
    t = TableSet(spark, tables_dir)
    return M.natural_sort_order(t.products, t.categories)


def suffix_variant_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colour suffixes on digit balloon names."""
    t = TableSet(spark, tables_dir)
    return M.suffix_variant_names(t.products, t.categories)


def block_sort_order(spark: SparkSession, tables_dir: str, category: str = "florarie") -> DataFrame:
    """Block sort order of the flower category."""
    t = TableSet(spark, tables_dir)
    return M.block_sort_order(t.products, t.categories, category, R.FLOWER_BLOCK_BASES, R.FLOWER_BLOCK_DEFAULT)


def reclassify_products(spark: SparkSession, tables_dir: str, as_of: str) -> DataFrame:
    """Type, badge and creation-time rules."""
    t = TableSet(spark, tables_dir)
    p = M.run_rules(M.with_category_slug(t.products, t.categories), R.reclassify_rules(_ts(as_of)))
    return p.select("id", "product_type", "badge", "created_at")


def assign_addons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add-on scope, explicit extras and exclusions rules."""
    t = TableSet(spark, tables_dir)
    p = M.run_rules(M.with_category_slug(t.products, t.categories), R.addon_rules())
    return p.select("id", "addon_scope", "addon_slugs", "addon_exclude_slugs")


def rewrite_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Description clean-up and the helium note for latex balloons."""
    t = TableSet(spark, tables_dir)
    return M.rewrite_descriptions(t.products, R.STRIP_COLOUR_NOTE, "baloane-latex", R.HELIUM_MARKER, R.HELIUM_NOTE)


def restore_diacritics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and descriptions with Romanian diacritics restored."""
    t = TableSet(spark, tables_dir)
    return content.restore_diacritics(t.products, R.DIACRITICS_WORDS, R.DIACRITICS_PHRASES)
