"""Replay of back-office edits of categories and product types, one after the other in ``seq`` order.

An edit's slug depends only on slugs of its family (a slug without trailing numbers), and which family a
row belongs to follows from the edits alone. So families are replayed in parallel, each as a stream of
rows in order, and a row that changes family leaves the one and joins the other under the same ``seq``.
Products follow renamed types the same way, by category. What a task keeps in memory is the slugs in use.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bloomcart.functions.slug import slug_root, slugify
from bloomcart.functions.text import blank_to_null, js_trim
from bloomcart.operators.catalog_edits import TRUE_TEXTS, edit_errors
from bloomcart.operators.maintenance import last_per_key, patch_rows
from bloomcart.operators.ordering import with_position
from bloomcart.session import checkpoint_root
from bloomcart.sources.schemas import CATEGORIES, PRODUCT_TYPES, TableSchema
from bloomcart.sources.tables import conform

CATEGORY_FIELDS = ["name", "description", "sort_order", "updated_at"]
TYPE_FIELDS = ["category_id", "name", "group_label", "is_quick", "in_sidebar", "updated_at"]


class SlugFamily:
    """Slugs in use within one family. Slugs are unique within a scope."""

    def __init__(self) -> None:
        self.taken: set[tuple[int, str]] = set()
        self.held: dict[int, tuple[int, str]] = {}            # stored row -> its scope and slug
        self.tried: dict[tuple[int, str], int] = {}           # suffixes below this one are taken or in `gaps`
        self.gaps: dict[tuple[int, str], list[int]] = {}

    def release(self, scope: int, slug: str) -> None:
        self.taken.discard((scope, slug))
        base, _, number = slug.rpartition("-")
        for base, n in [(slug, 1)] + ([(base, int(number))] if base and number.isdigit() and number[0] != "0" else []):
            if n < self.tried.get((scope, base), 1):
                heappush(self.gaps.setdefault((scope, base), []), n)

    def claim(self, scope: int, base: str) -> str:
        """Take the first free one of base, base-2, base-3 and so on."""
        def free(n: int) -> str | None:
            slug = base if n == 1 else f"{base}-{n}"
            return None if (scope, slug) in self.taken else slug

        slug, gaps = None, self.gaps.get((scope, base), [])
        while gaps and not slug:
            slug = free(heappop(gaps))
        n = self.tried.get((scope, base), 1)
        while not slug:
            slug, n = free(n), n + 1
        self.tried[scope, base] = n
        self.taken.add((scope, slug))
        return slug

    def edit(self, target: int | None, scope: int, base: str | None) -> str | None:
        """The slug of the edited or created row, or None if it can't keep its slug in a new scope."""
        old = self.held.get(target) if target is not None else None
        if old and base in (None, old[1]):
            if old[0] != scope:
                if (scope, old[1]) in self.taken:
                    return None
                self.release(*old)
                self.taken.add((scope, old[1]))
            slug = old[1]
        else:
            if old:
                self.release(*old)
            slug = self.claim(scope, base)
        if target is not None:
            self.held[target] = scope, slug
        return slug


def _replay_slugs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by family, stored rows first, then edits by ``seq``."""
    current, family = None, SlugFamily()
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if (row["kind"], row["family"]) != current:
                current, family = (row["kind"], row["family"]), SlugFamily()
            target = row["target"]
            old_scope, old_slug = family.held.get(target, (None, None)) if target is not None else (None, None)
            slug = None
            if row["seq"] is None:
                family.taken.add((row["scope"], row["base"]))
                family.held[target] = row["scope"], row["base"]
                continue
            if row["leaves"]:
                family.release(*family.held.pop(target))
            else:
                slug = family.edit(target, row["scope"], row["base"])
            out.append({"seq": row["seq"], "slug": slug, "old_scope": old_scope, "old_slug": old_slug})
        yield pa.RecordBatch.from_pylist(out, pa.schema([
            ("seq", pa.int64()), ("slug", pa.string()), ("old_scope", pa.int64()), ("old_slug", pa.string())]))


def slug_changes(edits: DataFrame, stored: DataFrame) -> DataFrame:
    """``slug`` after each edit (null if it can't be kept), with the row's ``old_scope`` and ``old_slug``.

    ``edits`` has ``kind``, ``seq``, ``target`` (null for a new row), ``scope`` and ``base`` (null keeps the
    slug); ``stored`` has the same columns with a null ``seq`` and the slug as ``base``."""
    rows = stored.unionByName(edits).withColumn("root", slug_root("base")).withColumn("leaves", F.lit(False))
    by_target = Window.partitionBy("kind", "target").orderBy("seq")
    kept = rows.where("target is not null") \
        .withColumn("family", F.last("root", True).over(by_target)) \
        .withColumn("before", F.last("root", True).over(by_target.rowsBetween(Window.unboundedPreceding, -1)))
    left = kept.where("before != family and seq is not null").withColumn("family", F.col("before")).withColumn("leaves", F.lit(True))
    new = rows.where("target is null").withColumn("family", F.col("root"))
    columns = ["kind", "family", "seq", "target", "scope", "base", "leaves"]
    steps = kept.select(columns).unionByName(left.select(columns)).unionByName(new.select(columns))
    return steps.repartition("kind", "family").sortWithinPartitions("kind", "family", "seq") \
        .mapInArrow(_replay_slugs, "seq long, slug string, old_scope long, old_slug string") \
        .groupBy("seq").agg(*[F.max(c).alias(c) for c in ("slug", "old_scope", "old_slug")])


def _replay_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by category: the products of each type first, then renamed types by ``seq``."""
    schema = pa.schema([("seq", pa.int64()), ("products_moved", pa.int64()), ("category_id", pa.int64()),
                        ("product_type", pa.string()), ("new_type", pa.string())])
    category, groups = None, {}  # type slug now -> products with it and the slugs that they had at first

    def settled() -> list[dict]:
        return [{"category_id": category, "product_type": first, "new_type": now}
                for now, (_, firsts) in groups.items() for first in firsts if first != now]

    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["category_id"] != category:
                out += settled()
                category, groups = row["category_id"], {}
            if row["seq"] is None:
                groups[row["slug"]] = row["products"], [row["slug"]]
                continue
            moved, firsts = groups.pop(row["old_slug"], (0, []))
            if moved:
                there, others = groups.get(row["slug"], (0, []))
                groups[row["slug"]] = there + moved, others + firsts
            out.append({"seq": row["seq"], "products_moved": moved})
        yield pa.RecordBatch.from_pylist(out, schema)
    yield pa.RecordBatch.from_pylist(settled(), schema)


def _with_new_rows(stored: DataFrame, changed: DataFrame, created: DataFrame, schema: TableSchema) -> DataFrame:
    """``changed`` and the ``created`` rows, whose ids follow the largest stored one in ``seq`` order."""
    largest = stored.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = with_position(created, [F.col("seq").asc()], "_n").withColumn("id", (largest + F.col("_n")).cast("bigint"))
    return conform(changed, schema).unionByName(conform(numbered.withColumn("created_at", F.col("updated_at")), schema))


@dataclass
class AppliedEdits:
    report: DataFrame
    quarantine: DataFrame
    categories: DataFrame
    product_types: DataFrame
    products: DataFrame


def apply_edits(catalog_edits: DataFrame, categories: DataFrame, product_types: DataFrame, products: DataFrame) -> AppliedEdits:
    """Apply every distinct edit in ``seq`` order, each seeing the results of earlier ones.

    ``report`` has the ``outcome`` of each edit, the row's ``slug`` afterwards and how many products took a
    renamed type's slug. Edits that are invalid, name an unknown row or category, or would bring a slug into
    a category where it is taken change nothing and go to ``quarantine`` with the reason. An update replaces
    all fields of the form, blank ones by their defaults; times are those of the edits."""
    checkpoint_root(products.sparkSession)
    is_type = F.col("kind") == "type"
    text = F.coalesce(blank_to_null("slug"), F.when(F.col("target").isNull(), js_trim("name")))
    forms = catalog_edits.dropDuplicates(["seq"]) \
        .withColumn("target", F.when(is_type, F.col("target_type")).when(F.col("kind") == "category", F.col("target_category"))) \
        .select("kind", "seq", "target", "positions", edit_errors().alias("errors"), F.col("ts").alias("updated_at"),
                F.when(is_type, js_trim("categoryId").try_cast("bigint")).otherwise(F.lit(0)).alias("scope"),
                F.when(is_type, slugify(text, "tip")).otherwise(slugify(text, "categorie")).alias("base"),
                js_trim("name").alias("name"), F.coalesce(js_trim("description"), F.lit("")).alias("description"),
                blank_to_null("groupLabel").alias("group_label"),
                F.coalesce(F.col("isQuick").isin(*TRUE_TEXTS), F.lit(False)).alias("is_quick"),
                F.coalesce(F.col("inSidebar").isin(*TRUE_TEXTS), F.lit(True)).alias("in_sidebar"),
                F.coalesce(blank_to_null("sortOrder").try_cast("int"), F.lit(0)).alias("sort_order"))
    stored = categories.select(F.lit("category").alias("kind"), F.lit(None).cast("bigint").alias("seq"), F.col("id").alias("target"),
                               F.lit(0).cast("bigint").alias("scope"), F.col("slug").alias("base")).unionByName(
        product_types.select(F.lit("type").alias("kind"), F.lit(None).cast("bigint").alias("seq"), F.col("id").alias("target"),
                             F.col("category_id").alias("scope"), F.col("slug").alias("base")))
    rows = stored.select("kind", "target", F.lit(True).alias("_stored")).distinct()
    scopes = categories.select(F.col("id").alias("scope"), F.lit(True).alias("_category")).distinct()
    unknown = (F.col("target").isNotNull() & F.col("_stored").isNull()) | (is_type & F.col("_category").isNull())
    checked = forms.join(rows, ["kind", "target"], "left").join(scopes, "scope", "left") \
        .withColumn("failed", F.when(F.size("errors") > 0, F.lit("invalid")).when(unknown, F.lit("unknown"))) \
        .drop("_stored", "_category").checkpoint()

    sent = checked.where("failed is null and kind != 'positions'").select("kind", "seq", "target", "scope", "base")
    outcome = F.coalesce("failed", F.when(F.col("kind") == "positions", F.lit("updated")).when(F.col("slug").isNull(), F.lit("conflict"))
                         .when(F.col("target").isNull(), F.lit("created")).otherwise(F.lit("updated")))
    done = checked.join(slug_changes(sent, stored), "seq", "left").withColumn("outcome", outcome).checkpoint()
    applied = done.where("outcome in ('created', 'updated')")

    renamed = applied.where("kind = 'type' and slug != old_slug") \
        .select(F.col("old_scope").alias("category_id"), "seq", "old_slug", "slug", F.lit(0).cast("bigint").alias("products"))
    in_types = products.where("product_type is not null").groupBy("category_id", F.col("product_type").alias("slug")) \
        .agg(F.count(F.lit(1)).alias("products")) \
        .select("category_id", F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("string").alias("old_slug"), "slug", "products")
    moves = in_types.unionByName(renamed).repartition("category_id").sortWithinPartitions("category_id", "seq") \
        .mapInArrow(_replay_moves, "seq long, products_moved long, category_id long, product_type string, new_type string").checkpoint()

    report = done.join(moves.where("seq is not null").select("seq", "products_moved"), "seq", "left") \
        .select("seq", "outcome", "slug", F.coalesce("products_moved", F.lit(0).cast("bigint")).alias("products_moved"))
    quarantine = done.where("outcome not in ('created', 'updated')").select("kind", "seq", F.col("outcome").alias("reason"), "errors")
    next_products = products.join(moves.where("seq is null").select("category_id", "product_type", "new_type"), ["category_id", "product_type"], "left") \
        .withColumn("product_type", F.coalesce("new_type", "product_type")).select(*products.columns)

    of_categories = applied.where("kind = 'category'")
    next_categories, _ = patch_rows(categories, of_categories.select("target", "seq", "slug", *CATEGORY_FIELDS), ["slug", *CATEGORY_FIELDS],
                                    F.lit(None), patch_key="target")
    of_types = applied.where(is_type).withColumn("category_id", F.col("scope"))
    next_types, _ = patch_rows(product_types, of_types.select("target", "seq", "slug", *TYPE_FIELDS), ["slug", *TYPE_FIELDS],
                               F.lit(None), patch_key="target")
    placed = applied.where("kind = 'positions'").select("seq", F.posexplode("positions").alias("turn", "entry")) \
        .select(F.col("entry.id").alias("id"), F.struct("seq", "turn").alias("turn"),
                F.coalesce(blank_to_null("entry.sortOrder").try_cast("int"), F.lit(0)).alias("_place"))
    placed = placed.unionByName(of_types.where("target is not null").select(
        F.col("target").alias("id"), F.struct("seq", F.lit(0).alias("turn")).alias("turn"), F.col("sort_order").alias("_place")))
    next_types = next_types.join(last_per_key(placed, "id", "turn").select("id", "_place"), "id", "left") \
        .withColumn("sort_order", F.coalesce("_place", "sort_order"))
    return AppliedEdits(report, quarantine,
                        _with_new_rows(categories, next_categories, of_categories.where("target is null"), CATEGORIES),
                        _with_new_rows(product_types, next_types, of_types.where("target is null"), PRODUCT_TYPES),
                        next_products)
