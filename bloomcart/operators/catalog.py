"""Catalog read jobs: product display fields, filters, search, sorts, pages, category and type
listings, add-on resolution, facets, related and featured products, dashboard counts.

Every function takes DataFrames (and plain parameters) and returns a DataFrame. Categories and
product types are fixed-size dimensions (a handful of rows), so they are broadcast; products,
orders and leads grow with the data and are joined or aggregated with shuffles that AQE sizes.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from bloomcart.functions.money import cents_to_lei, ro_price_label
from bloomcart.functions.text import contains_like_ci, words
from bloomcart.operators.ordering import page_of, top_per_group, with_position

# Product types sold made to order, hence not returnable.
MADE_TO_ORDER_TYPES = (
    "pachet-1-an", "pachet-5-ani", "pachet-18-ani", "pachet-25-ani", "pachet-30-ani",
    "pachet-50-ani", "pachet-80-ani", "pachet-bride", "set-baloane", "baby-shower",
)
PERISHABLE_CATEGORY = "florarie"
UNRANKED_TYPE_ORDER = 100_000
SORTS = ("recomandat", "pret-asc", "pret-desc", "nume", "nou")
COLLECTIONS = ("popular", "reduceri", "nou")


def is_visible(p: str | None = None) -> Column:
    """Shown in the storefront: active and not an add-on."""
    pre = f"{p}." if p else ""
    return F.col(f"{pre}is_active") & ~F.col(f"{pre}is_addon")


def visible(products: DataFrame) -> DataFrame:
    return products.filter(is_visible())


def with_category(products: DataFrame, categories: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``category_slug`` and ``category_name`` (categories is a fixed small dimension)."""
    cats = categories.select(F.col("id").alias("_cat_id"), F.col("slug").alias("category_slug"),
                             F.col("name").alias("category_name"))
    return products.join(F.broadcast(cats), products["category_id"] == cats["_cat_id"], how).drop("_cat_id")


# ---------------------------------------------------------------- product display

def product_view(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product whose category exists, with prices in lei, stock flags and a price label."""
    p = with_category(products, categories)
    return p.select(
        "id", "slug", "name", "category_slug", "category_name",
        F.when(F.col("product_type") == "", None).otherwise(F.col("product_type")).alias("product_type"),
        cents_to_lei("price_cents").alias("price"),
        cents_to_lei("old_price_cents").alias("old_price"),
        (F.col("stock") > 0).alias("in_stock"),
        F.col("stock").between(1, 5).alias("low_stock"),
        (F.col("price_cents") == 0).alias("on_request"),
        ro_price_label("price_cents").alias("price_label"),
        F.coalesce("occasions", F.array().cast("array<string>")).alias("occasions"),
        F.coalesce("colors", F.array().cast("array<string>")).alias("colors"),
        F.coalesce("images", F.array().cast("array<string>")).alias("images"),
    )


def return_policy(products: DataFrame, categories: DataFrame,
                  perishable_category: str = PERISHABLE_CATEGORY,
                  made_to_order_types: tuple[str, ...] = MADE_TO_ORDER_TYPES) -> DataFrame:
    """Returnable or not, with the reason; the first matching rule wins."""
    p = with_category(products, categories, how="left")
    t = F.col("product_type")
    uninflated = t.startswith("folie-") | (t == "baloane-latex")
    returnable = (F.when(F.col("returnable").isNotNull(), F.col("returnable"))
                  .when(F.col("category_slug") == perishable_category, F.lit(False))
                  .when(t.isin(*made_to_order_types), F.lit(False))
                  .otherwise(F.lit(True)))
    reason = (F.when(F.col("returnable").isNotNull(), F.lit("override"))
              .when(F.col("category_slug") == perishable_category, F.lit("perishable"))
              .when(t.isin(*made_to_order_types), F.lit("made_to_order"))
              .when(F.coalesce(uninflated, F.lit(False)), F.lit("uninflated"))
              .otherwise(F.lit("unused")))
    return p.select("id", returnable.alias("returnable"), reason.alias("reason"))


# ---------------------------------------------------------------- filters and search

def parse_type_list(types: str | None) -> list[str]:
    """A CSV type list, items trimmed, empty items dropped."""
    if types is None:
        return []
    return [t.strip() for t in types.split(",") if t.strip()]


def filter_catalog(products: DataFrame, categories: DataFrame, category: str | None = None,
                   types: str | None = None, occasion: str | None = None, color: str | None = None,
                   min_price: int | None = None, max_price: int | None = None,
                   in_stock: bool | None = None, collection: str | None = None) -> DataFrame:
    """Visible products matching every supplied storefront filter (all ANDed, exact matches).

    Prices are whole lei, inclusive. Collection 'reduceri' means an old price above the price,
    whatever the badge; 'popular' and 'nou' test the badge."""
    p = visible(products)
    conds: list[Column] = []
    if category is not None:
        cat_ids = categories.filter(F.col("slug") == category).select(F.col("id").alias("_cid"))
        p = p.join(F.broadcast(cat_ids), p["category_id"] == cat_ids["_cid"], "left_semi")
    type_list = parse_type_list(types)
    if types is not None and type_list:
        conds.append(F.col("product_type").isin(*type_list))
    if occasion is not None:
        conds.append(F.coalesce(F.array_contains("occasions", occasion), F.lit(False)))
    if color is not None:
        conds.append(F.coalesce(F.array_contains("colors", color), F.lit(False)))
    if min_price is not None:
        conds.append(F.col("price_cents") >= F.lit(int(min_price) * 100))
    if max_price is not None:
        conds.append(F.col("price_cents") <= F.lit(int(max_price) * 100))
    if in_stock:
        conds.append(F.col("stock") > 0)
    if collection == "reduceri":
        conds.append(F.coalesce(F.col("old_price_cents") > F.col("price_cents"), F.lit(False)))
    elif collection in ("popular", "nou"):
        conds.append(F.coalesce(F.col("badge") == collection, F.lit(False)))
    for c in conds:
        p = p.filter(c)
    return p


def search_condition(q: str) -> Column:
    """Every word of ``q`` among the words of name and description, or ``q`` inside the name
    (case-insensitive, '%' and '_' as wildcards, backslash literal)."""
    q = q.strip()
    if len(q) > 100:
        raise ValueError("search text has more than 100 characters")
    q_words = sorted({w for w in _py_words(q)})
    by_name = contains_like_ci("name", q)
    if not q_words:
        return by_name
    text_words = words(F.concat_ws(" ", F.col("name"), F.col("description")))
    all_words = F.size(F.array_except(F.array(*[F.lit(w) for w in q_words]), text_words)) == 0
    return all_words | by_name


def _py_words(q: str) -> list[str]:
    return [m.lower() for m in re.findall(r"[^\W_]+", q)]


def search_catalog(products: DataFrame, q: str) -> DataFrame:
    """Visible products matching the search text ``q`` (see ``search_condition``)."""
    return visible(products).filter(search_condition(q))


# ---------------------------------------------------------------- sorts and pages

def with_type_order(products: DataFrame, product_types: DataFrame) -> DataFrame:
    """Attach ``type_order``: the sort_order of the product's type in its category, or the
    'unranked' value. Types are a fixed small dimension; duplicates keep the lowest position."""
    t = (product_types.groupBy(F.col("category_id").alias("_t_cat"), F.col("slug").alias("_t_slug"))
         .agg(F.min("sort_order").alias("_t_order")))
    j = products.join(F.broadcast(t), (products["category_id"] == t["_t_cat"]) &
                      (products["product_type"] == t["_t_slug"]), "left")
    return j.withColumn("type_order", F.coalesce(F.col("_t_order"), F.lit(UNRANKED_TYPE_ORDER))) \
        .drop("_t_cat", "_t_slug", "_t_order")


def sort_keys(sort: str = "recomandat") -> list[Column]:
    """Sort expressions for the storefront sorts; every sort ends with id."""
    if sort == "recomandat":
        keys = [F.when(F.col("badge") == "popular", F.lit(0)).otherwise(F.lit(1)).asc(),
                F.col("type_order").asc(),
                (F.col("sort_order") == 0).asc(),
                F.col("sort_order").asc(),
                F.col("name").asc()]
    elif sort == "pret-asc":
        keys = [F.col("price_cents").asc()]
    elif sort == "pret-desc":
        keys = [F.col("price_cents").desc()]
    elif sort == "nume":
        keys = [F.col("name").asc()]
    elif sort == "nou":
        keys = [F.col("created_at").desc()]
    else:
        raise ValueError(f"unknown sort {sort!r}; expected one of {SORTS}")
    return keys + [F.col("id").asc()]


def rank_catalog(products: DataFrame, product_types: DataFrame, sort: str = "recomandat") -> DataFrame:
    """Every visible product with its 1-based position in the chosen storefront sort."""
    p = with_type_order(visible(products), product_types)
    return with_position(p, sort_keys(sort)).select("id", "position")


def paginate(products: DataFrame, product_types: DataFrame, page: int = 1, page_size: int = 12,
             sort: str = "recomandat") -> DataFrame:
    """One storefront page of the sorted visible products, with total rows and total pages."""
    if not 1 <= page <= 10_000 or not 1 <= page_size <= 48:
        raise ValueError("page must be 1..10000 and page_size 1..48")
    p = with_type_order(visible(products), product_types)
    out = page_of(p, sort_keys(sort), page, page_size)
    return out.select("position", "id", "total", total_pages("total", page_size).alias("total_pages"))


def total_pages(total, page_size: int) -> Column:
    t = F.col(total) if isinstance(total, str) else total
    return F.greatest(F.lit(1), F.ceil(t / F.lit(page_size))).cast("int")


def catalog_search_page(products: DataFrame, categories: DataFrame, product_types: DataFrame,
                        category: str | None = "baloane", q: str | None = "roșu",
                        min_price: int | None = 20, max_price: int | None = 120,
                        in_stock: bool = True, sort: str = "recomandat", page: int = 1,
                        page_size: int = 12) -> DataFrame:
    """One storefront listing request end to end: filters, search, sort and the page with totals.

    The filters and the search are one lazy plan; only the page (a top-k) and the count are
    gathered."""
    p = filter_catalog(products, categories, category=category, min_price=min_price,
                       max_price=max_price, in_stock=in_stock)
    if q is not None and q.strip():
        p = p.filter(search_condition(q))
    p = with_type_order(p, product_types)
    out = page_of(p, sort_keys(sort), page, page_size)
    return out.select(
        (F.col("position") - F.lit((page - 1) * page_size)).cast("int").alias("position"),
        "id", "slug", "name", cents_to_lei("price_cents").alias("price"), "total",
        total_pages("total", page_size).alias("total_pages"))


# ---------------------------------------------------------------- lookups and admin list

def lookup_products(products: DataFrame, keys: DataFrame) -> DataFrame:
    """Products for a table of ``(kind, key)``: 'slug' keys match visible products by slug,
    'id' keys match any product by id. Repeated keys give one row; misses give none."""
    k = keys.select("kind", "key").dropDuplicates(["kind", "key"])
    cols = ["id", "name", "price_cents", "stock", "is_active", "is_addon"]
    by_slug = k.filter(F.col("kind") == "slug").join(
        visible(products).select(F.col("slug").alias("key"), *cols), "key")
    by_id = k.filter(F.col("kind") == "id").withColumn("_id", F.col("key").try_cast("bigint")).join(
        products.select(F.col("id").alias("_id"), *cols), "_id").drop("_id")
    return by_slug.select("kind", "key", *cols).unionByName(by_id.select("kind", "key", *cols))


def admin_products(products: DataFrame, categories: DataFrame, q: str | None = None,
                   category: str | None = None, product_type: str | None = None,
                   active: str | None = None, page: int = 1, page_size: int = 50) -> DataFrame:
    """Back-office product list: all products whose category exists, newest first, paged."""
    page_size = min(max(page_size, 1), 100)
    p = with_category(products, categories)
    if q:
        p = p.filter(contains_like_ci("name", q) | contains_like_ci("slug", q))
    if category:
        p = p.filter(F.col("category_slug") == category)
    if product_type:
        p = p.filter(F.col("product_type") == product_type)
    if active == "active":
        p = p.filter(F.col("is_active"))
    elif active == "hidden":
        p = p.filter(~F.col("is_active"))
    out = page_of(p, [F.col("created_at").desc(), F.col("id").desc()], page, page_size)
    return out.select("position", "id", "slug", "name", "is_active", "total")


# ---------------------------------------------------------------- categories and types

def visible_categories(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Categories with an active, non-add-on product, in display order."""
    used = visible(products).select(F.col("category_id").alias("id")).distinct()
    c = categories.join(used, "id", "left_semi")
    # Categories are a fixed small dimension, so one ordered window over them is bounded.
    w = Window.orderBy("sort_order", "name", "id")
    return c.select(F.row_number().over(w).cast("int").alias("position"), "slug", "name", "description")


def category_counts(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Every category with its number of products (inactive and add-ons counted, zero kept)."""
    counts = products.groupBy(F.col("category_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    return categories.join(counts, "id", "left").select(
        "id", "slug", "name", F.coalesce("n", F.lit(0)).cast("bigint").alias("product_count"))


def _norm_group(c: str = "group_label") -> Column:
    return F.when(F.col(c) == "", None).otherwise(F.col(c))


def type_usage(product_types: DataFrame, categories: DataFrame, products: DataFrame,
               category: str | None = None) -> DataFrame:
    """Product types in category and type order with the number of products using each."""
    cats = categories.select(F.col("id").alias("category_id"), F.col("slug").alias("category_slug"),
                             F.col("name").alias("_cname"), F.col("sort_order").alias("_csort"))
    if category is not None:
        cats = cats.filter(F.col("category_slug") == category)
    used = products.filter(F.col("product_type").isNotNull()).groupBy(
        "category_id", F.col("product_type").alias("slug")).agg(F.count(F.lit(1)).alias("_n"))
    t = product_types.join(F.broadcast(cats), "category_id").join(used, ["category_id", "slug"], "left")
    w = Window.orderBy("_csort", "_cname", "sort_order", "name", "id")  # bounded: types are a fixed dimension
    return t.select(
        F.row_number().over(w).cast("int").alias("position"), "id", "category_slug", "slug", "name",
        _norm_group().alias("group_label"), "is_quick", "in_sidebar",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("product_count"))


def _types_in_order(product_types: DataFrame, categories: DataFrame) -> DataFrame:
    cats = categories.select(F.col("id").alias("category_id"), F.col("slug").alias("category_slug"))
    w = Window.partitionBy("category_id").orderBy("sort_order", "name", "id")
    return product_types.join(F.broadcast(cats), "category_id").withColumn("_r", F.row_number().over(w))


def type_tree(product_types: DataFrame, categories: DataFrame) -> DataFrame:
    """Two-level sidebar tree per category: groups sit where their first type sits."""
    t = _types_in_order(product_types, categories).withColumn("_g", _norm_group())
    item = F.struct("_r", "slug", "name", "in_sidebar")
    grouped = t.filter(F.col("_g").isNotNull()).groupBy("category_slug", "_g").agg(
        F.min("_r").alias("_anchor"), F.array_sort(F.collect_list(item)).alias("_items"))
    grouped = grouped.select(
        "category_slug", "_anchor", F.col("_g").alias("label"),
        F.array_join(F.transform("_items", lambda x: x["slug"]), ",").alias("types"),
        F.transform(F.filter("_items", lambda x: x["in_sidebar"]),
                    lambda x: F.struct(x["slug"].alias("slug"), x["name"].alias("name"))).alias("subs"))
    single = t.filter(F.col("_g").isNull() & F.col("in_sidebar")).select(
        "category_slug", F.col("_r").alias("_anchor"), F.col("name").alias("label"),
        F.col("slug").alias("types"),
        F.array().cast("array<struct<slug:string,name:string>>").alias("subs"))
    nodes = grouped.unionByName(single)
    w = Window.partitionBy("category_slug").orderBy("_anchor")
    return nodes.select("category_slug", F.row_number().over(w).cast("int").alias("position"),
                        "label", "types", "subs")


# Labels of the fixed chips ("all" and the three collections).
QUICK_ALL_LABEL = "Toate"
COLLECTION_LABELS = (("popular", "Populare"), ("reduceri", "Reduceri"), ("nou", "Noutăți"))


def quick_filters(product_types: DataFrame, categories: DataFrame) -> DataFrame:
    """Quick chips per category: 'all', then its quick types, or the three collections."""
    cats = categories.select(F.col("id").alias("category_id"), F.col("slug").alias("category_slug"))
    quick = _types_in_order(product_types.filter(F.col("is_quick")), categories)
    type_chips = quick.select("category_slug", (F.col("_r") + 1).cast("int").alias("position"),
                              F.lit("type").alias("kind"), F.col("slug").alias("val"),
                              F.col("name").alias("label"))
    no_quick = cats.join(quick.select("category_id").distinct(), "category_id", "left_anti")
    chips = F.array(*[F.struct(F.lit(i + 2).alias("position"), F.lit(v).alias("val"), F.lit(lbl).alias("label"))
                      for i, (v, lbl) in enumerate(COLLECTION_LABELS)])
    coll_chips = no_quick.select("category_slug", F.explode(chips).alias("c")).select(
        "category_slug", "c.position", F.lit("collection").alias("kind"), "c.val", "c.label")
    all_chip = cats.select("category_slug", F.lit(1).alias("position"), F.lit("").alias("kind"),
                           F.lit("").alias("val"), F.lit(QUICK_ALL_LABEL).alias("label"))
    return all_chip.unionByName(type_chips).unionByName(coll_chips)


# ---------------------------------------------------------------- add-ons and facets

OFFER = ["cat_slug", "excluded", "named"]  # what decides on a product's extras


def resolve_addons(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Extras offered with each visible product, ranked by price, name and id.

    Candidates are active add-ons in the product's category scope (NULL scope: everywhere; an
    empty scope: nowhere) minus the product's exclusions, plus every active product named in
    its explicit list (exclusions never remove those).

    Products of one category with equal exclusions and equal explicit lists share their extras, so those are found
    and ranked once for each such class, and products join the finished list."""
    cats = categories.select(F.col("id").alias("category_id"), F.col("slug").alias("cat_slug"))

    def listed(column: str) -> Column:
        return F.array_sort(F.array_distinct(F.coalesce(column, F.array().cast("array<string>"))))

    p = visible(products).join(cats, "category_id").select(
        F.col("id").alias("product_id"), "cat_slug", listed("addon_exclude_slugs").alias("excluded"), listed("addon_slugs").alias("named"))
    classes = p.select(*OFFER).distinct()
    active = products.filter(F.col("is_active")).select(
        F.col("id").alias("addon_id"), F.col("slug").alias("addon_slug"), "is_addon", "addon_scope",
        F.col("price_cents").alias("_price"), F.col("name").alias("_name"))
    details = ["addon_id", "_price", "_name"]
    # Scope rows (add-on, category slug). A NULL scope stands for every category slug: a scalar subquery
    # over the fixed-size categories dimension, so scope rows stay an equi-join key.
    all_slugs = categories.select(F.collect_set("slug")).scalar()
    scope = active.filter(F.col("is_addon")).select(
        *details, "addon_slug", F.explode(F.coalesce("addon_scope", all_slugs)).alias("cat_slug")).dropDuplicates(
        ["addon_id", "cat_slug"])
    by_scope = classes.join(scope, "cat_slug").filter(~F.array_contains("excluded", F.col("addon_slug"))).select(*OFFER, *details)
    explicit = classes.select(*OFFER, F.explode("named").alias("addon_slug")).join(active, "addon_slug").select(*OFFER, *details)
    w = Window.partitionBy(*OFFER).orderBy("_price", "_name", "addon_id")
    ranked = by_scope.unionByName(explicit).dropDuplicates([*OFFER, "addon_id"]).withColumn("rank", F.row_number().over(w).cast("int"))
    return p.join(ranked, OFFER).select("product_id", "addon_id", "rank")


def facets(products: DataFrame) -> DataFrame:
    """Sorted distinct values per facet: occasions, colors, badges (non-add-ons, inactive ones
    included) and the slugs of active add-ons."""
    base = products.filter(~F.col("is_addon"))
    vals = (base.select(F.lit("occasions").alias("facet"), F.explode("occasions").alias("value"))
            .unionByName(base.select(F.lit("colors").alias("facet"), F.explode("colors").alias("value")))
            .unionByName(base.filter(F.col("badge").isNotNull()).select(F.lit("badges").alias("facet"),
                                                                          F.col("badge").alias("value")))
            .unionByName(products.filter(F.col("is_addon") & F.col("is_active")).select(
                F.lit("addon_slugs").alias("facet"), F.col("slug").alias("value"))))
    d = vals.filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("facet").orderBy("value")
    return d.select("facet", "value", F.row_number().over(w).cast("int").alias("position"))


# ---------------------------------------------------------------- related, featured, newest

def related_products(products: DataFrame, product_types: DataFrame, categories: DataFrame,
                     k: int = 3) -> DataFrame:
    """For each visible product, the first ``k`` other visible products of its category in the
    recommended order. Only the top ``k+1`` of each category is kept before the join."""
    v = with_type_order(visible(products).join(F.broadcast(categories.select(F.col("id").alias("category_id"))),
                                               "category_id", "left_semi"), product_types)
    top = top_per_group(v, ["category_id"], sort_keys("recomandat"), k + 1, rank="_r").select(
        "category_id", F.col("id").alias("related_id"), "_r")
    own = top.select(F.col("related_id").alias("product_id"), F.col("_r").alias("_own"))
    p = v.select(F.col("id").alias("product_id"), "category_id").join(own, "product_id", "left")
    j = p.join(top, "category_id").filter(F.col("product_id") != F.col("related_id"))
    rank = F.when(F.col("_own").isNotNull() & (F.col("_r") > F.col("_own")), F.col("_r") - 1).otherwise(F.col("_r"))
    return j.select("product_id", "related_id", rank.cast("int").alias("rank")).filter(F.col("rank") <= k)


def newest_first() -> list[Column]:
    return [F.col("created_at").desc(), F.col("id").desc()]


def newest_per_category(products: DataFrame, categories: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` newest visible products of each category."""
    v = with_category(visible(products), categories)
    top = top_per_group(v, ["category_slug"], newest_first(), k)
    return top.select("category_slug", F.col("rank").cast("int").alias("rank"), "id")


def featured_products(products: DataFrame, categories: DataFrame, pinned_slugs: DataFrame,
                      lead_category: str = "florarie", backfill_category: str = "baloane",
                      lead_pool: int = 8, backfill_pool: int = 6, picks: int = 3) -> DataFrame:
    """Home-page picks: a lead product, pinned slugs (``pinned_slugs``: ord, slug) in order,
    then the newest products of the backfill category, each product once, at most ``picks``."""
    v = with_category(visible(products), categories)
    pool = top_per_group(v.filter(F.col("category_slug") == lead_category), ["category_slug"], newest_first(),
                         lead_pool)
    good = (F.col("price_cents") > 0) & (F.size("images") > 0)
    lead = pool.select("id", F.lit(1).alias("_tier"),
                       F.when(good, F.lit(0)).otherwise(F.lit(1)).alias("_a"),
                       F.col("rank").cast("bigint").alias("_b")) \
        .orderBy("_a", "_b").limit(1).select("id", "_tier", F.lit(0).cast("bigint").alias("_sub"))
    pinned = pinned_slugs.join(v.select("slug", "id"), "slug").select(
        "id", F.lit(2).alias("_tier"), F.col("ord").cast("bigint").alias("_sub"))
    back = top_per_group(v.filter(F.col("category_slug") == backfill_category), ["category_slug"], newest_first(),
                         backfill_pool).select("id", F.lit(3).alias("_tier"), F.col("rank").cast("bigint").alias("_sub"))
    cand = lead.unionByName(pinned).unionByName(back)
    first = cand.groupBy("id").agg(F.min(F.struct("_tier", "_sub")).alias("_k"))
    top = first.orderBy("_k").limit(picks)
    return top.select(F.row_number().over(Window.orderBy("_k")).cast("int").alias("position"), "id")


# ---------------------------------------------------------------- dashboard

def dashboard_stats(products: DataFrame, categories: DataFrame, shop_orders: DataFrame,
                    leads: DataFrame) -> DataFrame:
    """One-row back-office summary; each count is a scalar aggregate over its table."""
    p = products.agg(F.count(F.lit(1)).alias("products"),
                     F.count_if(F.col("is_active")).alias("products_active"),
                     F.count_if(F.col("stock") == 0).alias("out_of_stock"))
    return p.select(
        F.col("products").cast("bigint"), F.col("products_active").cast("bigint"),
        F.col("out_of_stock").cast("bigint"),
        categories.select(F.count(F.lit(1))).scalar().cast("bigint").alias("categories"),
        shop_orders.select(F.count(F.lit(1))).scalar().cast("bigint").alias("orders"),
        leads.filter(F.col("status") == "new").select(F.count(F.lit(1))).scalar().cast("bigint").alias("new_leads"))


# ---------------------------------------------------------------- product pages

def product_pages(products: DataFrame, categories: DataFrame, product_types: DataFrame) -> DataFrame:
    """Everything a product page shows, for every visible product at once: display fields,
    return policy, offered extras and related products (arrays in rank order, never NULL)."""
    view = product_view(visible(products), categories).select("id", "slug", "name", "price_label", "on_request")
    policy = return_policy(products, categories).select(
        "id", "returnable", F.col("reason").alias("return_reason"))
    extras = resolve_addons(products, categories).groupBy(F.col("product_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "addon_id"))).alias("_a"))
    related = related_products(products, product_types, categories).groupBy(F.col("product_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "related_id"))).alias("_r"))
    j = view.join(policy, "id").join(extras, "id", "left").join(related, "id", "left")
    return j.select("id", "slug", "name", "price_label", "on_request", "returnable", "return_reason",
                    F.transform(F.coalesce("_a", F.array()), lambda x: x["addon_id"]).cast("array<bigint>").alias("addon_ids"),
                    F.transform(F.coalesce("_r", F.array()), lambda x: x["related_id"]).cast("array<bigint>").alias("related_ids"))
