"""Catalog maintenance: each job takes the current snapshot and a table of changes or rules and
returns the next snapshot (plain Parquet has no UPDATE or MERGE, so nothing is edited in place).

Row rules are column expressions applied in order, so later rules see earlier results within a
single projection. Only the genuinely sequential edits run per group in pandas: type edits and type moves.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain, count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from bloomcart.functions.slug import slugify, slugify_text
from bloomcart.operators.ordering import with_position
from bloomcart.operators.orders import running_before
from bloomcart.sources.schemas import PRODUCTS
from bloomcart.sources.tables import conform
from bloomcart.session import checkpoint_root


# ---------------------------------------------------------------- upsert and patch

def last_per_key(changes: DataFrame, key: str | Sequence[str], order: str = "seq") -> DataFrame:
    """The change with the largest ``order`` value per key (one row per key).

    A ``max_by`` aggregate combines map-side, so a key with very many changes does not
    gather them all in one task."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in changes.columns if c not in keys]
    last = changes.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("_last"))
    return last.select(*keys, "_last.*").select(*changes.columns)


def upsert_rows(snapshot: DataFrame, changes: DataFrame, key: str | Sequence[str], update: Sequence[str] | None,
                schema=PRODUCTS, id_col: str = "id", stamp: Column | None = None) -> DataFrame:
    """Insert changes with new keys; on a key conflict overwrite only ``update`` columns (NULL
    included), or nothing when ``update`` is None. ``key`` is one column or several. The last change
    per key (by seq) wins.

    New rows take declared defaults for columns the change lacks and fresh ids after the
    snapshot's largest id, numbered in key order."""
    keys = [key] if isinstance(key, str) else list(key)
    last = last_per_key(changes, keys)
    inserts = last.join(snapshot.select(*keys), keys, "left_anti")

    if update:
        cols = [c for c in update if c in changes.columns]
        upd = last.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in cols]).withColumn("_hit", F.lit(True))
        j = snapshot.join(upd, keys, "left")
        kept = j.select(*[F.when(F.col("_hit").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
                          if c in cols else F.col(c) for c in snapshot.columns])
    else:
        kept = snapshot

    max_id = snapshot.select(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    numbered = with_position(inserts, [F.col(k).asc() for k in keys], "_n")
    new_rows = numbered.withColumn(id_col, (max_id + F.col("_n")).cast("bigint"))
    if stamp is not None:
        for c in ("created_at", "updated_at"):
            if c not in new_rows.columns:
                new_rows = new_rows.withColumn(c, stamp)
    new_rows = conform(new_rows, schema)
    return conform(kept, schema).unionByName(new_rows)


def patch_rows(snapshot: DataFrame, patches: DataFrame, columns: Sequence[str], as_of: Column,
               key: str = "id", patch_key: str = "product_id") -> tuple[DataFrame, DataFrame]:
    """Apply the last patch per key to existing rows: patched ``columns`` take the patch's
    values (NULL included) and ``updated_at`` becomes ``as_of``. Returns (next snapshot,
    patches whose key is not in the snapshot)."""
    last = last_per_key(patches.filter(F.col(patch_key).isNotNull()), patch_key)
    p = last.select(F.col(patch_key).alias(key), *[F.col(c).alias(f"_p_{c}") for c in columns]).withColumn(
        "_hit", F.lit(True))
    j = snapshot.join(p, key, "left")
    hit = F.col("_hit").isNotNull()
    out = j.select(*[
        F.when(hit, F.col(f"_p_{c}")).otherwise(F.col(c)).alias(c) if c in columns else
        (F.when(hit, as_of).otherwise(F.col(c)).alias(c) if c == "updated_at" else F.col(c))
        for c in snapshot.columns])
    missing = last.join(snapshot.select(F.col(key).alias(patch_key)), patch_key, "left_anti")
    return out, missing


# ---------------------------------------------------------------- retire and sync

def retire_products(products: DataFrame, order_lines: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete never-ordered products and deactivate ordered ones.

    Returns (actions per distinct requested id, next snapshot without deleted rows)."""
    req = ids.select(F.col("id").cast("bigint")).distinct()
    ordered = order_lines.select(F.col("product_id").alias("id")).distinct()
    known = products.select("id", F.lit(True).alias("_known"))
    a = req.join(known, "id", "left").join(ordered.withColumn("_ordered", F.lit(True)), "id", "left")
    action = (F.when(F.col("_known").isNull(), F.lit("not_found"))
              .when(F.col("_ordered").isNull(), F.lit("deleted")).otherwise(F.lit("deactivated")))
    actions = a.select("id", action.alias("action"))
    nxt = retired_snapshot(products, actions)
    return actions, nxt


def retired_snapshot(products: DataFrame, actions: DataFrame) -> DataFrame:
    """Apply retire actions (id, action) to a snapshot."""
    acts = actions.filter(F.col("action").isin("deleted", "deactivated")).select("id", F.col("action").alias("_act"))
    j = products.join(acts, "id", "left").filter(F.coalesce(F.col("_act") != "deleted", F.lit(True)))
    return j.withColumn("is_active", F.when(F.col("_act") == "deactivated", F.lit(False)).otherwise(F.col("is_active"))) \
        .drop("_act").select(*products.columns)


FEED_COLUMNS = ("name", "description", "category_id", "product_type", "price_cents", "old_price_cents",
                "stock", "badge", "occasions", "colors", "images", "is_active", "is_addon", "addon_scope",
                "addon_slugs", "addon_exclude_slugs")


def sync_catalog(products: DataFrame, feed: DataFrame, order_lines: DataFrame, category_id: int,
                 stamp: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Make one category match a feed of normalized rows (valid, with category_id).

    Key = slugify(supplied slug, else name) without suffixes; the last row by seq per key
    wins. Keys naming a slug of the category update its feed columns; new keys insert; products of
    the category that the feed no longer lists are retired. Products of other categories never
    change: a key that one of them holds is set aside. Returns (actions, next snapshot, feed rows
    set aside)."""
    f = feed.filter(F.col("valid") & (F.col("category_id") == category_id)).withColumn(
        "_key", slugify(F.coalesce(F.col("slug"), F.col("name"))))
    listed = last_per_key(f, "_key").withColumn("slug", F.col("_key")).drop("_key")
    elsewhere = products.filter(F.col("category_id") != category_id).select("slug")
    last = listed.join(elsewhere, "slug", "left_anti")
    upserted = upsert_rows(products, last, "slug", FEED_COLUMNS, stamp=stamp)
    existing = products.select("slug", F.lit(True).alias("_old"))
    changed = last.join(existing, "slug", "left").select(
        "slug", F.when(F.col("_old").isNotNull(), F.lit("updated")).otherwise(F.lit("inserted")).alias("action"))
    stale = products.filter(F.col("category_id") == category_id).join(last.select("slug"), "slug", "left_anti")
    retire_ids = stale.select("id")
    acts, nxt = retire_products(upserted, order_lines, retire_ids)
    retired = acts.join(stale.select("id", "slug"), "id").select("slug", "action")
    return changed.unionByName(retired), nxt, listed.join(elsewhere, "slug", "left_semi")


# ---------------------------------------------------------------- dimensions

def delete_dimensions(categories: DataFrame, product_types: DataFrame, products: DataFrame,
                      requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete unused categories and types; a deleted category takes its types.

    Returns (actions, next categories, next product types)."""
    used_cat = products.select(F.col("category_id").alias("id")).distinct().withColumn("_used", F.lit(True))
    used_type = products.filter(F.col("product_type").isNotNull()).select(
        "category_id", F.col("product_type").alias("slug")).distinct().withColumn("_used", F.lit(True))
    req = requests.select("kind", F.col("id").cast("bigint")).distinct()
    cat_req = req.filter(F.col("kind") == "category").join(
        categories.select("id", F.lit(True).alias("_known")), "id", "left").join(used_cat, "id", "left")
    cat_act = cat_req.select("kind", "id", F.when(F.col("_known").isNull(), F.lit("not_found"))
                             .when(F.col("_used").isNotNull(), F.lit("in_use")).otherwise(F.lit("deleted")).alias("action"))
    deleted_cats = cat_act.filter(F.col("action") == "deleted").select(F.col("id").alias("category_id"))
    types = product_types.join(used_type, ["category_id", "slug"], "left").join(
        deleted_cats.withColumn("_cat_gone", F.lit(True)), "category_id", "left")
    type_req = req.filter(F.col("kind") == "type").join(
        types.select("id", "_used", "_cat_gone", F.lit(True).alias("_known")), "id", "left")
    type_act = type_req.select("kind", "id", F.when(F.col("_known").isNull(), F.lit("not_found"))
                               .when(F.col("_cat_gone").isNotNull(), F.lit("deleted"))
                               .when(F.col("_used").isNotNull(), F.lit("in_use")).otherwise(F.lit("deleted")).alias("action"))
    cascaded = types.filter(F.col("_cat_gone").isNotNull()).select(F.lit("type").alias("kind"), "id").join(
        req.filter(F.col("kind") == "type").select("id"), "id", "left_anti").select(
        "kind", "id", F.lit("cascaded").alias("action"))
    actions = cat_act.unionByName(type_act).unionByName(cascaded)
    gone_types = actions.filter((F.col("kind") == "type") & F.col("action").isin("deleted", "cascaded")).select("id")
    next_cats = categories.join(deleted_cats.withColumnRenamed("category_id", "id"), "id", "left_anti")
    next_types = product_types.join(gone_types, "id", "left_anti")
    return actions, next_cats, next_types


def _apply_type_edits(types: pd.DataFrame, edits: pd.DataFrame) -> pd.DataFrame:
    """Apply type edits in order; a new slug is the first free base, base-2, ... among the other
    types of the target category. ``moves`` lists the (category, slug) pairs that products had before all
    edits and that a slug change of the type re-points."""
    t = types.set_index("id").to_dict("index")
    now: dict[tuple[int, str], tuple[str, int]] = {}  # pair before all edits -> its slug now, type that changed it
    for e in edits.sort_values("ord").itertuples(index=False):
        if e.id not in t:
            continue
        rec = t[e.id]
        old_category, old_slug = rec["category_id"], rec["slug"]
        if not pd.isna(e.name):
            rec["name"] = e.name
        if not pd.isna(e.category_id):
            rec["category_id"] = int(e.category_id)
        base = old_slug if pd.isna(e.slug) else slugify_text(e.slug, "tip")
        if base == old_slug:
            continue
        taken = {r["slug"] for i, r in t.items() if i != e.id and r["category_id"] == rec["category_id"]}
        rec["slug"] = next(c for c in chain([base], (f"{base}-{n}" for n in count(2))) if c not in taken)
        now.setdefault((old_category, old_slug), (old_slug, e.id))
        for pair, (slug, _) in now.items():
            if pair[0] == old_category and slug == old_slug:
                now[pair] = rec["slug"], e.id
    moves = {i: [] for i in t}
    for (category, slug), (new_slug, type_id) in now.items():
        moves[type_id].append({"category_id": category, "product_type": slug, "new_slug": new_slug})
    return pd.DataFrame([(i, r["category_id"], r["slug"], r["name"], moves[i]) for i, r in t.items()],
                        columns=["id", "category_id", "slug", "name", "moves"])


def rename_types(product_types: DataFrame, products: DataFrame,
                 edits: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Edit product types in order. When a slug changes, products with the type's category and slug before
    that edit take the new one; moving a type to another category moves no products.

    Product types are a fixed small dimension, so the ordered edits fold in one group; the
    products, which grow with the data, are re-pointed with a join of the changes.
    Returns (types with ``products_moved``, next types, next products)."""
    schema = ("id bigint, category_id bigint, slug string, name string, "
              "moves array<struct<category_id:bigint,product_type:string,new_slug:string>>")
    t = product_types.select("id", "category_id", "slug", "name").withColumn("_g", F.lit(0))
    e = edits.select("ord", F.col("id").cast("bigint"), "name", "slug", F.col("category_id").cast("bigint")) \
        .withColumn("_g", F.lit(0))
    checkpoint_root(products.sparkSession)
    edited = t.groupBy("_g").cogroup(e.groupBy("_g")).applyInPandas(
        lambda a, b: _apply_type_edits(a.drop(columns="_g"), b.drop(columns="_g")), schema).checkpoint(eager=True)
    moves = edited.select(F.col("id").alias("_type_id"), F.explode("moves").alias("m")).select("_type_id", "m.*")
    p = products.join(moves, ["category_id", "product_type"], "left")
    moved = p.filter(F.col("_type_id").isNotNull()).groupBy(F.col("_type_id").alias("id")).agg(
        F.count(F.lit(1)).alias("_moved"))
    next_products = p.withColumn("product_type", F.coalesce("new_slug", "product_type")).select(*products.columns)
    next_types = product_types.drop("category_id", "slug", "name").join(edited, "id").select(*product_types.columns)
    report = edited.join(moved, "id", "left").select(
        "id", "category_id", "slug", "name", F.coalesce("_moved", F.lit(0)).cast("bigint").alias("products_moved"))
    return report, next_types, next_products


def apply_type_positions(product_types: DataFrame, positions: DataFrame) -> DataFrame:
    """Set explicit positions (id, sort_order) on types; unknown ids change nothing and a type
    named several times takes the last row (by ``ord``)."""
    last = last_per_key(positions.select(F.col("id").cast("bigint"), F.col("sort_order").cast("int").alias("_so"),
                                         "ord"), "id", "ord")
    j = product_types.join(last.select("id", "_so"), "id", "left")
    return j.withColumn("sort_order", F.coalesce("_so", "sort_order")).select(*product_types.columns)


def _apply_moves(types: pd.DataFrame, moves: pd.DataFrame) -> pd.DataFrame:
    t = types.copy()
    for m in moves.sort_values("ord").itertuples(index=False):
        t = t.sort_values(["sort_order", "name", "id"], kind="mergesort").reset_index(drop=True)
        idx = t.index[t["id"] == m.id]
        if len(idx) == 0:
            continue
        i = int(idx[0])
        j = i + int(m.dir)
        if j < 0 or j >= len(t):
            continue
        a, b = t.loc[i, "sort_order"], t.loc[j, "sort_order"]
        if a != b:
            t.loc[i, "sort_order"], t.loc[j, "sort_order"] = b, a
        else:
            order = list(t["id"])
            order[i], order[j] = order[j], order[i]
            pos = {tid: 10 * (k + 1) for k, tid in enumerate(order)}
            t["sort_order"] = t["id"].map(pos)
    return t[["id", "sort_order"]].astype({"id": "int64", "sort_order": "int32"})


def reorder_types(product_types: DataFrame, moves: DataFrame) -> DataFrame:
    """Move types one place up (-1) or down (+1) in their category's list (sort_order, name,
    id), applied in order. Unequal neighbours swap positions; equal ones renumber the list
    10, 20, 30, ... Moves fold per category, in parallel across categories."""
    t = product_types.select("id", "category_id", "sort_order", "name")
    home = product_types.select(F.col("id").alias("_tid"), F.col("category_id").alias("_cat"))
    m = moves.select("ord", F.col("id").cast("bigint"), F.col("dir").cast("int")).join(
        home, F.col("id") == F.col("_tid")).select("ord", "id", "dir", "_cat")
    return t.groupBy("category_id").cogroup(m.groupBy("_cat")).applyInPandas(
        lambda a, b: _apply_moves(a, b), "id bigint, sort_order int")


# ---------------------------------------------------------------- ordering rules

def block_sort_order(products: DataFrame, categories: DataFrame, category: str, bases: dict[str, int],
                     default_base: int) -> DataFrame:
    """sort_order = the type's block base + alphabetical rank within the type (name, id)."""
    cat_ids = categories.filter(F.col("slug") == category).select(F.col("id").alias("_cid"), F.lit(True).alias("_in"))
    p = products.join(F.broadcast(cat_ids), products["category_id"] == cat_ids["_cid"], "left")
    target = F.coalesce(F.col("_in"), F.lit(False)) & ~F.col("is_addon")
    base = F.lit(default_base)
    for t, b in bases.items():
        base = F.when(F.col("product_type") == t, F.lit(b)).otherwise(base)
    # Rank within each type by (name, id) as a running count over range slices, so one type
    # holding most products is still ranked by many tasks. NULL types form one group.
    group = F.when(F.col("product_type").isNull(), F.lit("N")).otherwise(F.concat(F.lit("T"), F.col("product_type")))
    ranked_in = p.filter(target).select("id", "name", base.alias("_base"), group.alias("_g"))
    n = int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = ranked_in.repartitionByRange(n, "_g", "name", "id").withColumn("_slice", F.spark_partition_id())
    checkpoint_root(products.sparkSession)
    sliced = sliced.checkpoint()  # range bounds are sampled, so the slices are pinned before two reads
    ranked = running_before(sliced, "_g", ["name", "id"], {"_before": F.lit(1)}).select(
        "id", (F.col("_base") + F.col("_before") + 1).alias("_so"))
    j = p.select("id", "sort_order").join(ranked, "id", "left")
    return j.select("id", F.coalesce(F.col("_so"), F.col("sort_order")).cast("int").alias("sort_order"))


def colour_rank(slug: Column) -> Column:
    """3 for roz-auriu, 2 for auriu, 1 for argintiu, else 4 (tested in that order)."""
    return (F.when(slug.contains("roz-auriu"), 3).when(slug.contains("auriu"), 2)
            .when(slug.contains("argintiu"), 1).otherwise(4))


DIGIT_NAME_RE = r"^Balon Folie Cifra [0-9]+\z"


def natural_sort_order(products: DataFrame, categories: DataFrame, category: str = "baloane") -> DataFrame:
    """Digit balloons get 2000 + 10 * digit + colour; letter balloons 3000 + 10 * letter + colour."""
    cat_ids = categories.filter(F.col("slug") == category).select(F.col("id").alias("_cid"))
    p = products.join(F.broadcast(cat_ids.withColumn("_in", F.lit(True))),
                      products["category_id"] == cat_ids["_cid"], "left")
    in_cat = F.coalesce(F.col("_in"), F.lit(False))
    c = colour_rank(F.col("slug"))
    digits = F.regexp_extract("name", r"([0-9]+)\z", 1).cast("bigint")
    letter = F.upper(F.regexp_extract("name", r"Litera ([A-Za-z])", 1))
    digit_rule = in_cat & (F.col("product_type") == "folie-cifra") & F.col("name").rlike(DIGIT_NAME_RE)
    letter_rule = in_cat & (F.col("product_type") == "folie-litera") & F.col("name").rlike(r"Litera [A-Za-z]")
    so = (F.when(digit_rule, F.lit(2000) + 10 * digits + c)
          .when(letter_rule, F.lit(3000) + 10 * (F.ascii(letter) - F.ascii(F.lit("A"))) + c)
          .otherwise(F.col("sort_order")))
    return p.select("id", so.cast("int").alias("sort_order"))


def suffix_variant_names(products: DataFrame, categories: DataFrame, category: str = "baloane") -> DataFrame:
    """Append the colour from the slug's end to digit balloons that share a name; idempotent
    because a suffixed name no longer matches the bare-name pattern."""
    cat_ids = categories.filter(F.col("slug") == category).select(F.col("id").alias("_cid"))
    p = products.join(F.broadcast(cat_ids.withColumn("_in", F.lit(True))),
                      products["category_id"] == cat_ids["_cid"], "left")
    rule = F.coalesce(F.col("_in"), F.lit(False)) & (F.col("product_type") == "folie-cifra") & \
        F.col("name").rlike(DIGIT_NAME_RE)
    suffix = (F.when(F.col("slug").endswith("-roz-auriu"), F.lit(" Roz-auriu"))
              .when(F.col("slug").endswith("-auriu"), F.lit(" Auriu"))
              .when(F.col("slug").endswith("-argintiu"), F.lit(" Argintiu")))
    name = F.when(rule & suffix.isNotNull(), F.concat("name", suffix)).otherwise(F.col("name"))
    return p.select("id", name.alias("name"))


# ---------------------------------------------------------------- ordered rule runners

@dataclass(frozen=True)
class Rule:
    """``when`` selects rows; ``set`` maps column names to new values. Both see the results of
    earlier rules."""
    when: Callable[[], Column]
    set: dict[str, Callable[[], Column]]


def run_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply rules in order; each rule's condition and values read the previous rule's output."""
    for r in rules:
        cond = F.coalesce(r.when(), F.lit(False))
        df = df.withColumns({c: F.when(cond, v()).otherwise(F.col(c)) for c, v in r.set.items()})
    return df


def with_category_slug(products: DataFrame, categories: DataFrame) -> DataFrame:
    cats = categories.select(F.col("id").alias("_cid"), F.col("slug").alias("category_slug"))
    return products.join(F.broadcast(cats), products["category_id"] == cats["_cid"], "left").drop("_cid")


def rewrite_descriptions(products: DataFrame, strip_pattern: str, product_type: str, marker: str,
                         paragraph: str) -> DataFrame:
    """Strip every match of ``strip_pattern``; then append ``paragraph`` after a blank line to
    descriptions of ``product_type`` that lack ``marker`` (case-insensitive)."""
    d = F.regexp_replace(F.col("description"), strip_pattern, "")
    needs = (F.col("product_type") == product_type) & ~F.lower(d).contains(marker.lower())
    d2 = F.when(F.coalesce(needs, F.lit(False)), F.concat(d, F.lit("\n\n" + paragraph))).otherwise(d)
    return products.select("id", d2.alias("description"))


# ---------------------------------------------------------------- markdowns

def apply_discounts(products: DataFrame, markdowns: DataFrame) -> DataFrame:
    """Apply percentage markdowns (pct NULL clears one), then drop old prices that no longer
    exceed the price. Of several markdowns of a product the largest counts. Rounding is half up on exact
    decimals, never on floats."""
    m = markdowns.groupBy(F.col("product_id").alias("id")).agg(
        F.max(F.col("pct").cast("decimal(9,4)")).alias("_pct"), F.lit(True).alias("_m"))
    p = products.join(m, "id", "left")
    marked = F.col("_m").isNotNull()
    apply = marked & F.col("_pct").isNotNull() & (F.col("price_cents") > 0) & (F.col("_pct") > 0) & (F.col("_pct") < 100)
    clear = marked & F.col("_pct").isNull()
    new_price = F.round(F.col("price_cents").cast("decimal(20,0)") * (F.lit(100) - F.col("_pct")) / F.lit(100), 0)
    price = F.when(apply, new_price.cast("bigint")).otherwise(F.col("price_cents"))
    old = F.when(apply, F.col("price_cents")).when(clear, F.lit(None).cast("bigint")).otherwise(F.col("old_price_cents"))
    badge = (F.when(apply, F.lit("reducere"))
             .when(clear & (F.col("badge") == "reducere"), F.lit(None).cast("string")).otherwise(F.col("badge")))
    step = p.select("id", price.alias("price_cents"), old.alias("old_price_cents"), badge.alias("badge"))
    stale = F.col("old_price_cents").isNotNull() & (F.col("old_price_cents") <= F.col("price_cents"))
    return step.select("id", "price_cents",
                       F.when(stale, F.lit(None).cast("bigint")).otherwise(F.col("old_price_cents")).alias("old_price_cents"),
                       F.when(stale & (F.col("badge") == "reducere"), F.lit(None).cast("string"))
                       .otherwise(F.col("badge")).alias("badge"))
