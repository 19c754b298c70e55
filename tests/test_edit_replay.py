"""Back-office edits replayed by family must equal applying them one by one."""

import os
import random
from itertools import count

import pytest

from bloomcart.functions.slug import slugify_text
from bloomcart.operators import catalog_edits as E
from bloomcart.operators.edit_replay import apply_edits
from bloomcart.sources import TableSet
from shop_rows import T0, categories_df, product, products_df, types_df

EDITS = ("seq bigint, ts timestamp, kind string, target_category bigint, target_type bigint, name string, slug string, description string, "
         "categoryId string, groupLabel string, isQuick string, inSidebar string, sortOrder string, "
         "positions array<struct<id:bigint,sortOrder:string>>")


def one_by_one(edits, invalid, categories, types, products):
    """Outcomes by seq, then the slugs and places of all types and the types of all products."""
    slugs = {("category", r.id): (0, r.slug) for r in categories} | {("type", r.id): (r.category_id, r.slug) for r in types}
    stored, places = set(slugs), {r.id: r.sort_order for r in types}
    products, out = {r.id: (r.category_id, r.product_type) for r in products}, {}
    for e in sorted({e.seq: e for e in edits}.values(), key=lambda e: e.seq):
        if e.seq in invalid:
            out[e.seq] = "invalid", None, 0
            continue
        if e.kind == "positions":
            places |= {p.id: int((p.sortOrder or "").strip() or 0) for p in e.positions if p.id in places}
            out[e.seq] = "updated", None, 0
            continue
        scope = int(e.categoryId) if e.kind == "type" else 0
        key = e.kind, e.target_type if e.kind == "type" else e.target_category
        if (key[1] is not None and key not in stored) or (scope and ("category", scope) not in stored):
            out[e.seq] = "unknown", None, 0
            continue
        old = slugs.get(key, (None, None))
        taken = {slug for k, (place, slug) in slugs.items() if k != key and k[0] == e.kind and place == scope}
        text = (e.slug or "").strip() or (e.name if key[1] is None else None)
        base = text and slugify_text(text, "tip" if scope else "categorie")
        if base in (None, old[1]):
            slug = old[1]
            if slug in taken:
                out[e.seq] = "conflict", None, 0
                continue
        else:
            slug = next(s for s in (base if n == 1 else f"{base}-{n}" for n in count(1)) if s not in taken)
        slugs[key if key[1] is not None else (e.kind, f"new {e.seq}")] = scope, slug
        moved = 0
        if e.kind == "type" and key[1] is not None:
            places[key[1]] = int((e.sortOrder or "").strip() or 0)
            if slug != old[1]:
                followers = [i for i, at in products.items() if at == old]
                moved = len(followers)
                products |= {i: (old[0], slug) for i in followers}
        out[e.seq] = "updated" if key[1] is not None else "created", slug, moved
    return out, {k: v for k, v in slugs.items() if k in stored}, places, {i: t for i, (_, t) in products.items()}


def check(spark, edits, categories, types, products):
    invalid = {r.seq for r in E.check_edits(edits, spark.createDataFrame([], "seq bigint, lead_id bigint, status string")).where("not valid").collect()}
    outcomes, slugs, places, product_types = one_by_one(edits.collect(), invalid, categories.collect(), types.collect(), products.collect())
    done = apply_edits(edits, categories, types, products)
    assert {r.seq: (r.outcome, r.slug, r.products_moved) for r in done.report.collect()} == outcomes
    n_created = sum(o == "created" for o, _, _ in outcomes.values())
    next_types, next_categories = done.product_types.collect(), done.categories.collect()
    assert len(next_types) + len(next_categories) == len(slugs) + n_created
    assert len({(r.category_id, r.slug) for r in next_types}) == len({r.id for r in next_types}) == len(next_types)
    assert len({r.slug for r in next_categories}) == len({r.id for r in next_categories}) == len(next_categories)
    found = {("type", r.id): (r.category_id, r.slug) for r in next_types} | {("category", r.id): (0, r.slug) for r in next_categories}
    assert {k: found[k] for k in slugs} == slugs
    assert {r.id: r.sort_order for r in next_types if r.id in places} == places
    assert {r.id: r.product_type for r in done.products.collect()} == product_types
    assert {r.seq: r.reason for r in done.quarantine.collect()} == {
        seq: o for seq, (o, _, _) in outcomes.items() if o in ("invalid", "unknown", "conflict")}


@pytest.mark.parametrize("seed", [1, 2])
def test_crowded_slugs(spark, seed):
    rng = random.Random(seed)
    slugs = ["a", "a-2", "a-3", "a-2-2", "b", "b-2", "2", "!", None, None, " "]
    rows = []
    for seq in range(400):
        kind = rng.choice(["type", "type", "type", "category", "positions"])
        positions = [(rng.randrange(1, 9), rng.choice(["5", "70", None])) for _ in range(3)] if kind == "positions" else None
        rows.append((seq, T0, kind, rng.choice([None, 1, 2, 3, 77]) if kind == "category" else None,
                     rng.choice([None, 1, 2, 3, 4, 5, 6, 77]) if kind == "type" else None, rng.choice(["Aa", "b 2", "x"]), rng.choice(slugs),
                     None, rng.choice("1122239"), None, "on", None, str(seq), positions))
    types = types_df(spark, [(i, 1 + i % 2, slug, slug, None, True, True, i) for i, slug in enumerate(["a", "a", "a-2", "b", "b-2", "c"], 1)])
    products = products_df(spark, [product(i, category_id=1 + i % 3, product_type=rng.choice(["a", "a-2", "b", "b-2", "c", "A", None]))
                                   for i in range(1, 60)])
    check(spark, spark.createDataFrame(rows + rows[:9], EDITS), categories_df(spark), types, products)


def test_stored_edits(spark, data_dir):
    t = TableSet(spark, os.path.join(data_dir, "sf0.01"))
    check(spark, t.catalog_edits, t.categories, t.product_types, t.products)


def test_no_edits(spark):
    types, products = types_df(spark, [(1, 1, "a", "A", None, True, True, 1)]), products_df(spark, [product(1, product_type="a")])
    done = apply_edits(spark.createDataFrame([], EDITS), categories_df(spark), types, products)
    assert done.report.isEmpty() and done.product_types.exceptAll(types).isEmpty() and done.products.exceptAll(products).isEmpty()
