import pytest
from pyspark.sql import functions as F

from bloomcart.operators import catalog as C
from shop_rows import categories_df, product, products_df, types_df


def test_price_labels_and_flags(spark):
    p = products_df(spark, [product(1, price_cents=12345, stock=3), product(2, price_cents=150000, stock=0),
                            product(3, price_cents=0, stock=7, product_type=""), product(4, category_id=99)])
    rows = {r.id: r for r in C.product_view(p, categories_df(spark)).collect()}
    assert set(rows) == {1, 2, 3}  # category 99 does not exist
    assert rows[1].price_label == "123,45 lei" and rows[1].low_stock and rows[1].in_stock
    assert rows[2].price_label == "1.500 lei" and not rows[2].in_stock
    assert rows[3].price_label == "0 lei" and rows[3].on_request and rows[3].product_type is None
    assert str(rows[1].price) == "123.45"


def test_return_policy_rules(spark):
    p = products_df(spark, [
        product(1, returnable=True), product(2), product(3, category_id=2, product_type="pachet-1-an"),
        product(4, category_id=2, product_type="folie-cifra"), product(5, category_id=2, product_type="Pachet-1-an"),
        product(6, category_id=99), product(7, category_id=2, returnable=False)])
    got = {r.id: (r.returnable, r.reason) for r in C.return_policy(p, categories_df(spark)).collect()}
    assert got == {1: (True, "override"), 2: (False, "perishable"), 3: (False, "made_to_order"),
                   4: (True, "uninflated"), 5: (True, "unused"), 6: (True, "unused"), 7: (False, "override")}


def test_filters_collection_and_types(spark):
    p = products_df(spark, [
        product(1, badge="reducere", old_price_cents=None), product(2, old_price_cents=2000),
        product(3, product_type="buchet", price_cents=8000), product(4, product_type="cutie", price_cents=50100),
        product(5, is_addon=True, old_price_cents=5000), product(6, stock=0, product_type="buchet")])
    cats = categories_df(spark)
    def ids(df):
        return sorted(r.id for r in df.collect())

    assert ids(C.filter_catalog(p, cats, collection="reduceri")) == [2]
    assert ids(C.filter_catalog(p, cats, types=" buchet, ,cutie")) == [3, 4, 6]
    assert ids(C.filter_catalog(p, cats, types=" buchet, ,cutie", in_stock=True, min_price=80, max_price=500)) == [3]
    assert ids(C.filter_catalog(p, cats, category="baloane")) == []


def test_search_words_wildcards_and_accents(spark):
    p = products_df(spark, [product(1, name="Balon roșu mare"), product(2, name="Balon rosu"),
                            product(3, name="Cutie", description="ROȘU și alb"), product(4, name="50% reducere"),
                            product(5, name="a_b test"), product(6, name="cale\\x")])

    def ids(q):
        return sorted(r.id for r in C.search_catalog(p, q).collect())

    assert ids("roșu") == [1, 3]
    assert ids("ROȘU balon") == [1]
    assert ids("rosu") == [2]
    assert ids("5_%") == [4]
    assert ids("a\\b") == [5]  # words a and b, in any order
    assert ids("\\") == [6]  # no words: only the literal name match


def test_recommended_order(spark):
    p = products_df(spark, [product(1, sort_order=0, name="A"), product(2, sort_order=10, name="B"),
                            product(3, sort_order=5, name="C"), product(4, badge="popular", sort_order=0, name="Z"),
                            product(5, product_type="buchet", sort_order=99, name="Y")])
    t = types_df(spark, [(1, 1, "buchet", "Buchete", None, True, True, 1)])
    got = [r.id for r in C.rank_catalog(p, t).orderBy("position").collect()]
    assert got == [4, 5, 3, 2, 1]


def test_rank_positions_match_a_plain_sort(spark, data_dir):
    from bloomcart.sources import TableSet
    t = TableSet(spark, f"{data_dir}/sf0.01")
    ranked = {r.id: r.position for r in C.rank_catalog(t.products, t.product_types, "nou").collect()}
    vis = [r for r in t.products.collect() if r.is_active and not r.is_addon]
    expect = sorted(vis, key=lambda r: (-r.created_at.timestamp(), r.id))
    assert [ranked[r.id] for r in expect] == list(range(1, len(expect) + 1))


def test_paginate_empty_and_tiling(spark):
    t = types_df(spark, [(1, 1, "buchet", "Buchete", None, True, True, 1)])
    empty = products_df(spark, [product(1, is_active=False)])
    assert C.paginate(empty, t, page=1, page_size=12).collect() == []
    p = products_df(spark, [product(i) for i in range(1, 30)])
    seen = []
    for page in (1, 2, 3):
        rows = C.paginate(p, t, page=page, page_size=12).collect()
        assert all(r.total == 29 and r.total_pages == 3 for r in rows)
        seen += [r.position for r in rows]
    assert seen == list(range(1, 30))


def test_resolve_addons_scope_rules(spark):
    p = products_df(spark, [
        product(1, slug="addon-a", is_addon=True, category_id=4, addon_scope=None, price_cents=300),
        product(2, slug="addon-b", is_addon=True, category_id=4, addon_scope=[], price_cents=100),
        product(3, slug="addon-c", is_addon=True, category_id=4, addon_scope=["baloane"], price_cents=200),
        product(4, slug="addon-d", is_addon=True, category_id=4, addon_scope=["florarie"], is_active=False),
        product(10, category_id=1, addon_exclude_slugs=["addon-a"], addon_slugs=["addon-a", "addon-b", "p-11"]),
        product(11, category_id=2)])
    got = {(r.product_id, r.addon_id): r.rank for r in C.resolve_addons(p, categories_df(spark)).collect()}
    assert got == {(10, 2): 1, (10, 1): 2, (10, 11): 3, (11, 3): 1, (11, 1): 2}


def test_type_tree_and_quick_filters(spark):
    t = types_df(spark, [(1, 2, "folie-cifra", "Cifre", "Folie", True, True, 10),
                         (2, 2, "latex", "Latex", None, False, True, 20),
                         (3, 2, "folie-litera", "Litere", "Folie", False, False, 30),
                         (4, 2, "ascuns", "Ascuns", "", False, False, 5)])
    tree = [(r.position, r.label, r.types, [s.slug for s in r.subs]) for r in
            C.type_tree(t, categories_df(spark)).orderBy("position").collect()]
    assert tree == [(1, "Folie", "folie-cifra,folie-litera", ["folie-cifra"]), (2, "Latex", "latex", [])]
    chips = C.quick_filters(t, categories_df(spark)).collect()
    bal = sorted((r.position, r.kind, r.val) for r in chips if r.category_slug == "baloane")
    assert bal == [(1, "", ""), (2, "type", "folie-cifra")]
    flo = sorted((r.position, r.kind, r.val) for r in chips if r.category_slug == "florarie")
    assert flo == [(1, "", ""), (2, "collection", "popular"), (3, "collection", "reduceri"), (4, "collection", "nou")]


def test_related_products_skip_self(spark):
    p = products_df(spark, [product(i, sort_order=i * 10, category_id=1) for i in range(1, 7)] +
                    [product(20, category_id=2)])
    t = types_df(spark, [(1, 1, "buchet", "Buchete", None, True, True, 1)])
    got = {}
    for r in C.related_products(p, t, categories_df(spark)).collect():
        got.setdefault(r.product_id, []).append((r.rank, r.related_id))
    assert sorted(got[1]) == [(1, 2), (2, 3), (3, 4)]
    assert sorted(got[3]) == [(1, 1), (2, 2), (3, 4)]
    assert sorted(got[6]) == [(1, 1), (2, 2), (3, 3)]
    assert 20 not in got


def test_featured_products(spark):
    p = products_df(spark, [product(1, images=[]), product(2, price_cents=0), product(3),
                            product(10, category_id=2), product(11, category_id=2), product(12, category_id=2)])
    pinned = spark.createDataFrame([(1, "nope"), (2, "p-10")], "ord int, slug string")
    got = [(r.position, r.id) for r in C.featured_products(p, categories_df(spark), pinned).orderBy("position").collect()]
    assert got == [(1, 3), (2, 10), (3, 12)]


def test_facets_and_counts(spark):
    p = products_df(spark, [product(1, occasions=["nunta", "Botez"], colors=["roșu"], badge="Popular", is_active=False),
                            product(2, occasions=["nunta"], badge="nou"),
                            product(3, is_addon=True, slug="addon-x", occasions=["ignored"])])
    got = sorted((r.facet, r.position, r.value) for r in C.facets(p).collect())
    assert got == [("addon_slugs", 1, "addon-x"), ("badges", 1, "Popular"), ("badges", 2, "nou"),
                   ("colors", 1, "roșu"), ("occasions", 1, "Botez"), ("occasions", 2, "nunta")]
    counts = {r.slug: r.product_count for r in C.category_counts(categories_df(spark), p).collect()}
    assert counts["florarie"] == 3 and counts["evenimente"] == 0


def test_type_usage_by_hand(spark):
    types = types_df(spark, [(1, 1, "a", "A", None, True, True, 20), (2, 1, "b", "B", None, False, True, 10),
                             (3, 2, "a", "C", None, False, True, 5)])
    p = products_df(spark, [product(1, product_type="a"), product(2, product_type="a", is_active=False),
                            product(3, product_type="a", category_id=2), product(4)])
    got = [(r.position, r.id, r.product_count) for r in C.type_usage(types, categories_df(spark), p).orderBy("position").collect()]
    assert got == [(1, 2, 0), (2, 1, 2), (3, 3, 1)]
