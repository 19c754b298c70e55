import datetime as dt
import random

from pyspark.sql import functions as F

from bloomcart.functions.slug import slugify_text
from bloomcart.operators import maintenance as M, shop_rules as R
from bloomcart.operators.slugs import assign_slugs
from shop_rows import T0, categories_df, product, products_df, types_df


def test_slug_text():
    assert slugify_text("Coș cu Țeapă!") == "cos-cu-teapa"
    assert slugify_text("  ---  ") == "produs"
    assert slugify_text("Ångström ﬁlm") == "angstrom-film"


def test_unique_slugs(spark):
    inc = spark.createDataFrame([(1, "x"), (2, "x"), (3, "x-2"), (4, "Y"), (5, "ăăă")], "seq bigint, text string")
    ex = spark.createDataFrame([("x",), ("x-3",), ("y-2",), ("aaa",)], "slug string")
    got = {r.seq: r.slug for r in assign_slugs(inc, ex).collect()}
    assert got == {1: "x-2", 2: "x-4", 3: "x-2-2", 4: "y", 5: "aaa-2"}
    assert len(set(got.values())) == 5


def test_slugs_equal_the_sequential_rule(spark):
    """Made-up names that ask for one another's numbers, some of them from products that hold a slug already."""
    rng = random.Random(11)
    names = ["a", "a", "a", "b", "b-2", "b-2-2", "c", "c-3", "d", "d-01", "e", "e-1", "f", "produs", "-"]
    slugs = rng.sample([*{f"{n}{s}" for n in "abcdef" for s in ("", "-2", "-3", "-5", "-2-2", "-01", "-x")}], 25)
    existing = {slug: owner if owner % 2 else None for owner, slug in enumerate(slugs)}
    incoming = [(seq, rng.choice(names), rng.choice([*range(1, 25, 2)]) if seq % 7 == 0 else None) for seq in range(400)]
    holder, expected = dict(existing), {}
    for seq, text, owner in incoming:
        base, n = slugify_text(text), 1
        while (slug := base if n == 1 else f"{base}-{n}") in holder and (owner is None or holder[slug] != owner):
            n += 1
        holder[slug], expected[seq] = "incoming", slug
    rng.shuffle(incoming)
    found = assign_slugs(spark.createDataFrame(incoming, "seq long, text string, owner long"),
                         spark.createDataFrame(list(existing.items()), "slug string, owner long")).collect()
    assert len(found) == len(expected) and {r.seq: r.slug for r in found} == expected


def test_unique_slug_ignores_own(spark):
    inc = spark.createDataFrame([(1, "x", 7)], "seq bigint, text string, owner bigint")
    ex = spark.createDataFrame([("x", 7), ("x-2", 8)], "slug string, owner bigint")
    assert assign_slugs(inc, ex).first().slug == "x"


def test_natural_order_and_suffixes(spark):
    p = products_df(spark, [
        product(1, category_id=2, product_type="folie-cifra", name="Balon Folie Cifra 5", slug="balon-5-argintiu"),
        product(2, category_id=2, product_type="folie-litera", name="Balon Litera B", slug="balon-litera-b"),
        product(3, category_id=2, product_type="folie-cifra", name="Balon Folie Cifra 1", slug="cifra-1-roz-auriu"),
        product(4, category_id=1, product_type="folie-cifra", name="Balon Folie Cifra 5", slug="z-auriu", sort_order=7)])
    cats = categories_df(spark)
    so = {r.id: r.sort_order for r in M.natural_sort_order(p, cats).collect()}
    assert so == {1: 2051, 2: 3014, 3: 2013, 4: 7}
    names = {r.id: r.name for r in M.suffix_variant_names(p, cats).collect()}
    assert names[1] == "Balon Folie Cifra 5 Argintiu" and names[3] == "Balon Folie Cifra 1 Roz-auriu"
    again = p.drop("name").join(M.suffix_variant_names(p, cats), "id")
    assert {r.id: r.name for r in M.suffix_variant_names(again, cats).collect()} == names


def test_block_sort_order_is_idempotent(spark):
    p = products_df(spark, [product(1, name="B", product_type="buchet"), product(2, name="A", product_type="buchet"),
                            product(3, name="C"), product(4, name="D", category_id=2, sort_order=3)])
    cats = categories_df(spark)
    once = {r.id: r.sort_order for r in M.block_sort_order(p, cats, "florarie", R.FLOWER_BLOCK_BASES, 900).collect()}
    assert once == {1: 102, 2: 101, 3: 901, 4: 3}


def test_discounts(spark):
    p = products_df(spark, [product(1, price_cents=10000), product(2, price_cents=999, badge="reducere", old_price_cents=1500),
                            product(3, price_cents=0), product(4, price_cents=500, old_price_cents=500, badge="reducere"),
                            product(5, price_cents=333)])
    m = spark.createDataFrame([(1, 15), (2, None), (3, 20), (5, 50)], "product_id bigint, pct int")
    got = {r.id: (r.price_cents, r.old_price_cents, r.badge) for r in M.apply_discounts(p, m).collect()}
    assert got == {1: (8500, 10000, "reducere"), 2: (999, None, None), 3: (0, None, None), 4: (500, None, None),
                   5: (167, 333, "reducere")}


def test_reorder_moves(spark):
    t = types_df(spark, [(1, 1, "a", "A", None, False, True, 10), (2, 1, "b", "B", None, False, True, 20),
                         (3, 1, "c", "C", None, False, True, 20), (4, 2, "d", "D", None, False, True, 5)])
    moves = spark.createDataFrame([(1, 2, 1), (2, 1, -1), (3, 4, 1), (4, 99, 1)], "ord int, id bigint, dir int")
    got = {r.id: r.sort_order for r in M.reorder_types(t, moves).collect()}
    assert got == {1: 10, 2: 30, 3: 20, 4: 5}


def test_rules_run_in_order_and_are_idempotent(spark):
    as_of = F.to_timestamp(F.lit("2027-01-01T00:00:00Z"))
    p = products_df(spark, [product(1, category_id=2, name="Set baloane roz"), product(2, product_type="Buchet"),
                            product(3, product_type="pachet-1-an", category_id=2)])
    cats = categories_df(spark)
    once = M.run_rules(M.with_category_slug(p, cats), R.reclassify_rules(as_of))
    got = {r.id: (r.product_type, r.badge, r.created_at) for r in once.collect()}
    assert got[1] == ("set-baloane", None, dt.datetime(2026, 12, 31, 23, 58))
    assert got[2][0] == "buchet" and got[3][1] == "popular"
    twice = M.run_rules(once, R.reclassify_rules(as_of))
    assert {r.id: (r.product_type, r.badge, r.created_at) for r in twice.collect()} == got


def test_retire_and_delete_dimensions(spark):
    from bloomcart.sources.schemas import ORDER_LINES
    p = products_df(spark, [product(1, product_type="buchet"), product(2, category_id=3)])
    lines = spark.createDataFrame([(1, "o", 1, "x", 1, 1, 1)], ORDER_LINES.struct)
    ids = spark.createDataFrame([(1,), (2,), (2,), (0,)], "id bigint")
    acts, nxt = M.retire_products(p, lines, ids)
    assert {r.id: r.action for r in acts.collect()} == {1: "deactivated", 2: "deleted", 0: "not_found"}
    assert [(r.id, r.is_active) for r in nxt.collect()] == [(1, False)]
    t = types_df(spark, [(1, 1, "buchet", "B", None, False, True, 1), (2, 1, "cutie", "C", None, False, True, 2),
                         (3, 5, "x", "X", None, False, True, 1), (4, 5, "y", "Y", None, False, True, 1)])
    req = spark.createDataFrame([("category", 1), ("category", 5), ("type", 1), ("type", 2), ("type", 3), ("type", 42)],
                                "kind string, id bigint")
    acts, cats, types = M.delete_dimensions(categories_df(spark), t, p, req)
    got = {(r.kind, r.id): r.action for r in acts.collect()}
    assert got == {("category", 1): "in_use", ("category", 5): "deleted", ("type", 1): "in_use",
                   ("type", 2): "deleted", ("type", 3): "deleted", ("type", 42): "not_found", ("type", 4): "cascaded"}
    assert sorted(r.id for r in types.collect()) == [1]


def test_apply_type_positions(spark):
    t = types_df(spark, [(1, 1, "a", "A", None, False, True, 10), (2, 1, "b", "B", None, False, True, 20)])
    pos = spark.createDataFrame([(1, 1, 50), (2, 1, 60), (3, 99, 5)], "ord int, id bigint, sort_order int")
    got = {r.id: r.sort_order for r in M.apply_type_positions(t, pos).collect()}
    assert got == {1: 60, 2: 20}
