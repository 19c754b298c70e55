from pyspark.sql import functions as F

from bloomcart.operators import catalog_edits as E
from shop_rows import T0, categories_df, types_df

EDITS = ("seq bigint, kind string, name string, slug string, description string, categoryId string, groupLabel string, "
         "isQuick string, inSidebar string, sortOrder string, positions array<struct<id:bigint,sortOrder:string>>")
LEADS = "seq bigint, lead_id bigint, status string"


def edit(seq, kind, name=None, slug=None, description=None, category=None, group=None, quick=None, sidebar=None,
         order=None, positions=None):
    return seq, kind, name, slug, description, category, group, quick, sidebar, order, positions


def test_checks(spark):
    edits = spark.createDataFrame([
        edit(1, "category", "Flori", order="10"), edit(2, "category", " F ", "x" * 61, order="10000"),
        edit(2, "category", " F ", "x" * 61, order="10000"), edit(3, "category", "Baloane", "", "", order=" "),
        edit(4, "type", "Cifre", category=" 2 "), edit(5, "type", None, category="0", order="1.5"),
        edit(6, "positions", positions=[]), edit(7, "positions"), edit(8, "altul"), edit(9, None),
        edit(10, "positions", positions=[(1, "5"), (0, "x"), None, (3, None)]),
        edit(11, "positions", positions=[(1, "1")] * 200 + [(None, "1")])], EDITS)
    leads = spark.createDataFrame([(1, 1, "won"), (2, 1, "Won"), (3, 1, None)], LEADS)
    got = {(r.kind, r.seq): r.errors for r in E.check_edits(edits, leads).collect()}
    assert got == {
        ("category", 1): [], ("category", 2): ["name", "slug", "sortOrder"], ("category", 3): [], ("type", 4): [],
        ("type", 5): ["categoryId", "name", "sortOrder"], ("positions", 6): [], ("positions", 7): ["positions"],
        ("altul", 8): ["kind"], (None, 9): ["kind"],
        ("positions", 10): ["positions.1.id", "positions.1.sortOrder", "positions.2.id"],
        ("positions", 11): ["positions", "positions.200.id"],
        ("lead", 1): [], ("lead", 2): ["status"], ("lead", 3): ["status"]}


def test_type_import_keeps_filter_choices(spark):
    stored = types_df(spark, [(1, 1, "buchet", "Buchete", "G", True, False, 10), (2, 1, "cutie", "Cutii", None, False, True, 20)])
    edits = spark.createDataFrame([
        edit(1, "type", "Vechi", "buchet", category="1"), edit(2, "type", " Nou ", "buchet", category="1", order="7"),
        edit(3, "type", "Alt", "buchet", category="2", quick="on", sidebar="da"), edit(4, "type", "X y", category="2"),
        edit(5, "type", "Fara", "fara", category="99")], EDITS)
    listed = E.type_list(edits, spark.createDataFrame([], LEADS), categories_df(spark))
    as_of = F.lit(T0)
    once = E.import_types(stored, listed, as_of)
    rows = {(r.category_id, r.slug): (r.name, r.group_label, r.is_quick, r.in_sidebar, r.sort_order) for r in once.collect()}
    assert rows == {(1, "buchet"): ("Nou", None, True, False, 7), (1, "cutie"): ("Cutii", None, False, True, 20),
                    (2, "buchet"): ("Alt", None, True, False, 0)}
    assert E.import_types(once, listed, as_of).exceptAll(once).isEmpty()
