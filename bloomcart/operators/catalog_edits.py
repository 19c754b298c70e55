"""Back-office edits of categories, product types, type positions and lead statuses, as typed into forms,
and the import of a product type list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomcart.functions.rules import failing_paths, optional_text, required_text
from bloomcart.functions.text import blank_to_null, is_blank, js_trim
from bloomcart.operators.maintenance import upsert_rows
from bloomcart.sources.schemas import LEAD_STATUSES, PRODUCT_TYPES

POSITION_RE = r"^0*[0-9]{1,4}\z"          # 0 to 9999
POSITIVE_RE = r"^[0-9]*[1-9][0-9]*\z"
MAX_POSITIONS = 200
TRUE_TEXTS = ("true", "on", "1")


def _position_fails(c) -> Column:
    return ~is_blank(c) & ~js_trim(c).rlike(POSITION_RE)


def _list_errors() -> Column:
    """Failing entries of ``positions``, counted from 0, and the list itself if it is missing or too long."""
    entries = F.transform(F.coalesce("positions", F.array()), lambda entry, i: F.array_compact(F.array(
        F.when(F.coalesce(entry["id"] <= 0, F.lit(True)), F.concat(F.lit("positions."), i, F.lit(".id"))),
        F.when(_position_fails(entry["sortOrder"]), F.concat(F.lit("positions."), i, F.lit(".sortOrder"))))))
    too_long = F.col("positions").isNull() | (F.size("positions") > MAX_POSITIONS)
    return F.concat(failing_paths([("positions", too_long)]), F.flatten(entries))


def edit_errors() -> Column:
    """Failing fields of an edit of a category, a product type or type positions."""
    category = failing_paths([
        ("name", required_text("name", 2, 80)), ("slug", optional_text("slug", 60)),
        ("description", optional_text("description", 500)), ("sortOrder", _position_fails("sortOrder"))])
    product_type = failing_paths([
        ("categoryId", ~F.coalesce(js_trim("categoryId").rlike(POSITIVE_RE), F.lit(False))),
        ("name", required_text("name", 2, 60)), ("slug", optional_text("slug", 40)),
        ("groupLabel", optional_text("groupLabel", 60)), ("sortOrder", _position_fails("sortOrder"))])
    return (F.when(F.col("kind") == "category", category).when(F.col("kind") == "type", product_type)
            .when(F.col("kind") == "positions", _list_errors()).otherwise(F.array(F.lit("kind"))))


def check_edits(catalog_edits: DataFrame, lead_edits: DataFrame) -> DataFrame:
    """(kind, seq, valid, errors) of every distinct edit. ``errors`` names each failing field once, sorted.
    Whether an edit's target exists is not checked here."""
    known = F.coalesce(F.col("status").isin(*LEAD_STATUSES), F.lit(False))
    checked = catalog_edits.dropDuplicates(["kind", "seq"]).select("kind", "seq", edit_errors().alias("errors")).unionByName(
        lead_edits.dropDuplicates(["seq"]).select(F.lit("lead").alias("kind"), "seq", failing_paths(
            [("status", ~known)]).alias("errors")))
    return checked.select("kind", "seq", (F.size("errors") == 0).alias("valid"), F.array_sort("errors").alias("errors"))


def type_list(catalog_edits: DataFrame, lead_edits: DataFrame, categories: DataFrame) -> DataFrame:
    """Product types as listed by valid edits that name a slug and a stored category."""
    valid = check_edits(catalog_edits, lead_edits).where("valid and kind = 'type'").select("seq")
    listed = catalog_edits.where("kind = 'type'").dropDuplicates(["seq"]).join(valid, "seq", "left_semi").select(
        "seq", js_trim("categoryId").try_cast("bigint").alias("category_id"), blank_to_null("slug").alias("slug"),
        js_trim("name").alias("name"), blank_to_null("groupLabel").alias("group_label"),
        F.coalesce(F.col("isQuick").isin(*TRUE_TEXTS), F.lit(False)).alias("is_quick"),
        F.coalesce(F.col("inSidebar").isin(*TRUE_TEXTS), F.lit(True)).alias("in_sidebar"),
        F.coalesce(blank_to_null("sortOrder").cast("int"), F.lit(0)).alias("sort_order"))
    return listed.where("slug is not null").join(categories.select(F.col("id").alias("category_id")), "category_id", "left_semi")


def import_types(product_types: DataFrame, listed: DataFrame, as_of: Column) -> DataFrame:
    """Next product types after importing ``listed`` by category and slug. Stored types take the name, group
    and position of the list and keep the filter choices made in the back office."""
    return upsert_rows(product_types, listed, ["category_id", "slug"], ["name", "group_label", "sort_order"],
                       schema=PRODUCT_TYPES, stamp=as_of)
