"""Unique slugs for new and renamed products: the base, else base-2, base-3 and so on.

The free numbers of a base are given out in parallel: its requests are ranked in order of arrival, the numbers that are
taken are ranked too, and both meet by rank, in range slices. So any number of products named alike is spread
over many tasks. Only bases whose candidates meet (``x`` and ``x-2`` both asked for, or a product that asks for a
base while it holds one of its higher numbers) are folded in order, by family.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomcart.functions.slug import slug_root, slugify
from bloomcart.operators.orders import running_before
from bloomcart.session import checkpoint_root

NUMBERED = r"^(.+)-([1-9][0-9]{0,17})$"  # a base and its number; '-1' is never given out


def _fold_family(incoming: pd.DataFrame, existing: pd.DataFrame) -> pd.DataFrame:
    """Sequentially give each incoming row of one slug family the first free candidate."""
    owner = dict(zip(existing["slug"], existing["owner"]))
    owned = {own: slug for slug, own in owner.items() if not pd.isna(own)}
    next_n: dict[str, int] = {}
    out_seq, out_slug = [], []
    for seq, base, own in incoming.sort_values("seq")[["seq", "base", "owner"]].itertuples(index=False):
        n = next_n.get(base, 1)
        held = owned.get(own) if own is not None and not pd.isna(own) else None
        if held is not None and owner.get(held) == own and (held == base or held.startswith(base + "-")):
            tail = held[len(base) + 1:]
            if held == base or (tail.isdigit() and tail == str(int(tail)) and 1 < int(tail) < n):
                n = int(tail or 1)  # earlier rows skipped the slug that this one already has
        while True:
            cand = base if n == 1 else f"{base}-{n}"
            holder = owner.get(cand, None)
            if cand not in owner or (own is not None and not pd.isna(own) and holder == own):
                break
            n += 1
        next_n[base] = max(n, next_n.get(base, 1))
        owner[cand] = -1 - int(seq)  # taken by an incoming row
        out_seq.append(int(seq))
        out_slug.append(cand)
    return pd.DataFrame({"seq": out_seq, "slug": out_slug})


def _without_number(slug: str) -> Column:
    """The base that ``slug`` is a numbered candidate of, or null."""
    return F.when(F.regexp_extract(slug, NUMBERED, 2).try_cast("bigint") >= 2, F.regexp_extract(slug, NUMBERED, 1))


def _owner(rows: DataFrame) -> Column:
    return (F.col("owner") if "owner" in rows.columns else F.lit(None)).cast("bigint").alias("owner")


def _sliced(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with their range slice, pinned because the bounds of slices are sampled."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)


def _free_numbers(requests: DataFrame, taken: DataFrame) -> DataFrame:
    """``seq``, ``base`` and a number for each of ``requests`` (``seq``, ``base``): in order of ``seq``, the requests of a base get
    its numbers from 1 on that are not in ``taken`` (distinct ``base``, ``number``)."""
    rows = requests.select("base", F.lit(True).alias("asks"), F.col("seq").alias("at")).unionByName(
        taken.select("base", F.lit(False).alias("asks"), F.col("number").alias("at")))
    ranked = running_before(_sliced(rows, "base", "asks", "at"), "base", ["asks", "at"], {
        "requests": F.col("asks").cast("int"), "numbers": (~F.col("asks")).cast("int")})
    # How many free numbers lie below: those of earlier requests, or all smaller ones but the taken ones.
    below = F.when(F.col("asks"), F.col("requests")).otherwise(F.col("at") - 1 - F.col("numbers"))
    met = running_before(_sliced(ranked.select("base", "asks", "at", below.alias("below")), "base", "below", "asks", "at"),
                         "base", ["below", "asks", "at"], {"skipped": (~F.col("asks")).cast("int")})
    return met.where("asks").select(F.col("at").alias("seq"), "base", (F.col("below") + 1 + F.col("skipped")).alias("number"))


def assign_slugs(incoming: DataFrame, existing: DataFrame, fallback: str = "produs") -> DataFrame:
    """Unique slugs for incoming rows ``(seq, text[, owner])`` against ``existing (slug[, owner])``.

    The base is ``slugify(text)``; each row, in seq order, takes the first of base, base-2, base-3, ... that no existing
    row (other than its own ``owner``) and no earlier incoming row holds. ``seq`` and the existing slugs are unique."""
    checkpoint_root(incoming.sparkSession)
    asked = incoming.select("seq", slugify(F.col("text"), fallback).alias("base"), _owner(incoming))
    existing = existing.select("slug", _owner(existing))
    held = existing.where("owner is not null").select("owner", F.col("slug").alias("held"))
    asked = asked.join(held, "owner", "left").withColumn("own", F.when(F.col("held") == F.col("base"), "base")
                                                        .when(_without_number("held") == F.col("base"), "number")).checkpoint(eager=True)

    bases = asked.groupBy("base").agg(F.bool_or(F.coalesce(F.col("own") == "number", F.lit(False))).alias("numbered"),
                                      F.count_if(F.col("own") == "base").alias("keepers"))
    children = bases.select("base", _without_number("base").alias("parent")).where("parent is not null")
    meeting = children.join(bases.select(F.col("base").alias("parent")), "parent").select(F.explode(F.array("base", "parent")).alias("base"))
    ordered = meeting.union(bases.where("numbered or keepers > 1").select("base")).distinct()

    alone = asked.join(ordered, "base", "left_anti")
    kept = alone.where("own = 'base'").select("seq", F.col("base").alias("slug"))
    requests = alone.where("own is null").select("seq", "base")
    candidates = existing.select(F.col("slug").alias("base"), F.lit(1).cast("bigint").alias("number")).union(
        existing.select(_without_number("slug"), F.regexp_extract("slug", NUMBERED, 2).try_cast("bigint")).where(_without_number("slug").isNotNull()))
    numbered = _free_numbers(requests, candidates.join(requests.select("base").distinct(), "base", "left_semi"))
    given = numbered.select("seq", F.when(F.col("number") == 1, F.col("base")).otherwise(F.concat_ws("-", "base", "number")).alias("slug"))

    family = asked.join(ordered, "base", "left_semi").select("seq", "base", "owner", slug_root("base").alias("root"))
    known = existing.withColumn("root", slug_root("slug")).join(family.select("root").distinct(), "root", "left_semi")
    folded = family.groupBy("root").cogroup(known.groupBy("root")).applyInPandas(_fold_family, "seq bigint, slug string")
    return kept.union(given).union(folded).select(F.col("seq").cast("bigint").alias("seq"), "slug")
