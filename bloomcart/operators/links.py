"""Groups of things that links connect, directly or through others.

Links are contracted: every node picks, of itself and its neighbours, the one that a hash of the step puts
first, and nodes that picked alike become one. That leaves a fraction of them each time, however long
the chains. Nodes pick by partial aggregation, so no task ever holds all links of a node or a group.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomcart.session import checkpoint_root


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (``a``, ``b``, of one type): two nodes have the same root if and
    only if links connect them. Links may repeat, point either way or from a node to itself."""
    checkpoint_root(links.sparkSession)
    links = links.select("a", "b").distinct().checkpoint()
    steps = []
    for step in count():
        def turn(node: str) -> Column:
            return F.struct(F.xxhash64(node, F.lit(step)).alias("turn"), F.col(node).alias("node"))

        picked = links.union(links.select("b", "a")).groupBy("a").agg(F.min(turn("b")).alias("least")) \
            .select(F.col("a").alias("node"), F.least("least", turn("a"))["node"].alias("root")).checkpoint()
        steps.append(picked)
        links = links.join(picked.toDF("a", "_a"), "a").join(picked.toDF("b", "_b"), "b").where("_a != _b") \
            .select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct().checkpoint()
        if links.isEmpty():
            break
    roots = steps.pop()
    for picked in reversed(steps):
        roots = picked.join(roots.toDF("root", "_next"), "root", "left").select("node", F.coalesce("_next", "root").alias("root"))
    return roots
