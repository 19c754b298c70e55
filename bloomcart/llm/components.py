"""Connected components of a graph of links, each named by its smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomcart.operators.links import linked_groups


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``links`` (``a``,
    ``b``) but the roots. Links may repeat, point either way or from a node to itself. No task holds
    a component: its smallest node is found by partial aggregation and joined to the others."""
    groups = linked_groups(links).toDF("node", "group")
    least = groups.groupBy("group").agg(F.min("node").alias("root"))
    return groups.join(least, "group").where("node != root").select("node", "root")
