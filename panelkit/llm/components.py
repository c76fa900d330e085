"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import materialised


def _contracted(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them (and the node itself)."""
    smallest = links.groupBy("node").agg(F.min("near").alias("low")).select(F.col("node").alias("of"), F.least("of", "low").alias("low"))
    joined = links.join(smallest, links["node"] == smallest["of"])
    if larger_only:
        moved = joined.filter("near > node").select(F.col("near").alias("node"), F.col("low").alias("near"))
    else:
        moved = joined.select(F.col("near").alias("node"), F.col("low").alias("near")).unionByName(smallest.select(F.col("of").alias("node"), F.col("low").alias("near")))
    return moved.filter("node != near").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(node, near)``; the component is its smallest node.

    Each round first ties the larger neighbours of every node to its smallest
    neighbour and then does so for the smaller ones, which shortens chains
    exponentially.  Minima are pre-aggregated in the map tasks and the joins
    are ones that Spark splits when one node has most links.  Nodes with no
    link to another node are not returned.
    """
    links = materialised(links.filter("node != near").select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near")).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first()
        if state == seen or not state[0]:
            return links.select("node", F.col("near").alias("component")).unionByName(links.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct())
        seen = state
        both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        links = materialised(_contracted(_contracted(both, larger_only=True), larger_only=False))
