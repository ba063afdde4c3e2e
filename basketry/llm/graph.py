"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (columns a, b); the component is its least node.

    Alternates two steps until nothing changes: every node hands its least neighbour to the
    neighbours above it, then to those below. Each step is a grouping and a join on node, so a node
    with millions of links is an ordinary hot key. The rounds grow with the logarithm of the
    longest chain. The links of each round are written to the shared folder.
    """
    edges = saved(links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        up = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v")
        up = up.distinct()
        low = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(low, "u")
        star = down.select(F.greatest("v", "m").alias("u"), F.col("m").alias("v")).filter("u <> v").union(low.select("u", F.col("m").alias("v")))
        edges = saved(star.distinct(), "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.pmod(F.xxhash64("v", "u"), F.lit(1 << 30)))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots.select("node", F.col("node").alias("component")))
