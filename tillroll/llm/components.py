"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import cut


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns ``a`` and ``b``):
    the smallest node reachable from it.

    Alternates two star contractions: every node's larger neighbours move to
    its smallest neighbour, then its smaller ones do. Edges never grow in
    number, a hub's neighbours are never gathered in one place (only minima
    are aggregated), and the rounds grow with the logarithm of the longest
    chain. Each round is written to ``folder``. No edges: no rows.
    """
    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = cut(links, folder, "links-0")
    before = None
    step = 0
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        step += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = cut(large.filter("a <> b").distinct(), folder, f"large-{step}")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        links = small.select("b", "low").unionByName(lowest.select(F.col("a").alias("b"), "low"))
        links = links.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        links = cut(links, folder, f"links-{step}")
    roots = links.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("node"), "root")
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
