"""Connected components of a link table, as repeated joins of links.

Large-star and small-star steps (Kiveris et al., "Connected components in
MapReduce and beyond") replace links by links to smaller nodes until every node
points at the smallest one it can reach. The number of steps grows with the
logarithm of the longest chain. Each step is written to the shared folder, so
the plan stays short and a lost executor repeats one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langsieve.session import written


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or not larger) neighbours to the smallest of node and neighbours."""
    if large:
        near = links.select("src", "dst").union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    else:
        near = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    smallest = near.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("root"))
    joined = near.join(smallest, "src")
    if large:
        moved = joined.where("dst > src").select(F.col("dst").alias("src"), F.col("root").alias("dst"))
    else:
        moved = joined.select("dst", "root").union(smallest.select(F.col("src").alias("dst"), "root")).select(
            F.col("dst").alias("src"), F.col("root").alias("dst")
        )
    return moved.where("src != dst").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node: root is the smallest node it reaches, itself included.

    ``links`` has src and dst of one ordered type; direction, repeats and
    self-links do not matter.
    """
    current = written(links.select("src", "dst").where("src != dst").distinct(), "components")
    summary = None
    while True:
        current = written(_star(_star(current, large=True), large=False), "components")
        latest = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if latest == summary:
            break
        summary = latest
    nodes = current.select(F.col("src").alias("node"), F.col("dst").alias("root"))
    return nodes.union(current.select(F.col("dst").alias("node"), F.col("dst").alias("root")).distinct())
