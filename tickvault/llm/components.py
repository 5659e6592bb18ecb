"""Connected components of a link table, without a driver-side graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node of ``links(a, b)``; both are longs.

    Each round maps every node to its smallest neighbour (or itself) and then
    links the images, so a round at least merges every node that has a smaller
    neighbour.  Node ids should be spread at random, as hashes are: then the
    number of rounds grows with the logarithm of the largest component.

    All rounds are grouped minima and joins on columns of longs.  Grouping
    combines before the shuffle, and adaptive execution splits the partitions
    of a node with very many links, so no group is gathered in one task.  Links
    with a null end or two equal ends are ignored; nodes only found there have
    no row.
    """
    checkpoint_root(links.sparkSession)
    both = lambda df: df.select("a", "b").union(df.select(F.col("b"), F.col("a")))
    edges = both(links.where("a <> b")).distinct().checkpoint()
    roots = None
    while not edges.isEmpty():
        step = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).checkpoint()
        start, end = step.toDF("a", "from_root"), step.toDF("b", "to_root")
        moved = edges.join(start, "a").join(end, "b").select("from_root", "to_root")
        edges = moved.where("from_root <> to_root").toDF("a", "b").distinct().checkpoint()
        if roots is None:
            roots = step.toDF("node", "root")
        else:
            later = step.toDF("root", "to")
            roots = roots.join(later, "root", "left").select(
                "node", F.coalesce("to", "root").alias("root")
            )
        roots = roots.checkpoint()
    if roots is None:
        roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
