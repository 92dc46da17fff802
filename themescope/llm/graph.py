"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themescope.session import cut_lineage


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Root of every node that has an edge, the smallest node it can reach.

    ``edges`` has two columns of one integer type; direction, repeats and loops
    do not matter. Returns ``node, root`` for every node that is not its own
    root. Alternates two steps until nothing changes: every node hands its
    smallest neighbour to its larger neighbours, then to its smaller ones. Paths
    halve at each turn, a hub costs one aggregated row per neighbour, and the
    edges stay in tables: nothing but a count reaches the driver.
    """
    a, b = edges.columns
    current = cut_lineage(
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node > root").distinct(), "edges"
    )
    before = _fingerprint(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), "node").alias("least"))
        outward = (
            both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        ).distinct()
        least = outward.groupBy("node").agg(F.min("root").alias("least"))
        inward = (
            outward.join(least, "node")
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .where("node > root")
            .unionByName(least.select("node", F.col("least").alias("root")))
        )
        current = cut_lineage(inward.distinct(), "edges")
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    return current
