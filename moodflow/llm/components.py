"""Connected components of a link table, without holding the links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.llm.tables import written


def _toward_least(links: DataFrame) -> DataFrame:
    """One round on links ``u > v``: neighbours of a node are linked to the least of them.

    First every node's larger neighbours move to its least neighbour or the
    node itself, then the node and its smaller neighbours do.  Both steps
    keep the components and never add links.
    """
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    least = large.groupBy("u").agg(F.min("v").alias("m"))
    joined = large.join(least, "u")
    return (
        joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
        .unionByName(least.select("u", F.col("m").alias("v")))
        .where("u > v")
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """The least node of each linked node's component: ``node, component``.

    ``links`` has two columns of numbers, in any order, and may hold repeats.
    Nodes that are the least of their component, or have no link, are left
    out.  Every round is written to shared storage; few are needed, as the
    distance to the least node shrinks fast.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    links = written(links, "links")
    before = None
    while True:
        # In stars the links point at nodes that have no link of their own.
        now = links.agg(F.count(F.lit(1)), F.sum(F.hash("u", "v").cast("long"))).first()
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
        links = written(_toward_least(links), "links")
