"""Connected components of link tables too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawreport.operators.staging import stage


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``[node, root]``: the smallest node that each linked node can reach.

    Every pass gives each node its smallest neighbour, then contracts the links to those
    neighbours, so the graph shrinks until no link is left. Each pass is a partial
    aggregate and plain joins against stored tables, which adaptive execution can split
    where one node has very many links. Links with a NULL end are ignored.
    """
    edges = stage(
        links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a < b").distinct(), "links"
    )
    roots = None
    while not edges.isEmpty():
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
        )
        step = stage(both.groupBy("node").agg(F.least("node", F.min("other")).alias("to")), "contraction")
        if roots is None:
            roots = step.withColumnRenamed("to", "root")
        else:
            moved = step.select(F.col("node").alias("root"), "to")
            roots = stage(
                roots.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root")), "roots"
            )
        to_a = step.select(F.col("node").alias("a"), F.col("to").alias("new_a"))
        to_b = step.select(F.col("node").alias("b"), F.col("to").alias("new_b"))
        edges = stage(
            edges.join(to_a, "a").join(to_b, "b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .where("a < b").distinct(),
            "links",
        )
    if roots is None:
        return edges.select(F.col("a").alias("node"), F.col("a").alias("root"))
    return roots
