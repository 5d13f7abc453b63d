"""Connected components of a graph, by contracting it round by round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.llm.tables import saved


def connected(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``.

    Nodes of one component share a root, which is one of them. Each round
    merges every node into its smallest neighbour if that is smaller, and goes
    on with the links between what remains; the graph shrinks until no link is
    left. Every round is written to the shared folder, so that plans stay short.
    """
    merged = []
    links = saved(links.where("a != b").select("a", "b"), "links")
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merged.append(saved(
            both.groupBy("a").agg(F.min("b").alias("low")).select(
                F.col("a").alias("node"), F.least("a", "low").alias("root")
            ),
            "merged",
        ))
        ends = merged[-1]
        links = saved(
            links.join(ends.select(F.col("node").alias("a"), F.col("root").alias("left")), "a")
            .join(ends.select(F.col("node").alias("b"), F.col("root").alias("right")), "b")
            .where("left != right")
            .select(F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b"))
            .distinct(),
            "links",
        )
    if not merged:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = merged.pop()
    while merged:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = merged.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return saved(roots, "roots")
