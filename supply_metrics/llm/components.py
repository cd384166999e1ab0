"""Connected components of a table of links, for link tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supply_metrics.llm.storing import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node``, ``component``: the smallest node that links lead to, for each linked node.

    Alternates two steps until every component is a star around its smallest node:
    each node hands its larger neighbours to its smallest one, then its smaller ones.
    The number of rounds grows with the logarithm of the longest chain. All work is
    aggregates and joins; each round is stored, so a lost executor costs one round at
    most. Links of a node with itself or with NULL count for nothing.
    """
    edges = stored(
        links.select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("child") != F.col("parent"))).distinct(),
        "links",
    )
    while True:
        both = edges.select(F.col("child").alias("node"), F.col("parent").alias("other")).unionAll(
            edges.select("parent", "child"))
        lowest = both.groupBy("node").agg(F.min("other").alias("lowest")).select(
            "node", F.least("node", "lowest").alias("lowest"))
        up = (both.join(lowest, "node").where("other > node")
              .select(F.col("other").alias("child"), F.col("lowest").alias("parent")).distinct())
        lowest = up.groupBy("child").agg(F.min("parent").alias("lowest"))
        edges = stored(
            up.join(lowest, "child").where("parent != lowest").select(F.col("parent").alias("child"), "lowest")
            .unionAll(lowest).distinct().withColumnRenamed("lowest", "parent"),
            "links",
        )
        roles = edges.select(F.explode(F.array(
            F.struct(F.col("child").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
            F.struct(F.col("parent").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")),
        )).alias("r")).groupBy("r.node").agg(F.sum("r.up").alias("up"), F.sum("r.down").alias("down"))
        if roles.where("up > 1 or (up = 1 and down > 0)").isEmpty():
            break
    stars = edges.select(F.col("child").alias("node"), F.col("parent").alias("component"))
    return stars.unionAll(edges.select("parent", "parent").distinct())
