"""Connected components of a link table by alternating star contractions.

Every step is a minimum per node and a join, so a node with millions of links is
pre-aggregated and its join partition can be split; no neighbour list is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tagpulse.llm.storage import Workspace


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v")))


def smallest_reachable(links: DataFrame, work: Workspace) -> DataFrame:
    """(id, component) for every linked id that is not its component's smallest id.

    ``links`` has two id columns, in any order and with repeats; rows that link an id to
    itself or hold a null are ignored. An empty table gives an empty result.
    """
    a, b = links.columns[:2]
    edges = work.keep(links.where(f"{a} <> {b}")
                      .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    seen = None
    while True:
        edges = work.keep(_small_star(_large_star(edges)).distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        seen = state
