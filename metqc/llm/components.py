"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metqc.llm.storage import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of node ids. Returns ``node, component`` for all linked nodes but
    the smallest of each component. Each round hooks the neighbours of a node to its smallest
    neighbour, first the larger and then the smaller ones, until no link changes. All steps are
    grouped minima and joins, so a node with very many links is combined before the shuffle,
    and each round is written to the shared folder.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
    links = materialise(links.where("node <> component").distinct(), "links")
    seen = None
    while True:
        turned = links.select(F.col("component").alias("node"), F.col("node").alias("component"))
        both = links.unionByName(turned)
        low = both.groupBy("node").agg(F.min("component").alias("low"))
        low = low.select("node", F.least("low", "node").alias("low"))
        larger = both.join(low, "node").where("component > node").select(F.col("component").alias("node"), F.col("low").alias("component")).distinct()
        low = larger.groupBy("node").agg(F.min("component").alias("low"))
        smaller = larger.join(low, "node").where("component <> low").select(F.col("component").alias("node"), F.col("low").alias("component"))
        links = materialise(smaller.union(low).distinct(), "links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if state == seen:
            return links
        seen = state
