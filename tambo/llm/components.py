"""Connected components of a link table, for graphs that fit no single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tambo.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every linked node.

    ``links`` has columns ``a`` and ``b`` of one orderable type; null ends,
    self-links and repeated links are ignored. Each pass first ties every
    node's larger neighbours, then its smaller ones, to the smallest neighbour
    (the large-star and small-star steps), so a component shrinks to a star in
    few passes however long its chains are. Passes are written to the shared
    folder, and only a count and a checksum reach the driver.
    """

    def tied(pairs: DataFrame, keep: str) -> DataFrame:
        lowest = pairs.groupBy("u").agg(F.min("v").alias("low"))
        lowest = lowest.select("u", F.least("u", "low").alias("low"))
        return pairs.join(lowest, "u").where(keep).select(F.col("v").alias("u"), F.col("low").alias("v"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

    pairs = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    seen = state(pairs)
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = tied(both, "v > u").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("v"))
        pairs = staged(tied(large, "v <> low").unionByName(lowest).distinct(), "links")
        now = state(pairs)
        if now == seen:
            break
        seen = now
    stars = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
