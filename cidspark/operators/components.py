"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cidspark.session import stored


def _star(links: DataFrame, down_only: bool) -> DataFrame:
    """Links each node's neighbours to the smallest of them and itself.

    With ``down_only`` a node looks only at smaller neighbours; otherwise it
    moves only its larger ones.  Alternating both halves the distance to the
    smallest node of a component, so the steps grow with the logarithm of the
    longest chain.
    """
    both = links if down_only else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = both.join(least, "a")
    if down_only:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(least.select("a", F.col("low").alias("b")))
    else:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where(F.col("a") > F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    ``links`` has two columns of one sortable type, in any order and with any
    repeats.  NULLs and links of a node to itself are ignored; nodes without
    links are not in the result.
    """
    first, second = links.columns
    links = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"), (F.col(first) != F.col(second)).alias("ok"))
    links = stored(links.where("ok").select("a", "b").distinct(), "links")
    state = None
    while True:
        summary = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == state:
            break
        state = summary
        links = stored(_star(_star(links, down_only=False), down_only=True), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
