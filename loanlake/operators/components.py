"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.session import shared_root


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of an edge other than a loop; a component is named by its smallest node.

    Alternates two steps until the edges stay the same. The large-star step links each
    node's larger neighbours to its smallest one, and the small-star step does so for the
    smaller neighbours. Paths shrink by half or more each time, so few rounds are needed
    even for long chains. Every round is a reliable checkpoint in the shared folder.
    """
    shared_root(edges.sparkSession)  # sets the checkpoint folder where the session has none
    links = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = links.where("high > low").distinct().checkpoint()
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("least"))
        large = both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        large = large.distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(
            F.explode(F.array(F.struct("high", "least"), F.struct(F.col("low").alias("high"), "least"))).alias("link")
        )
        links = small.select("link.high", F.col("link.least").alias("low")).where("high > low").distinct().checkpoint()
        after = _state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def _state(links: DataFrame) -> tuple[int, object]:
    """Count and order-free checksum of the edges."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    assert row is not None
    return row[0], row[1]
