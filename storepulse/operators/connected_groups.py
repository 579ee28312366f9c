"""Connected groups of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from storepulse.session import materialize


def _both_ways(links: DataFrame) -> DataFrame:
    ends = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return links.select(F.explode(ends).alias("e")).select("e.src", "e.dst")


def _to_least(links: DataFrame) -> DataFrame:
    """Each node's links redirected to the least of its neighbours and itself."""
    least = links.groupBy("src").agg(F.min("dst").alias("least")).withColumn("least", F.least("least", "src"))
    return links.join(least, "src")


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component``: for every node of ``links`` (src, dst) the least node it is connected with.

    Alternates two steps until nothing changes: a node's larger neighbours are
    linked to its least neighbour, then its smaller ones. The number of rounds
    grows with the logarithm of the longest chain; each is written to the
    checkpoint folder, and only a count and a checksum reach the driver.
    Links with a null end are ignored.
    """
    links = materialize(links.where("src <> dst").select("src", "dst").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        large = (_to_least(_both_ways(links)).where("dst > src")
                 .select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct())
        down = large.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        joined = _to_least(down)
        small = (joined.select(F.explode(F.array(F.struct("src", F.col("least").alias("dst")),
                                                 F.struct(F.col("dst").alias("src"), F.col("least").alias("dst")))).alias("e"))
                 .select("e.src", "e.dst").where("src <> dst").distinct())
        links = materialize(small, "links")
    return links.groupBy("src").agg(F.min("dst").alias("component")).select(F.col("src").alias("node"), "component").union(
        links.select("dst", "dst").distinct())
