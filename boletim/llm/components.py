"""Connected components of a table of links, in a few rounds of joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.sources.storage import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that can be reached, for each node of links (a, b) but the smallest.

    Large-star and small-star rounds turn any links into stars around the
    smallest node.  Each round only joins minima, writes a checkpoint to the
    shared folder, and keeps at most one link for each one it had.
    """
    shared_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    state = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("center"), F.least("a", "m").alias("m"))
        # larger neighbours move to the smallest node around their centre
        large = links.join(least, links["b"] == least["center"]).select("a", F.col("m").alias("b"))
        own = least.where("center != m").select(F.col("center").alias("a"), F.col("m").alias("b"))
        star = large.unionAll(own).where("a != b").distinct()
        # smaller neighbours and the centre move to the smallest of them
        lowest = star.groupBy("a").agg(F.min("b").alias("m"))
        small = star.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = small.unionAll(lowest.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        last, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
