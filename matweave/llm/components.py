"""Connected components of links between long ids, found by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest member of each linked node's component, as ``node, root``.

    ``links`` has columns ``a`` and ``b``.  Each round links a node's neighbours to
    the smallest of them (larger ones first, then smaller ones), so every component
    shrinks to a star within a few rounds; each round is checkpointed.  Smallest
    members themselves have no row.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    pairs = pairs.checkpoint()
    seen = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.least("low", "a").alias("b"))
        large = large.distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        pairs = small.unionByName(low.withColumnRenamed("low", "b")).distinct().checkpoint()
        state = pairs.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
