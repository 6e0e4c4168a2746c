"""Connected components of a graph of links, as joins and sums over tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dichot.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is linked with, for each id of ``links`` (a, b).

    Every id takes its smallest neighbour as its parent, parents are followed to their ends, and the links are
    carried over to these ends until none joins two of them. Tables shrink each time, and nothing is
    gathered by component.
    """
    links = stored(links.select("a", "b").distinct())
    found = None
    while True:
        both = links.union(links.select("b", "a"))
        parents = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("up"), F.lit(True).alias("moved")))
        while not parents.where("moved").isEmpty():
            higher = parents.select(F.col("a").alias("up"), F.col("up").alias("top"))
            parents = stored(parents.join(higher, "up").select("a", F.col("top").alias("up"), (F.col("top") != F.col("up")).alias("moved")))
        ends = parents.select("a", "up")
        if found is None:
            found = ends.select(F.col("a").alias("id"), F.col("up").alias("component"))
        else:
            further = found.join(ends, found["component"] == ends["a"], "left")
            found = stored(further.select("id", F.coalesce("up", "component").alias("component")))
        carried = links.join(ends.withColumnRenamed("up", "x"), "a").join(ends.select(F.col("a").alias("b"), F.col("up").alias("y")), "b")
        links = stored(carried.where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
        if links.isEmpty():
            return found
