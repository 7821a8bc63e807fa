"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inlet.llm.tables import join_groups, written


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node points its larger
    neighbours, and then its smaller ones, to the smallest node it knows. Each
    step keeps the components and flattens them into stars, in a number of steps
    that grows with the logarithm of their size. Nodes with very many neighbours
    are joined apart from the others.
    """
    links = written(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    while True:
        # both directions: u sees its neighbours v
        sight = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
        found = sight.groupBy("u").agg(F.min("v").alias("least"), F.count("*").alias("size")).withColumn("least", F.least("u", "least"))
        large = join_groups(sight, written(found, "stars"), "u", "size").where("v > u").select(F.col("least").alias("a"), F.col("v").alias("b"))
        large = written(large.where("a < b").distinct(), "links")
        found = large.groupBy("b").agg(F.min("a").alias("least"), F.count("*").alias("size"))
        small = join_groups(large, written(found, "stars"), "b", "size")
        small = small.select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b")).where("a < b").distinct()
        small = written(small, "links")
        if small.exceptAll(links).isEmpty() and links.exceptAll(small).isEmpty():
            break
        links = small
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(links.select("a", "a").distinct())
