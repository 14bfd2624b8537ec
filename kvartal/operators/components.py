"""Connected components of any graph, given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal.sources.sinks import new_path, write_table


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Every node hands its smallest neighbour to its larger ones, or to its smaller ones and itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    near = both.join(least, "a")
    if large:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return (near.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a > b").distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, component) of all nodes in ``links`` (a, b); a component is named by its smallest node.

    Alternating large-star and small-star steps until every node points straight at its component:
    the number of rounds grows with the logarithm of the longest chain, the links never outnumber
    the given ones, and no component is gathered in one task. Each round is written, so a lost
    executor costs one round. A node linked with itself alone is a component of its own; links with
    a null are ignored.
    """
    spark = links.sparkSession
    links = write_table(links.where("a is not null and b is not null")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), new_path(spark, "links"))
    stars = links.where("a != b")
    while not _settled(stars):
        stars = write_table(_star(_star(stars, True), False), new_path(spark, "links"))
    nodes = links.select(F.explode(F.array("a", "b")).alias("a")).distinct()
    return nodes.join(stars, "a", "left").select(F.col("a").alias("node"), F.coalesce("b", "a").alias("component"))


def _settled(stars: DataFrame) -> bool:
    """Whether each node has one link, and none leads to a node that links further."""
    ends = stars.select("a").unionAll(stars.select("b").distinct())
    return ends.groupBy("a").count().where("count > 1").isEmpty()
