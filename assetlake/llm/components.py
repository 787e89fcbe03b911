"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import keep


def components(links: DataFrame) -> DataFrame:
    """`id` and `component_id`, the smallest id reachable, of every id in `links` (columns a and b, both longs).

    In each round every node points to its neighbour, or itself, that comes first in a random order of that
    round, and takes the name two such steps away; links between equal names go. The order makes even a chain
    shrink by a constant factor a round, so the rounds grow with the logarithm of the longest chain. First
    neighbours are aggregated before the shuffle and joined back, so a node may hold any share of the links.
    An empty table gives an empty one.
    """
    links = keep(links.where("a != b").select("a", "b").distinct())
    turns: list[DataFrame] = []
    while not links.isEmpty():
        order = lambda c: F.struct(F.xxhash64(c, F.lit(len(turns))).alias("h"), F.col(c).alias("to"))
        both = links.select("a", "b").union(links.select("b", "a"))
        near = both.groupBy("a").agg(F.min(order("b")).alias("near"))
        step = keep(near.select(F.col("a").alias("was"), F.least("near", order("a"))["to"].alias("to")))
        step = step.join(step.select(F.col("was").alias("to"), F.col("to").alias("then")), "to").select("was", F.col("then").alias("to"))
        turns.append(keep(step))
        for end in ("a", "b"):
            links = links.join(turns[-1], links[end] == F.col("was")).withColumn(end, F.col("to")).drop("was", "to")
        links = keep(links.where("a != b").distinct())
    if not turns:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    names = turns.pop()
    for step in reversed(turns):
        later = names.select(F.col("was").alias("to"), F.col("to").alias("last"))
        names = keep(step.join(later, "to", "left").select("was", F.coalesce("last", "to").alias("to")))
    smallest = names.groupBy("to").agg(F.min("was").alias("component_id"))
    return names.join(smallest, "to").select(F.col("was").alias("id"), "component_id")
