"""Connected components of a link table, found by Spark without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.shared import stored


def _least(links: DataFrame) -> DataFrame:
    """links (a, b) with the least neighbour `low` of each a.

    The join names a second column, a function of the first, so that both sides
    are dealt out afresh and adaptive execution can split a node with very many links.
    """
    low = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("again", F.hash("a"))
    return links.withColumn("again", F.hash("a")).join(low, ["a", "again"]).drop("again")


def _is_settled(links: DataFrame) -> bool:
    """Whether every node points to one other, which itself points nowhere."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("out")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("out")).distinct()
    )
    seen = ends.groupBy("node").agg(F.sum("out").alias("out"), F.count("*").alias("n"))
    return seen.where("out > 0 and n > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); a component is named by its least node.

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones, to the least node it knows.  The number of
    rounds grows with the logarithm of the longest chain.  Self links and repeated
    or reversed links do no harm; an empty table gives an empty result.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current = stored(ordered, "links")
    while not _is_settled(current):
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _least(both).where("b > a").select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct()
        small = _least(large)
        small = small.select("a", F.col("low").alias("b")).unionByName(
            small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        )
        current = stored(small.distinct(), "links")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
