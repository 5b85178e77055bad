"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certwatch.llm.staging import staged


def _all_hang_on_one(links: DataFrame) -> bool:
    """Whether every id hangs on one other at most, and on none if others hang on it."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("hangs")).union(links.select("b", F.lit(0)))
    counts = ends.groupBy("id").agg(F.sum("hangs").alias("hangs"), F.count("*").alias("links"))
    return counts.where("hangs > 0 and links > 1").isEmpty()


def links_to_smallest(links: DataFrame) -> DataFrame:
    """A link from every id in ``links`` (columns ``a`` and ``b``) to the smallest id it reaches, other than itself.

    Alternates two steps until every id hangs on one that hangs on none: larger neighbours are hung on a
    node's smallest neighbour, then smaller ones are. Both are grouped minima and joins, and the
    links never outgrow their first number by more than the nodes. Links with a null or to
    itself are ignored; no links give no rows.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").dropna().distinct()
    links = staged(links, "links")
    while not _all_hang_on_one(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        moved = hung.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = staged(moved.union(least).distinct(), "links")
    return links


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) of every id in ``links`` (columns ``a`` and ``b``)."""
    links = links_to_smallest(links)
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
