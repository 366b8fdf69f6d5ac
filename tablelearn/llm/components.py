"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node of ``edges`` (``u``, ``v``).

    Alternates two star operations until nothing changes: every node links its
    larger neighbours, then its smaller ones, to the least node around it. Each
    round is one aggregation and one join over the edges; Spark splits the join
    partitions of nodes with very many neighbours. Roots are missing from the
    result when no edge touches them.
    """
    def oriented(df: DataFrame) -> DataFrame:
        return df.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()

    def star(links: DataFrame, larger: bool) -> DataFrame:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger else links
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("c"), F.least("u", "m").alias("m"))
        around = both.join(least, both["u"] == least["c"])
        moved = around.where("v > u" if larger else "v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        return oriented(moved if larger else moved.unionByName(least.select(F.col("c").alias("u"), F.col("m").alias("v"))))

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())

    current = stage(oriented(edges), "links")
    seen = mark(current)
    while seen[0]:
        current = stage(star(star(current, larger=True), larger=False), "links")
        now = mark(current)
        if now == seen:
            break
        seen = now
    return current.select(F.col("u").alias("node"), F.col("v").alias("root"))
