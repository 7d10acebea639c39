"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.scratch import cut


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (its first two columns) that is not itself
    the smallest node of its component; ``component`` is that smallest node.

    Alternates two steps until nothing changes: each node sends its smallest neighbour first to its
    larger neighbours, then to its smaller ones. Minima combine before the shuffle, so a hub with
    very many neighbours is no bottleneck, and only counters reach the driver. Null ends, loops and
    repeated edges are ignored.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    now = cut(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
              .where(a.isNotNull() & b.isNotNull()).where("u > v").distinct())
    seen = _mark(now)
    while seen[0]:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        linked = large.join(lowest, "u")
        now = cut(linked.select("u", F.col("m").alias("v"))
                  .unionByName(linked.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct())
        last, seen = seen, _mark(now)
        if seen == last:
            break
    return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
