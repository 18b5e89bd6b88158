"""Connected components of an edge list of any size.

Alternates two steps until nothing changes. The large-star step links every larger neighbour
of a node to the smallest node around it, the small-star step does so for the smaller ones.
Both keep the components as they are, and the number of rounds grows with the logarithm of the
graph's size, so a long chain needs few rounds. There is no limit on rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.workspace import checkpoint_root


def _edges(df: DataFrame, u: str, v: str) -> DataFrame:
    return df.select(F.col(u).alias("u"), F.col(v).alias("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return _edges(both.where("v > u").join(smallest, "u"), "v", "m")


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    others = edges.join(smallest, "u").where("v <> m").select("v", "m")
    return _edges(others.union(smallest.select("u", "m")), "v", "m")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for each node of an edge; the component is its smallest node.

    Edges may repeat, run either way or join a node to itself; those with a NULL end are ignored.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull())
    loops = ends.where("u = v").select("u", "v")
    current = ends.where("u <> v").distinct().checkpoint()
    state = None
    while True:
        now = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
        current = _small_star(_large_star(current)).checkpoint()
    return (current.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(current.select("v", "v")).union(loops)
            .groupBy("node").agg(F.min("component").alias("component")))
