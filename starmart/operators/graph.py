"""The co-star graph: actors linked by appearing in the same film.

The graph is kept bipartite (actor - film) rather than expanded into actor pairs:
a film with a huge cast would otherwise emit a quadratic number of pairs. Both
jobs iterate joins and aggregations over the (actor, film) edge list, cutting the
lineage with a reliable checkpoint after every round so a lost executor only
recomputes one round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.operators.skew import ROWS_PER_SPLIT, salted_join


def costar_edges(actors: DataFrame, movie_roles: DataFrame) -> DataFrame:
    """Distinct (actor_id, movie_id) credits of known actors."""
    return (movie_roles.select("actor_id", "movie_id")
            .join(actors.select("actor_id"), "actor_id", "left_semi").distinct())


def costar_components(actors: DataFrame, movie_roles: DataFrame,
                      rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Each actor's component id: the smallest actor id connected to it through shared films.

    Linking every actor of a film to the film's first actor connects the whole cast with one
    edge each. Chains of any length are followed to their end.
    """
    edges = costar_edges(actors, movie_roles).checkpoint()
    first = edges.groupBy("movie_id").agg(F.min("actor_id").alias("_first"))
    links = salted_join(edges, first, ["movie_id"], "inner", rows_per_split)
    found = connected_components(links, "actor_id", "_first")
    return (actors.select("actor_id").join(found, F.col("actor_id") == F.col("node"), "left")
            .select("actor_id", F.coalesce("component", "actor_id").alias("component_id")))


def most_prolific_actor(actors: DataFrame, edges: DataFrame):
    """The actor with the most distinct films (ties: smaller id), as a Python value."""
    films = edges.groupBy("actor_id").agg(F.count(F.lit(1)).alias("_films"))
    ranked = (actors.select("actor_id").join(films, "actor_id", "left")
              .fillna(0, subset=["_films"])
              .orderBy(F.col("_films").desc(), F.col("actor_id").asc()).limit(1).collect())
    return ranked[0][0] if ranked else None


def actor_separation(actors: DataFrame, movie_roles: DataFrame, source_actor=None,
                     rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Fewest shared-film links from the source actor (default: the most prolific) to each
    reachable actor, by breadth-first search one level per round."""
    spark = actors.sparkSession
    edges = costar_edges(actors, movie_roles).checkpoint()
    source = source_actor if source_actor is not None else most_prolific_actor(actors, edges)
    schema = "actor_id long, distance int"
    if source is None:
        return spark.createDataFrame([], schema)
    reached = spark.createDataFrame([(int(source), 0)], schema)
    frontier = reached.select("actor_id")
    seen_films = spark.createDataFrame([], "movie_id long")
    for level in count(1):
        films = (salted_join(edges, frontier, ["actor_id"], "inner", rows_per_split)
                 .select("movie_id").distinct()
                 .join(seen_films, "movie_id", "left_anti")).checkpoint()
        if films.limit(1).count() == 0:
            return reached
        seen_films = seen_films.unionByName(films).checkpoint()
        frontier = (salted_join(edges, films, ["movie_id"], "inner", rows_per_split)
                    .select("actor_id").distinct()
                    .join(reached.select("actor_id"), "actor_id", "left_anti")).checkpoint()
        reached = reached.unionByName(frontier.withColumn("distance", F.lit(level))).checkpoint()
