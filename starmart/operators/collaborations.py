"""Directors and actors who keep working together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.skew import salted_join


def frequent_collaborations(movies: DataFrame, cast: DataFrame, direction: DataFrame, min_films: int = 3) -> DataFrame:
    """Each director and actor who share at least ``min_films`` films, with the films' years and mean rank.

    Directors with fewer films are left out before the credits are joined. A film with a huge cast is
    joined by several tasks, and gives one row for each of its actors and directors.
    """
    directed = direction.select("movie_id", "director_id").dropna().distinct().join(movies.select("movie_id", "year", "rank"), "movie_id")
    regular = directed.groupBy("director_id").count().where(F.col("count") >= min_films).select("director_id")
    played = cast.select("movie_id", "actor_id").dropna().distinct()
    shared = salted_join(played, directed.join(regular, "director_id", "left_semi"), ["movie_id"])
    # The sum of decimals is exact, so the mean does not depend on the order of rows.
    mean_rank = F.try_divide(F.sum("rank").cast("double"), F.count("rank"))
    return (shared.groupBy("director_id", "actor_id")
            .agg(F.count(F.lit(1)).alias("num_films"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                 mean_rank.alias("avg_rank"))
            .where(F.col("num_films") >= min_films))
