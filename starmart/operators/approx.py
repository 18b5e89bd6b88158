"""Approximate aggregates: sketches that combine map-side and never hold a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import add_normalized_date, decade_label
from starmart.operators.skew import ROWS_PER_SPLIT, salted_join


def approx_distinct_actors_by_genre(movies_genres: DataFrame, movie_roles: DataFrame,
                                    rsd: float = 0.01,
                                    rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Distinct actors per genre, estimated with HyperLogLog++ (relative std. error ``rsd``)."""
    genres = movies_genres.select("movie_id", "genre").distinct()
    credits = movie_roles.select("movie_id", "actor_id")
    joined = salted_join(credits, genres, ["movie_id"], "inner", rows_per_split)
    return (joined.groupBy("genre")
            .agg(F.approx_count_distinct("actor_id", rsd).cast("double").alias("approx_actors")))


def approx_vote_quantiles_by_decade(details_now: DataFrame, ratings_now: DataFrame,
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of title vote totals per release decade.

    ``percentile_approx`` keeps a mergeable quantile summary per group; its rank error
    is at most ``n / accuracy``.
    """
    dated = add_normalized_date(details_now.select("title_id", "date_published"), "date_published",
                                parsed_out="_published_on")
    rows = (dated.select("title_id", F.year("_published_on").alias("year"))
            .join(ratings_now.select("title_id", "total_votes"), "title_id")
            .where(F.col("year").isNotNull() & F.col("total_votes").isNotNull()))
    q = F.percentile_approx("total_votes", [0.5, 0.9], accuracy)
    return (rows.groupBy(decade_label("year").alias("decade_released"))
            .agg(F.count(F.lit(1)).cast("long").alias("n_titles"), q.alias("_q"))
            .select("decade_released", "n_titles", F.col("_q")[0].cast("long").alias("p50_votes"),
                    F.col("_q")[1].cast("long").alias("p90_votes"))
            .orderBy("decade_released"))
