"""Settling ambiguous links, so that a film has at most one title and a title at most one film."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import split_list
from starmart.sources.workspace import fresh_dir

LINK = ["movie_id", "title_id", "shared_genres", "vote_gap"]


def score_links(links: DataFrame, films: DataFrame, movies_genres: DataFrame, details_now: DataFrame,
                ratings_now: DataFrame) -> DataFrame:
    """Each link with the number of genres both sides name, and how far their ratings lie apart."""
    def clean(genre):
        return F.lower(F.trim(genre))

    film_genres = movies_genres.groupBy("movie_id").agg(F.collect_set(clean("genre")).alias("_film"))
    title_genres = details_now.select("title_id", F.transform(split_list("genre", False), clean).alias("_title"))
    shared = F.size(F.array_except(F.array_intersect("_film", "_title"), F.array(F.lit(""), F.lit(None).cast("string"))))
    return (links.where("title_id is not null").join(films.select("movie_id", "rank"), "movie_id")
            .join(film_genres, "movie_id", "left").join(title_genres, "title_id", "left")
            .join(ratings_now.select("title_id", "mean_vote"), "title_id", "left")
            .select("movie_id", "title_id",
                    F.when(F.col("_film").isNull() | F.col("_title").isNull(), 0).otherwise(shared).cast("long").alias("shared_genres"),
                    F.abs(F.col("rank") - F.col("mean_vote")).cast("decimal(4,1)").alias("vote_gap")))


def settle_links(scored: DataFrame) -> DataFrame:
    """Choose links from the best to the worst, each if its film and title are both still free.

    A link that is the best one of its film and of its title is chosen in any case. So each pass chooses
    all of these at once and leaves out their rivals. Links without rivals are settled by the first
    pass, and later ones read only what is left.
    """
    spark, folder = scored.sparkSession, fresh_dir(scored.sparkSession, "links")
    place = F.struct(-F.col("shared_genres"), F.col("vote_gap").isNull(), F.coalesce("vote_gap", F.lit(0)), "movie_id", "title_id")
    scored.write.parquet(f"{folder}/open0")
    chosen, left = [], spark.read.parquet(f"{folder}/open0")
    while not left.isEmpty():
        best = [left.groupBy(side).agg(F.min_by(F.struct(*LINK), place).alias("link")).select("link.*") for side in ("movie_id", "title_id")]
        chosen.append(f"{folder}/chosen{len(chosen)}")
        best[0].join(best[1].select("movie_id", "title_id"), ["movie_id", "title_id"], "left_semi").select(LINK).write.parquet(chosen[-1])
        taken = spark.read.parquet(chosen[-1])
        rest = f"{folder}/open{len(chosen)}"
        left.join(taken, "movie_id", "left_anti").join(taken, "title_id", "left_anti").write.parquet(rest)
        left = spark.read.parquet(rest)
    return spark.read.schema(scored.schema).parquet(*chosen) if chosen else left
