"""The dashboard reports, over the normalized source tables and over the star schema.

Each question exists in a normalized form (joins through the bridge tables) and a
star form (the fact table joined to dimensions). Star forms take ``grain``: at
"fact" grain a film counts once per fact row, as a plain star query does; at
"movie" grain repeats from other branches are removed first.

Scale notes: star reports first reduce the fact table to the distinct keys they
need, with a row weight (:func:`weighted_keys`); that aggregate combines map-side,
so the skewed film with a huge cast never reaches one task whole, and only the
reduced rows meet the dimensions. Films, titles and people are never collected in the
driver for a join (:func:`uncollected`); only genres and countries are. Top-k filters use
``rank``/``row_number`` with a limit, which Spark plans as a partial per-partition group
limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import decade_label
from starmart.functions.text import full_name
from starmart.operators.olap import (
    key_weights,
    numbered,
    rollup_report,
    same_text,
    top_ranked,
    top_with_ties,
    weighted_keys,
)
from starmart.operators.warehouse import Star
from starmart.operators.skew import ROWS_PER_SPLIT, salted_join, uncollected
from starmart.schemas import VOTE_BUCKETS

HIERARCHY = ["decade_released", "year", "genre"]


def _bucket_total(sums: list) -> F.Column:
    total = sums[0]
    for s in sums[1:]:
        total = total + s  # NULL when any bucket sum is NULL
    return total


def _wsum(c: str) -> F.Column:
    return F.sum(F.col(c) * F.col("_w"))


def _rated_film_genres(films: DataFrame, movies_genres: DataFrame, crosswalk: DataFrame,
                       ratings_now: DataFrame, measures: list[str]) -> DataFrame:
    """Every year, genre and linked title with its current rating measures and the number ``_w`` of film genre rows."""
    linked = (films.select("movie_id", "year")
              .join(uncollected(movies_genres.select("movie_id", "genre")), "movie_id")
              .join(uncollected(crosswalk.where(F.col("title_id").isNotNull())), "movie_id")
              .groupBy("year", "genre", "title_id").agg(F.count(F.lit(1)).alias("_w")))
    return (linked.join(uncollected(ratings_now.select("title_id", *measures)), "title_id")
            .withColumn("decade_released", decade_label("year")))


def _ordered(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys], "grouping_id")


def votes_by_rating_normalized(films, movies_genres, crosswalk, ratings_now) -> DataFrame:
    """Vote histogram by decade, year and genre with subtotals; total = sum of bucket sums."""
    joined = _rated_film_genres(films, movies_genres, crosswalk, ratings_now, VOTE_BUCKETS)
    sums = [_wsum(b) for b in VOTE_BUCKETS]
    out = rollup_report(joined, HIERARCHY,
                        [_bucket_total(sums).alias("total_num_votes")]
                        + [_wsum(b).alias(b) for b in VOTE_BUCKETS])
    return _ordered(out.select(*HIERARCHY, "grouping_id", "total_num_votes", *VOTE_BUCKETS),
                    HIERARCHY)


def votes_by_sex_normalized(films, movies_genres, crosswalk, ratings_now) -> DataFrame:
    """Total (from the buckets), male and female votes by decade, year and genre."""
    measures = VOTE_BUCKETS + ["males_allages_votes", "females_allages_votes"]
    joined = _rated_film_genres(films, movies_genres, crosswalk, ratings_now, measures)
    out = rollup_report(joined, HIERARCHY, [
        _bucket_total([_wsum(b) for b in VOTE_BUCKETS]).alias("total_num_votes"),
        _wsum("males_allages_votes").alias("votes_male"),
        _wsum("females_allages_votes").alias("votes_female")])
    return _ordered(out.select(*HIERARCHY, "grouping_id", "total_num_votes", "votes_male",
                               "votes_female"), HIERARCHY)


def _star_rated_genres(star, measures: list[str], grain: str) -> DataFrame:
    """Fact rows with a genre and a rating, reduced per (year, genre, rating) with a weight."""
    keys = (star.fact_table.where(F.col("genre_id").isNotNull() & F.col("rating_id").isNotNull())
            .select("movie_id", "genre_id", "rating_id"))
    w = weighted_keys(keys, ["movie_id", "genre_id", "rating_id"], grain)
    dated = (w.join(uncollected(star.films.select("movie_id", "year")), "movie_id")
             .groupBy("year", "genre_id", "rating_id").agg(F.sum("_w").alias("_w")))
    return (dated.join(star.genres, "genre_id")
            .join(uncollected(star.ratings.select("rating_id", *measures)), "rating_id")
            .withColumn("decade_released", decade_label("year")))


def votes_by_rating_star(star, grain: str = "fact") -> DataFrame:
    """Vote histogram over the star schema, summing the stored total."""
    joined = _star_rated_genres(star, ["total_num_votes", *VOTE_BUCKETS], grain)
    out = rollup_report(joined, HIERARCHY, [_wsum("total_num_votes").alias("total_votes")]
                        + [_wsum(b).alias(b) for b in VOTE_BUCKETS])
    return _ordered(out.select(*HIERARCHY, "grouping_id", "total_votes", *VOTE_BUCKETS), HIERARCHY)


def votes_by_sex_star(star, grain: str = "fact") -> DataFrame:
    """Total, male and female votes over the star schema."""
    joined = _star_rated_genres(star, ["total_num_votes", "males_allages_votes",
                                       "females_allages_votes"], grain)
    out = rollup_report(joined, HIERARCHY, [
        _wsum("total_num_votes").alias("total_votes"),
        _wsum("males_allages_votes").alias("votes_male"),
        _wsum("females_allages_votes").alias("votes_female")])
    return _ordered(out.select(*HIERARCHY, "grouping_id", "total_votes", "votes_male",
                               "votes_female"), HIERARCHY)


def top_actors_normalized(films, movies_genres, movie_roles, actors, genre: str = "Action",
                          n: int = 15, rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Actors (by "last, first" name; namesakes merge) with the most roles in one genre."""
    genre_rows = (movies_genres.where(same_text("genre", genre))
                  .join(uncollected(films.select("movie_id")), "movie_id", "left_semi")
                  .groupBy("movie_id").agg(F.count(F.lit(1)).alias("_g")))
    credits = movie_roles.select("movie_id", "actor_id")
    joined = salted_join(credits, genre_rows, ["movie_id"], "inner", rows_per_split)
    per_actor = joined.groupBy("actor_id").agg(F.sum("_g").alias("_n"))
    named = per_actor.join(uncollected(actors.select("actor_id", "first_name", "last_name")), "actor_id")
    per_name = (named.groupBy(full_name("last_name", "first_name").alias("name"))
                .agg(F.sum("_n").alias("num_roles")))
    return top_with_ties(per_name, "num_roles", n) \
        .orderBy(F.col("num_roles").desc(), F.col("name").asc_nulls_first())


def _genre_ids(star, genre: str) -> DataFrame:
    return star.genres.where(same_text("genre", genre)).select("genre_id")


def _actor_counts(star, genre_ids: DataFrame, grain: str) -> DataFrame:
    """Per actor, fact rows (or distinct credited roles) in the given genres."""
    fact = (star.fact_table.where(F.col("actor_id").isNotNull())
            .join(genre_ids, "genre_id", "left_semi"))
    return key_weights(fact, ["actor_id"], ["movie_id", "genre_id", "actor_id", "role_id"],
                       grain, "_n")


def _per_name_pair(star, per_actor: DataFrame) -> DataFrame:
    return (per_actor.join(uncollected(star.actors.select("actor_id", "first_name", "last_name")), "actor_id")
            .groupBy("last_name", "first_name").agg(F.sum("_n").alias("num_roles")))


def top_actors_star(star, genre: str = "Action", n: int = 15, grain: str = "fact") -> DataFrame:
    """Actors with the most fact rows (or distinct roles) in one genre; ties at the cut kept."""
    per_pair = _per_name_pair(star, _actor_counts(star, _genre_ids(star, genre), grain))
    ranked = top_with_ties(per_pair, "num_roles", n)
    return (ranked.orderBy(F.col("num_roles").desc(), F.col("last_name").asc_nulls_first(),
                           F.col("first_name").asc_nulls_first())
            .select(full_name("last_name", "first_name").alias("name"), "num_roles"))


def top_actors_limit(star, genre: str = "Action", n: int = 15) -> DataFrame:
    """The first ``n`` actors by fact rows in one genre, ties cut by last then first name.

    The genre is looked up in its dimension first, and its ids filter the fact table
    directly, which prunes the fact table's genre partitions at scan time.
    """
    ids = [r[0] for r in _genre_ids(star, genre).distinct().collect()]
    fact = star.fact_table.where(F.col("genre_id").isin(ids) & F.col("actor_id").isNotNull())
    per_actor = fact.groupBy("actor_id").agg(F.count(F.lit(1)).alias("_n"))
    per_pair = _per_name_pair(star, per_actor)
    top = per_pair.orderBy(F.col("num_roles").desc(), F.col("last_name").asc_nulls_first(),
                           F.col("first_name").asc_nulls_first()).limit(n)
    return top.select(full_name("last_name", "first_name").alias("name"), "num_roles")


def top_actors_all_genres(star, n: int = 15, grain: str = "movie") -> DataFrame:
    """For every genre, the actors with the most distinct credited roles; ties kept."""
    fact = star.fact_table.where(F.col("genre_id").isNotNull() & F.col("actor_id").isNotNull())
    per_actor = key_weights(fact, ["genre_id", "actor_id"],
                            ["movie_id", "genre_id", "actor_id", "role_id"], grain, "_n")
    per_pair = (per_actor.join(uncollected(star.actors.select("actor_id", "first_name", "last_name")), "actor_id")
                .groupBy("genre_id", "last_name", "first_name").agg(F.sum("_n").alias("num_roles")))
    ranked = top_ranked(per_pair, ["genre_id"], "num_roles", n, "num_roles_rank")
    return (ranked.join(star.genres, "genre_id")
            .select("genre", full_name("last_name", "first_name").alias("name"), "num_roles",
                    "num_roles_rank")
            .orderBy("genre", "num_roles_rank", F.col("name").asc_nulls_first()))


def top_genres_normalized(films, movies_genres, film_countries, n: int = 10) -> DataFrame:
    """Per country, the genres with the most films; ties at the cut kept."""
    fc = film_countries.where(F.col("country").isNotNull() & (F.col("country") != ""))
    genre_rows = movies_genres.groupBy("movie_id", "genre").agg(F.count(F.lit(1)).alias("_g"))
    joined = (films.select("movie_id").join(uncollected(fc), "movie_id").join(uncollected(genre_rows), "movie_id"))
    counts = joined.groupBy("country", "genre").agg(F.sum("_g").alias("num_movies"))
    ranked = top_ranked(counts, ["country"], "num_movies", n, "num_movies_rank")
    return ranked.select("country", "genre", "num_movies", "num_movies_rank") \
        .orderBy("country", "num_movies_rank", "genre")


def top_genres_star(star, n: int = 10, grain: str = "fact") -> DataFrame:
    """Per country, the genres with the most fact rows (or distinct films); ties kept."""
    fact = star.fact_table.where(F.col("country_id").isNotNull() & F.col("genre_id").isNotNull())
    counts = (key_weights(fact, ["country_id", "genre_id"], ["movie_id", "country_id", "genre_id"],
                          grain, "num_movies")
              .join(star.countries, "country_id").join(star.genres, "genre_id")
              .where(F.col("country") != ""))
    ranked = top_ranked(counts, ["country"], "num_movies", n, "num_movies_rank")
    return ranked.select("country", "genre", "num_movies", "num_movies_rank") \
        .orderBy("country", "num_movies_rank", "genre")


def _trend(per_film: DataFrame, films: DataFrame) -> DataFrame:
    joined = (per_film.join(uncollected(films.select("movie_id", "year")), "movie_id")
              .withColumn("decade_released", decade_label("year")))
    out = rollup_report(joined, ["decade_released", "year"],
                        [F.sum("_w").cast("long").alias("num_movies")])
    return _ordered(out.select("decade_released", "year", "grouping_id", "num_movies"),
                    ["decade_released", "year"])


def genre_trend_normalized(films, movies_genres, film_countries, country: str = "USA",
                           genre: str = "Horror") -> DataFrame:
    """Films of one country and genre per decade and year, with subtotals."""
    fc = (film_countries.where(same_text("country", country))
          .groupBy("movie_id").agg(F.count(F.lit(1)).alias("_c")))
    g = (movies_genres.where(same_text("genre", genre))
         .groupBy("movie_id").agg(F.count(F.lit(1)).alias("_g")))
    per_film = fc.join(uncollected(g), "movie_id").select("movie_id", (F.col("_c") * F.col("_g")).alias("_w"))
    return _trend(per_film, films)


def _trend_star(star, fact: DataFrame, grain: str) -> DataFrame:
    per_film = key_weights(fact, ["movie_id"], ["movie_id", "country_id", "genre_id"], grain)
    return _trend(per_film, star.films)


def genre_trend_star(star, country: str = "USA", genre: str = "Horror",
                     grain: str = "fact") -> DataFrame:
    """Fact rows (or distinct films) of one country and genre per decade and year."""
    c_ids = star.countries.where(same_text("country", country)).select("country_id")
    fact = (star.fact_table.join(_genre_ids(star, genre), "genre_id", "left_semi")
            .join(c_ids, "country_id", "left_semi"))
    return _trend_star(star, fact, grain)


def genre_trend_prefiltered(star, country: str = "USA", genre: str = "Horror") -> DataFrame:
    """:func:`genre_trend_star` answered by looking up both keys first.

    The looked-up ids become literal filters on the fact table, so the scan reads
    only the genre's partition folders and pushes the country filter into Parquet.
    """
    c_ids = [r[0] for r in star.countries.where(same_text("country", country))
             .select("country_id").distinct().collect()]
    g_ids = [r[0] for r in _genre_ids(star, genre).distinct().collect()]
    fact = star.fact_table.where(F.col("genre_id").isin(g_ids) & F.col("country_id").isin(c_ids))
    return _trend_star(star, fact, "fact")


def genre_trend_all(star, grain: str = "movie") -> DataFrame:
    """Films per country, genre, decade and year with decade and country-genre subtotals."""
    fact = star.fact_table.where(F.col("country_id").isNotNull() & F.col("genre_id").isNotNull())
    w = weighted_keys(fact.select("movie_id", "country_id", "genre_id"),
                      ["movie_id", "country_id", "genre_id"], grain)
    joined = (w.join(star.countries, "country_id").join(star.genres, "genre_id")
              .join(uncollected(star.films.select("movie_id", "year")), "movie_id")
              .withColumn("decade_released", decade_label("year")))
    keys = ["country", "genre", "decade_released", "year"]
    out = joined.groupingSets(
        [keys, keys[:3], keys[:2]], *keys).agg(
        F.sum("_w").cast("long").alias("num_movies"),
        F.grouping_id().cast("int").alias("grouping_id"))
    return out.select(*keys, "grouping_id", "num_movies") \
        .orderBy(*[F.col(k).asc_nulls_first() for k in keys], "grouping_id")


def _exploded_weight(col: str) -> F.Column:
    """How many rows splitting ``col`` at commas gives (1 for NULL, as explode_outer does)."""
    return F.coalesce(F.array_size(F.split(F.col(col), ",", -1)).cast("long"), F.lit(1))


def notable_companies_normalized(details_now, ratings_now, more_than: int = 10) -> DataFrame:
    """Companies with more than ``more_than`` preprocessed title rows above both averages.

    A preprocessed title row is one (country token, genre token) pair of a title. The
    rows are counted through a per-title weight instead of being materialized.
    """
    weighted = details_now.select("title_id", "production_company", "votes",
                                  (_exploded_weight("country") * _exploded_weight("genre"))
                                  .alias("_w"))
    avg_votes = weighted.agg(
        (F.sum(F.col("votes") * F.col("_w"))
         / F.sum(F.when(F.col("votes").isNotNull(), F.col("_w")))).alias("a")).scalar()
    avg_mean = ratings_now.agg(F.avg(F.col("mean_vote").cast("double"))).scalar()
    liked = ratings_now.where(F.col("mean_vote") > avg_mean).select("title_id")
    rows = weighted.where(F.col("votes") > avg_votes).join(uncollected(liked), "title_id", "left_semi")
    out = rows.groupBy("production_company").agg(F.sum("_w").cast("long").alias("num_movies"))
    return out.where(F.col("num_movies") > more_than).orderBy(
        F.col("num_movies").desc(), F.col("production_company").asc_nulls_first())


def notable_companies_star(star, more_than: int = 10, grain: str = "fact") -> DataFrame:
    """Companies with more than ``more_than`` films above the average rank and vote total.

    The vote threshold is the average ``total_num_votes`` over fact rows with a rating
    and a genre (fact grain) or over their distinct (film, genre, rating) (movie grain).
    """
    avg_rank = star.movies.agg(F.avg(F.col("rank").cast("double"))).scalar()
    candidates = (star.movies.where(F.col("production_company").isNotNull()
                                    & (F.col("rank") > avg_rank))
                  .select("movie_id", "production_company").distinct())
    rated = (star.fact_table.where(F.col("rating_id").isNotNull() & F.col("genre_id").isNotNull())
             .select("movie_id", "genre_id", "rating_id"))
    per_rating = (key_weights(rated, ["rating_id"], ["movie_id", "genre_id", "rating_id"], grain)
                  .join(uncollected(star.ratings.select("rating_id", "total_num_votes")), "rating_id"))
    threshold = per_rating.agg(
        (F.sum(F.col("total_num_votes") * F.col("_w"))
         / F.sum(F.when(F.col("total_num_votes").isNotNull(), F.col("_w")))).alias("t")).scalar()
    popular = star.ratings.where(F.col("total_num_votes") > threshold).select("rating_id")
    films = (star.fact_table.where(F.col("rating_id").isNotNull())
             .select("movie_id", "rating_id").distinct()
             .join(uncollected(popular), "rating_id", "left_semi").select("movie_id").distinct())
    out = (candidates.join(uncollected(films), "movie_id", "left_semi")
           .groupBy("production_company").agg(F.count(F.lit(1)).alias("num_movies")))
    return out.where(F.col("num_movies") > more_than).orderBy(
        F.col("num_movies").desc(), "production_company")


def _chosen_directors(dim_directors: DataFrame, directors: int) -> DataFrame:
    """The ``directors`` highest-grossing director rows (NULL gross last, ties by id).

    A global top-k: each task keeps its best rows and one task merges them, so the
    result is bounded by ``directors`` rows and safe to broadcast.
    """
    return dim_directors.orderBy(F.col("gross").desc_nulls_last(), F.col("director_id").asc()) \
        .limit(directors)


def director_portfolio_normalized(dim_directors, movies_directors, films, directors: int = 6,
                                  films_per_director: int = 15) -> DataFrame:
    """The best-ranked films of the top-grossing directors, grouped by director name."""
    chosen = F.broadcast(_chosen_directors(dim_directors, directors).select(
        "director_id", "gross", full_name("last_name", "first_name").alias("name")))
    rows = (movies_directors.select("movie_id", "director_id").join(chosen, "director_id")
            .join(uncollected(films.select("movie_id", F.col("name").alias("title"), "rank")), "movie_id"))
    top = numbered(rows, ["name"], [F.col("rank").desc_nulls_last(), F.col("director_id").asc(),
                                    F.col("movie_id").asc()], films_per_director)
    return top.orderBy(F.col("gross").desc_nulls_last(), F.col("name").asc_nulls_first(),
                       "_row").select("name", "title", "rank")


def director_portfolio_star(star, directors: int = 6, films_per_director: int = 15,
                            share_credit: bool = False) -> DataFrame:
    """The best-ranked films of the top-grossing directors over the star schema.

    A co-directed film goes to the smallest chosen director id, or to every chosen
    co-director with ``share_credit``.
    """
    chosen = (_chosen_directors(star.directors, directors)
              .groupBy("director_id")
              .agg(F.max("gross").alias("gross"), F.first("first_name").alias("first_name"),
                   F.first("last_name").alias("last_name")))
    chosen = F.broadcast(chosen)
    credits = (star.fact_table.select("movie_id", "director_id")
               .join(chosen.select("director_id"), "director_id", "left_semi").distinct())
    if not share_credit:
        credits = credits.groupBy("movie_id").agg(F.min("director_id").alias("director_id"))
    rows = (credits.join(uncollected(star.films.select("movie_id", "name", "rank")
                                     .where(F.col("rank").isNotNull())), "movie_id"))
    top = numbered(rows, ["director_id"], [F.col("rank").desc(), F.col("movie_id").asc()],
                   films_per_director)
    out = top.join(chosen, "director_id")
    return out.orderBy(F.col("gross").desc_nulls_last(), "director_id", "_row").select(
        full_name("last_name", "first_name").alias("full_name"), "gross", "name", "rank")


def film_drilldown(star: Star, country: str = "USA", genre: str = "Horror", decade: str | None = None) -> DataFrame:
    """The films behind one country and genre of the trend report, with the votes of their titles.

    ``decade`` (such as "1990s") leaves out other years; without it films of unknown year count too.
    """
    films = star.movies.select("movie_id", "name", "year", "rank").distinct()
    if decade is not None:
        films = films.where(decade_label("year") == decade)
    titles = (star.fact_table.join(star.genres.where(same_text("genre", genre)), "genre_id", "left_semi")
              .join(star.countries.where(same_text("country", country)), "country_id", "left_semi")
              .select("movie_id", "rating_id").distinct())
    votes = (titles.join(uncollected(star.ratings.select("rating_id", "total_num_votes")), "rating_id", "left")
             .groupBy("movie_id").agg(F.sum("total_num_votes").alias("num_votes")))
    return films.join(uncollected(votes), "movie_id").select("movie_id", "name", "year", "rank", "num_votes")
