"""The cleaning, warehouse and report jobs, each runnable on a folder of source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import cleaning, reports, validation, warehouse
from starmart.operators.load import read_star
from starmart.plans.context import (
    WAREHOUSE_DATABASE,
    linked_catalog,
    load_star,
    loaded_star,
    new_database_name,
    refresh_star,
    rollback_star,
    sources,
    warehouse_location,
)
from starmart.sources.tables import ensure_database, publish_table


# ---------------------------------------------------------------- cleaning

def date_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publication dates of every title row rewritten as year-month-day text, and parsed."""
    d = sources(spark, source_dir).title_details
    return cleaning.date_normalize(d.select("title_id", "exported_at", "date_published"),
                                   parsed_col="published_on")


def explode_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per title row and listed country (untrimmed)."""
    d = sources(spark, source_dir).title_details
    return cleaning.explode_countries(d.select("title_id", "exported_at", "country"))


def explode_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per title row and listed genre (untrimmed)."""
    d = sources(spark, source_dir).title_details
    return cleaning.explode_genres(d.select("title_id", "exported_at", "genre"))


def title_strip_suffix(spark: SparkSession, source_dir: str) -> DataFrame:
    m = sources(spark, source_dir).movies
    return cleaning.title_strip_suffix(m.select("movie_id", "name"))


def title_move_article(spark: SparkSession, source_dir: str) -> DataFrame:
    m = sources(spark, source_dir).movies
    return cleaning.title_move_article(m.select("movie_id", "name"))


def title_standardize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean all film names and store the cleaned film table (the source stays as it is)."""
    m = sources(spark, source_dir).movies
    location = warehouse_location(spark)
    db = new_database_name("clean")
    ensure_database(spark, db, f"{location}/{db}.db")
    return publish_table(cleaning.title_standardize(m), f"{db}.movies", f"{location}/{db}.db/movies")


def company_standardize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the title feed with a cleaned production company column beside the raw one."""
    d = sources(spark, source_dir).title_details
    location = warehouse_location(spark)
    db = new_database_name("clean")
    ensure_database(spark, db, f"{location}/{db}.db")
    stored = publish_table(cleaning.company_standardize(d), f"{db}.title_details",
                           f"{location}/{db}.db/title_details")
    return stored.select("title_id", "exported_at", "production_company", "production_company_clean")


def details_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set aside title rows whose id or publication date is unusable, with the reason.

    Bad rows go to a quarantine table; good rows go on, preprocessed, to their own
    table. Returns the quarantined rows.
    """
    d = sources(spark, source_dir).title_details
    good, bad = cleaning.quarantine_details(d)
    location = warehouse_location(spark)
    db = new_database_name("quarantine")
    ensure_database(spark, db, f"{location}/{db}.db")
    publish_table(cleaning.preprocess_supplementary(good), f"{db}.title_details_clean",
                  f"{location}/{db}.db/title_details_clean")
    return publish_table(bad, f"{db}.title_details", f"{location}/{db}.db/title_details")


# ---------------------------------------------------------------- warehouse

def warehouse_load_job(spark: SparkSession, source_dir: str,
                       database: str = WAREHOUSE_DATABASE) -> DataFrame:
    """Load the eight star tables into ``database`` and report their row counts.

    Loading again into the same database replaces its tables. Reports read the default
    database as long as it holds their source.
    """
    return load_star(spark, source_dir, database)


def movie_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    return linked_catalog(spark, source_dir)[0].crosswalk


def dim_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    return linked_catalog(spark, source_dir)[0].movies


def dim_directors(spark: SparkSession, source_dir: str) -> DataFrame:
    return linked_catalog(spark, source_dir)[0].directors


def dim_actors(spark: SparkSession, source_dir: str) -> DataFrame:
    return linked_catalog(spark, source_dir)[0].actors


def dim_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    return linked_catalog(spark, source_dir)[0].roles


def dim_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return linked_catalog(spark, source_dir)[0].ratings


def dim_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return linked_catalog(spark, source_dir)[0].genres


def dim_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return linked_catalog(spark, source_dir)[0].countries


def fact_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return loaded_star(spark, source_dir)[1].fact_table


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every natural key of the genre, country and rating dimensions with its surrogate id."""
    star = linked_catalog(spark, source_dir)[0]
    return (star.genres.select(F.lit("genre").alias("kind"), F.col("genre").alias("natural_key"),
                               F.col("genre_id").alias("surrogate_id"))
            .unionByName(star.countries.select(F.lit("country").alias("kind"),
                                               F.col("country").alias("natural_key"),
                                               F.col("country_id").alias("surrogate_id")))
            .unionByName(star.ratings.select(F.lit("title").alias("kind"),
                                             F.col("title_id").alias("natural_key"),
                                             F.col("rating_id").alias("surrogate_id"))))


# ---------------------------------------------------------------- reports

def _normalized(spark: SparkSession, source_dir: str):
    return sources(spark, source_dir), *linked_catalog(spark, source_dir)


def _film_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    _, star, details_now, _ = _normalized(spark, source_dir)
    return warehouse.film_countries(star.crosswalk, details_now)


def votes_by_rating_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    src, star, _, ratings_now = _normalized(spark, source_dir)
    return reports.votes_by_rating_normalized(star.films, src.movies_genres, star.crosswalk,
                                              ratings_now)


def votes_by_sex_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    src, star, _, ratings_now = _normalized(spark, source_dir)
    return reports.votes_by_sex_normalized(star.films, src.movies_genres, star.crosswalk,
                                           ratings_now)


def votes_by_rating_star(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.votes_by_rating_star(loaded_star(spark, source_dir)[1], "fact")


def votes_by_rating_star_movie_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.votes_by_rating_star(loaded_star(spark, source_dir)[1], "movie")


def votes_by_sex_star(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.votes_by_sex_star(loaded_star(spark, source_dir)[1], "fact")


def votes_by_sex_star_movie_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.votes_by_sex_star(loaded_star(spark, source_dir)[1], "movie")


def top_actors_normalized(spark: SparkSession, source_dir: str, genre: str = "Action", n: int = 15) -> DataFrame:
    src, star, _, _ = _normalized(spark, source_dir)
    return reports.top_actors_normalized(star.films, src.movies_genres, src.movie_roles, src.actors,
                                         genre, n)


def top_actors_star(spark: SparkSession, source_dir: str, genre: str = "Action", n: int = 15) -> DataFrame:
    return reports.top_actors_star(loaded_star(spark, source_dir)[1], genre, n, "fact")


def top_actors_star_movie_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_actors_star(loaded_star(spark, source_dir)[1], grain="movie")


def top_actors_limit(spark: SparkSession, source_dir: str, genre: str = "Action", n: int = 15) -> DataFrame:
    return reports.top_actors_limit(loaded_star(spark, source_dir)[1], genre, n)


def top_actors_all_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_actors_all_genres(loaded_star(spark, source_dir)[1])


def top_genres_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    src, star, _, _ = _normalized(spark, source_dir)
    return reports.top_genres_normalized(star.films, src.movies_genres,
                                         _film_countries(spark, source_dir))


def top_genres_star(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return reports.top_genres_star(loaded_star(spark, source_dir)[1], n, "fact")


def top_genres_star_movie_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_genres_star(loaded_star(spark, source_dir)[1], grain="movie")


def genre_trend_normalized(spark: SparkSession, source_dir: str, country: str = "USA", genre: str = "Horror") -> DataFrame:
    src, star, _, _ = _normalized(spark, source_dir)
    return reports.genre_trend_normalized(star.films, src.movies_genres,
                                          _film_countries(spark, source_dir), country, genre)


def genre_trend_star(spark: SparkSession, source_dir: str, country: str = "USA", genre: str = "Horror") -> DataFrame:
    return reports.genre_trend_star(loaded_star(spark, source_dir)[1], country, genre, "fact")


def genre_trend_star_movie_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.genre_trend_star(loaded_star(spark, source_dir)[1], grain="movie")


def genre_trend_prefiltered(spark: SparkSession, source_dir: str, country: str = "USA", genre: str = "Horror") -> DataFrame:
    return reports.genre_trend_prefiltered(loaded_star(spark, source_dir)[1], country, genre)


def genre_trend_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.genre_trend_all(loaded_star(spark, source_dir)[1])


def notable_companies_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, details_now, ratings_now = _normalized(spark, source_dir)
    return reports.notable_companies_normalized(details_now, ratings_now)


def notable_companies_star(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.notable_companies_star(loaded_star(spark, source_dir)[1], grain="fact")


def notable_companies_star_movie_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.notable_companies_star(loaded_star(spark, source_dir)[1], grain="movie")


def director_portfolio_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    src, star, _, _ = _normalized(spark, source_dir)
    return reports.director_portfolio_normalized(star.directors, src.movies_directors, star.films)


def director_portfolio_star(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.director_portfolio_star(loaded_star(spark, source_dir)[1])


def director_portfolio_shared_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.director_portfolio_star(loaded_star(spark, source_dir)[1], share_credit=True)


# ---------------------------------------------------------------- validation

def _stored_checks(spark: SparkSession, source_dir: str):
    return loaded_star(spark, source_dir)[1]


def check_title_comma(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation.check_title_comma(_stored_checks(spark, source_dir).movies)


def check_title_article(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation.check_title_article(_stored_checks(spark, source_dir).movies)


def check_genre_atomic(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation.check_genre_atomic(_stored_checks(spark, source_dir).genres)


def check_company_brackets(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _stored_checks(spark, source_dir)
    return validation.check_company_brackets(star.movies, star.genres)


def check_company_parens(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation.check_company_parens(_stored_checks(spark, source_dir).movies)


def load_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five residue checks recorded with the load (``load_checks``)."""
    database, _ = loaded_star(spark, source_dir)
    return spark.table(f"`{database}`.`load_checks`")


def star_key_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation.star_key_integrity(loaded_star(spark, source_dir)[1])



def film_drilldown(spark: SparkSession, source_dir: str, warehouse: str | None = None, country: str = "USA",
                   genre: str = "Horror", decade: str | None = None) -> DataFrame:
    """Films of one country and genre, from the stored warehouse of that name or the source's own."""
    star = read_star(spark, warehouse) if warehouse else loaded_star(spark, source_dir)[1]
    return reports.film_drilldown(star, country, genre, decade)


def warehouse_refresh(spark: SparkSession, source_dir: str, warehouse: str = WAREHOUSE_DATABASE) -> DataFrame:
    """Bring the stored warehouse of that name up to date with its source and report the changes of each table.

    Only what changed is written. A refresh that stopped is simply run again.
    """
    return refresh_star(spark, source_dir, warehouse)


def warehouse_rollback(spark: SparkSession, source_dir: str, warehouse: str = WAREHOUSE_DATABASE) -> DataFrame:
    """Return the stored warehouse of that name to its state before the last refresh, without reading the source."""
    return rollback_star(spark, warehouse)
