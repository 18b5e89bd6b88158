"""The warehouse load: clean, link and store the eight star tables.

Intermediate results that several tables read (current titles and ratings, the
cleaned films and their links) are stored once in a staging database, which also
cuts the lineage of the later jobs. Each table is published as a new version, so
a rerun, or a rerun after an interrupted run, replaces the previous tables
instead of appending to them.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.cleaning import current_details, current_ratings, title_standardize
from starmart.operators.skew import ROWS_PER_SPLIT
from starmart.operators.validation import load_validation
from starmart.operators.warehouse import (
    FactInputs,
    Star,
    check_unique_ids,
    dim_actors,
    dim_countries,
    dim_directors,
    dim_genres,
    dim_movies,
    dim_ratings,
    dim_roles,
    fact_blocks,
    fact_rows,
    film_digests,
    movie_crosswalk,
    with_known_actors,
)
from starmart.sources.tables import ensure_database, publish_table


FILMS_PER_GROUP = 250_000   # films whose fact rows a refresh rewrites together
FACT_PARTS = ["genre_id", "film_group"]
REFRESH_NOTES = ("refresh_began", "before_refresh", "rollback_counts")   # of refreshes since the last load


def film_group(groups: int) -> Column:
    return F.pmod(F.xxhash64("movie_id"), F.lit(groups)).cast("int")


def film_groups(spark: SparkSession, table: str) -> int:
    """Into how many groups of films a stored fact table is split."""
    return int(dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())["film_groups"])


def _publish(df: DataFrame, database: str, table: str, location: str,
             partition_by: list[str] | None = None, expand: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    return publish_table(df, f"`{database}`.`{table}`", f"{location}/{database}.db/{table}",
                         partition_by, expand)


def _in_parallel(jobs: dict[str, Callable[[], object]], workers: int = 4) -> dict[str, object]:
    """Run independent Spark jobs from a few driver threads so they share the cluster."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(jobs)))) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: future.result() for name, future in futures.items()}


def warehouse_load(spark: SparkSession, src, database: str, location: str,
                   rows_per_split: int = ROWS_PER_SPLIT, films_per_group: int = FILMS_PER_GROUP) -> tuple[DataFrame, Star]:
    """Load the star schema into ``database`` (stored under ``location``).

    Returns the per-table row counts and the stored tables. Tables that do not
    depend on each other are written concurrently. The fact table is partitioned by
    ``genre_id``, so genre filters prune whole folders, and by groups of films, so that a
    refresh rewrites few of them. ``film_digests`` tells a refresh which films have changed.
    After the load, the five cleaning checks are stored as ``load_checks``.
    """
    stage = f"{database}_stage"
    for db in (database, stage):
        ensure_database(spark, db, f"{location}/{db}.db")
    for name in REFRESH_NOTES:
        spark.sql(f"DROP TABLE IF EXISTS `{stage}`.`{name}`")

    first = _in_parallel({
        "details_now": lambda: _publish(current_details(src.title_details), stage, "details_now",
                                        location),
        "ratings_now": lambda: _publish(current_ratings(src.title_ratings), stage, "ratings_now",
                                        location),
        "films": lambda: _publish(title_standardize(src.movies), stage, "films", location),
        "directors": lambda: _publish(dim_directors(src.directors, src.director_profiles),
                                      database, "directors", location),
        "actors": lambda: _publish(dim_actors(src.actors), database, "actors", location),
        "roles": lambda: _publish(dim_roles(src.movie_roles), database, "roles", location),
        "genres": lambda: _publish(dim_genres(src.movies_genres), database, "genres", location),
    })
    details_now, ratings_now, films = first["details_now"], first["ratings_now"], first["films"]
    second = _in_parallel({
        "crosswalk": lambda: _publish(movie_crosswalk(films, details_now), stage, "crosswalk", location),
        "movies": lambda: _publish(dim_movies(films, details_now), database, "movies", location),
        "ratings": lambda: _publish(dim_ratings(ratings_now), database, "ratings", location),
        "countries": lambda: _publish(dim_countries(details_now), database, "countries", location),
    })
    crosswalk, roles = second["crosswalk"], first["roles"]
    checks = {"roles": (roles, "role_id"), "ratings": (second["ratings"], "rating_id"),
              "genres": (first["genres"], "genre_id"), "countries": (second["countries"], "country_id")}
    _in_parallel({what: (lambda df=df, col=col, what=what: check_unique_ids(df, col, what))
                  for what, (df, col) in checks.items()})

    inputs = with_known_actors(FactInputs(
        films=films, movies_directors=src.movies_directors, directors=src.directors,
        roles=roles, actors=src.actors, movies_genres=src.movies_genres, crosswalk=crosswalk,
        details_now=details_now, ratings_now=ratings_now))
    groups = max(1, math.ceil(films.count() / films_per_group))
    grouped = fact_blocks(inputs, rows_per_split).withColumn("film_group", film_group(groups))
    fact = _in_parallel({
        "fact": lambda: _publish(grouped, database, "fact_table", location, FACT_PARTS, fact_rows),
        "digests": lambda: _publish(film_digests(inputs), stage, "film_digests", location)})["fact"]
    spark.sql(f"ALTER TABLE `{database}`.`fact_table` SET TBLPROPERTIES ('film_groups' = '{groups}')")
    fact = fact.select("movie_id", "country_id", "genre_id", "director_id", "actor_id", "role_id",
                       "rating_id")

    star = Star(films=films, crosswalk=crosswalk, movies=second["movies"],
                directors=first["directors"], actors=first["actors"], roles=roles,
                ratings=second["ratings"], genres=first["genres"], countries=second["countries"],
                fact_table=fact)
    _publish(load_validation(star), database, "load_checks", location)

    counts = _in_parallel({name: getattr(star, name).count for name in Star.STAR_TABLES})
    report = spark.createDataFrame([(name, counts[name]) for name in Star.STAR_TABLES],
                                   "table_name string, row_count bigint")
    return report, star


def read_star(spark: SparkSession, database: str) -> Star:
    """The stored star tables of an earlier :func:`warehouse_load`."""
    stage = f"{database}_stage"

    def t(db: str, name: str) -> DataFrame:
        return spark.table(f"`{db}`.`{name}`")

    fact = t(database, "fact_table").select("movie_id", "country_id", "genre_id", "director_id",
                                            "actor_id", "role_id", "rating_id")
    return Star(films=t(stage, "films"), crosswalk=t(stage, "crosswalk"),
                movies=t(database, "movies"), directors=t(database, "directors"),
                actors=t(database, "actors"), roles=t(database, "roles"),
                ratings=t(database, "ratings"), genres=t(database, "genres"),
                countries=t(database, "countries"), fact_table=fact)


def details_now_table(spark: SparkSession, database: str) -> DataFrame:
    return spark.table(f"`{database}_stage`.`details_now`")


def ratings_now_table(spark: SparkSession, database: str) -> DataFrame:
    return spark.table(f"`{database}_stage`.`ratings_now`")
