"""Audit, history, analytics and learning jobs, each runnable on a folder of source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import approx, audits, collaborations, companies, corrections, correlations, graph, history, learn, matching, reports, similar, titles, validation, warehouse
from starmart.operators.cleaning import current_details, current_ratings
from starmart.operators.load import details_now_table, ratings_now_table
from starmart.operators.warehouse import FactInputs, fact_branches
from starmart.plans.context import linked_catalog, loaded_star, new_database_name, sources, warehouse_location
from starmart.schemas import FEED_SCHEMAS, SOURCE_SCHEMAS
from starmart.sources.tables import ensure_database, publish_table, read_source


def crosswalk_match_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    star = linked_catalog(spark, source_dir)[0]
    return audits.crosswalk_match_summary(sources(spark, source_dir).movies, star.crosswalk)


def vote_rollup_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    database, star = loaded_star(spark, source_dir)
    src = sources(spark, source_dir)
    normalized = reports.votes_by_rating_normalized(star.films, src.movies_genres, star.crosswalk,
                                                    ratings_now_table(spark, database))
    return audits.vote_rollup_reconciliation(normalized,
                                             reports.votes_by_rating_star(star, "movie"))


def fact_fanout_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    database, star = loaded_star(spark, source_dir)
    src = sources(spark, source_dir)
    branches = fact_branches(FactInputs(
        films=star.films, movies_directors=src.movies_directors, directors=src.directors,
        roles=star.roles, actors=src.actors, movies_genres=src.movies_genres,
        crosswalk=star.crosswalk, details_now=details_now_table(spark, database),
        ratings_now=ratings_now_table(spark, database)))
    return audits.fact_fanout_profile(star.fact_table, star.films, branches)


def genre_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.genre_cooccurrence(sources(spark, source_dir).movies_genres)


def similar_films(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """For every film the ``n`` films that share most of its cast and directors."""
    src = sources(spark, source_dir)
    return similar.similar_films(src.movies, src.movie_roles, src.movies_directors, n)


def frequent_collaborations(spark: SparkSession, source_dir: str, min_films: int = 3) -> DataFrame:
    """Directors and actors who share at least ``min_films`` films."""
    src = sources(spark, source_dir)
    return collaborations.frequent_collaborations(src.movies, src.movie_roles, src.movies_directors, min_films)


def demographic_vote_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    star, _, ratings_now = linked_catalog(spark, source_dir)
    return audits.demographic_vote_profile(star.films, sources(spark, source_dir).movies_genres,
                                           star.crosswalk, ratings_now)


def duplicate_title_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_title_audit(sources(spark, source_dir).title_details)


def orphan_ratings_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    src = sources(spark, source_dir)
    return audits.orphan_ratings_audit(src.title_details, src.title_ratings)


def namesake_directors_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    src = sources(spark, source_dir)
    return audits.namesake_directors_audit(src.directors, src.director_profiles)


def rating_vote_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.rating_vote_growth(sources(spark, source_dir).title_ratings)


def _state_db(spark: SparkSession, prefix: str) -> tuple[str, str]:
    location = warehouse_location(spark)
    db = new_database_name(prefix)
    ensure_database(spark, db, f"{location}/{db}.db")
    return db, f"{location}/{db}.db"


def ratings_history_scd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge every rating row into a new stored history table, then merge them again
    (a repeated delivery, which changes nothing), and return the stored history."""
    db, path = _state_db(spark, "ratings_history")
    ratings = sources(spark, source_dir).title_ratings
    history.history_into_state(ratings, f"{db}.history", f"{path}/history")
    return history.history_into_state(ratings, f"{db}.history", f"{path}/history")


def details_upsert_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the whole title feed into a new current-state table, twice (idempotence)."""
    db, path = _state_db(spark, "details_state")
    feed = sources(spark, source_dir).title_details
    history.upsert_latest(feed, f"{db}.current", f"{path}/current")
    return history.upsert_latest(feed, f"{db}.current", f"{path}/current")


def ratings_upsert_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the whole rating feed into a new current-state table, twice (idempotence)."""
    db, path = _state_db(spark, "ratings_state")
    feed = sources(spark, source_dir).title_ratings
    history.upsert_latest(feed, f"{db}.current", f"{path}/current")
    return history.upsert_latest(feed, f"{db}.current", f"{path}/current")


def movie_crosswalk_relaxed(spark: SparkSession, source_dir: str) -> DataFrame:
    star, details_now, _ = linked_catalog(spark, source_dir)
    return warehouse.movie_crosswalk_relaxed(star.films, details_now)


def costar_components(spark: SparkSession, source_dir: str) -> DataFrame:
    src = sources(spark, source_dir)
    return graph.costar_components(src.actors, src.movie_roles)


def actor_separation(spark: SparkSession, source_dir: str) -> DataFrame:
    src = sources(spark, source_dir)
    return graph.actor_separation(src.actors, src.movie_roles)


def approx_distinct_actors_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    src = sources(spark, source_dir)
    return approx.approx_distinct_actors_by_genre(src.movies_genres, src.movie_roles)


def approx_vote_quantiles_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    _, details_now, ratings_now = linked_catalog(spark, source_dir)
    return approx.approx_vote_quantiles_by_decade(details_now, ratings_now)


def mean_vote_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    _, details_now, ratings_now = linked_catalog(spark, source_dir)
    return learn.mean_vote_regression(details_now, ratings_now)


def genre_from_description(spark: SparkSession, source_dir: str) -> DataFrame:
    _, details_now, _ = linked_catalog(spark, source_dir)
    return learn.genre_from_description(details_now)


def company_variant_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return companies.company_variant_clusters(sources(spark, source_dir).title_details)


def crosswalk_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films the strict crosswalk leaves unmatched, with the titles the relaxed match offers."""
    star, details_now, _ = linked_catalog(spark, source_dir)
    unmatched = audits.unmatched_films(star.films, star.crosswalk)
    return audits.crosswalk_review(unmatched, details_now, warehouse.movie_crosswalk_relaxed(unmatched, details_now))


def crosswalk_one_to_one(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the links between both catalogs with at most one partner on either side."""
    star, details_now, ratings_now = linked_catalog(spark, source_dir)
    scored = matching.score_links(star.crosswalk, sources(spark, source_dir).movies, sources(spark, source_dir).movies_genres,
                                  details_now, ratings_now)
    db, path = _state_db(spark, "settled")
    return publish_table(matching.settle_links(scored), f"{db}.links", f"{path}/links")


def top_rated_titles(spark: SparkSession, source_dir: str, n: int = 250, min_votes: int = 1000) -> DataFrame:
    src = sources(spark, source_dir)
    return titles.top_rated_titles(current_details(src.title_details), current_ratings(src.title_ratings), n, min_votes)


def title_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return titles.title_returns(current_details(sources(spark, source_dir).title_details))


def measure_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """How rank, votes, money, length and reviews of linked films move together, for every pair of measures."""
    star, details_now, ratings_now = linked_catalog(spark, source_dir)
    measures = correlations.film_measures(warehouse.film_links(star.films, details_now), ratings_now)
    return correlations.correlate(measures, ["movie_id", "title_id"], correlations.FILM_MEASURES)


def title_year_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    name = "title_date_exports"
    return titles.title_year_conflicts(sources(spark, source_dir).title_details,
                                       read_source(spark, source_dir, name, FEED_SCHEMAS[name]))


def title_date_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the current titles, correct their dates from the date feed and list the dates."""
    db, path = _state_db(spark, "dated_titles")
    history.upsert_latest(sources(spark, source_dir).title_details, f"{db}.current", f"{path}/current")
    name = "title_date_exports"
    return corrections.correct_dates(read_source(spark, source_dir, name, FEED_SCHEMAS[name]), f"{db}.current", f"{path}/current")


def film_year_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the film table with missing years filled from titles of the same name."""
    src = sources(spark, source_dir)
    db, path = _state_db(spark, "repaired")
    return publish_table(titles.film_year_repair(src.movies, current_details(src.title_details)), f"{db}.movies", f"{path}/movies")


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, blank and distinct values and the range of every source column, before a load."""
    profiles = [validation.column_profile(read_source(spark, source_dir, name, schema), name)
                for name, schema in (SOURCE_SCHEMAS | FEED_SCHEMAS).items()]
    return reduce(DataFrame.unionByName, profiles)
