"""Films and titles of one name and year all link, so their links must not be moved or joined one by one."""

import pytest
from pyspark.sql import functions as F

from starmart.operators import audits
from starmart.operators.warehouse import movie_crosswalk, movie_crosswalk_relaxed
from starmart.schemas import SEGMENTS, segment_columns


@pytest.fixture(scope="module")
def namesakes(spark):
    """Twenty films named Harbor and as many titles, a film that differs in an accent, and one without a title."""
    films = [(i, "Harbor", 1999) for i in range(20)] + [(20, "Hárbor", 1999), (21, "Lost", 1999)]
    titles = [(f"tt{i}", "HARBOR", "1999-05-01") for i in range(20)]
    return (spark.createDataFrame(films, "movie_id long, name string, year int"),
            spark.createDataFrame(titles, "title_id string, original_title string, date_published string"))


def operators(df, name):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count(name)


def test_names_tell_which_relaxed_pairs_are_exact(namesakes):
    films, titles = namesakes
    got = movie_crosswalk_relaxed(films, titles)
    given = movie_crosswalk_relaxed(films, titles, movie_crosswalk(films, titles))
    assert sorted(got.collect()) == sorted(given.select(got.columns).collect())
    assert got.where("exact").count() == 400 and got.where("not exact").count() == 20
    assert operators(got, "SortMergeJoin") == 1 and operators(got, "BroadcastHashJoin") == 0


def test_review_matches_only_films_without_a_title(namesakes):
    films, titles = namesakes
    unmatched = audits.unmatched_films(films, movie_crosswalk(films, titles))
    assert sorted(r.movie_id for r in unmatched.collect()) == [20, 21]
    got = audits.crosswalk_review(unmatched, titles, movie_crosswalk_relaxed(unmatched, titles))
    assert {(r.movie_id, r.same_lower) for r in got.collect()} == {(20, False)} and got.count() == 20


def test_shared_titles_meet_their_ratings_once(spark, namesakes):
    films, titles = namesakes
    genres = films.select("movie_id", F.lit("Drama").alias("genre"))
    measures = [F.lit(7.5 if c == segment_columns(s)[0] else 3).alias(c) for s in SEGMENTS for c in segment_columns(s)]
    profile = audits.demographic_vote_profile(films, genres.union(genres), movie_crosswalk(films, titles), titles.select("title_id", *measures))
    assert {(r.votes, r.avg_vote) for r in profile.collect()} == {(1200, 7.5)}
    plan = profile._jdf.queryExecution().optimizedPlan().toString()
    assert "_films" in plan.split("Generate inline")[1]
