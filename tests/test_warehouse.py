"""Star-schema construction: equivalences, key integrity, skew handling, increments."""

import pytest
from pyspark.sql import functions as F

from starmart.operators import reports
from starmart.operators.cleaning import current_details, current_ratings, title_standardize
from starmart.operators.load import details_now_table, ratings_now_table
from starmart.operators.skew import salted_join
from starmart.operators.validation import star_key_integrity, table_checksum
from starmart.operators.warehouse import (
    FactInputs,
    append_new_films,
    build_star,
    dim_roles,
    fact_branches,
    movie_crosswalk,
)
from starmart.plans.context import loaded_star
from starmart.sources import tables
from starmart.sources.tables import load_sources


def rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda t: tuple((v is not None, v if v is not None else 0) for v in t))


def digest(df):
    r = table_checksum(df).first()
    return r["row_count"], r["checksum"]


@pytest.fixture(scope="module")
def star(spark, odd):
    return loaded_star(spark, odd)


def test_every_film_reaches_the_fact_table(spark, odd, star):
    _, s = star
    films = load_sources(spark, odd).movies.select("movie_id")
    assert films.join(s.fact_table, "movie_id", "left_anti").count() == 0
    assert s.fact_table.select("movie_id").distinct().count() == films.count()


def test_no_dangling_keys(star):
    _, s = star
    assert all(r["dangling_keys"] == 0 for r in star_key_integrity(s).collect())


def test_fact_rows_are_the_product_of_branches(spark, odd, star):
    database, s = star
    src = load_sources(spark, odd)
    b = fact_branches(FactInputs(
        films=s.films, movies_directors=src.movies_directors, directors=src.directors,
        roles=s.roles, actors=src.actors, movies_genres=src.movies_genres,
        crosswalk=s.crosswalk, details_now=details_now_table(spark, database),
        ratings_now=ratings_now_table(spark, database)))
    sizes = s.films.select("movie_id")
    for name, df in b.items():
        sizes = sizes.join(df.groupBy("movie_id").agg(F.count("*").alias(name)), "movie_id", "left") \
            .withColumn(name, F.coalesce(F.col(name), F.lit(1)))
    expected = sizes.agg(F.sum(F.col("directors") * F.col("cast") * F.col("genres") * F.col("titles"))).first()[0]
    assert s.fact_table.count() == expected


def test_stored_load_equals_lazy_build(spark, odd, star):
    _, stored = star
    lazy = build_star(load_sources(spark, odd))
    for name in ("movies", "directors", "actors", "roles", "ratings", "genres", "countries",
                 "fact_table"):
        assert digest(getattr(lazy, name)) == digest(getattr(stored, name)), name


def test_salting_gives_the_same_fact_table(spark, odd, star):
    _, stored = star
    salted = build_star(load_sources(spark, odd), rows_per_split=5)
    assert digest(salted.fact_table) == digest(stored.fact_table)


def test_salted_join_matches_plain_join(spark):
    big = spark.createDataFrame([(k, i) for k in (1, 2, 3, None) for i in range(40 if k == 1 else 3)],
                                "k long, i long")
    small = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "n")], "k long, s string")
    for how in ("inner", "left"):
        assert rows(salted_join(big, small, ["k"], how, rows_per_split=4)) == \
            rows(big.join(small, ["k"], how))


def test_prefiltered_trend_equals_star_trend(star):
    _, s = star
    for country, genre in (("USA", "Horror"), ("usa", "drama"), ("Nowhere", "Drama")):
        assert rows(reports.genre_trend_prefiltered(s, country, genre)) == \
            rows(reports.genre_trend_star(s, country, genre, "fact"))


def test_limit_is_within_ranked_top(star):
    _, s = star
    ranked = {tuple(r) for r in reports.top_actors_star(s, "Action", 15, "fact").collect()}
    limited = {tuple(r) for r in reports.top_actors_limit(s, "Action", 15).collect()}
    assert limited <= ranked and len(limited) <= 15


def test_subtotals_add_up(star):
    _, s = star
    out = reports.votes_by_rating_star(s, "movie")
    full = out.where("grouping_id = 0").agg(F.sum("votes_10")).first()[0]
    total = out.where("grouping_id = 7").first()["votes_10"]
    assert full == total
    per_decade = out.where("grouping_id = 3").agg(F.sum("total_votes")).first()[0]
    assert per_decade == out.where("grouping_id = 7").first()["total_votes"]


def test_incremental_append_equals_full_build(spark, odd, star, monkeypatch):
    database, s = star
    src = load_sources(spark, odd)
    d, r = details_now_table(spark, database), ratings_now_table(spark, database)

    def inputs(cond):
        return FactInputs(films=s.films.where(cond), movies_directors=src.movies_directors.where(cond),
                          directors=src.directors, roles=dim_roles(src.movie_roles.where(cond)),
                          actors=src.actors, movies_genres=src.movies_genres.where(cond),
                          crosswalk=s.crosswalk.where(cond), details_now=d, ratings_now=r)
    first = (F.col("movie_id") % 3) != 0
    spark.sql("CREATE DATABASE IF NOT EXISTS incr_test")
    base = spark.conf.get("spark.sql.warehouse.dir")
    append_new_films(spark, "incr_test.fact", base, inputs(first))
    files = set(spark.table("incr_test.fact").inputFiles())
    switch = tables.switch_partitions

    def half(spark, name, folder, columns, new, gone):
        switch(spark, name, folder, columns, set(sorted(new, key=str)[::2]))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "switch_partitions", half)
        append_new_films(spark, "incr_test.fact", base, inputs(~first))
    for _ in range(2):
        again = append_new_films(spark, "incr_test.fact", base, inputs(~first))
        assert digest(again) == digest(s.fact_table)
    assert files < set(spark.table("incr_test.fact").inputFiles())


def test_crosswalk_keeps_unmatched_and_multiple(spark):
    films = spark.createDataFrame(
        [(1, "Harbor", 1999, None), (2, "Harbor", 1999, None), (3, "Lost", None, None),
         (4, None, 2000, None), (5, "Solo", 2001, None)],
        "movie_id long, name string, year int, rank decimal(3,1)")
    details = spark.createDataFrame(
        [("tt1", "HARBOR", "25/12/1999"), ("tt2", "harbor", "1999"), ("tt3", "Solo", "2002-01-01"),
         ("tt4", "Lost", "unknown")],
        "title_id string, original_title string, date_published string")
    got = rows(movie_crosswalk(title_standardize(films), details))
    assert sorted(got, key=str) == sorted([(1, "tt1"), (1, "tt2"), (2, "tt1"), (2, "tt2"), (3, None),
                                           (4, None), (5, None)], key=str)


def test_current_rows_pick_latest_export(spark):
    import datetime as dt
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    df = spark.createDataFrame([("a", t2, 5), ("a", t1, 9), ("a", t2, 5), ("b", t1, 1)],
                               "title_id string, exported_at timestamp, votes int")
    assert rows(current_details(df)) == [("a", t2, 5), ("b", t1, 1)]
    assert rows(current_ratings(df)) == [("a", t2, 5), ("b", t1, 1)]


def test_relaxed_crosswalk_on_awkward_names(spark):
    from starmart.operators.warehouse import movie_crosswalk_relaxed
    films = spark.createDataFrame(
        [(1, "Amélie", 2001, None), (2, "Harbor: Part 2", 1999, None), (3, "Lost", None, None),
         (4, "Solo", 2001, None)],
        "movie_id long, name string, year int, rank decimal(3,1)")
    details = spark.createDataFrame(
        [("tt1", "Amelie", "2001"), ("tt2", "harbor  part 2", "2000-05-01"), ("tt3", "Lost", "1999"),
         ("tt4", "Solo", "2003"), ("tt5", "Amélie", "2002")],
        "title_id string, original_title string, date_published string")
    crosswalk = movie_crosswalk(films, details)
    got = sorted(tuple(r) for r in movie_crosswalk_relaxed(films, details, crosswalk).collect())
    assert got == [(1, "tt1", False, 0), (1, "tt5", False, 1), (2, "tt2", False, 1)]


def test_crosswalk_review_lists_only_unmatched_films(spark, odd, star):
    from starmart.plans import audits
    database, s = star
    review = audits.crosswalk_review(spark, odd)
    matched = s.crosswalk.where("title_id IS NOT NULL").select("movie_id")
    assert review.join(matched, "movie_id", "left_semi").count() == 0
    assert review.where("year_gap > 1").count() == 0


def test_reloading_the_same_database_replaces_tables(spark, odd):
    from starmart.plans.reports import warehouse_load_job
    first = sorted(warehouse_load_job(spark, odd, "reload_test").collect())
    fact_digest = digest(spark.table("reload_test.fact_table"))
    second = sorted(warehouse_load_job(spark, odd, "reload_test").collect())
    assert first == second
    assert digest(spark.table("reload_test.fact_table")) == fact_digest


def test_hot_keys_are_split_and_bounded(spark):
    from starmart.operators.skew import hot_keys
    big = spark.createDataFrame([(1, i) for i in range(100)] + [(2, i) for i in range(5)],
                                "k long, i long")
    hot = {r.k: r._splits for r in hot_keys(big, ["k"], rows_per_split=10).collect()}
    assert hot == {1: 10}
    small = spark.createDataFrame([(1, "a"), (2, "b")], "k long, s string")
    joined = salted_join(big, small, ["k"], "inner", rows_per_split=10)
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan
    assert joined.where("k = 1").count() == 100 and joined.where("k = 2").count() == 5
