"""Building the fact table moves little more than its inputs, however many rows it gets."""

from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starmart.operators import reports
from starmart.operators.warehouse import FACT_KEYS, FactInputs, dim_roles, fact_blocks, fact_rows, fact_table, inputs_of, with_known_actors
from starmart.schemas import VOTE_BUCKETS
from starmart.sources.tables import publish_table


def inputs(spark, credits, titles):
    """Film 1 with some credits and linked titles, two directors and two genres; film 2 with nothing."""
    def made(rows, columns):
        return spark.createDataFrame(rows, columns)

    names = [(f"tt{i}",) for i in range(titles)]
    return FactInputs(
        films=made([(1,), (2,)], "movie_id long"),
        movies_directors=made([(1, 5), (1, 6), (1, 99)], "movie_id long, director_id long"),
        directors=made([(5,), (6,)], "director_id long"),
        roles=made([(100 + i, i, 1) for i in range(credits)], "role_id long, actor_id long, movie_id long"),
        actors=made([(i,) for i in range(credits)], "actor_id long"),
        movies_genres=made([(1, "Drama"), (1, "Short")], "movie_id long, genre string"),
        crosswalk=made([(1, *n) for n in names] + [(2, None)], "movie_id long, title_id string"),
        details_now=made([(*n, "USA, France,USA") for n in names], "title_id string, country string"),
        ratings_now=made(names, "title_id string"))


def test_the_product_is_formed_after_rows_have_moved(spark, tmp_path):
    inp = inputs(spark, credits=30, titles=20)
    blocks = fact_blocks(inp, rows_per_split=10).withColumn("part", F.lit(1))
    assert blocks.count() <= 2 * 3 + 1   # by genre and block of credits, and the bare film
    spark.sql(f"CREATE DATABASE IF NOT EXISTS fact_growth LOCATION '{tmp_path}/db'")
    stored = publish_table(blocks, "fact_growth.fact", f"{tmp_path}/fact", ["genre_id", "part"], fact_rows)
    assert stored.where("movie_id = 1").count() == stored.distinct().count() - 1 == 2 * 2 * 30 * 20 * 2
    assert [r[1:] for r in stored.select(FACT_KEYS).where("movie_id = 2").collect()] == [(None,) * 6]
    assert stored.select(FACT_KEYS).exceptAll(fact_table(inp)).isEmpty()


def test_ids_are_not_collected_in_the_driver(spark):
    rows = fact_table(inputs(spark, credits=30, titles=20))
    rows.collect()
    plan = rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    broadcast = [line for line in plan.splitlines() if "BroadcastHashJoin" in line]
    assert "SortMergeJoin" in plan and len(broadcast) <= 1   # only the few films with very many credits


@pytest.mark.parametrize("report", [reports.votes_by_rating_star, reports.votes_by_sex_star])
def test_reports_collect_no_films_or_titles_in_the_driver(spark, report):
    def made(rows, columns):
        return spark.createDataFrame(rows, columns)

    votes = ["total_num_votes", *VOTE_BUCKETS, "males_allages_votes", "females_allages_votes"]
    star = SimpleNamespace(
        fact_table=made([(1, 7, 3), (1, 7, 3), (2, 7, 3)], "movie_id long, genre_id long, rating_id long"),
        films=made([(1, 1990), (2, 1990)], "movie_id long, year int"), genres=made([(7, "Drama")], "genre_id long, genre string"),
        ratings=made([(3, *[5] * len(votes))], ", ".join(["rating_id long", *[f"{v} long" for v in votes]])))
    for grain, total in (("fact", 15), ("movie", 10)):
        rows = report(star, grain)
        assert [r.total_votes for r in rows.collect()] == [total] * 4
        plan = rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert plan.count("SortMergeJoin") == 2 and plan.count("BroadcastHashJoin") <= 1   # only genres


def test_changed_films_are_not_collected_to_find_their_rows(spark):
    inp = inputs(spark, credits=30, titles=20)
    few = inputs_of(inp, inp.films.where("movie_id = 2"))
    assert few.roles.count() == 0 and few.films.count() == 1
    few.roles.collect()
    assert "BroadcastHashJoin" not in few.roles._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_credits_are_not_shuffled_to_find_their_actors(spark):
    inp = inputs(spark, credits=30, titles=2)
    fewer = replace(inp, actors=inp.actors.where("actor_id <> 7"))
    known = with_known_actors(fewer)
    assert known.actors is None and known.roles.count() == 29
    blocks = fact_blocks(known)
    blocks.collect()
    assert "hashpartitioning(actor_id" not in blocks._jdf.queryExecution().executedPlan().toString()
    assert fact_table(known).exceptAll(fact_table(fewer)).isEmpty() and fact_table(known).count() == fact_table(fewer).count()
    assert with_known_actors(fewer, most=0) is fewer


def test_credit_ids_are_kept_whatever_they_are(spark):
    """Ids that follow from actor and film travel as NULL, others as they are."""
    inp = inputs(spark, credits=2, titles=1)
    roles = dim_roles(spark.createDataFrame([(0, 1), (0, 1), (1, 1)], "actor_id long, movie_id long"))
    for given in (roles, inp.roles):
        found = fact_table(replace(inp, roles=given)).where("role_id is not null").select("role_id", "actor_id", "movie_id").distinct()
        assert sorted(found.collect()) == sorted(given.select("role_id", "actor_id", "movie_id").collect())
