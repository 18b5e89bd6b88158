"""Physical plans: no Python in the data path, no Cartesian products, pruned scans."""

import pytest

from starmart.operators import reports
from starmart.plans.context import loaded_star


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def star(spark, tiny):
    return loaded_star(spark, tiny)[1]


REPORTS = {
    "votes_by_rating_star": lambda s: reports.votes_by_rating_star(s, "fact"),
    "votes_by_sex_star": lambda s: reports.votes_by_sex_star(s, "movie"),
    "top_actors_star": lambda s: reports.top_actors_star(s),
    "top_actors_all_genres": lambda s: reports.top_actors_all_genres(s),
    "top_genres_star": lambda s: reports.top_genres_star(s),
    "genre_trend_all": lambda s: reports.genre_trend_all(s),
    "genre_trend_star": lambda s: reports.genre_trend_star(s),
    "notable_companies_star": lambda s: reports.notable_companies_star(s),
    "director_portfolio_star": lambda s: reports.director_portfolio_star(s),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_python_or_cartesian_product(star, name):
    text = plan_text(REPORTS[name](star))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad


def test_fact_scans_read_only_needed_columns(star):
    df = reports.top_genres_star(star)
    scans = [line for line in df._jdf.queryExecution().simpleString().split("\n")
             if "FileScan parquet" in line and "fact_table" in line]
    assert scans and all("role_id" not in s and "actor_id" not in s for s in scans)


def test_prefiltered_trend_prunes_genre_partitions(star):
    df = reports.genre_trend_prefiltered(star)
    scans = [line for line in df._jdf.queryExecution().simpleString().split("\n")
             if "FileScan parquet" in line and "fact_table" in line]
    assert scans and all("PartitionFilters: [" in s and "genre_id" in s.split("PartitionFilters")[1]
                         for s in scans)


def test_top_k_uses_partial_group_limit(star):
    df = reports.top_actors_all_genres(star)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()
