"""Reports read the warehouse that a load stored, and load nothing that they do not need."""

import glob

import pytest

from starmart.__main__ import main, parameter
from starmart.operators.olap import top_with_ties
from starmart.operators.reports import top_actors_normalized
from starmart.plans import reports
from starmart.plans.context import WAREHOUSE_DATABASE, stored_database
from starmart.sources.tables import publish_table


def databases(spark):
    return {d.name for d in spark.catalog.listDatabases()}


@pytest.fixture()
def own_copy(spark, tiny, tmp_path):
    for path in glob.glob(f"{tiny}/*.parquet"):
        if any(part in path for part in ("movie", "actor", "director", "title_")):
            spark.read.parquet(path).coalesce(1).write.parquet(f"{tmp_path}/{path.rsplit('/', 1)[1]}")
    return str(tmp_path)


def test_reports_use_the_stored_warehouse(spark, own_copy):
    before = databases(spark)
    unloaded = reports.dim_actors(spark, own_copy).count()
    assert databases(spark) == before and stored_database(spark, own_copy) is None
    reports.warehouse_load_job(spark, own_copy)
    after = databases(spark)
    assert stored_database(spark, own_copy) == WAREHOUSE_DATABASE
    assert reports.top_actors_star(spark, own_copy, genre="Drama", n=3).count() >= 3
    assert reports.dim_actors(spark, own_copy).count() == unloaded
    assert databases(spark) == after
    spark.read.parquet(f"{own_copy}/actors.parquet").limit(5).toPandas().to_parquet(f"{own_copy}/actors.parquet/more.parquet")
    assert stored_database(spark, own_copy) is None


def test_ties_at_the_cut_stay_and_are_not_gathered(spark):
    rows = spark.range(5000).selectExpr("id", "case when id < 2 then 9 when id < 4000 then 5 else 1 end as score")
    top = top_with_ties(rows, "score", 3)
    assert top.count() == 4000
    assert "Window" not in top._jdf.queryExecution().toString()
    assert top_with_ties(rows.where("id < 0"), "score", 3).count() == 0


def test_top_actors_of_a_genre_by_hand(spark):
    films = spark.createDataFrame([(1,), (2,), (3,)], "movie_id long")
    genres = spark.createDataFrame([(1, "Action"), (2, "action"), (2, "Drama"), (3, "Drama")], "movie_id long, genre string")
    roles = spark.createDataFrame([(1, 10), (1, 10), (2, 11), (2, 12), (3, 11), (1, None)], "movie_id long, actor_id long")
    actors = spark.createDataFrame([(10, "Ann", "Ray"), (11, "Bo", "Lee"), (12, "Cy", "Fox")],
                                   "actor_id long, first_name string, last_name string")
    got = top_actors_normalized(films, genres, roles, actors, "Action", 2).collect()
    assert [tuple(r) for r in got] == [("Ray, Ann", 2), ("Fox, Cy", 1), ("Lee, Bo", 1)]


def test_partitioned_tables_have_few_files(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS few_files")
    rows = spark.range(0, 4000, 1, 40).selectExpr("id", "id % 3 as part")
    stored = publish_table(rows, "few_files.rows", str(tmp_path), ["part"])
    assert stored.count() == 4000 and len(stored.inputFiles()) == 3


def test_job_parameters_from_the_command_line(spark, tiny, capsys, monkeypatch):
    monkeypatch.setattr("starmart.plans.reports.top_actors_limit",
                        lambda spark, source, genre, n: spark.createDataFrame([(genre, n)], "genre string, n long"))
    main(["top_actors_limit", tiny, "--set", "genre=Drama", "--set", "n=5"])
    assert "Drama" in capsys.readouterr().out and parameter("n=5") == ("n", 5)
