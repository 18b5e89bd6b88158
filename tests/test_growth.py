"""Jobs give whole results when tables come in many files, chains are long or ids are odd."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from starmart.operators import graph, learn
from starmart.operators.companies import company_key
from starmart.operators.components import connected_components
from starmart.plans import io as jobs
from starmart.plans import reports
from starmart.operators.validation import table_checksum
from starmart.schemas import TITLE_DETAILS
from starmart.sources.tables import csv_scan, csv_sink


@pytest.fixture()
def folder_tables(spark, tmp_path):
    """The smallest tables, with both feeds as folders of several files."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in os.listdir(source):
        if name.startswith(("title_details", "title_ratings")):
            spark.read.parquet(f"{source}/{name}").repartition(3).write.parquet(f"{tmp_path}/{name}")
        else:
            shutil.copyfile(f"{source}/{name}", f"{tmp_path}/{name}")
    return str(tmp_path), source


@pytest.mark.parametrize("job", [jobs.title_feed_stream_dedup, jobs.ratings_stream_latest])
def test_stream_reads_tables_of_many_files(spark, folder_tables, job):
    folder, source = folder_tables
    count = job(spark, folder).count()
    assert count == job(spark, source).count() > 0


@pytest.mark.parametrize("job", [jobs.title_feed_stream_dedup, jobs.ratings_stream_latest, jobs.details_stream_preprocess,
                                 jobs.ratings_stream_daily_counts])
def test_stream_goes_on_with_new_files(spark, tiny, tmp_path, job):
    """Half of the files arrive after the first run."""
    name = "title_ratings" if "ratings" in job.__name__ else "title_details"
    whole = spark.read.parquet(f"{tiny}/{name}.parquet")
    parts = [whole.where(F.crc32("title_id") % 4 == i) for i in range(4)]
    place = {"database": f"resumed_{job.__name__}"} if name == "title_ratings" else {"out": f"{tmp_path}/out"}
    for half in (parts[:2], parts[2:]):
        for part in half:
            part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
        got = job(spark, str(tmp_path), progress=f"{tmp_path}/progress", files_per_batch=1, **place)
    expected = job(spark, tiny)
    assert table_checksum(got).first() == table_checksum(expected).first()


def test_changed_source_changes_the_warehouse(spark, folder_tables):
    folder, _ = folder_tables
    before = reports.dim_actors(spark, folder).count()
    few = spark.read.parquet(f"{folder}/actors.parquet").limit(10).toPandas()
    few.to_parquet(f"{folder}/actors.parquet")
    assert before > 10 and reports.dim_actors(spark, folder).count() == 10


def test_long_chain_of_actors(spark):
    roles = spark.range(300).select(F.explode(F.array("id", F.col("id") + 1)).alias("actor_id"), F.col("id").alias("movie_id"))
    actors = spark.range(303).select(F.col("id").alias("actor_id"))
    got = dict(graph.costar_components(actors, roles).collect())
    assert got == {i: 0 if i <= 300 else i for i in range(303)}


def test_components_ignore_loops_and_nulls(spark):
    edges = spark.createDataFrame([(5, 5), (1, 2), (2, 1), (None, 3), (7, 2)], "a long, b long")
    assert dict(connected_components(edges).collect()) == {5: 5, 1: 1, 2: 1, 7: 1}


def test_every_title_is_trained_on_or_held_out(spark):
    ids = spark.createDataFrame([("tt10",), ("tt11",), ("none",), ("t" + "1" * 50 + "5",), (None,)], "title_id string")
    assert [r[0] for r in ids.select(learn.is_held_out()).collect()] == [True, False, False, True, False]


def test_csv_keeps_line_breaks(spark, tmp_path):
    texts = ['one\ntwo', 'a "quoted", value\nand more', "\n", "plain", None]
    rows = [tuple(t if f.name == "description" else "x" if f.name == "title_id" else None for f in TITLE_DETAILS) for t in texts]
    df = spark.createDataFrame(rows, TITLE_DETAILS)
    csv_sink(df.repartition(3), f"{tmp_path}/csv", rows_per_file=1)
    got = csv_scan(spark, f"{tmp_path}/csv", TITLE_DETAILS, multi_line=True)
    assert sorted(str(r.description) for r in got.collect()) == sorted(map(str, texts))


def test_names_of_signs_stay_apart(spark):
    names = spark.createDataFrame([("???",), ("!!",), ("Acme, Inc.",)], "production_company string")
    assert [r[0] for r in names.select(company_key()).collect()] == ["???", "!!", "acme"]
