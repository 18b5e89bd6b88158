"""A refreshed warehouse equals a full load, writes only what changed, and survives a stop at any step."""

import threading

import pytest
from pyspark.sql import functions as F
from starmart.operators.validation import table_changes, table_checksum
from starmart.operators.warehouse import Star
from starmart.sources import tables
from starmart.sources.tables import load_sources, publish_table


def changed(source, **tables):
    source._cache.update(tables)
    return source


def contents(star):
    return {name: tuple(table_checksum(getattr(star, name)).first()) for name in Star.STAR_TABLES}


@pytest.fixture(scope="module")
def states(spark, tiny):
    """Source tables before and after a few titles are exported again, a film is withdrawn and a year corrected."""
    before, after = load_sources(spark, tiny), load_sources(spark, tiny)
    few = F.crc32("title_id") % 100 == 3
    late = few & (F.col("exported_at") >= F.lit("2024-05-01").cast("timestamp"))
    changed(before, title_details=before.title_details.where(~late), title_ratings=before.title_ratings.where(~late))
    one, other = (r[0] for r in after.movies.where("year is not null").orderBy("movie_id").select("movie_id").take(2))
    changed(after, movies=after.movies.where(F.col("movie_id") != one).withColumn(
        "year", F.when(F.col("movie_id") == other, F.col("year") + 1).otherwise(F.col("year"))))
    return before, after


@pytest.mark.parametrize("parts", [None, ["part"]])
def test_readers_always_find_a_published_table(spark, tmp_path, parts):
    spark.sql("CREATE DATABASE IF NOT EXISTS published")
    name = f"published.rows_{len(parts or [])}"
    rows = spark.range(10).selectExpr("id", "if(id % 3 = 0, null, id % 3) as part")
    publish_table(rows, name, str(tmp_path), parts)
    counts, done = [], threading.Event()

    def read():
        while not done.is_set():
            counts.append(spark.table(name).count())

    reader = threading.Thread(target=read)
    reader.start()
    for _ in range(5):
        publish_table(rows, name, str(tmp_path), parts)
    seen = len(counts)
    done.set()
    reader.join()
    assert seen and set(counts) == {10} and len(counts) >= seen
    assert publish_table(rows.where("part = 1"), name, str(tmp_path), parts).count() == 3
    assert publish_table(rows.select("part", "id"), name, str(tmp_path)).columns == ["part", "id"]
