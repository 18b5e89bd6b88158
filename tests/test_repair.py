"""Repairs of stored tables: copies that differ from their source, and publication dates."""

import random
from collections import Counter

from pyspark.sql import functions as F

from starmart.operators import corrections, history, repair
from starmart.operators.collaborations import frequent_collaborations


def files(spark, table):
    return {r[0] for r in spark.table(table).select(F.input_file_name()).distinct().collect()}


def test_repair_finds_all_differences_and_writes_only_their_partitions(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS repairs")
    table, path, schema = "repairs.credits", f"{tmp_path}/credits", "id long, role string"
    rng = random.Random(5)
    # Made up for the test: rows that are missing, repeated, added and changed.
    rows = [(i, rng.choice([None, "", "Guard", "guard", "Guard "])) for i in range(400) for _ in range(rng.choice([1, 1, 3]))]
    bad = rows[3:] + [rows[50]] * 2 + [(9999, None)]
    bad[70] = (bad[70][0], None if bad[70][1] == "" else "")
    source = spark.createDataFrame(rows, schema)
    repair.store_copy(spark.createDataFrame(bad, schema), table, path, ["id"])
    before = files(spark, table)

    a, b = Counter(rows), Counter(bad)
    got = repair.repair_copy(source, table, path, ["id"])
    assert {tuple(r) for r in got.collect()} == {(*r, a[r], b[r]) for r in a | b if a[r] != b[r]}
    assert Counter(tuple(r) for r in spark.table(table).select("id", "role").collect()) == a
    after = files(spark, table)
    assert len(before & after) > 40

    assert repair.repair_copy(source, table, path, ["id"]).count() == 0
    assert files(spark, table) == after


def test_repair_of_empty_tables(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS repairs")
    some, none = spark.createDataFrame([(1, "a"), (None, None)], "id long, role string"), spark.createDataFrame([], "id long, role string")
    repair.store_copy(none, "repairs.none", f"{tmp_path}/none", ["id"])
    assert repair.repair_copy(none, "repairs.none", f"{tmp_path}/none", ["id"]).count() == 0
    assert repair.repair_copy(some, "repairs.none", f"{tmp_path}/none", ["id"]).count() == 2
    assert repair.repair_copy(none, "repairs.none", f"{tmp_path}/none", ["id"]).count() == 2
    assert spark.table("repairs.none").count() == 0


def test_dates_are_corrected_in_place(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS repairs")
    table, path = "repairs.titles", f"{tmp_path}/titles"
    schema = "title_id string, date_published string, exported_at long"
    stored = [("a", "1999", 5), ("b", None, 5), ("c", "2001-02-01", 5), ("d", "unknown", 5), ("e", "1990", 5)]
    others = [(f"x{i}", "2000", 1) for i in range(100)]
    history.upsert_latest(spark.createDataFrame(stored + others, schema).withColumn("votes", F.lit(7)), table, path)
    before = files(spark, table)
    exports = spark.createDataFrame([
        ("a", "3/4/1998", 6), ("a", "unknown", 9), ("a", "1997", 5), ("a", "3/4/1998", 6),   # the unreadable one is passed over
        ("b", "2005-06", 5),                                                                 # exported with the stored row
        ("c", "2003", 4), ("d", "", 8), ("e", "1990", 8), ("new", "2000", 9)], schema)
    want = {("a", "3/4/1998", "1998-04-03", True), ("b", "2005-06", "2005-06-01", True), ("c", "2001-02-01", "2001-02-01", False),
            ("d", "unknown", None, False), ("e", "1990", "1990-01-01", False)}

    def listed():
        rows = corrections.correct_dates(exports, table, path).where("title_id not like 'x%'").collect()
        return {(r[0], r[1], r[2] and str(r[2]), r[3]) for r in rows}

    assert listed() == want
    after = files(spark, table)
    assert 0 < len(before - after) <= 2
    assert listed() == {(*r[:3], False) for r in want}
    assert files(spark, table) == after
    assert spark.table(table).where("votes = 7").count() == 105


def test_collaborations_equal_a_count_of_all_pairs(spark):
    rng = random.Random(3)
    cast = [(rng.randrange(30), rng.randrange(12)) for _ in range(300)]
    direction = [(rng.randrange(32), rng.randrange(5)) for _ in range(60)]
    films = {i: (rng.choice([None, 1990 + i]), rng.choice([None, i / 10])) for i in range(30)}
    pairs = {}
    for film, actor in set(cast):
        for director in {d for f, d in direction if f == film}:
            pairs.setdefault((director, actor), []).append(films[film])
    want = set()
    for pair, shared in pairs.items():
        years, ranks = ([f[i] for f in shared if f[i] is not None] for i in (0, 1))
        if len(shared) >= 4:
            want.add((*pair, len(shared), min(years, default=None), max(years, default=None), round(sum(ranks) / len(ranks), 9) if ranks else None))
    movies = spark.createDataFrame([(i, *f) for i, f in films.items()], "movie_id long, year int, rank double").withColumn("rank", F.col("rank").cast("decimal(3,1)"))
    got = frequent_collaborations(movies, spark.createDataFrame(cast, "movie_id long, actor_id long"),
                                  spark.createDataFrame(direction, "movie_id long, director_id long"), 4)
    assert want and {(*tuple(r)[:5], r.avg_rank if r.avg_rank is None else round(r.avg_rank, 9)) for r in got.collect()} == want
