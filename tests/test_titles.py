"""Title rankings, money texts, date repairs, profiles and refreshes against worked-out rows."""

from datetime import datetime, timezone
from decimal import Decimal

import pytest

from starmart.operators import validation
from starmart.plans import reports


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def at(day):
    return datetime(2024, 3, day, 9, 30, tzinfo=timezone.utc)


def test_column_profile(spark):
    df = spark.createDataFrame([(" ", 10, Decimal("1200.00"), at(1)), ("b", 9, None, at(1)), (None, 9, None, None), ("B", 9, None, None)],
                               "name string, n long, money decimal(18,2), seen timestamp")
    assert {r[1]: tuple(r)[2:] for r in validation.column_profile(df, "t").collect()} == {
        "name": (4, 1, 1, 3, " ", "b"), "n": (4, 0, None, 2, "9", "10"),
        "money": (4, 3, None, 1, "1200.00", "1200.00"),
        "seen": (4, 2, None, 1, "2024-03-01 09:30:00.000000", "2024-03-01 09:30:00.000000")}
    assert {tuple(r)[2:] for r in validation.column_profile(df.limit(0), "t").collect()} == {
        (0, 0, 0, 0, None, None), (0, 0, None, 0, None, None)}


def test_table_changes_count_repeats(spark):
    before = spark.createDataFrame([(1, None), (1, None), (2, "x")], "id long, name string")
    after = spark.createDataFrame([(1, None), (2, "y"), (3, "z")], "id long, name string")
    assert rows(validation.table_changes(before, after, "t")) == [("t", 3, 3, 1, 2, 2)]


def test_drilldown_and_refresh_of_a_stored_warehouse(spark, tiny):
    reports.warehouse_load_job(spark, tiny, "drilled")
    films = reports.film_drilldown(spark, tiny, "drilled", country="usa", genre="drama")
    trend = reports.genre_trend_star_movie_grain(spark, tiny)
    horror = reports.film_drilldown(spark, tiny, "drilled").count()
    assert films.count() == films.select("movie_id").distinct().count() > 0
    assert [horror] == [r.num_movies for r in trend.collect() if r.grouping_id == 3]
    nineties = reports.film_drilldown(spark, tiny, "drilled", "usa", "drama", "1990s")
    assert {r.year // 10 for r in nineties.collect()} <= {199}
    for change in reports.warehouse_refresh(spark, tiny, "drilled").collect():
        assert change.rows_kept == change.rows_before == change.rows_after and not change.rows_added
