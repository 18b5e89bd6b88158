"""Links between films and titles, settled one to one."""

import random
from decimal import Decimal

from starmart.operators.matching import score_links, settle_links
from starmart.plans.audits import crosswalk_one_to_one
from starmart.plans.reports import movie_crosswalk


def test_equals_choosing_links_one_by_one(spark):
    rng = random.Random(8)
    links = {(f, f"t{t}"): (rng.randrange(3), rng.choice([None, Decimal("0.5"), Decimal("1.0")]))
             for f, t in {(rng.randrange(25), rng.randrange(25)) for _ in range(120)}}
    films, titles, want = set(), set(), set()
    for (film, title), (genres, gap) in sorted(links.items(), key=lambda i: (-i[1][0], i[1][1] is None, i[1][1] or 0, *i[0])):
        if film not in films and title not in titles:
            films.add(film), titles.add(title), want.add((film, title, genres, gap))
    schema = "movie_id long, title_id string, shared_genres long, vote_gap decimal(4,1)"
    scored = spark.createDataFrame([(*k, *v) for k, v in links.items()], schema)
    got = settle_links(scored)
    assert [tuple(r) for r in got.orderBy("movie_id").collect()] == sorted(want)
    assert settle_links(scored.where("false")).count() == 0


def test_scores(spark):
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)
    got = score_links(table([(1, "a"), (2, "a"), (3, "b"), (4, None)], "movie_id long, title_id string"),
                      table([(1, Decimal("7.5")), (2, None), (3, Decimal("1.0")), (4, None)], "movie_id long, rank decimal(3,1)"),
                      table([(1, "Drama "), (1, "drama"), (1, "Crime"), (1, ""), (1, None), (2, "War"), (4, "War")], "movie_id long, genre string"),
                      table([("a", "crime, DRAMA,,Drama,"), ("b", None)], "title_id string, genre string"),
                      table([("a", Decimal("9.9"))], "title_id string, mean_vote decimal(3,1)"))
    assert {tuple(r) for r in got.collect()} == {(1, "a", 2, Decimal("2.4")), (2, "a", 0, None), (3, "b", 0, None)}


def test_no_link_is_left_between_free_films_and_titles(spark, odd):
    links = crosswalk_one_to_one(spark, odd)
    assert links.count() == links.select("movie_id").distinct().count() == links.select("title_id").distinct().count() > 0
    free = movie_crosswalk(spark, odd).where("title_id is not null").select("movie_id", "title_id")
    assert free.join(links, "movie_id", "left_anti").join(links, "title_id", "left_anti").count() == 0
