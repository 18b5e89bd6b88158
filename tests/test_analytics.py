"""Graph, sketch and learning jobs checked against brute force or held-out quality."""

import math
from collections import defaultdict, deque

from pyspark.sql import functions as F

from starmart.operators import approx, graph, learn
from starmart.operators.cleaning import current_details, current_ratings
from starmart.sources.tables import load_sources
from tests.conftest import data_dir


def _links(spark, source_dir):
    src = load_sources(spark, source_dir)
    actors = [r[0] for r in src.actors.select("actor_id").collect()]
    known = set(actors)
    cast = defaultdict(set)
    for a, m in src.movie_roles.select("actor_id", "movie_id").collect():
        if a in known:
            cast[m].add(a)
    return src, actors, cast


def test_components_match_union_find(spark, tiny):
    src, actors, cast = _links(spark, tiny)
    parent = {a: a for a in actors}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for members in cast.values():
        members = list(members)
        for other in members[1:]:
            ra, rb = find(members[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for a in actors:
        groups[find(a)].append(a)
    want = {a: min(g) for g in groups.values() for a in g}
    got = dict(graph.costar_components(src.actors, src.movie_roles).collect())
    assert got == want


def test_components_with_split_hot_films(spark):
    # Made-up credits: one film with many actors, chains through small films.
    actors = spark.createDataFrame([(i, "f", "l", "M") for i in range(1, 31)],
                                   "actor_id long, first_name string, last_name string, gender string")
    roles = spark.createDataFrame([(i, 100, None) for i in range(1, 21)]
                                  + [(21, 200, None), (22, 200, None), (22, 300, None), (23, 300, None),
                                     (99, 300, None), (24, 400, None)],
                                  "actor_id long, movie_id long, role string")
    got = dict(graph.costar_components(actors, roles, rows_per_split=3).collect())
    assert all(got[i] == 1 for i in range(1, 21))
    assert got[21] == got[22] == got[23] == 21 and got[24] == 24 and got[30] == 30


def test_separation_matches_bfs(spark, tiny):
    src, actors, cast = _links(spark, tiny)
    films_of = defaultdict(set)
    for m, members in cast.items():
        for a in members:
            films_of[a].add(m)
    source = min(actors, key=lambda a: (-len(films_of[a]), a))
    dist, queue = {source: 0}, deque([source])
    while queue:
        a = queue.popleft()
        for m in films_of[a]:
            for b in cast[m]:
                if b not in dist:
                    dist[b] = dist[a] + 1
                    queue.append(b)
    got = dict(graph.actor_separation(src.actors, src.movie_roles).collect())
    assert got == dist


def test_approx_distinct_within_five_percent(spark, odd):
    src = load_sources(spark, odd)
    exact = dict(src.movies_genres.select("movie_id", "genre").distinct()
                 .join(src.movie_roles, "movie_id").groupBy("genre")
                 .agg(F.count_distinct("actor_id")).collect())
    got = dict(approx.approx_distinct_actors_by_genre(src.movies_genres, src.movie_roles,
                                                      rows_per_split=50).collect())
    assert set(got) == set(exact)
    assert all(abs(got[g] - exact[g]) <= 0.05 * exact[g] for g in exact)


def test_vote_quantiles_within_rank_bounds(spark, odd):
    src = load_sources(spark, odd)
    dn, rn = current_details(src.title_details), current_ratings(src.title_ratings)
    out = approx.approx_vote_quantiles_by_decade(dn, rn).collect()
    from starmart.functions.dates import decade_label, normalize_date_text, parse_ymd
    rows = (dn.select("title_id", F.year(parse_ymd(normalize_date_text("date_published"))).alias("y"))
            .join(rn.select("title_id", "total_votes"), "title_id")
            .where("y IS NOT NULL AND total_votes IS NOT NULL")
            .select(decade_label("y").alias("d"), "total_votes").collect())
    by_decade = defaultdict(list)
    for d, v in rows:
        by_decade[d].append(v)
    assert {r.decade_released for r in out} == set(by_decade)
    for r in out:
        values = sorted(by_decade[r.decade_released])
        n = len(values)
        assert r.n_titles == n
        for q, v in ((0.5, r.p50_votes), (0.9, r.p90_votes)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_learning_beats_baselines_on_held_out_titles(spark):
    src = load_sources(spark, data_dir("sf0.1"))
    dn, rn = current_details(src.title_details), current_ratings(src.title_ratings)
    pred = learn.mean_vote_regression(dn, rn).cache()
    train_mean = (dn.join(rn, "title_id").where(~learn.is_held_out() & F.col("mean_vote").isNotNull())
                  .agg(F.avg("mean_vote")).first()[0])
    r = pred.agg(F.avg((F.col("predicted_mean_vote") - F.col("mean_vote")) ** 2).alias("mse"),
                 F.avg((F.lit(float(train_mean)) - F.col("mean_vote")) ** 2).alias("base"),
                 F.count("*").alias("n")).first()
    assert r.n >= 1000 and math.sqrt(r.mse) <= 0.92 * math.sqrt(r.base)
    genres = learn.genre_from_description(dn)
    acc = genres.agg(F.avg((F.col("genre") == F.col("predicted_genre")).cast("double")),
                     F.count("*")).first()
    assert acc[1] >= 1000 and acc[0] >= 0.8


def test_company_variants_share_a_cluster(spark):
    from starmart.operators.companies import company_variant_clusters
    # Made-up company spellings of two companies.
    names = ["Acme Pictures", "ACME Pictures [us]", "Acme Pictures, Inc.", "Acmé Pictures (UK)",
             "Acme Pictures - (presents)", "Northwind Media", "Northwind Media Ltd", None]
    df = spark.createDataFrame([(n,) for n in names], "production_company string")
    rows = company_variant_clusters(df).collect()
    keys = {r.production_company: r.cluster_key for r in rows}
    assert len({keys[n] for n in names[:5]}) == 1
    assert keys["Northwind Media"] == keys["Northwind Media Ltd"] != keys["Acme Pictures"]
    assert all(r.variants == (5 if r.cluster_key == keys["Acme Pictures"] else 2) for r in rows)
    assert sum(r.titles for r in rows) == 7


def test_dashboard_refresh_stores_every_report(spark, tiny):
    from starmart.plans import io, reports as report_jobs
    counts = dict(io.dashboard_reports_refresh(spark, tiny).collect())
    assert counts["votes_by_rating_star"] == report_jobs.votes_by_rating_star(spark, tiny).count()
    assert counts["genre_trend_all"] == report_jobs.genre_trend_all(spark, tiny).count()
    for name, n in counts.items():
        assert spark.table(f"dashboard.{name}").count() == n
