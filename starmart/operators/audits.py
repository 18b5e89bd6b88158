"""Data-quality audits of the two catalogs and of the star schema.

Each audit is one or two aggregations over the tables it inspects; tagged unions
replace full outer joins where two tables are compared key by key, so one shuffle
with map-side combining serves both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.skew import uncollected
from starmart.schemas import SEGMENTS, segment_columns


def crosswalk_match_summary(movies: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """How well films and titles link: matched, unmatched and multiply matched counts."""
    per_film = (crosswalk.groupBy("movie_id")
                .agg(F.count_distinct("title_id").alias("_titles")))
    films = movies.select("movie_id").join(uncollected(per_film), "movie_id", "left") \
        .fillna(0, subset=["_titles"])
    per_title = (crosswalk.where(F.col("title_id").isNotNull())
                 .groupBy("title_id").agg(F.count_distinct("movie_id").alias("_films")))
    titles_linked = per_title.agg(F.count(F.lit(1))).scalar()
    titles_shared = per_title.agg(F.count_if(F.col("_films") >= 2)).scalar()
    return films.agg(
        F.count(F.lit(1)).cast("long").alias("films"),
        F.count_if(F.col("_titles") >= 1).cast("long").alias("matched_films"),
        F.count_if(F.col("_titles") == 0).cast("long").alias("unmatched_films"),
        F.count_if(F.col("_titles") >= 2).cast("long").alias("multi_matched_films"),
        titles_linked.cast("long").alias("titles_linked"),
        titles_shared.cast("long").alias("titles_shared"))


def vote_rollup_reconciliation(normalized: DataFrame, star: DataFrame) -> DataFrame:
    """Rollup groups whose normalized and star vote totals differ or exist on one side only."""
    keys = ["decade_released", "year", "genre", "grouping_id"]
    a = normalized.select(*[F.col(k).alias(f"a_{k}") for k in keys],
                          F.col("total_num_votes").alias("normalized_total"))
    b = star.select(*[F.col(k).alias(f"b_{k}") for k in keys],
                    F.col("total_votes").alias("star_total"))
    cond = [F.col(f"a_{k}").eqNullSafe(F.col(f"b_{k}")) for k in keys]
    joined = a.join(b, cond, "full")
    missing = F.col("a_grouping_id").isNull() | F.col("b_grouping_id").isNull()
    differ = ~F.col("normalized_total").eqNullSafe(F.col("star_total"))
    return (joined.where(missing | differ)
            .select(*[F.coalesce(F.col(f"a_{k}"), F.col(f"b_{k}")).alias(k) for k in keys],
                    "normalized_total", "star_total"))


def fact_fanout_profile(fact: DataFrame, films: DataFrame, branches: dict[str, DataFrame],
                        top: int = 100) -> DataFrame:
    """The films with the most fact rows and the branch sizes that multiply into them."""
    out = films.select("movie_id").join(
        uncollected(fact.groupBy("movie_id").agg(F.count(F.lit(1)).alias("fact_rows"))), "movie_id")
    for col, name in (("n_directors", "directors"), ("n_roles", "cast"), ("n_genres", "genres"),
                      ("n_titles", "titles")):
        sizes = branches[name].groupBy("movie_id").agg(F.count(F.lit(1)).alias(col))
        out = out.join(uncollected(sizes), "movie_id", "left").withColumn(
            col, F.coalesce(F.col(col), F.lit(1)).cast("long"))
    return (out.orderBy(F.col("fact_rows").desc(), F.col("movie_id").asc()).limit(top)
            .select("movie_id", F.col("fact_rows").cast("long"), "n_directors", "n_roles",
                    "n_genres", "n_titles"))


def genre_cooccurrence(movies_genres: DataFrame) -> DataFrame:
    """Films sharing each unordered pair of different genres.

    Each film's distinct genres (bounded by the genre vocabulary) are paired within
    the film's own row, so no self-join of the bridge table is needed.
    """
    per_film = (movies_genres.groupBy("movie_id")
                .agg(F.array_sort(F.collect_set("genre")).alias("g")))
    pairs = per_film.select(F.explode(F.flatten(F.transform(
        "g", lambda a, i: F.transform(F.slice("g", i + 2, F.size("g")),
                                      lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b"))))
    )).alias("p"))
    return (pairs.groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
            .agg(F.count(F.lit(1)).cast("long").alias("num_movies"))
            .orderBy(F.col("num_movies").desc(), "genre_a", "genre_b"))


def demographic_vote_profile(films: DataFrame, movies_genres: DataFrame, crosswalk: DataFrame,
                             ratings_now: DataFrame) -> DataFrame:
    """Per genre and audience segment: total votes and the vote-weighted average score.

    A title that many films of a genre link to meets its ratings once and counts as many times.
    """
    cols = [c for s in SEGMENTS for c in segment_columns(s)]
    rows = (films.select("movie_id").join(uncollected(movies_genres.select("movie_id", "genre")), "movie_id")
            .join(uncollected(crosswalk.where(F.col("title_id").isNotNull())), "movie_id")
            .select("movie_id", "genre", "title_id").distinct()
            .groupBy("genre", "title_id").agg(F.count(F.lit(1)).alias("_films"))
            .join(uncollected(ratings_now.select("title_id", *cols)), "title_id"))
    segs = F.array(*[F.struct(F.lit(s).alias("segment"),
                              F.col(segment_columns(s)[0]).cast("double").alias("avg"),
                              F.col(segment_columns(s)[1]).alias("votes")) for s in SEGMENTS])
    long = rows.select("genre", "_films", F.inline(segs)).withColumn("_votes", F.col("votes") * F.col("_films"))
    both = F.col("avg").isNotNull() & F.col("votes").isNotNull()
    weight = F.sum(F.when(both, F.col("_votes")))
    return (long.groupBy("genre", "segment")
            .agg(F.sum("_votes").cast("long").alias("votes"),
                 (F.sum(F.when(both, F.col("avg") * F.col("_votes")))
                  / F.when(weight != 0, weight)).alias("avg_vote"))
            .orderBy("genre", "segment"))


def duplicate_title_audit(details: DataFrame) -> DataFrame:
    """Titles delivered more than once: rows, distinct exports and exact repeats."""
    per = details.groupBy("title_id").agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.count_distinct("exported_at").cast("long").alias("export_count"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"))
    return (per.where(F.col("row_count") >= 2)
            .select("title_id", "row_count", "export_count",
                    (F.col("row_count") - F.col("export_count")).alias("repeated_rows"),
                    "first_exported_at", "last_exported_at"))


def orphan_ratings_audit(details: DataFrame, ratings: DataFrame) -> DataFrame:
    """Title ids present in only one of the two supplementary feeds."""
    tagged = (details.select("title_id", F.lit(1).alias("_d"), F.lit(0).alias("_r"))
              .unionByName(ratings.select("title_id", F.lit(0).alias("_d"), F.lit(1).alias("_r"))))
    per = tagged.groupBy("title_id").agg(F.max("_d").alias("_d"), F.max("_r").alias("_r"))
    return (per.where((F.col("_d") + F.col("_r")) == 1)
            .select("title_id", F.when(F.col("_d") == 1, F.lit("details_only"))
                    .otherwise(F.lit("ratings_only")).alias("side")))


def namesake_directors_audit(directors: DataFrame, profiles: DataFrame) -> DataFrame:
    """Lower-cased director names held by several directors or several profiles."""
    def names(df: DataFrame, d: int, p: int) -> DataFrame:
        return (df.select(F.lower("first_name").alias("first_name"),
                          F.lower("last_name").alias("last_name"),
                          F.lit(d).alias("_d"), F.lit(p).alias("_p"))
                .where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull()))
    per = (names(directors, 1, 0).unionByName(names(profiles, 0, 1))
           .groupBy("first_name", "last_name")
           .agg(F.sum("_d").cast("long").alias("directors"),
                F.sum("_p").cast("long").alias("profiles")))
    return per.where((F.col("directors") >= 2) | (F.col("profiles") >= 2))


def unmatched_films(films: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Films that the crosswalk links to no title."""
    ids = crosswalk.groupBy("movie_id").agg(F.count("title_id").alias("_n")).where(F.col("_n") == 0).select("movie_id")
    return films.join(uncollected(ids), "movie_id", "left_semi")


def crosswalk_review(unmatched: DataFrame, details_now: DataFrame, relaxed: DataFrame) -> DataFrame:
    """Films without a strict title match that the relaxed match links, for manual review.

    Each row pairs an unmatched film with a candidate title and says how far apart the
    two are: ``year_gap`` and whether the names differ only in case (``same_lower``).
    ``relaxed`` needs the matches of these films only; those of all films are many more.
    """
    return (relaxed.where(~F.col("exact"))
            .join(uncollected(unmatched.select("movie_id", "name", "year")), "movie_id")
            .join(uncollected(details_now.select("title_id", "original_title", "date_published")), "title_id")
            .select("movie_id", "name", "year", "title_id", "original_title", "date_published",
                    "year_gap",
                    (F.lower("name") == F.lower("original_title")).alias("same_lower"))
            .orderBy("movie_id", "title_id"))
