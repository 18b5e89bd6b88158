"""Record linkage and star-schema construction.

The star schema has one fact table of seven keys and seven dimensions. Films of
the core catalog link to supplementary titles by cleaned name and year (the
crosswalk). Surrogate ids of genres, countries, ratings and roles are hashes of
their natural keys, so dimensions and the fact table can be built independently
and incrementally and still agree.

Scale notes: every dimension is built with narrow projections plus at most one
aggregate or join on its own key. The fact table is the product of a film's four
branches (directors, cast, genres, titles x countries), which grows much faster than
they do. So each film's branches travel as lists, large casts in several blocks
(:func:`fact_blocks`), and only the task that writes the rows forms the product.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import add_normalized_date
from starmart.functions.keys import row_digest, surrogate_id
from starmart.functions.text import clean_company, match_key, split_list
from starmart.operators.cleaning import current_details, current_ratings, title_standardize
from starmart.operators.skew import ROWS_PER_SPLIT, hot_keys, salted, uncollected
from starmart.schemas import RATING_MEASURES
from starmart.sources.tables import add_partitions, publish_table, stored_partitions
from starmart.sources.workspace import fresh_dir

CREDITS_PER_BLOCK = 10_000   # credits of a film that are listed together, about
MOST_COLLECTED = 500_000     # ids that the driver collects at once, at most
FACT_KEYS = ["movie_id", "country_id", "genre_id", "director_id", "actor_id", "role_id", "rating_id"]


def genre_id(c="genre"):
    return surrogate_id(c, kind="genre")


def country_id(c="country"):
    return surrogate_id(c, kind="country")


def rating_id(c="title_id"):
    return surrogate_id(c, kind="title")


def role_id(actor="actor_id", movie="movie_id", occurrence="occurrence"):
    return surrogate_id(actor, movie, occurrence, kind="role", bits=64)


def first_role_id():
    """The id of an actor's first credit in a film, which nearly all credits are."""
    return role_id(occurrence=F.lit(1))


def published_year(details: DataFrame) -> DataFrame:
    """Add ``published_year``: the year of the normalized publication date, if it is a real day."""
    dated = add_normalized_date(details, "date_published", parsed_out="_published_on")
    return dated.withColumn("published_year", F.year("_published_on")).drop("_published_on")


def _split_on_null_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose join keys are all present, and the rest (which can never match).

    Sending the keyless rows around the join keeps them from piling up in the one
    task that a NULL join key hashes to.
    """
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return df.where(present), df.where(~present)


def link_films(films: DataFrame, details_now: DataFrame,
               title_columns: list[str] | None = None) -> DataFrame:
    """Left-join cleaned films to current titles on lower-cased name and publication year.

    Returns every film column plus ``title_id`` and the requested details columns;
    a film without a match keeps one row with NULL title columns, a film matching
    several titles gets one row per title.
    """
    title_columns = title_columns or []
    f = films.withColumn("_name_key", F.lower("name")).withColumn("_year_key", F.col("year"))
    t = (published_year(details_now)
         .select("title_id", *title_columns,
                 F.lower("original_title").alias("_name_key"),
                 F.col("published_year").alias("_year_key"))
         .where(F.col("_name_key").isNotNull() & F.col("_year_key").isNotNull()))
    keyed, keyless = _split_on_null_keys(f, ["_name_key", "_year_key"])
    matched = keyed.join(uncollected(t), ["_name_key", "_year_key"], "left")
    unmatched = keyless.select(*keyless.columns, F.lit(None).cast("string").alias("title_id"),
                               *[F.lit(None).cast(details_now.schema[c].dataType).alias(c)
                                 for c in title_columns])
    return matched.unionByName(unmatched).drop("_name_key", "_year_key")


def movie_crosswalk(films: DataFrame, details_now: DataFrame) -> DataFrame:
    """(movie_id, title_id) for every film and title it links to; NULL title when none.

    Films and current titles are each unique per id, so every pair appears once.
    """
    return link_films(films, details_now).select("movie_id", "title_id")


# Raw title columns a linked title contributes to the film dimension.
DETAIL_COLUMNS = ["title", "duration", "language", "production_company", "description", "votes",
                  "budget", "usa_gross_income", "worlwide_gross_income", "metascore",
                  "reviews_from_users", "reviews_from_critics"]


def film_links(films: DataFrame, details_now: DataFrame) -> DataFrame:
    """Every film with its linked title id and that title's raw attributes (one row per link)."""
    return link_films(films, details_now, DETAIL_COLUMNS)


def dim_movies_from_links(links: DataFrame) -> DataFrame:
    """The film dimension from :func:`film_links` rows: cleaned company, corrected names."""
    return links.select(
        "movie_id", "name", "year", "rank",
        F.col("title").alias("other_name"), "duration", "language",
        clean_company("production_company").alias("production_company"),
        "description", "votes", "budget", "usa_gross_income",
        F.col("worlwide_gross_income").alias("worldwide_gross_income"),
        "metascore", "reviews_from_users", "reviews_from_critics")


def dim_movies(films: DataFrame, details_now: DataFrame) -> DataFrame:
    """The film dimension: each cleaned film with the attributes of each linked title."""
    return dim_movies_from_links(film_links(films, details_now))


def dim_directors(directors: DataFrame, profiles: DataFrame) -> DataFrame:
    """Directors with the rate and career gross of every profile of the same name.

    Names compare lower-cased; a director with no matching profile keeps one row.
    """
    d = (directors.withColumn("_f", F.lower("first_name")).withColumn("_l", F.lower("last_name")))
    p = (profiles.select(F.lower("first_name").alias("_f"), F.lower("last_name").alias("_l"),
                         "rate", "gross")
         .where(F.col("_f").isNotNull() & F.col("_l").isNotNull()))
    keyed, keyless = _split_on_null_keys(d, ["_f", "_l"])
    out = keyed.join(uncollected(p), ["_f", "_l"], "left").unionByName(
        keyless.withColumn("rate", F.lit(None).cast("decimal(3,1)"))
        .withColumn("gross", F.lit(None).cast("decimal(18,2)")))
    return out.select("director_id", "first_name", "last_name", "rate", "gross")


def dim_actors(actors: DataFrame) -> DataFrame:
    return actors.select("actor_id", "first_name", "last_name", "gender")


def dim_roles(movie_roles: DataFrame) -> DataFrame:
    """One identified row per credit; repeated (actor, film) credits get distinct ids.

    Repeats are numbered by counting them and regenerating one row per occurrence, rather than
    sorting each group in a window. Credits of a film meet in one task, or in a few if it has very
    many, so whoever sums up the stored rows by film shuffles little.
    """
    credits = movie_roles.select("actor_id", "movie_id")
    hot = F.broadcast(hot_keys(credits, ["movie_id"]))
    counted = (salted(credits, hot, ["movie_id"]).repartition("movie_id", "_salt")
               .groupBy("movie_id", "_salt", "actor_id").agg(F.count(F.lit(1)).alias("_n")))
    numbered = counted.select("actor_id", "movie_id",
                              F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("occurrence"))
    return numbered.select(role_id().alias("role_id"), "actor_id", "movie_id")


def dim_ratings(ratings_now: DataFrame) -> DataFrame:
    """One row of the 45 vote measures per title, keyed by a surrogate of the title id."""
    measures = [F.col("total_votes").alias("total_num_votes")] + [F.col(m) for m in RATING_MEASURES[1:]]
    return ratings_now.select(rating_id().alias("rating_id"), "title_id", *measures)


def dim_genres(movies_genres: DataFrame) -> DataFrame:
    """Distinct genre texts of the core catalog, compared exactly."""
    return movies_genres.select("genre").distinct().select(genre_id().alias("genre_id"), "genre")


def title_countries(details_now: DataFrame) -> DataFrame:
    """(title_id, country) for each trimmed country token of each current title (NULL list: none)."""
    return (details_now.select("title_id", F.explode(split_list("country", trim=True)).alias("country")))


def dim_countries(details_now: DataFrame) -> DataFrame:
    """Distinct trimmed country tokens of the current titles, "" included."""
    return (title_countries(details_now).select("country").distinct()
            .select(country_id().alias("country_id"), "country"))


def film_countries(crosswalk: DataFrame, details_now: DataFrame) -> DataFrame:
    """Distinct (movie_id, country) of each film's linked titles, countries trimmed."""
    return (crosswalk.where(F.col("title_id").isNotNull())
            .join(title_countries(details_now), "title_id")
            .select("movie_id", "country").distinct())


@dataclass
class FactInputs:
    """What the fact table is built from; every frame may cover any subset of films."""

    films: DataFrame             # movie_id of the films to build
    movies_directors: DataFrame  # movie_id, director_id
    directors: DataFrame         # director_id
    roles: DataFrame             # role_id, actor_id, movie_id  (dim_roles)
    actors: DataFrame | None     # actor_id; None if all credits are known to have their actor
    movies_genres: DataFrame     # movie_id, genre
    crosswalk: DataFrame         # movie_id, title_id
    details_now: DataFrame       # current details: title_id, country
    ratings_now: DataFrame       # current ratings: title_id


def film_titles(inp: FactInputs) -> DataFrame:
    """(movie_id, rating_id, country_id) of each film's rated titles; a title that lists a country twice repeats it."""
    rated = (inp.crosswalk.where(F.col("title_id").isNotNull())
             .join(uncollected(inp.details_now.select("title_id", "country")), "title_id")
             .join(uncollected(inp.ratings_now.select("title_id")), "title_id", "left_semi"))
    return (rated.select("movie_id", rating_id().alias("rating_id"),
                         F.explode_outer(split_list("country", trim=True)).alias("country"))
            .select("movie_id", "rating_id", country_id().alias("country_id")))


def fact_branches(inp: FactInputs) -> dict[str, DataFrame]:
    """The four per-film branches of the fact table, repeats kept."""
    directors = (inp.movies_directors.select("movie_id", "director_id")
                 .join(uncollected(inp.directors.select("director_id")), "director_id", "left_semi"))
    cast = inp.roles.select("movie_id", "actor_id", "role_id")
    if inp.actors is not None:
        cast = cast.join(uncollected(inp.actors.select("actor_id")), "actor_id", "left_semi")
    genres = inp.movies_genres.select("movie_id", genre_id().alias("genre_id"))
    return {"directors": directors, "cast": cast, "genres": genres, "titles": film_titles(inp).distinct()}


def with_known_actors(inp: FactInputs, most: int = MOST_COLLECTED) -> FactInputs:
    """The same inputs with the credits of known actors only.

    Actor ids are compared first. Few are unknown as a rule, and then the credits need not be shuffled by actor,
    neither for the fact table nor for its digests. With more than ``most`` unknown ids the inputs stay as they are.
    """
    if inp.actors is None:
        return inp
    folder = fresh_dir(inp.roles.sparkSession, "unknown_actors")
    (inp.roles.select("actor_id").distinct()
     .join(uncollected(inp.actors.select("actor_id")), "actor_id", "left_anti").write.parquet(folder))
    unknown = inp.roles.sparkSession.read.parquet(folder)
    if unknown.count() > most:
        return inp
    roles = inp.roles.where("actor_id is not null").join(F.broadcast(unknown), "actor_id", "left_anti")
    return replace(inp, roles=roles, actors=None)


def film_digests(inp: FactInputs) -> DataFrame:
    """A digest of everything that each film's fact rows are made of, repeats counted.

    The branches are summed up before their product is formed, so this costs little beside the fact table.
    """
    parts = [inp.films.select("movie_id", F.lit(True).alias("_film"), F.lit(0).cast("decimal(20,0)").alias("_part"))]
    for name, rows in fact_branches(inp).items():
        keys = [c for c in rows.columns if c != "movie_id"]
        parts.append(rows.select("movie_id", F.lit(None).cast("boolean").alias("_film"), row_digest(F.lit(name), *keys).alias("_part")))
    return (reduce(DataFrame.unionByName, parts).groupBy("movie_id")
            .agg(F.max("_film").alias("_film"), F.sum("_part").cast("decimal(38,0)").alias("digest"))
            .where("_film").select("movie_id", "digest"))


def inputs_of(inp: FactInputs, films: DataFrame) -> FactInputs:
    """The same inputs with the rows of some films only, so that others are not shuffled."""
    ids = films.select("movie_id")
    few = {name: getattr(inp, name).join(uncollected(ids), "movie_id", "left_semi")
           for name in ("films", "movies_directors", "roles", "movies_genres", "crosswalk")}
    return replace(inp, **few)


def fact_blocks(inp: FactInputs, rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """The fact table before its product is formed: movie_id, genre_id and lists of directors, cast and titles.

    A film has one row per genre and block of its cast. No block lists many more than ``rows_per_split``
    or CREDITS_PER_BLOCK credits. A list is NULL where the film has no such entries.
    """
    b = fact_branches(inp)
    directors = b["directors"].groupBy("movie_id").agg(F.collect_list("director_id").alias("directors"))
    genres = b["genres"].groupBy("movie_id").agg(F.collect_list("genre_id").alias("_genres"))
    titles = film_titles(inp).groupBy("movie_id").agg(F.collect_set(F.struct("country_id", "rating_id")).alias("titles"))
    hot = hot_keys(b["cast"], ["movie_id"], min(rows_per_split, CREDITS_PER_BLOCK))
    # An id that follows from actor and film is left out; fact_rows() forms it again.
    other_id = F.when(F.col("role_id") != first_role_id(), F.col("role_id")).alias("role_id")
    credits = b["cast"].select("movie_id", "actor_id", other_id)
    cast = (salted(credits, F.broadcast(hot), ["movie_id"]).repartition("movie_id", "_salt").groupBy("movie_id", "_salt")
            .agg(F.collect_list(F.struct("actor_id", "role_id")).alias("cast")))
    # The lists of a film go to the blocks of its cast, which are larger and stay where they were formed.
    films = (inp.films.select("movie_id").where("movie_id is not null")
             .join(uncollected(directors), "movie_id", "left").join(uncollected(titles), "movie_id", "left")
             .join(uncollected(genres), "movie_id", "left").join(uncollected(hot), "movie_id", "left")
             .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce("_splits", F.lit(1)) - 1))))
    return (films.join(uncollected(cast), ["movie_id", "_salt"], "left").where("cast is not null or _splits is null")
            .select("movie_id", "directors", "titles", "cast", F.explode_outer("_genres").alias("genre_id")))


def fact_rows(blocks: DataFrame) -> DataFrame:
    """The fact rows of some blocks: every combination of their lists, an empty list counting as one NULL entry.

    Other columns are kept. Titles vary fastest, so that all other keys stay equal over many rows and take little space.
    """
    kept = [c for c in blocks.columns if c not in ("directors", "cast", "titles")]
    return (blocks.select(*kept, "cast", "titles", F.explode_outer("directors").alias("director_id"))
            .select(*kept, "director_id", "titles", F.inline_outer("cast"))
            .withColumn("role_id", F.coalesce("role_id", F.when(F.col("actor_id").isNotNull(), first_role_id())))
            .select(*kept, "director_id", "actor_id", "role_id", F.inline_outer("titles")))


def fact_table(inp: FactInputs, rows_per_split: int = ROWS_PER_SPLIT, film_group: Column | None = None) -> DataFrame:
    """One row per film x director x credited role x genre x (rating, country).

    An empty branch contributes one all-NULL entry, so every film has at least one row. With a ``film_group``, which is
    then a column too, rows of one genre and group come from few tasks.
    """
    blocks = fact_blocks(inp, rows_per_split)
    if film_group is None:
        return fact_rows(blocks).select(*FACT_KEYS)
    met = blocks.withColumn("film_group", film_group).hint("rebalance", "genre_id", "film_group")
    return fact_rows(met).select(*FACT_KEYS, "film_group")


def check_unique_ids(df: DataFrame, id_col: str, what: str) -> None:
    """Fail when two rows share a surrogate id (two natural keys hashed alike)."""
    clash = df.groupBy(id_col).count().where(F.col("count") > 1).limit(1).collect()
    if clash:
        raise ValueError(f"surrogate id collision in {what}: {id_col}={clash[0][0]}; "
                         "widen the id or rehash the colliding keys")


@dataclass
class Star:
    """The star schema plus the cleaned films and crosswalk it was built from."""

    films: DataFrame
    crosswalk: DataFrame
    movies: DataFrame
    directors: DataFrame
    actors: DataFrame
    roles: DataFrame
    ratings: DataFrame
    genres: DataFrame
    countries: DataFrame
    fact_table: DataFrame

    STAR_TABLES = ("movies", "directors", "actors", "roles", "ratings", "genres", "countries",
                   "fact_table")


def build_star(src, rows_per_split: int = ROWS_PER_SPLIT) -> Star:
    """Lazily define every star table from the source tables (nothing is stored)."""
    details_now = current_details(src.title_details)
    ratings_now = current_ratings(src.title_ratings)
    films = title_standardize(src.movies)
    movies = dim_movies(films, details_now)
    crosswalk = movie_crosswalk(films, details_now)
    roles = dim_roles(src.movie_roles)
    fact = fact_table(FactInputs(
        films=films, movies_directors=src.movies_directors, directors=src.directors,
        roles=roles, actors=src.actors, movies_genres=src.movies_genres,
        crosswalk=crosswalk, details_now=details_now, ratings_now=ratings_now), rows_per_split)
    return Star(films=films, crosswalk=crosswalk, movies=movies,
                directors=dim_directors(src.directors, src.director_profiles),
                actors=dim_actors(src.actors), roles=roles, ratings=dim_ratings(ratings_now),
                genres=dim_genres(src.movies_genres), countries=dim_countries(details_now),
                fact_table=fact)


def movie_crosswalk_relaxed(films: DataFrame, details_now: DataFrame,
                            crosswalk: DataFrame | None = None) -> DataFrame:
    """Film-title pairs matching on a loose name key with publication years at most one apart.

    The key ignores accents, punctuation, spacing and case (:func:`match_key`). Each
    title is offered under its year and the two neighbouring years, so the year
    tolerance stays an equi-join instead of a range join. ``exact`` marks pairs the
    strict crosswalk also has. Their names tell, so pairs, which grow much faster than films and
    titles, are not shuffled. Only links of another kind need to be given as ``crosswalk``.
    """
    f = (films.select("movie_id", match_key("name").alias("_key"), F.col("year").alias("_fy"), F.lower("name").alias("_film"))
         .where(F.col("_key").isNotNull() & F.col("_fy").isNotNull()))
    t = (published_year(details_now)
         .select("title_id", match_key("original_title").alias("_key"),
                 F.col("published_year").alias("_ty"), F.lower("original_title").alias("_title"))
         .where(F.col("_key").isNotNull() & F.col("_ty").isNotNull())
         .withColumn("_fy", F.explode(F.array(F.col("_ty") - 1, F.col("_ty"), F.col("_ty") + 1))))
    year_gap = F.abs(F.col("_fy") - F.col("_ty")).cast("int")
    same = (F.col("_film") == F.col("_title")) & (year_gap == 0)
    pairs = f.join(uncollected(t), ["_key", "_fy"]).select("movie_id", "title_id", same.alias("exact"), year_gap.alias("year_gap"))
    if crosswalk is None:
        return pairs
    strict = (crosswalk.where(F.col("title_id").isNotNull())
              .select("movie_id", "title_id", F.lit(True).alias("exact")))
    return (pairs.drop("exact").join(uncollected(strict), ["movie_id", "title_id"], "left")
            .select("movie_id", "title_id", F.coalesce("exact", F.lit(False)).alias("exact"),
                    "year_gap"))


BATCH_PARTS = ["genre_id", "film_batch"]


def append_new_films(spark: SparkSession, table: str, base_path: str, inputs: FactInputs,
                     rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Add the fact rows of films that the stored fact ``table`` doesn't have yet; return the table.

    The first batch makes the table. Each batch has partitions of its own, and earlier ones are never
    rewritten. ``<table>_films`` lists the films of each finished batch and is written last. A batch that
    stopped half-way is not listed, so the next run replaces its partitions. Films already
    listed are skipped, so adding a batch twice adds nothing. Surrogate ids are hashes of natural keys, so the
    new rows carry the ids a full rebuild would give them.
    """
    ledger = f"{table}_films"
    films, batch = inputs.films.select("movie_id"), 0
    if spark.catalog.tableExists(ledger):
        films = films.join(spark.table(ledger).select("movie_id"), "movie_id", "left_anti")
        batch = 1 + max(b for b, in stored_partitions(spark, ledger))
    if batch == 0 or not films.isEmpty():
        blocks = fact_blocks(with_known_actors(inputs_of(inputs, films)), rows_per_split).withColumn("film_batch", F.lit(batch))
        listed = films.withColumn("film_batch", F.lit(batch))
        for df, name, parts, expand in ((blocks, table, BATCH_PARTS, fact_rows), (listed, ledger, ["film_batch"], None)):
            place = f"{base_path.rstrip('/')}/{name.split('.')[-1].strip('`')}"
            if batch == 0:
                publish_table(df, name, place, parts, expand)
            else:
                add_partitions(df, name, place, parts, {p for p in stored_partitions(spark, name) if p[-1] == batch}, expand)
    return spark.table(table).select(*FACT_KEYS)
