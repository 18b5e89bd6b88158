"""Declared schemas of the source tables.

Feeds are always read with these schemas, never with inference, so a malformed
file fails loudly instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 45 vote measures of a rating row, in the order the rating feed delivers them:
# the total, ten per-score buckets, then (average, count) pairs per segment.
RATING_MEASURES = [
    "total_votes",
    "votes_10", "votes_9", "votes_8", "votes_7", "votes_6",
    "votes_5", "votes_4", "votes_3", "votes_2", "votes_1",
    "allgenders_0age_avg_vote", "allgenders_0age_votes",
    "allgenders_18age_avg_vote", "allgenders_18age_votes",
    "allgenders_30age_avg_vote", "allgenders_30age_votes",
    "allgenders_45age_avg_vote", "allgenders_45age_votes",
    "males_allages_avg_vote", "males_allages_votes",
    "males_0age_avg_vote", "males_0age_votes",
    "males_18age_avg_vote", "males_18age_votes",
    "males_30age_avg_vote", "males_30age_votes",
    "males_45age_avg_vote", "males_45age_votes",
    "females_allages_avg_vote", "females_allages_votes",
    "females_0age_avg_vote", "females_0age_votes",
    "females_18age_avg_vote", "females_18age_votes",
    "females_30age_avg_vote", "females_30age_votes",
    "females_45age_avg_vote", "females_45age_votes",
    "top1000_voters_rating", "top1000_voters_votes",
    "us_voters_rating", "us_voters_votes",
    "non_us_voters_rating", "non_us_voters_votes",
]

# Vote buckets from the highest score to the lowest.
VOTE_BUCKETS = [f"votes_{i}" for i in range(10, 0, -1)]

# The 17 audience segments, each an (average, count) pair of rating measures.
SEGMENTS = [
    "allgenders_0age", "allgenders_18age", "allgenders_30age", "allgenders_45age",
    "males_allages", "males_0age", "males_18age", "males_30age", "males_45age",
    "females_allages", "females_0age", "females_18age", "females_30age", "females_45age",
    "top1000_voters", "us_voters", "non_us_voters",
]

SCORE = T.DecimalType(3, 1)
MONEY = T.DecimalType(18, 2)


def _measure_type(name: str) -> T.DataType:
    return SCORE if name.endswith(("_avg_vote", "_rating")) else T.LongType()


def segment_columns(segment: str) -> tuple[str, str]:
    """The (average, count) measure columns of an audience segment."""
    avg = f"{segment}_rating" if segment.endswith("_voters") else f"{segment}_avg_vote"
    return avg, f"{segment}_votes"


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MOVIES = _struct(("movie_id", T.LongType()), ("name", T.StringType()),
                 ("year", T.IntegerType()), ("rank", SCORE))
ACTORS = _struct(("actor_id", T.LongType()), ("first_name", T.StringType()),
                 ("last_name", T.StringType()), ("gender", T.StringType()))
DIRECTORS = _struct(("director_id", T.LongType()), ("first_name", T.StringType()),
                    ("last_name", T.StringType()))
MOVIE_ROLES = _struct(("actor_id", T.LongType()), ("movie_id", T.LongType()),
                      ("role", T.StringType()))
MOVIES_DIRECTORS = _struct(("movie_id", T.LongType()), ("director_id", T.LongType()))
MOVIES_GENRES = _struct(("movie_id", T.LongType()), ("genre", T.StringType()))
TITLE_DETAILS = _struct(
    ("title_id", T.StringType()), ("title", T.StringType()),
    ("original_title", T.StringType()), ("date_published", T.StringType()),
    ("genre", T.StringType()), ("country", T.StringType()),
    ("duration", T.IntegerType()), ("language", T.StringType()),
    ("production_company", T.StringType()), ("description", T.StringType()),
    ("votes", T.LongType()), ("budget", T.StringType()),
    ("usa_gross_income", T.StringType()), ("worlwide_gross_income", T.StringType()),
    ("metascore", T.IntegerType()), ("reviews_from_users", T.LongType()),
    ("reviews_from_critics", T.LongType()), ("exported_at", T.TimestampType()),
)
TITLE_RATINGS = _struct(
    ("title_id", T.StringType()), ("mean_vote", SCORE),
    *[(m, _measure_type(m)) for m in RATING_MEASURES],
    ("exported_at", T.TimestampType()),
)
DIRECTOR_PROFILES = _struct(("first_name", T.StringType()), ("last_name", T.StringType()),
                            ("rate", SCORE), ("gross", MONEY))

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "movies": MOVIES,
    "actors": ACTORS,
    "directors": DIRECTORS,
    "movie_roles": MOVIE_ROLES,
    "movies_directors": MOVIES_DIRECTORS,
    "movies_genres": MOVIES_GENRES,
    "title_details": TITLE_DETAILS,
    "title_ratings": TITLE_RATINGS,
    "director_profiles": DIRECTOR_PROFILES,
}

# Feeds beside the source tables of a load.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "title_date_exports": _struct(("title_id", T.StringType()), ("date_published", T.StringType()),
                                  ("exported_at", T.TimestampType())),
    "company_credits": _struct(("title_id", T.StringType()), ("company", T.StringType()), ("credit", T.StringType())),
}
