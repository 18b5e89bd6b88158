"""Cleaning and reshaping of the source tables.

All of these are narrow transformations (project, filter, generate): they run in
the scan's stage, need no shuffle, and scale linearly with the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import MIN_YEAR, add_normalized_date
from starmart.functions.text import clean_company, split_list, standardize_title
from starmart.functions.text import move_article as move_article_expr
from starmart.functions.text import strip_suffix as strip_suffix_expr


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Replace columns on rows where ``condition`` is true; false or NULL leaves a row alone."""
    return df.withColumns({name: F.when(condition, value).otherwise(F.col(name))
                           for name, value in assignments.items()})


def add_column_backfill(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column computed from the others (the new column of a widened table)."""
    return df.withColumn(name, expr)


def date_normalize(df: DataFrame, col: str = "date_published", min_year: int = MIN_YEAR,
                   keep_day: bool = False, parsed_col: str | None = None) -> DataFrame:
    """Rewrite ``col`` as year-month-day text; optionally add the parsed date as ``parsed_col``."""
    return add_normalized_date(df, col, text_out=col, parsed_out=parsed_col,
                               min_year=min_year, keep_day=keep_day)


def explode_list(df: DataFrame, col: str, trim: bool = False) -> DataFrame:
    """One row per comma-separated token of ``col``, in place; a NULL list keeps its row.

    Tokens are untrimmed by default, so ``"UK, USA"`` gives ``"UK"`` and ``" USA"``.
    """
    return df.withColumn(col, F.explode_outer(split_list(col, trim)))


def explode_countries(df: DataFrame, col: str = "country", trim: bool = False) -> DataFrame:
    return explode_list(df, col, trim)


def explode_genres(df: DataFrame, col: str = "genre", trim: bool = False) -> DataFrame:
    return explode_list(df, col, trim)


def preprocess_supplementary(df: DataFrame, date_col: str = "date_published",
                             country_col: str = "country", genre_col: str = "genre",
                             trim: bool = False) -> DataFrame:
    """Normalize the publication date, then split countries, then genres, into rows.

    A title with two countries and three genres gives six rows; every other column
    passes through in its place. One shuffle-free plan from scan to sink.
    """
    out = date_normalize(df, date_col)
    out = explode_list(out, country_col, trim)
    return explode_list(out, genre_col, trim)


def title_strip_suffix(df: DataFrame, col: str = "name") -> DataFrame:
    return df.withColumn(col, strip_suffix_expr(col))


def title_move_article(df: DataFrame, col: str = "name") -> DataFrame:
    return df.withColumn(col, move_article_expr(col))


def title_standardize(df: DataFrame, col: str = "name") -> DataFrame:
    """Strip one parenthesised tag, then move a trailing article, in a single projection."""
    return df.withColumn(col, standardize_title(col))


def company_standardize(df: DataFrame, col: str = "production_company",
                        out: str = "production_company_clean") -> DataFrame:
    """Add ``out``: ``col`` without distribution tags such as " [us]" and " - (presents)"."""
    return add_column_backfill(df, out, clean_company(col))


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """The row with the greatest ``order_col`` per key (rows tied on it must be equal).

    Planned as a hash aggregate of ``max_by`` with partial aggregation before the
    shuffle, so a key delivered many times is collapsed map-side and no task ever
    holds a whole key group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    latest = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order_col)).alias("_row")))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def current_details(details: DataFrame) -> DataFrame:
    """Per title, the details row of its latest export."""
    return latest_per_key(details, "title_id", "exported_at")


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Per title, the ratings row of its latest export."""
    return latest_per_key(ratings, "title_id", "exported_at")


def quarantine_details(details: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw title rows into (good rows, bad rows with a reason).

    A row is bad when its title id is not "tt" and digits, or when its normalized
    publication date does not name a real calendar day. Good rows are unchanged.
    """
    bad_id = ~F.coalesce(F.col("title_id").rlike(r"^tt[0-9]+\z"), F.lit(False))
    dated = add_normalized_date(details, "date_published", parsed_out="_published_on")
    reason = F.when(bad_id, F.lit("bad_title_id")).when(F.col("_published_on").isNull(),
                                                         F.lit("bad_date"))
    tagged = dated.withColumn("_reason", reason).drop("_published_on")
    good = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).select(
        "title_id", "exported_at", "date_published", F.col("_reason").alias("reason"))
    return good, bad
