"""Shared OLAP pieces: subtotal rollups, top-k per group and grain handling.

``grain="fact"`` counts fact rows as they are (a film with three directors counts
three times); ``grain="movie"`` first reduces the fact table to distinct keys, so
each film counts once per key the report uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAINS = ("fact", "movie")


def weighted_keys(fact: DataFrame, keys: list[str], grain: str = "fact",
                  weight: str = "_w") -> DataFrame:
    """The fact table reduced to one row per distinct ``keys`` with a row weight.

    At fact grain the weight is the number of fact rows of those keys; at movie
    grain it is 1. Either way the reduction is a hash aggregate with map-side
    combining, so a film with a huge cast collapses before the shuffle.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    if grain == "fact":
        return fact.groupBy(*keys).agg(F.count(F.lit(1)).alias(weight))
    return fact.select(*keys).distinct().withColumn(weight, F.lit(1).cast("long"))


def key_weights(fact: DataFrame, group_keys: list[str], distinct_keys: list[str],
                grain: str = "fact", weight: str = "_w") -> DataFrame:
    """Per ``group_keys``: fact rows (fact grain) or distinct ``distinct_keys`` (movie grain).

    At fact grain this is a single partial-then-final aggregate straight to the
    report's keys; at movie grain the distinct keys are found first.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    rows = fact if grain == "fact" else fact.select(*distinct_keys).distinct()
    return rows.groupBy(*group_keys).agg(F.count(F.lit(1)).alias(weight))


def rollup_report(df: DataFrame, keys: list[str], aggs: list[Column]) -> DataFrame:
    """``GROUP BY keys WITH ROLLUP`` plus an int ``grouping_id`` telling subtotals apart."""
    return (df.rollup(*keys).agg(*aggs, F.grouping_id().cast("int").alias("grouping_id")))


def top_ranked(df: DataFrame, partition: list[str], score: str, n: int,
               rank_col: str = "_rank") -> DataFrame:
    """Rows whose ``rank()`` by ``score`` descending is at most ``n`` (ties at the cut stay).

    The rank filter lets Spark insert a partial group limit before the shuffle, so
    no task ever sorts a whole partition group.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(score).desc()) if partition \
        else Window.orderBy(F.col(score).desc())
    return df.withColumn(rank_col, F.rank().over(w).cast("int")).where(F.col(rank_col) <= n)


def top_with_ties(df: DataFrame, score: str, n: int) -> DataFrame:
    """Rows whose ``score`` is at least the n-th largest one.

    Only ``n`` scores meet in one task; the rows themselves, and all that tie at the cut, stay spread.
    """
    cut = df.select(score).orderBy(F.col(score).desc()).limit(n).agg(F.min(score)).scalar()
    return df.where(F.col(score) >= cut)


def numbered(df: DataFrame, partition: list[str], order: list[Column], n: int,
             col: str = "_row") -> DataFrame:
    """Rows numbered 1.. within each partition in ``order``; keep numbers up to ``n``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(col, F.row_number().over(w)).where(F.col(col) <= n)


def same_text(c: str | Column, value: str) -> Column:
    """Case-insensitive equality of a text column with a parameter (spaces count)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(col) == F.lower(F.lit(value))
