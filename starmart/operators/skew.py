"""Skew-safe joins.

One film can hold a large share of all credits, so a plain shuffle join on
``movie_id`` sends that whole group to one task. :func:`salted_join` finds the
keys of the large side that hold more than ``rows_per_split`` rows, spreads each
such key over ``ceil(rows / rows_per_split)`` salt values, and copies the matching
rows of the small side once per salt. Ordinary keys keep salt 0 and join as usual.

The table of hot keys is broadcast. Its size is bounded by construction: at most
``rows(big) / rows_per_split`` keys can exceed the threshold, e.g. 100,000 keys for
10^11 rows at the default threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SPLIT = 1_000_000  # rows of one key that one task joins at most
NULL_KEY_SPREAD = 1024      # salts for rows whose key is NULL (they never match)


def uncollected(df: DataFrame) -> DataFrame:
    """Have joins shuffle ``df`` instead of collecting it in the driver.

    Spark judges a few columns of a table by the size of its compressed files. So it takes millions of ids for
    small and broadcasts them, and a load with several such joins runs the driver out of memory.
    """
    return df.hint("shuffle_merge")


def hot_keys(df: DataFrame, keys: list[str], rows_per_split: int = ROWS_PER_SPLIT,
             key_counts: DataFrame | None = None) -> DataFrame:
    """Keys with more than ``rows_per_split`` rows, with the number of splits each needs.

    ``key_counts`` (keys plus a ``_rows`` count) can be passed when the caller already
    counts rows per key, so the large side is aggregated only once.
    """
    counts = key_counts if key_counts is not None else \
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return (counts.where(F.col("_rows") > rows_per_split)
            .select(*keys, F.ceil(F.col("_rows") / F.lit(rows_per_split)).cast("int").alias("_splits")))


def salted(df: DataFrame, hot: DataFrame, on: list[str]) -> DataFrame:
    """Add ``_salt``, by which rows of the keys in ``hot`` (see :func:`hot_keys`) and of NULL keys are split."""
    key_missing = F.lit(False)
    for k in on:
        key_missing = key_missing | F.col(k).isNull()
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    return (df.join(hot, on, "left")
            .withColumn("_salt", F.when(key_missing, F.pmod(row_hash, F.lit(NULL_KEY_SPREAD)))
                        .when(F.col("_splits").isNull(), F.lit(0))
                        .otherwise(F.pmod(row_hash, F.col("_splits").cast("long"))).cast("int"))
            .drop("_splits"))


def salted_join(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
                rows_per_split: int = ROWS_PER_SPLIT,
                key_counts: DataFrame | None = None) -> DataFrame:
    """``big.join(small, on, how)`` for ``how`` in inner/left, with hot keys of ``big`` split.

    Each row of ``small`` must be needed by every split of its key, which holds for
    equi-joins. The salt of a ``big`` row is a hash of its content, so a retried task
    sends every row to the same split again.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot = F.broadcast(hot_keys(big, on, rows_per_split, key_counts))
    big_salted = salted(big, hot, on)
    small_salted = (small.join(hot, on, "left")
                    .withColumn("_salt", F.explode(F.sequence(
                        F.lit(0), F.coalesce(F.col("_splits"), F.lit(1)) - 1)))
                    .drop("_splits"))
    return big_salted.join(small_salted, [*on, "_salt"], how).drop("_salt")
