"""Current-state tables and rating history from feeds with re-exports and late rows.

A feed row carries its export time. The current state keeps, per title, the row
of the greatest export time, so merging is commutative and idempotent: batches can
arrive in any order, and applying a batch twice changes nothing. The history
keeps one version per export with validity intervals.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.cleaning import latest_per_key
from starmart.sources.tables import publish_table, switch_partitions


def merge_latest(state: DataFrame | None, batch: DataFrame, key: str = "title_id",
                 order_col: str = "exported_at") -> DataFrame:
    """The new current state: per key, the row with the greatest ``order_col``.

    Only keys touched by the batch are recomputed; the rest of the state passes
    through unchanged, so a small batch against a large state costs one join.
    """
    if state is None:
        return latest_per_key(batch, key, order_col)
    touched = batch.select(key).distinct()
    untouched = state.join(touched, key, "left_anti")
    recomputed = latest_per_key(state.join(touched, key, "left_semi").unionByName(batch),
                                key, order_col)
    return untouched.unionByName(recomputed)


STATE_BUCKETS = 256  # hash buckets of the key in stored state tables
BUCKET = "_bucket"


def key_bucket(key: str, buckets: int = STATE_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def merge_into_state(batch: DataFrame, table: str, base_path: str, key: str,
                     merge: Callable[[DataFrame | None, DataFrame], DataFrame],
                     buckets: int = STATE_BUCKETS) -> DataFrame:
    """Merge ``batch`` into the stored state ``table`` with ``merge(state, batch)``.

    The state is partitioned by a hash bucket of ``key``. Only the buckets the batch
    touches are read and merged, so a small batch rewrites a small part of a large state.
    Merged buckets go to a new folder, and the table's partitions are pointed there once it
    is complete. A stop at any time loses no stored row. ``merge`` must be idempotent, so a
    retried batch changes nothing. The number of buckets is fixed when the table is made.
    Returns the whole state without the bucket column.
    """
    spark = batch.sparkSession
    tagged = batch.withColumn(BUCKET, key_bucket(key, buckets))
    if not spark.catalog.tableExists(table):
        publish_table(merge(None, tagged), table, base_path, partition_by=[BUCKET])
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('state_buckets' = '{buckets}')")
    else:
        made_with = dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect()).get("state_buckets", str(buckets))
        if made_with != str(buckets):
            raise ValueError(f"{table} has {made_with} buckets, not {buckets}")
        touched = [r[0] for r in tagged.select(BUCKET).distinct().collect()]
        state = spark.table(table).where(F.col(BUCKET).isin(touched))
        folder = f"{base_path.rstrip('/')}/v={uuid.uuid4().hex}"
        merge(state, tagged).select(*state.columns).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(folder)
        switch_partitions(spark, table, folder, [BUCKET], {(b,) for b in touched})
    return spark.table(table).drop(BUCKET)


def upsert_latest(batch: DataFrame, table: str, base_path: str, key: str = "title_id",
                  order_col: str = "exported_at", buckets: int = STATE_BUCKETS) -> DataFrame:
    """Merge ``batch`` into the stored current-state ``table`` and return the new state."""
    return merge_into_state(batch, table, base_path, key,
                            lambda state, b: merge_latest(state, b, key, order_col), buckets)


def history_versions(ratings: DataFrame) -> DataFrame:
    """Validity intervals of each title's rating, one version per distinct export."""
    versions = (ratings.groupBy("title_id", F.col("exported_at").alias("valid_from"))
                .agg(F.first("mean_vote").alias("mean_vote"),
                     F.first("total_votes").alias("total_votes")))
    w = Window.partitionBy("title_id").orderBy("valid_from")
    return versions.select(
        "title_id", "valid_from", F.lead("valid_from").over(w).alias("valid_to"),
        F.lead("valid_from").over(w).isNull().alias("is_current"),
        "mean_vote", "total_votes")


def merge_history(history: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge new rating rows into a history; a late row splits the interval it falls in.

    Titles without new rows keep their versions untouched; only touched titles are
    re-sequenced (a window over that title's few versions).
    """
    new_versions = batch.select("title_id", F.col("exported_at").alias("valid_from"),
                                "mean_vote", "total_votes")
    if history is None:
        return history_versions(batch)
    touched = batch.select("title_id").distinct()
    untouched = history.join(touched, "title_id", "left_anti")
    old = history.join(touched, "title_id", "left_semi").select(
        "title_id", "valid_from", "mean_vote", "total_votes")
    merged = old.unionByName(new_versions).withColumnRenamed("valid_from", "exported_at")
    return untouched.unionByName(history_versions(merged))


def history_into_state(batch: DataFrame, table: str, base_path: str,
                       buckets: int = STATE_BUCKETS) -> DataFrame:
    """Merge rating rows into the stored history ``table``; returns the whole history."""
    def merge(state: DataFrame | None, rows: DataFrame) -> DataFrame:
        previous = state.drop(BUCKET) if state is not None else None
        return (merge_history(previous, rows.drop(BUCKET))
                .withColumn(BUCKET, key_bucket("title_id", buckets)))
    return merge_into_state(batch, table, base_path, "title_id", merge, buckets)


def rating_vote_growth(ratings: DataFrame) -> DataFrame:
    """Votes gained by each title between its first and latest rating export."""
    per = ratings.groupBy("title_id").agg(
        F.count_distinct("exported_at").cast("long").alias("exports"),
        F.min_by("total_votes", "exported_at").alias("first_votes"),
        F.max_by("total_votes", "exported_at").alias("last_votes"))
    return (per.where(F.col("exports") >= 2)
            .select("title_id", "exports", "first_votes", "last_votes",
                    (F.col("last_votes") - F.col("first_votes")).alias("vote_gain")))
