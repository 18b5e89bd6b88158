"""Streaming jobs and current-state merges: any batch order, repeats, restarts."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.operators import history
from starmart.operators.cleaning import latest_per_key, preprocess_supplementary
from starmart.schemas import TITLE_DETAILS, TITLE_RATINGS
from starmart.sources.tables import load_sources, publish_table
from starmart.sources.workspace import fresh_dir
from starmart.streaming import feeds


def digest(df):
    from starmart.operators.validation import table_checksum
    return tuple(table_checksum(df).first())


def split_into_files(df, folder, parts, seed):
    """Write ``df`` as ``parts`` Parquet files in shuffled order (late rows land anywhere)."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for p in range(parts):
        shuffled.where(F.col("_part") == p).drop("_part").coalesce(1) \
            .write.mode("errorifexists").parquet(f"{folder}/batch={p:03d}")


@pytest.fixture(scope="module")
def feeds_dir(spark, odd):
    src = load_sources(spark, odd)
    folder = fresh_dir(spark, "test_feeds")
    split_into_files(src.title_details, f"{folder}/details", 4, 11)
    split_into_files(src.title_ratings, f"{folder}/ratings", 4, 12)
    return folder


def test_dedup_stream_survives_restart(spark, odd, feeds_dir):
    src = load_sources(spark, odd)
    landing = fresh_dir(spark, "landing")
    out, ck = fresh_dir(spark, "dedup_out"), fresh_dir(spark, "dedup_ck")
    data = spark.read.schema(TITLE_DETAILS).parquet(f"{feeds_dir}/details/*")
    data.where(F.hour("exported_at") < 12).write.parquet(f"{landing}/part=a")
    feeds.dedup_stream(feeds.read_feed(spark, landing, TITLE_DETAILS, max_files_per_trigger=1), out, ck)
    data.where(F.hour("exported_at") >= 12).write.parquet(f"{landing}/part=b")
    feeds.dedup_stream(feeds.read_feed(spark, landing, TITLE_DETAILS, max_files_per_trigger=1), out, ck)
    got = spark.read.schema(TITLE_DETAILS).parquet(out)
    assert digest(got) == digest(src.title_details.distinct())


def test_preprocess_stream_equals_batch(spark, odd, feeds_dir):
    src = load_sources(spark, odd)
    out, ck = fresh_dir(spark, "pre_out"), fresh_dir(spark, "pre_ck")
    feed = spark.readStream.schema(TITLE_DETAILS).option("maxFilesPerTrigger", 1) \
        .parquet(f"{feeds_dir}/details/*")
    feeds.preprocess_stream(feed, out, ck)
    feeds.preprocess_stream(feed, out, ck)
    got = spark.read.schema(TITLE_DETAILS).parquet(out)
    assert digest(got) == digest(preprocess_supplementary(src.title_details))


def test_latest_stream_equals_batch_upsert(spark, odd, feeds_dir):
    src = load_sources(spark, odd)
    spark.sql("CREATE DATABASE IF NOT EXISTS feed_test")
    feed = spark.readStream.schema(TITLE_RATINGS).option("maxFilesPerTrigger", 1) \
        .parquet(f"{feeds_dir}/ratings/*")
    feeds.latest_stream(feed, "feed_test.latest", fresh_dir(spark, "latest"), fresh_dir(spark, "lck"))
    assert digest(spark.table("feed_test.latest").drop("_bucket")) == \
        digest(latest_per_key(src.title_ratings, "title_id", "exported_at"))


def test_daily_counts_stream(spark, odd, feeds_dir):
    src = load_sources(spark, odd)
    spark.sql("CREATE DATABASE IF NOT EXISTS feed_test")
    feed = spark.readStream.schema(TITLE_RATINGS).option("maxFilesPerTrigger", 1) \
        .parquet(f"{feeds_dir}/ratings/*")
    feeds.daily_counts_stream(feed, "feed_test.daily", fresh_dir(spark, "daily"), fresh_dir(spark, "dck"))
    want = (src.title_ratings.groupBy(F.to_date("exported_at").alias("day"))
            .agg(F.count("*").alias("rows"), F.sum("total_votes").alias("votes")))
    assert sorted(spark.table("feed_test.daily").collect()) == sorted(want.collect())


def test_merge_latest_any_order_and_idempotent(spark, odd):
    ratings = load_sources(spark, odd).title_ratings
    parts = ratings.randomSplit([1.0, 1.0, 1.0], seed=5)
    want = digest(latest_per_key(ratings, "title_id", "exported_at"))
    for order in ([0, 1, 2], [2, 0, 1]):
        state = None
        for i in order + order:
            state = history.merge_latest(state, parts[i]).checkpoint()
        assert digest(state) == want


def test_history_late_rows_split_intervals(spark):
    t = [dt.datetime(2024, m, 1) for m in (1, 2, 3)]
    schema = "title_id string, exported_at timestamp, mean_vote decimal(3,1), total_votes long"
    d = Decimal
    early = spark.createDataFrame([("a", t[0], d("5.0"), 10), ("a", t[2], d("6.0"), 30)], schema)
    late = spark.createDataFrame([("a", t[1], d("5.5"), 20), ("a", t[1], d("5.5"), 20)], schema)
    hist = history.merge_history(history.merge_history(None, early), late)
    rows = sorted((r.valid_from, r.valid_to, r.is_current, r.total_votes) for r in hist.collect())
    assert rows == [(t[0], t[1], False, 10), (t[1], t[2], False, 20), (t[2], None, True, 30)]
    again = history.merge_history(hist, late)
    assert sorted(again.collect()) == sorted(hist.collect())


def test_upsert_table_is_replaced_not_appended(spark, odd):
    details = load_sources(spark, odd).title_details
    spark.sql("CREATE DATABASE IF NOT EXISTS upsert_test")
    base = fresh_dir(spark, "upsert")
    history.upsert_latest(details, "upsert_test.cur", base)
    state = history.upsert_latest(details, "upsert_test.cur", base)
    assert state.count() == details.select("title_id").distinct().count()
    assert publish_table(state, "upsert_test.copy", fresh_dir(spark, "copy")).count() == state.count()


def test_bucketed_state_merges_only_touched_buckets(spark, odd):
    details = load_sources(spark, odd).title_details
    parts = details.randomSplit([1.0, 1.0, 1.0], seed=9)
    spark.sql("CREATE DATABASE IF NOT EXISTS bucket_test")
    base = fresh_dir(spark, "bucketed")
    for p in (parts[2], parts[0], parts[1], parts[0]):
        state = history.upsert_latest(p, "bucket_test.cur", base, buckets=8)
    assert digest(state) == digest(latest_per_key(details, "title_id", "exported_at"))
    small = details.limit(1)
    state = history.upsert_latest(small, "bucket_test.cur", base, buckets=8)
    assert digest(state) == digest(latest_per_key(details, "title_id", "exported_at"))


def test_history_table_merges_late_rows(spark, odd):
    ratings = load_sources(spark, odd).title_ratings
    early, late = ratings.where(F.dayofyear("exported_at") < 150), ratings.where(F.dayofyear("exported_at") >= 150)
    spark.sql("CREATE DATABASE IF NOT EXISTS history_test")
    base = fresh_dir(spark, "history")
    history.history_into_state(late, "history_test.h", base)
    got = history.history_into_state(early, "history_test.h", base)
    assert digest(got) == digest(history.history_versions(ratings))


def test_pairs_wait_for_late_partners_and_runs_resume(spark, odd, feeds_dir):
    src = load_sources(spark, odd)
    landing, out, ck = fresh_dir(spark, "pair_landing"), fresh_dir(spark, "pairs"), fresh_dir(spark, "pair_ck")
    details, ratings = src.title_details, src.title_ratings
    early = F.hour("exported_at") < 12

    def run():
        feeds.pair_stream(feeds.read_feed(spark, f"{landing}/details", TITLE_DETAILS), feeds.read_feed(spark, f"{landing}/ratings", TITLE_RATINGS), out, ck)

    # Half of the titles come before their ratings, the others after them.
    for part, titles, rated in (("a", early, ~early), ("b", ~early, early), ("again", early, early)):
        details.where(titles).write.parquet(f"{landing}/details/part={part}")
        ratings.where(rated).write.parquet(f"{landing}/ratings/part={part}")
        run()
    keys = ["title_id", "exported_at"]
    want = details.select(*keys, "title", "votes").distinct().join(ratings.select(*keys, "mean_vote", "total_votes").distinct(), keys)
    assert want.count() and digest(spark.read.schema(want.schema).parquet(out)) == digest(want)
