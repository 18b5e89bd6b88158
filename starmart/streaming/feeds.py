"""Streaming jobs over the title and rating feeds.

Feeds arrive as Parquet files in a folder. Each job reads the folder as a stream
with a declared schema, keeps its progress in a checkpoint folder, and writes with
an exactly-once sink (the file sink's commit log, or an idempotent merge inside
``foreachBatch``), so a stop and restart at any point neither loses nor repeats rows.
Late rows are never dropped: no job sets a watermark that would discard them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import utc_day
from starmart.operators.cleaning import preprocess_supplementary
from starmart.operators.history import upsert_latest
from starmart.sources.tables import publish_table


def read_feed(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files in ``folder`` (optionally only names matching a glob)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(writer, wait: bool) -> StreamingQuery:
    query = writer.trigger(availableNow=True).start() if wait else writer.start()
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def preprocess_stream(feed: DataFrame, out_dir: str, checkpoint_dir: str,
                      wait: bool = True) -> StreamingQuery:
    """Append the preprocessed (date-normalized, list-exploded) title rows to ``out_dir``."""
    writer = (preprocess_supplementary(feed).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", out_dir))
    return _run(writer, wait)


def dedup_stream(feed: DataFrame, out_dir: str, checkpoint_dir: str,
                 keys: tuple[str, ...] = ("title_id", "exported_at"),
                 wait: bool = True) -> StreamingQuery:
    """Pass each distinct (title, export) row on once, whatever the batch boundaries.

    Seen keys live in the state store (partitioned by key across executors); the
    export time is part of the key, so rows of any lateness are still recognized.
    """
    writer = (feed.dropDuplicates(list(keys)).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", out_dir))
    return _run(writer, wait)


def pair_stream(details: DataFrame, ratings: DataFrame, out_dir: str, checkpoint_dir: str,
                wait: bool = True) -> StreamingQuery:
    """Append each title export to ``out_dir`` once, with the rating exported at the same time.

    Whichever of the two comes first waits in the state store, for however long it takes.
    """
    keys = ["title_id", "exported_at"]
    titles = details.select(*keys, "title", "votes").dropDuplicates(keys)
    rated = ratings.select(*keys, "mean_vote", "total_votes").dropDuplicates(keys)
    writer = (titles.join(rated, keys).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", out_dir))
    return _run(writer, wait)


def latest_stream(feed: DataFrame, table: str, base_path: str, checkpoint_dir: str,
                  key: str = "title_id", order_col: str = "exported_at",
                  wait: bool = True) -> StreamingQuery:
    """Keep ``table`` holding the latest row per key; each micro-batch is merged idempotently."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch, table, base_path, key, order_col)

    writer = feed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return _run(writer, wait)


def daily_counts_stream(feed: DataFrame, table: str, base_path: str, checkpoint_dir: str,
                        wait: bool = True) -> StreamingQuery:
    """Rows and summed votes per UTC export day, late rows counted toward their own day.

    The aggregation state holds one row per day, so it stays small without a
    watermark; each trigger republishes the complete per-day table.
    """
    counts = (feed.groupBy(utc_day("exported_at").alias("day"))
              .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                   F.sum("total_votes").cast("long").alias("votes")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_table(batch, table, base_path)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer, wait)
