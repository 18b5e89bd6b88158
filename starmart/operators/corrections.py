"""Corrections of stored titles from exports that bring the publication date alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import add_normalized_date
from starmart.operators.cleaning import update_where
from starmart.operators.history import BUCKET, merge_into_state
from starmart.sources.workspace import fresh_dir

IS_NEWER = "_sent_at >= exported_at"


def latest_dates(exports: DataFrame) -> DataFrame:
    """Per title, the date text of its latest export with a readable date."""
    dated = add_normalized_date(exports, "date_published", parsed_out="_day").where("_day is not null")
    return dated.groupBy("title_id").agg(F.max_by("date_published", "exported_at").alias("_date"), F.max("exported_at").alias("_sent_at"))


def correct_dates(exports: DataFrame, table: str, base_path: str) -> DataFrame:
    """Correct ``date_published`` in a stored current-state table of titles, and list all titles.

    A date counts if it was exported with the stored row or later. Unreadable dates correct nothing, and
    titles that the table lacks are not added. Only buckets with a title whose text changes are written
    again, so applying the same exports twice writes nothing.
    """
    spark = exports.sparkSession
    changes = fresh_dir(spark, "date_corrections")
    (spark.table(table).select("title_id", "exported_at", "date_published").join(latest_dates(exports), "title_id")
     .where(IS_NEWER).where(~F.col("date_published").eqNullSafe(F.col("_date")))
     .select("title_id", "_date", "_sent_at").write.parquet(changes))
    changed = spark.read.parquet(changes)

    def merge(state: DataFrame, batch: DataFrame) -> DataFrame:
        return update_where(state.join(batch.drop(BUCKET), "title_id", "left"), F.expr(IS_NEWER), {"date_published": F.col("_date")})

    titles = merge_into_state(changed, table, base_path, "title_id", merge).select("title_id", "date_published")
    marked = titles.join(changed.select("title_id", F.lit(True).alias("_changed")), "title_id", "left")
    return add_normalized_date(marked, "date_published", parsed_out="published_on").select(
        "title_id", "date_published", "published_on", F.coalesce("_changed", F.lit(False)).alias("corrected"))
