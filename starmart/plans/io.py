"""Import, export, validation and streaming jobs, each runnable on a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from starmart.operators import cleaning, reports, validation
from starmart.operators.history import BUCKET
from starmart.plans.context import loaded_star, new_database_name, sources, warehouse_location
from starmart.schemas import SOURCE_SCHEMAS, TITLE_DETAILS, TITLE_RATINGS
from starmart.sources.tables import csv_scan, csv_sink, ensure_database, publish_table
from starmart.sources.workspace import fresh_dir
from starmart.streaming import feeds


FILES_PER_BATCH = 100   # each batch rewrites what it touches of a state table, so few large ones cost less
PAIRS = "title_id string, exported_at timestamp, title string, votes bigint, mean_vote decimal(3,1), total_votes bigint"


def _raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The source tables with the schema stored in their files (types and nullability)."""
    return {name: spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
            for name in SOURCE_SCHEMAS}


def _feed(spark: SparkSession, source_dir: str, name: str, schema, files_per_batch: int) -> DataFrame:
    """One source table as a stream of its files, whether it is stored as one file or as a folder.

    The bracket makes the path a pattern, which a stream accepts for a single file too.
    """
    return feeds.read_feed(spark, f"{source_dir.rstrip('/')}/{name}.parque[t]", schema, max_files_per_trigger=files_per_batch)


def csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the title feed as a headed CSV folder and read it back with its declared schema."""
    out = fresh_dir(spark, "csv", "title_details")
    csv_sink(sources(spark, source_dir).title_details, out)
    return csv_scan(spark, out, TITLE_DETAILS, multi_line=True)


def supplementary_preprocess(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalize dates and explode country and genre lists of the raw feed into a CSV folder."""
    out = fresh_dir(spark, "csv", "title_details_preprocessed")
    csv_sink(cleaning.preprocess_supplementary(sources(spark, source_dir).title_details), out)
    return csv_scan(spark, out, TITLE_DETAILS, multi_line=True)


def schema_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation.schema_metadata(spark, _raw_tables(spark, source_dir))


def table_checksum(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation.table_checksums(_raw_tables(spark, source_dir))


def import_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store each source table in a new source namespace and compare the copy with its file."""
    location = warehouse_location(spark)
    db = new_database_name("film_source")
    ensure_database(spark, db, f"{location}/{db}.db")
    rows = []
    for name, source in _raw_tables(spark, source_dir).items():
        stored = publish_table(source, f"{db}.{name}", f"{location}/{db}.db/{name}")
        same_columns = ([(f.name, f.dataType.simpleString()) for f in source.schema.fields]
                        == [(f.name, f.dataType.simpleString()) for f in stored.schema.fields])
        a = validation.table_checksum(source).first()
        b = validation.table_checksum(stored).first()
        rows.append((name, same_columns, a["row_count"], b["row_count"],
                     a["checksum"] == b["checksum"]))
    return spark.createDataFrame(rows, "table_name string, columns_match boolean, source_rows bigint, "
                                       "stored_rows bigint, checksum_match boolean")


def dashboard_reports_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute the seven dashboard reports from the stored warehouse and store each one."""
    star = loaded_star(spark, source_dir)[1]
    location = warehouse_location(spark)
    db = "dashboard"
    ensure_database(spark, db, f"{location}/{db}.db")
    built = {
        "votes_by_rating_star": reports.votes_by_rating_star(star),
        "votes_by_sex_star": reports.votes_by_sex_star(star),
        "top_actors_all_genres": reports.top_actors_all_genres(star),
        "top_genres_star": reports.top_genres_star(star),
        "genre_trend_all": reports.genre_trend_all(star),
        "notable_companies_star": reports.notable_companies_star(star),
        "director_portfolio_star": reports.director_portfolio_star(star),
    }
    counts = []
    for name, df in built.items():
        stored = publish_table(df, f"{db}.{name}", f"{location}/{db}.db/{name}")
        counts.append((name, stored.count()))
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def details_stream_preprocess(spark: SparkSession, source_dir: str, out: str | None = None, progress: str | None = None,
                              files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the title feed through preprocessing into an append-only Parquet folder.

    With the same ``out`` and ``progress`` folders, the next run goes on where the last one stopped.
    """
    out, progress = out or fresh_dir(spark, "streams", "preprocessed"), progress or fresh_dir(spark, "streams", "progress")
    feeds.preprocess_stream(_feed(spark, source_dir, "title_details", TITLE_DETAILS, files_per_batch), out, progress)
    return spark.read.schema(TITLE_DETAILS).parquet(out)


def title_feed_stream_dedup(spark: SparkSession, source_dir: str, out: str | None = None, progress: str | None = None,
                            files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the title feed, passing each (title, export) row on once, in later runs with the same folders too."""
    out, progress = out or fresh_dir(spark, "streams", "deduplicated"), progress or fresh_dir(spark, "streams", "progress")
    feeds.dedup_stream(_feed(spark, source_dir, "title_details", TITLE_DETAILS, files_per_batch), out, progress)
    return spark.read.schema(TITLE_DETAILS).parquet(out)


def title_rating_stream_pairs(spark: SparkSession, source_dir: str, out: str | None = None, progress: str | None = None,
                              files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream both feeds and pair exports of the same title and time, resumed like the title feed."""
    out, progress = out or fresh_dir(spark, "streams", "pairs"), progress or fresh_dir(spark, "streams", "progress")
    feeds.pair_stream(_feed(spark, source_dir, "title_details", TITLE_DETAILS, files_per_batch),
                      _feed(spark, source_dir, "title_ratings", TITLE_RATINGS, files_per_batch), out, progress)
    return spark.read.schema(PAIRS).parquet(out)


def _stream_table(spark: SparkSession, database: str, table: str) -> tuple[str, str]:
    """The name and folder of a table that a stream keeps up to date."""
    location = f"{warehouse_location(spark)}/{database}.db"
    ensure_database(spark, database, location)
    return f"{database}.{table}", f"{location}/{table}"


def _current(spark: SparkSession, table: str) -> DataFrame:
    """The table as it is now. Streams write from sessions of their own, whose changes this one has not seen yet."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def ratings_stream_latest(spark: SparkSession, source_dir: str, database: str | None = None, progress: str | None = None,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the rating feed into a table of the latest rating per title.

    With the same ``database`` and ``progress`` folder, the next run goes on where the last one stopped.
    """
    table, folder = _stream_table(spark, database or new_database_name("ratings_live"), "current")
    feed = _feed(spark, source_dir, "title_ratings", TITLE_RATINGS, files_per_batch)
    feeds.latest_stream(feed, table, folder, progress or fresh_dir(spark, "streams", "progress"))
    return _current(spark, table).drop(BUCKET)


def ratings_stream_daily_counts(spark: SparkSession, source_dir: str, database: str | None = None, progress: str | None = None,
                                files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the rating feed into row and vote counts per export day, resumed like the latest ratings."""
    table, folder = _stream_table(spark, database or new_database_name("ratings_daily"), "daily")
    feed = _feed(spark, source_dir, "title_ratings", TITLE_RATINGS, files_per_batch)
    feeds.daily_counts_stream(feed, table, folder, progress or fresh_dir(spark, "streams", "progress"))
    return _current(spark, table).orderBy("day")
