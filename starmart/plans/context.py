"""The warehouse that the jobs of one source folder share.

A load records which source files it holds. Later reports read the stored tables as long as the
source stays the same, also in a new session with a lasting catalog, and a changed source is
loaded again. Jobs that need no fact table never wait for a load.
"""

from __future__ import annotations

import hashlib
import re
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import SOURCE_SCHEMAS
from starmart.operators.cleaning import current_details, current_ratings
from starmart.operators.load import details_now_table, ratings_now_table, read_star, warehouse_load
from starmart.operators.refresh import refresh_warehouse
from starmart.operators.rollback import rollback_refresh
from starmart.operators.warehouse import Star, build_star
from starmart.sources.tables import Sources, ensure_database, load_sources
from starmart.sources.workspace import work_dir

WAREHOUSE_DATABASE = "film_star"
_LOCK = threading.Lock()


def sources(spark: SparkSession, source_dir: str) -> Sources:
    return load_sources(spark, source_dir)


def new_database_name(prefix: str) -> str:
    return f"{re.sub(r'[^a-z0-9_]', '_', prefix.lower())}_{uuid.uuid4().hex[:10]}"


def warehouse_location(spark: SparkSession) -> str:
    return work_dir(spark, "warehouse")


def source_state(spark: SparkSession, source_dir: str) -> str:
    """A digest of path, size and time of each file of the source tables, which change when the data does."""
    state = []
    for name in SOURCE_SCHEMAS:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{name}.parquet")
        files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            state.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hashlib.sha256(repr(sorted(state)).encode()).hexdigest()


def _holds(spark: SparkSession, database: str, state: str) -> bool:
    if not spark.catalog.databaseExists(database):
        return False
    about = spark.sql(f"DESCRIBE DATABASE EXTENDED `{database}`").collect()
    return any(state in (r["info_value"] or "") for r in about)


def _own_database(state: str) -> str:
    return f"star_{state[:16]}"


def stored_database(spark: SparkSession, source_dir: str) -> str | None:
    """The database that holds a complete load of the source as it is now, if there is one."""
    state = source_state(spark, source_dir)
    return next((d for d in (WAREHOUSE_DATABASE, _own_database(state)) if _holds(spark, d, state)), None)


def load_star(spark: SparkSession, source_dir: str, database: str) -> DataFrame:
    """Load the source into ``database`` and return the row counts.

    The source is recorded only after the last table, so a load that stopped half-way is not used.
    """
    state, location = source_state(spark, source_dir), warehouse_location(spark)
    ensure_database(spark, database, f"{location}/{database}.db")
    spark.sql(f"ALTER DATABASE `{database}` SET DBPROPERTIES ('source_state' = 'loading')")
    report, _ = warehouse_load(spark, sources(spark, source_dir), database, location)
    spark.sql(f"ALTER DATABASE `{database}` SET DBPROPERTIES ('source_state' = '{state}')")
    return report


def refresh_star(spark: SparkSession, source_dir: str, database: str) -> DataFrame:
    """Refresh ``database`` from the source and return the changes of each table.

    A database whose first load has stopped half-way has nothing to refresh and is refused.
    """
    if _holds(spark, database, "(source_state,loading)"):
        raise ValueError(f"the load of {database} has not ended; load it again")
    state = source_state(spark, source_dir)
    spark.sql(f"ALTER DATABASE `{database}` SET DBPROPERTIES ('source_state' = 'refreshing')")
    report = refresh_warehouse(spark, sources(spark, source_dir), database, warehouse_location(spark))
    spark.sql(f"ALTER DATABASE `{database}` SET DBPROPERTIES ('source_state' = '{state}')")
    return report


def rollback_star(spark: SparkSession, database: str) -> DataFrame:
    """Undo the last refresh of ``database``, which from then on holds no present source."""
    spark.sql(f"ALTER DATABASE `{database}` SET DBPROPERTIES ('source_state' = 'rolled back')")
    return rollback_refresh(spark, database, warehouse_location(spark))


def loaded_star(spark: SparkSession, source_dir: str) -> tuple[str, Star]:
    """The stored star schema of ``source_dir``, loaded on first use and after a change of its files."""
    with _LOCK:
        database = stored_database(spark, source_dir)
        if database is None:
            database = _own_database(source_state(spark, source_dir))
            load_star(spark, source_dir, database)
    return database, read_star(spark, database)


def linked_catalog(spark: SparkSession, source_dir: str) -> tuple[Star, DataFrame, DataFrame]:
    """The star tables with the current title and rating rows, for jobs that read only some of them.

    They come from the stored warehouse if it holds this source. Otherwise nothing is loaded, and
    Spark computes just the tables that the job reads.
    """
    database = stored_database(spark, source_dir)
    if database:
        return read_star(spark, database), details_now_table(spark, database), ratings_now_table(spark, database)
    src = sources(spark, source_dir)
    return build_star(src), current_details(src.title_details), current_ratings(src.title_ratings)
