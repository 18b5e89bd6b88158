"""Scans and sinks.

* Parquet source tables are read with their declared schema so Catalyst can push
  filters and column pruning into the scan.
* CSV folders are written with a header and RFC 4180 quoting and read back with a
  declared schema, never with inference.
* Catalog tables are published as external tables over a fresh, versioned folder:
  a rerun writes a new version and repoints the table in place, so an interrupted run never
  leaves a half-written or missing table behind and nothing ever appends twice.
* JDBC extraction reads in parallel ranges of a split column.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.schemas import SOURCE_SCHEMAS

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

# CSV options that make a write/read round trip lossless: quotes are doubled rather
# than backslash-escaped, surrounding spaces are kept and timestamps keep microseconds.
# NULL is written as an unquoted empty field and the empty string as a quoted one ("").
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": ""}
# On read, the parser reports an unquoted empty field as ``nullValue`` and a quoted
# one as the empty string; a marker that cannot occur in data keeps the two apart.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000null\u0000", "emptyValue": "",
                    "mode": "FAILFAST"}


def read_source(spark: SparkSession, source_dir: str, name: str,
                schema: T.StructType | None = None) -> DataFrame:
    """Read one source table (``<source_dir>/<name>.parquet``) with its declared schema."""
    schema = schema or SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass
class Sources:
    """The nine source tables of one load, read lazily from a folder of Parquet files."""

    spark: SparkSession
    source_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.source_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def load_sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multi_line: bool = False) -> DataFrame:
    """Read a headed CSV folder. Without a schema, types are inferred (slow; avoid)."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if multi_line:
        # multiLine lets quoted values span lines but stops Spark splitting files.
        reader = reader.option("multiLine", "true")
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists", rows_per_file: int = 500_000) -> None:
    """Write a headed CSV folder with no index column.

    Files stay small, because one with line breaks inside its values is read by a single task.
    """
    df.write.mode(mode).option("maxRecordsPerFile", rows_per_file).options(**CSV_WRITE_OPTIONS).csv(path)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table, optionally qualified by its database (``db.table``)."""
    return spark.table(name)


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def table_folder(spark: SparkSession, name: str) -> str:
    """The folder that holds the present version of an unpartitioned table."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]


def partition_spec(columns: list[str], values: tuple[int | None, ...]) -> str:
    """The partition of some integer values, as SQL names it."""
    return ", ".join(f"`{c}`={'null' if v is None else v}" for c, v in zip(columns, values, strict=True))


def partition_path(columns: list[str], values: tuple[int | None, ...]) -> str:
    """The folder of a partition below its table's, as Spark's writer names it."""
    return "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(columns, values, strict=True))


def stored_partitions(spark: SparkSession, name: str) -> set[tuple[int | None, ...]]:
    """The values of all partitions of a table with integer partition columns."""
    parts = [re.findall(r"=([^/]*)", r[0]) for r in spark.sql(f"SHOW PARTITIONS {name}").collect()]
    return {tuple(None if v == "__HIVE_DEFAULT_PARTITION__" else int(v) for v in values) for values in parts}


def switch_partitions(spark: SparkSession, name: str, folder: str, columns: list[str],
                      new: set[tuple[int | None, ...]], gone: set[tuple[int | None, ...]] = frozenset()) -> None:
    """Point the ``new`` partitions of a table at their folders under ``folder`` and drop those ``gone``.

    All other partitions stay as they are. Each partition changes at once, and repeating
    the call after a stop completes it.
    """
    stored = stored_partitions(spark, name)
    for values in sorted(new, key=str):
        place = f"PARTITION ({partition_spec(columns, values)})"
        change = f"{place} SET LOCATION" if values in stored else f"ADD {place} LOCATION"
        spark.sql(f"ALTER TABLE {name} {change} '{folder}/{partition_path(columns, values)}'")
    for values in sorted(gone & stored, key=str):
        spark.sql(f"ALTER TABLE {name} DROP PARTITION ({partition_spec(columns, values)})")
    spark.catalog.refreshTable(name)


def write_partitions(df: DataFrame, folder: str, columns: list[str],
                     expand: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Write ``df``, partitioned, as a new Parquet folder and return what was written.

    Rows of one partition meet before the write, large partitions split by size, so the number of files does
    not grow with the number of tasks. ``expand`` turns each row into many after they have met. Those are
    written as they come, into several open files, instead of being sorted by partition first.
    """
    met = df.hint("rebalance", *columns)
    if expand is None:
        met.write.partitionBy(*columns).parquet(folder)
        return df
    rows = expand(met)
    write_as_they_come(rows, folder, columns)
    return rows


def write_as_they_come(rows: DataFrame, folder: str, columns: list[str], mode: str = "errorifexists") -> None:
    """Write rows, partitioned, into several open files of each task, neither shuffled nor sorted before."""
    spark = rows.sparkSession
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, "100")
    try:
        rows.write.mode(mode).partitionBy(*columns).parquet(folder)
    finally:
        spark.conf.set(OPEN_FILES, before)


def add_partitions(df: DataFrame, name: str, base_path: str, columns: list[str],
                   replaced: set[tuple[int | None, ...]] = frozenset(),
                   expand: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Store ``df`` as new partitions of a table, in the place of those ``replaced``; see :func:`write_partitions`."""
    spark, folder = df.sparkSession, f"{base_path.rstrip('/')}/v={uuid.uuid4().hex}"
    take_partitions(spark, name, folder, columns, write_partitions(df, folder, columns, expand).schema, replaced)


def take_partitions(spark: SparkSession, name: str, folder: str, columns: list[str], schema: T.StructType,
                    replaced: set[tuple[int | None, ...]]) -> None:
    """Let a table have the partitions written to ``folder`` in the place of those ``replaced``."""
    new = {tuple(r) for r in spark.read.schema(schema).parquet(folder).select(*columns).distinct().collect()}
    switch_partitions(spark, name, folder, columns, new, replaced - new)


def _same_columns(spark: SparkSession, name: str, fields: list[T.StructField], partition_by: list[str]) -> bool:
    if not spark.catalog.tableExists(name):
        return False
    stored = [(c.name, c.dataType, c.isPartition) for c in spark.catalog.listColumns(name)]
    return stored == [(f.name, f.dataType.simpleString(), f.name in partition_by) for f in fields]


def publish_table(df: DataFrame, name: str, base_path: str,
                  partition_by: list[str] | None = None,
                  expand: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Store ``df`` as the catalog table ``name`` and return the stored table.

    Each call writes a new version folder under ``base_path`` and only then points the table at it, in
    one step, so readers always find the table, whole. A table partitioned by integer columns
    switches partition by partition. Only a change of columns drops the table and makes it anew.
    A rerun replaces the previous result rather than appending to it. Old versions are left in place.
    """
    spark, parts = df.sparkSession, partition_by or []
    path = f"{base_path.rstrip('/')}/v={uuid.uuid4().hex}"
    if parts:
        df = write_partitions(df, path, parts, expand)
    else:
        df.write.parquet(path)
    # The schema comes from the DataFrame (partition columns last, as stored), so an empty result
    # or an all-NULL partition column cannot change a column type.
    fields = [f for f in df.schema.fields if f.name not in parts] + [df.schema[p] for p in parts]
    if not _same_columns(spark, name, fields, parts):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        split = f"PARTITIONED BY ({', '.join(f'`{p}`' for p in parts)})" if parts else ""
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {split} LOCATION '{path}'")
        if parts:
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    elif parts:
        written = spark.read.schema(T.StructType(fields)).parquet(path).select(*parts).distinct()
        new = {tuple(r) for r in written.collect()}
        switch_partitions(spark, name, path, parts, new, stored_partitions(spark, name) - new)
    else:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    return spark.table(name)


def jdbc_extract(spark: SparkSession, url: str, table: str, split_column: str,
                 num_partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Extract a database table in ``num_partitions`` parallel ranges of ``split_column``.

    The range bounds come from one ``min``/``max`` query pushed to the database.
    """
    props = dict(properties or {})
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi "
                                   f"FROM {table}) b", properties=props).first())
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=split_column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                           properties=props)


def jdbc_load(df: DataFrame, url: str, table: str, mode: str = "append",
              properties: dict[str, str] | None = None) -> None:
    """Load a DataFrame into a database table, one connection per task."""
    df.write.mode(mode).jdbc(url, table, properties=dict(properties or {}))
