"""Finding and repairing the rows in which a stored copy differs from its source.

The rows of both sides are summed up in 65,536 digests by a hash of their key. Where the digests agree, so
do the rows. Only the other rows are shuffled and compared, and only the partitions that hold them are
written again. So a repair costs one pass over both sides and then as much as the damage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import row_digest
from starmart.operators.validation import table_checksum
from starmart.sources.tables import add_partitions, publish_table
from starmart.sources.workspace import fresh_dir

LEAVES = 1 << 16     # digests a table is summed up in
PARTITIONS = 64      # stored partitions, each with an equal share of the leaves
PARTITION = "_part"


def leaf_of(key: list[str]) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(LEAVES)).cast("int")


def in_partitions(rows: DataFrame, key: list[str]) -> DataFrame:
    return rows.withColumn(PARTITION, leaf_of(key) % PARTITIONS)


def store_copy(source: DataFrame, table: str, base_path: str, key: list[str]) -> DataFrame:
    """Store ``source`` as a table that :func:`repair_copy` can compare and repair by parts."""
    return publish_table(in_partitions(source, key), table, base_path, partition_by=[PARTITION])


def differing_leaves(source: DataFrame, stored: DataFrame, key: list[str]) -> list[int]:
    """The leaves whose rows differ, at most ``LEAVES`` numbers. Rows are combined before any shuffle."""
    sides = [rows.groupBy(leaf_of(key).alias("leaf")).agg(F.count(F.lit(1)).alias("rows"), F.sum(row_digest(*source.columns)).alias("digest"))
             for rows in (source, stored)]
    alone = sides[0].unionAll(sides[1]).groupBy("leaf", "rows", "digest").count().where("count = 1")
    return [r[0] for r in alone.select("leaf").distinct().collect()]


def copy_differences(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Each distinct row that the two sides don't hold equally often, with its number of copies in both.

    NULL equals NULL, but not the empty text.
    """
    both = (source.select("*", F.lit(1).alias("source_copies"), F.lit(0).alias("stored_copies"))
            .unionAll(stored.select(*source.columns, F.lit(0), F.lit(1))))
    return (both.groupBy(*source.columns).agg(F.sum("source_copies").alias("source_copies"), F.sum("stored_copies").alias("stored_copies"))
            .where("source_copies <> stored_copies"))


def repair_copy(source: DataFrame, table: str, base_path: str, key: list[str]) -> DataFrame:
    """Make a table from :func:`store_copy` equal to ``source`` again, and return what differed.

    A repair that stopped half-way is completed by the next one, which returns what still differed.
    """
    spark = source.sparkSession
    stored = spark.table(table)
    leaves = differing_leaves(source, stored, key)
    parts = sorted({leaf % PARTITIONS for leaf in leaves})
    wrong = F.broadcast(spark.createDataFrame([(leaf,) for leaf in leaves], "leaf int"))
    damaged = [in_partitions(source, key).where(F.col(PARTITION).isin(parts)), stored.where(F.col(PARTITION).isin(parts))]
    suspects = [rows.join(wrong, leaf_of(key) == F.col("leaf"), "left_semi").select(*source.columns) for rows in damaged]

    found = fresh_dir(spark, "differences")
    differences = copy_differences(*suspects)
    differences.write.parquet(found)
    if parts:
        add_partitions(damaged[0], table, base_path, [PARTITION], {(p,) for p in parts})
    if table_checksum(source).first() != table_checksum(spark.table(table).select(*source.columns)).first():
        raise RuntimeError(f"{table} still differs from its source, which may have changed during the repair")
    return spark.read.schema(differences.schema).parquet(found)
