"""Load validation: schema listings, content checksums and cleaning residue checks.

Every check is a single aggregate over one scan, so it costs one pass over the
table whatever its size; counts of an empty table are 0, never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import utc_text
from starmart.functions.keys import row_digest
from starmart.operators.skew import uncollected


def _count_where(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def check_title_comma(movies: DataFrame, col: str = "name") -> DataFrame:
    """Names that still end in a comma."""
    return movies.agg(_count_where(F.col(col).endswith(",")).alias("violations"))


def check_title_article(movies: DataFrame, col: str = "name") -> DataFrame:
    """Names that still end in ", The", in any letter case."""
    return movies.agg(_count_where(F.col(col).ilike("%, The")).alias("violations"))


def check_genre_atomic(genres: DataFrame, col: str = "genre") -> DataFrame:
    """Genre values that still hold a comma (an unsplit list)."""
    return genres.agg(_count_where(F.col(col).contains(",")).alias("violations"))


def _ends_in_bracket_tag(c: F.Column) -> F.Column:
    return c.like("%[%]")


def check_company_brackets(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Genre and company values that still end in a bracketed tag such as "[us]"."""
    g = genres.agg(_count_where(_ends_in_bracket_tag(F.col("genre"))).alias("violations")) \
        .select(F.lit("genre").alias("column_name"), "violations")
    m = movies.agg(_count_where(_ends_in_bracket_tag(F.col("production_company")))
                   .alias("violations")) \
        .select(F.lit("production_company").alias("column_name"), "violations")
    return g.unionByName(m)


def check_company_parens(movies: DataFrame, col: str = "production_company") -> DataFrame:
    """Company names that still end in a "- (...)" tag."""
    return movies.agg(_count_where(F.col(col).like("%- (%)")).alias("violations"))


def load_validation(star) -> DataFrame:
    """The five cleaning checks over the stored star tables, one row per check."""
    checks = [
        ("check_title_comma", check_title_comma(star.movies)),
        ("check_title_article", check_title_article(star.movies)),
        ("check_genre_atomic", check_genre_atomic(star.genres)),
        ("check_company_brackets",
         check_company_brackets(star.movies, star.genres).agg(F.sum("violations").alias("violations"))),
        ("check_company_parens", check_company_parens(star.movies)),
    ]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check_name"),
                        F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out


def schema_metadata(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: position, Spark SQL type, nullability, collation."""
    rows = []
    for table_name, df in tables.items():
        for pos, f in enumerate(df.schema.fields, start=1):
            collation = None
            if isinstance(f.dataType, T.StringType):
                collation = getattr(f.dataType, "collation", None) or "UTF8_BINARY"
            rows.append((table_name, f.name, pos, "YES" if f.nullable else "NO",
                         f.dataType.simpleString(), collation))
    schema = ("table_name string, column_name string, ordinal_position int, is_nullable string, "
              "column_type string, collation_name string")
    return spark.createDataFrame(rows, schema)


def table_checksum(df: DataFrame) -> DataFrame:
    """Row count and an order-insensitive digest of the multiset of rows.

    The digest adds a 64-bit hash of each row (typed values in column order, each with
    a NULL flag), so it ignores order and partitioning but changes when a row is
    added, removed, repeated or edited. A sum, unlike XOR, does not cancel repeated
    rows. Partial sums are combined map-side.
    """
    digest = row_digest(*[F.col(c) for c in df.columns])
    return df.agg(F.count(F.lit(1)).cast("long").alias("row_count"),
                  F.coalesce(F.sum(digest), F.lit(0)).cast("decimal(38,0)").alias("checksum"))


def table_checksums(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        one = table_checksum(df).select(F.lit(name).alias("table_name"), "row_count", "checksum")
        out = one if out is None else out.unionByName(one)
    return out


def star_key_integrity(star) -> DataFrame:
    """Per fact key: fact rows with a NULL key, and rows whose key has no dimension row.

    The fact table is first reduced to one row per key value (a partial aggregate,
    so a hot key never reaches one task whole) and only those rows meet the dimension.
    """
    dims = {"movie_id": star.movies, "country_id": star.countries, "genre_id": star.genres,
            "director_id": star.directors, "actor_id": star.actors, "role_id": star.roles,
            "rating_id": star.ratings}
    out = None
    for key, dim in dims.items():
        per_key = star.fact_table.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        known = dim.select(key).distinct().withColumn("_found", F.lit(True))
        row = (per_key.join(uncollected(known), key, "left")
               .agg(F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0))
                    .cast("long").alias("null_keys"),
                    F.coalesce(F.sum(F.when(F.col(key).isNotNull() & F.col("_found").isNull(),
                                            F.col("_n"))), F.lit(0)).cast("long").alias("dangling_keys"))
               .select(F.lit(key).alias("key_column"), "null_keys", "dangling_keys"))
        out = row if out is None else out.unionByName(row)
    return out


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, missing, blank and distinct values, and the range as text.

    Counts and ranges take one pass without a shuffle. Distinct values are exact, and repeats are
    combined before they are shuffled.
    """
    def text(value: Column, kind: T.DataType) -> Column:
        return utc_text(value) if isinstance(kind, T.TimestampType) else value.cast("string")

    facts, values = [], []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        blank = F.count_if(F.trim(c) == "") if isinstance(f.dataType, T.StringType) else F.lit(None).cast("long")
        facts.append(F.struct(F.lit(f.name).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
                              F.count_if(c.isNull()).alias("null_count"), blank.alias("blank_count"),
                              text(F.min(c), f.dataType).alias("min_value"), text(F.max(c), f.dataType).alias("max_value")))
        values.append(F.struct(F.lit(f.name).alias("column_name"), text(c, f.dataType).alias("value")))
    summary = df.agg(F.array(*facts).alias("columns")).select(F.inline("columns"))
    distinct = (df.select(F.inline(F.array(*values))).where(F.col("value").isNotNull()).distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count")))
    return summary.join(distinct, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", "row_count", "null_count", "blank_count",
        F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"), "min_value", "max_value")


def table_changes(before: DataFrame, after: DataFrame, table_name: str) -> DataFrame:
    """How many rows of a table a refresh kept, added and removed; repeated rows count each time."""
    states = (before.select(*after.columns, F.lit(1).alias("_before"), F.lit(0).alias("_after"))
              .unionAll(after.select("*", F.lit(0).alias("_before"), F.lit(1).alias("_after"))))
    copies = states.groupBy(*after.columns).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    total = copies.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in (
        ("rows_before", F.col("_before")), ("rows_after", F.col("_after")), ("rows_kept", F.least("_before", "_after")))])
    return total.select(F.lit(table_name).alias("table_name"), "*", (F.col("rows_after") - F.col("rows_kept")).alias("rows_added"),
                        (F.col("rows_before") - F.col("rows_kept")).alias("rows_removed"))
